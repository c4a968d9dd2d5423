"""Compare graph and timeline operators with brute force on inputs that need several passes."""

import random

from pyspark.sql import functions as F

from demarca.operators import hierarchy
from demarca.operators.chains import find_chain_ends, find_reachable_nodes
from demarca.operators.components import connected_components
from demarca.operators.hierarchy import find_ancestors, find_paths_from_roots
from demarca.operators.timeline import with_running_aggregates
from demarca.workspace import scratch_table
from tests.support import at, collect_sorted_tuples


def build_successor_map() -> dict[int, int | None]:
    """Build a long chain, a cycle of power-of-four length with a tail, and a random graph."""
    rng = random.Random(4)
    chain = {node: node + 1 for node in range(300)} | {300: None}
    cycle = {node: node + 1 for node in range(400, 420)} | {420: 405}
    random_graph = {
        node: rng.choice([None, *range(500, 560)]) for node in range(500, 560)
    }
    return chain | cycle | random_graph


def traverse_successors(successors: dict, node: int) -> list:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = successors[node]
    return path


def test_chain_ends(spark):
    successors = build_successor_map()
    paths = {node: traverse_successors(successors, node) for node in successors}
    edges_df = spark.createDataFrame(
        list(successors.items()), "node INT, successor INT"
    )
    assert collect_sorted_tuples(find_chain_ends(edges_df)) == [
        (
            (node, path[-1], len(path) - 1)
            if successors[path[-1]] is None
            else (node, None, None)
        )
        for node, path in paths.items()
    ]


def test_reachable_nodes(spark):
    successors = build_successor_map()
    start_nodes = (7, 402, 510)
    edges_df = spark.createDataFrame(
        list(successors.items()), "node INT, successor INT"
    )
    reachable_df = find_reachable_nodes(
        edges_df.withColumn("is_start", F.col("node").isin(*start_nodes))
    )
    assert collect_sorted_tuples(reachable_df) == sorted(
        {
            (node,)
            for start in start_nodes
            for node in traverse_successors(successors, start)
        }
    )


def test_traversal_has_no_depth_limit(spark):
    edges_df = spark.range(1, 260).selectExpr(
        "id AS node", "id - 1 AS parent", "'d' AS name"
    )
    roots_df = spark.createDataFrame([("top", 0)], "root STRING, node BIGINT")
    assert collect_sorted_tuples(find_paths_from_roots(edges_df, roots_df)) == [
        ("top", i, i, "top" + "/d" * i) for i in range(260)
    ]


def test_traversal_avoids_path_explosion(spark, monkeypatch):
    """Use a 40-level release and two 2^40-path DAGs of same-named nodes, one unreachable."""

    def build_layered_dag(first_node: int) -> list[tuple]:
        nodes = range(first_node + 2, first_node + 82)
        return [
            (node, node // 2 * 2 - offset, "d") for node in nodes for offset in (1, 2)
        ]

    def scratch_table_spy(df):
        scratch_tables.append(scratch_table(df))
        return scratch_tables[-1]

    rows = [(node, node - 1, "a") for node in range(1, 41)] + [
        (100, 0, "d"),
        (101, 0, "d"),
    ]
    rows = rows + build_layered_dag(100) + build_layered_dag(200)
    scratch_tables = []
    edges_df = spark.createDataFrame(
        rows, "node INT, parent INT, name STRING"
    ).coalesce(1)
    monkeypatch.setattr(hierarchy, "scratch_table", scratch_table_spy)
    paths = set(
        collect_sorted_tuples(
            find_paths_from_roots(
                edges_df, spark.sql("SELECT 'top' AS root, 0 AS node")
            )
        )
    )
    assert len(paths) == 41 + 82 and ("top", 181, 41, "top" + "/d" * 41) in paths
    files = [file for table in scratch_tables for file in table.inputFiles()]
    assert spark.read.schema("node INT").parquet(*files).count() < 50_000


def test_traversal_handles_cycles_and_duplicate_names(spark):
    rng = random.Random(8)
    edges = {(rng.randrange(16), rng.randrange(16)) for _ in range(36)}
    rows = [(node, parent, "ab"[node % 4 == 0]) for node, parent in edges]

    def traverse(root: str, path: str, visited: list) -> set:
        children = [
            (n, name)
            for n, parent, name in rows
            if parent == visited[-1] and n not in visited
        ]
        descendant_paths = (
            traverse(root, f"{path}/{name}", [*visited, node])
            for node, name in children
        )
        return {(root, visited[-1], len(visited) - 1, path)}.union(*descendant_paths)

    roots = [("x", 0), ("y", 5), ("z", 5)]
    edges_df = spark.createDataFrame(
        rows, "node INT, parent INT, name STRING"
    ).coalesce(1)
    roots_df = spark.createDataFrame(roots, "root STRING, node INT").coalesce(1)
    expected = set().union(*(traverse(root, root, [node]) for root, node in roots))
    assert (
        len(expected) > 30
        and set(collect_sorted_tuples(find_paths_from_roots(edges_df, roots_df)))
        == expected
    )


def test_ancestors_match_transitive_closure(spark):
    rng = random.Random(5)
    edges = {(rng.randrange(70), rng.randrange(70)) for _ in range(90)}
    closure = set(edges)
    while (
        new_pairs := {(a, d) for a, b in closure for c, d in edges if b == c} - closure
    ):
        closure |= new_pairs
    edges_df = spark.createDataFrame(list(edges), "node INT, parent INT")
    assert collect_sorted_tuples(find_ancestors(edges_df)) == sorted(closure)


def test_connected_components_spanning_multiple_partitions(spark):
    rng = random.Random(6)
    node_ids = [rng.randrange(-(2**62), 2**62) for _ in range(400)]
    paths = {
        "a": [node_ids[:300], node_ids[300:]],
        "b": [node_ids[250:350], list(range(200))],
    }
    edges = [
        (scope, *edge)
        for scope in paths
        for path in paths[scope]
        for edge in zip(path, path[1:])
    ]
    edges += [("c", 0, neighbor) for neighbor in range(150)]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(edges, "scope STRING, a BIGINT, b BIGINT")
    members_df = connected_components(edges_df, ["scope"], edges_at_once=120)
    components_df = members_df.groupBy("scope", "root").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    expected = [(scope, sorted(path)) for scope in paths for path in paths[scope]]
    assert collect_sorted_tuples(components_df, "scope", "nodes") == sorted(
        [*expected, ("c", list(range(150)))]
    )


def test_running_aggregates_carry_across_partitions_of_hot_key(spark):
    rng = random.Random(7)
    events = [
        (rng.choice("aaab"), at(rng.randrange(50)), i, rng.choice([None, 1, 5]))
        for i in range(300)
    ]
    events_df = spark.createDataFrame(
        events, "key STRING, time TIMESTAMP, id INT, value INT"
    )
    aggregates = {
        "total": (F.sum, F.col("value")),
        "least": (F.min, F.col("value") * F.col("id")),
    }
    expected = []
    for key, time, event_id, _ in events:
        preceding = [
            e for e in events if e[0] == key and e[1:3] < (time, event_id) and e[3]
        ]
        running_min = min((e[2] * e[3] for e in preceding), default=None)
        expected.append((event_id, sum(e[3] for e in preceding), running_min))
    assert (
        collect_sorted_tuples(
            with_running_aggregates(events_df, "key", ["time", "id"], aggregates),
            "id",
            *aggregates,
        )
        == expected
    )
