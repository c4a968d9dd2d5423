"""Traverse hierarchies of arbitrary depth, allowing multiple parents and cycles.

Where possible, both traversals multiply the depth covered on each iteration instead of advancing
one level at a time. Pass only internal nodes; leaves are far more numerous and need just a single
join.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from demarca.operators.balance import skew_join
from demarca.operators.chains import HOPS
from demarca.workspace import scratch_table


def find_paths_from_roots(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Find every distinct simple path (no repeated nodes) starting at a root.

    ``links`` has distinct rows of ``node``, ``parent`` and ``name``; ``roots`` has ``node`` and a
    label ``root``. The result has ``root``, ``node``, ``depth`` and ``path``, the label and the
    names joined by slashes. A path may be listed with more than one depth.

    Paths can converge or form a cycle only at a *junction*: a root or a node with multiple parents.
    The traversal therefore moves between junctions, starting at the roots, and merges rows that
    reach a junction with the same ``path``. Apart from one row per link, it materializes only
    result rows.
    """
    chains = _compress_chains(links, roots)
    edges = chains.selectExpr(
        "top AS node", "node AS below", "is_junction", "suffix", "length"
    )
    frontier = roots.selectExpr(
        "root", "node", "0 AS depth", "root AS path", "array(node) AS trail"
    )
    paths, cycles = frontier.drop("trail"), None
    while True:
        extended_paths = scratch_table(
            skew_join(edges, frontier, "node")
            .filter("NOT array_contains(trail, below)")
            .selectExpr(
                "root",
                "below AS node",
                "depth + length AS depth",
                "path || suffix AS path",
                "IF(is_junction, array_append(trail, below), NULL) AS trail",
            )
        )
        paths = paths.union(extended_paths.drop("trail"))
        frontier = extended_paths.filter("trail IS NOT NULL")
        path_counts = frontier.groupBy("root", "node", "path").count()
        if not (most_frequent_path := path_counts.orderBy(F.desc("count")).first()):
            return paths
        if most_frequent_path["count"] > 1:
            cycles = _find_cycles(chains) if cycles is None else cycles
            frontier = _merge_equivalent_paths(frontier, cycles)


def _compress_chains(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Extend each link up to its nearest ancestor junction, ``top``, dropping links without one.

    ``suffix`` is the path from that junction and ``length`` is its link count. After each
    iteration, all chains of up to ``max_length`` links are complete. If no chain has that length,
    no longer chain exists.
    """
    node_weights = links.selectExpr("node", "1 AS weight").union(
        roots.selectExpr("node", "2")
    )
    junction_flags = node_weights.groupBy("node").agg(
        F.expr("sum(weight) > 1 AS is_junction")
    )
    completion_flags = junction_flags.toDF("top", "is_complete")
    edges = links.selectExpr(
        "node", "parent AS top", "'/' || name AS suffix", "1 AS length"
    )
    chains = extended = scratch_table(
        skew_join(skew_join(edges, junction_flags, "node"), completion_flags, "top")
    )
    max_length = 1
    while True:
        pending = extended.filter("NOT is_complete")
        parent_chains = chains.filter("NOT is_junction").selectExpr(
            "node AS top", "struct(*) AS above"
        )
        for _ in range(HOPS):
            pending = (
                skew_join(pending, parent_chains, "top", "left")
                .filter("is_complete OR above IS NOT NULL")
                .selectExpr(
                    "node",
                    "is_junction",
                    "coalesce(above.top, top) AS top",
                    "coalesce(above.is_complete, true) AS is_complete",
                    "coalesce(above.suffix || suffix, suffix) AS suffix",
                    "zeroifnull(above.length) + length AS length",
                )
            )
        max_length *= HOPS + 1
        observation = Observation()
        n_at_max_length = F.expr(
            f"count_if(is_complete AND length = {max_length}) AS count"
        )
        extended = scratch_table(pending.observe(observation, n_at_max_length))
        chains = chains.filter("is_complete").unionByName(extended)
        if not observation.get["count"]:
            return chains.filter("is_complete")


def _find_cycles(chains: DataFrame) -> DataFrame:
    """Map each junction ``node`` on a cycle to its strongly connected component (``mates``)."""
    ancestors = find_ancestors(
        chains.filter("is_junction").selectExpr("node", "top AS parent")
    )
    mutually_reachable = ancestors.intersect(ancestors.select("ancestor", "node"))
    return scratch_table(
        mutually_reachable.groupBy("node").agg(F.collect_set("ancestor").alias("mates"))
    )


def _merge_equivalent_paths(frontier: DataFrame, cycles: DataFrame) -> DataFrame:
    """Prune junctions that cannot be revisited from each ``trail``, then deduplicate the paths."""
    pruned_trail = "sort_array(array_intersect(trail, coalesce(mates, array())))"
    return (
        skew_join(frontier, cycles, "node", "left")
        .groupBy("root", "node", "path", F.expr(pruned_trail).alias("trail"))
        .agg(F.min("depth").alias("depth"))
    )


def find_ancestors(links: DataFrame) -> DataFrame:
    """Return the transitive closure of ``parent`` links as distinct ``node``, ``ancestor`` pairs.

    Each iteration extends only the pairs at the current maximum distance, so in a tree every pair
    is produced exactly once. Only new pairs are materialized.
    """
    pairs = new_pairs = scratch_table(
        links.selectExpr("node", "parent AS ancestor", "1L AS distance").distinct()
    )
    max_distance = 1
    while not (frontier := new_pairs.filter(f"distance = {max_distance}")).isEmpty():
        extended_pairs = skew_join(
            frontier.selectExpr("node", "ancestor AS via"),
            pairs.withColumnRenamed("node", "via"),
            "via",
        ).selectExpr("node", "ancestor", f"distance + {max_distance} AS distance")
        min_distance = F.min("distance").alias("distance")
        merged_pairs = (
            pairs.union(extended_pairs).groupBy("node", "ancestor").agg(min_distance)
        )
        new_pairs = scratch_table(merged_pairs.filter(f"distance > {max_distance}"))
        pairs = pairs.union(new_pairs)
        max_distance *= 2
    return pairs.drop("distance")
