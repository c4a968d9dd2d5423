"""Connected components by iterative, partition-local graph contraction."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.operators.balance import skew_join
from demarca.workspace import scratch_table

EDGES_PER_BATCH = 1_000_000
_FIRST_BLOCK_BITS = 16


def connected_components(
    edges: DataFrame,
    group_columns: Sequence[str] = (),
    edges_at_once: int = EDGES_PER_BATCH,
) -> DataFrame:
    """Label each ``node`` in ``edges`` with a ``root``, an arbitrary member of its component.

    Edges connect the integer nodes ``a`` and ``b`` within each group of ``group_columns``. Each
    task computes the components of its own edges. A node seen by several tasks links their local
    roots, and those links form the much smaller graph of the next iteration. Edges are partitioned
    by id range, which resolves most components in the first iteration. Roots are chosen with a new
    hash seed each time, so the graph shrinks by a steady fraction even if ids have no locality.
    """
    levels = []
    while True:
        seed = len(levels)
        labels = scratch_table(
            _find_local_roots(edges, group_columns, seed, edges_at_once)
        )
        node_roots = labels.groupBy(*group_columns, "node").agg(
            F.expr(f"min_by(root, xxhash64(root, {seed})) AS root"),
            F.expr("min(root) != max(root) AS disputed"),
        )
        levels.append(node_roots.drop("disputed"))
        conflicts = node_roots.where("disputed").withColumnRenamed("root", "b")
        if conflicts.isEmpty():
            break
        links = skew_join(
            labels.withColumnRenamed("root", "a"), conflicts, [*group_columns, "node"]
        )
        edges = links.where("a != b").select(*group_columns, "a", "b").distinct()

    roots = levels.pop()
    for level in reversed(levels):
        root_mapping = roots.withColumnsRenamed({"root": "final_root", "node": "root"})
        roots = skew_join(
            level, root_mapping, [*group_columns, "root"], "left"
        ).selectExpr(*group_columns, "node", "coalesce(final_root, root) AS root")
    return roots


def _find_local_roots(
    edges: DataFrame, group_columns: Sequence[str], seed: int, edges_at_once: int
) -> DataFrame:
    """Label the nodes in each batch of edges with their component root within that batch."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _rebatch(batches, edges_at_once):
            yield _label_batch_components(batch, group_columns)

    edges = edges.selectExpr(
        *group_columns, "bigint(a) AS a", "bigint(b) AS b"
    ).selectExpr(
        "*",
        f"shiftright(least(a, b), {min(_FIRST_BLOCK_BITS + 8 * seed, 63)}) AS block",
        *(f"xxhash64({side}, {seed}) AS lot_{side}" for side in "ab"),
    )
    schema = edges.selectExpr(*group_columns, "a AS node", "b AS root").schema
    return edges.hint("rebalance", *group_columns, "block").mapInPandas(
        label_partition, schema
    )


def _rebatch(
    batches: Iterator[pd.DataFrame], batch_size: int
) -> Iterator[pd.DataFrame]:
    """Yield the rows of a partition in batches of at most ``batch_size``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > batch_size:
            rows = pd.concat(buffer)
            yield rows[:batch_size]
            buffer = [rows[batch_size:]]
    if buffer:
        yield pd.concat(buffer)


def _label_batch_components(
    edges: pd.DataFrame, group_columns: Sequence[str]
) -> pd.DataFrame:
    """Label each node with its root: the component member with the lowest seeded hash (``lot``)."""
    columns = [*group_columns, "lot", "node"]
    endpoints = pd.concat(
        edges[[*group_columns, f"lot_{side}", side]].set_axis(columns, axis=1)
        for side in "ab"
    )
    node_index = endpoints.groupby(columns).ngroup().to_numpy()
    nodes = endpoints.iloc[np.unique(node_index, return_index=True)[1]].drop(
        columns="lot"
    )
    root = find_min_connected_nodes(*np.split(node_index, 2), len(nodes))
    return nodes.assign(root=nodes["node"].to_numpy()[root])


def find_min_connected_nodes(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given edges from ``a`` to ``b``.

    This is a vectorised union-find over nodes numbered from 0. Each iteration attaches the larger
    root of every edge to the smaller one, and then applies full path compression.
    """
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
