"""Pointer-jumping traversal of chains in which every node has at most one successor.

Input rows have a ``node`` and a ``successor``, which is null or another row's node. Each iteration
multiplies the distance a pointer spans by ``HOPS + 1``, so a chain of a million nodes takes ten
iterations, and no chain is ever collected into a single task or onto the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.operators.balance import skew_join
from demarca.workspace import scratch_table

HOPS = 3


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its chain's ``end`` and the ``distance`` to it; null for cycles."""
    state = scratch_table(
        edges.selectExpr(
            "node",
            "coalesce(successor, node) AS at",
            "IF(successor IS NULL, 0L, 1L) AS distance",
            "successor IS NULL AS done",
        )
    )
    prev_n_active = None
    # If an iteration resolves no nodes, all remaining nodes lead into a cycle.
    while (n_active := state.filter("NOT done").count()) not in (0, prev_n_active):
        prev_n_active = n_active
        pointers = state.toDF("at", "next_at", "further", "next_done")
        active = state.filter("NOT done")
        for _ in range(HOPS):
            active = skew_join(active, pointers, "at", "left").selectExpr(
                "node",
                "next_at AS at",
                "distance + further AS distance",
                "next_done AS done",
            )
        state = scratch_table(state.filter("done").unionByName(active))
    return state.selectExpr(
        "node", "IF(done, at, NULL) AS end", "IF(done, distance, NULL) AS distance"
    )


def find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that is reachable from a node whose ``is_start`` is true.

    In each iteration every pointer jumps ahead, and ``reached`` nodes propagate that flag to the
    nodes their pointer has ``passed``. The reached prefix of a chain is always as long as one jump,
    so no node is skipped.
    """
    state = scratch_table(edges.selectExpr("node", "successor", "is_start AS reached"))
    prev_n_reached = None
    while (n_reached := state.filter("reached").count()) != prev_n_reached:
        prev_n_reached = n_reached
        active = state.filter("successor IS NOT NULL")
        pointers = active.selectExpr("node AS successor", "successor AS further")
        active = active.withColumn("passed", F.array("node"))
        for _ in range(HOPS):
            active = skew_join(active, pointers, "successor", "left").selectExpr(
                "node",
                "reached",
                "IF(reached, array_append(passed, successor), passed) AS passed",
                "further AS successor",
            )
        # Step 0 is the node itself with its new pointer; later steps only propagate ``reached``.
        visits = active.selectExpr(
            "*", "posexplode(array_compact(passed)) AS (step, visited)"
        )
        updates = visits.selectExpr(
            "visited AS node", "IF(step = 0, successor, NULL) AS successor", "reached"
        )
        state = scratch_table(
            state.filter("successor IS NULL")
            .unionByName(updates)
            .groupBy("node")
            .agg(
                F.max("successor").alias("successor"), F.max("reached").alias("reached")
            )
        )
    return state.filter("reached").select("node")
