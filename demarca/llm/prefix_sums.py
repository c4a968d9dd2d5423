"""Distributed prefix sums over groups that are too large for one window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demarca.workspace import scratch_table


def with_prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_exprs: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column, computed per group, for each entry in ``sum_exprs``.

    Rows are range-partitioned, so a large group spans many partitions. Each partition computes its
    local prefix sums and adds the totals of the preceding partitions. The partitions are
    materialised because their boundaries are sampled and could change on recomputation. Ties in
    ``order_cols`` are ordered arbitrarily, and ``group_cols`` must not contain nulls.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = scratch_table(partitioned_df)
    partition_cols = [*group_cols, "_range"]
    totals_df = partitioned_df.groupBy(*partition_cols).agg(
        *(F.sum(value).alias(name) for name, value in sum_exprs.items())
    )
    partition_window = Window.partitionBy(*group_cols).orderBy("_range")
    partition_offsets = F.struct(
        *(_sum_before(F.col(name), partition_window).alias(name) for name in sum_exprs)
    )
    row_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    prefix_sums = {
        name: F.col("_carried")[name] + _sum_before(value, row_window)
        for name, value in sum_exprs.items()
    }
    joined_df = partitioned_df.join(
        totals_df.select(*partition_cols, partition_offsets.alias("_carried")),
        partition_cols,
    )
    return joined_df.withColumns(prefix_sums).drop("_range", "_carried")


def _sum_before(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
