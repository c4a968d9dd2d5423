"""Skew-resistant running aggregates that spread each key's history across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demarca.operators.balance import get_shuffle_partitions, with_quantile_slices

Aggregate = Callable[[Column | str], Column]

# Maps each aggregate to the function that merges two of its partial results.
_MERGE_FUNCTIONS = {
    F.max: F.greatest,
    F.min: F.least,
    F.sum: lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
}


def with_running_aggregates(
    events: DataFrame,
    key: str,
    order_cols: Sequence[str],
    measures: dict[str, tuple[Aggregate, Column]],
    future: bool = False,
    times_like: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key over preceding events, or following events if ``future``.

    ``order_cols`` must start with a timestamp column. Each measure applies ``F.max``, ``F.min`` or
    ``F.sum`` to a value; an empty sum is 0. Taking the max of a struct whose first field is the
    timestamp gives an as-of lookup.

    Events are bucketed into time slices by quantile. One window runs within each key and slice,
    and a second carries the slice totals forward, so even a hot key is spread across all tasks.
    ``times_like`` is an optional, cheaper DataFrame to compute the quantiles from; its timestamp
    distribution should resemble that of the events.
    """
    n_slices = get_shuffle_partitions(events.sparkSession)
    sliced = with_quantile_slices(
        events, F.unix_micros(order_cols[0]), n_slices, times_like
    )
    sliced = sliced.withColumns({name: value for name, (_, value) in measures.items()})

    def build_preceding_window(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if future else F.asc, sort_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    across_slices = build_preceding_window([key], ["slice"])
    within_slice = build_preceding_window([key, "slice"], order_cols)
    total_exprs = []
    carry_exprs = []
    result_exprs = {}
    for name, (agg_func, _) in measures.items():
        total_exprs.append(agg_func(name).alias(name))
        carry_exprs.append(agg_func(name).over(across_slices).alias(f"_carried_{name}"))
        result_exprs[name] = _MERGE_FUNCTIONS[agg_func](
            agg_func(name).over(within_slice), F.col(f"_carried_{name}")
        )
    prefix_aggregates = (
        sliced.groupBy(key, "slice")
        .agg(*total_exprs)
        .select(key, "slice", *carry_exprs)
    )
    joined = sliced.join(prefix_aggregates.hint("merge"), [key, "slice"])
    return joined.withColumns(result_exprs).select(*events.columns, *measures)
