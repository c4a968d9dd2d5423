"""Release lineage: link each release to the predecessor it was copied from."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.operators.balance import fan_out_join, skew_join


def get_derived_releases(releases: DataFrame) -> DataFrame:
    """Return ``release_id`` and ``based_on`` for releases whose predecessor exists."""
    existing_ids = releases.selectExpr("release_id AS based_on")
    return skew_join(
        releases.select("release_id", "based_on"), existing_ids, "based_on", "semi"
    )


def join_with_predecessor(
    release_pairs: DataFrame,
    items: DataFrame,
    key_cols: Sequence[str],
    how: str = "full",
) -> DataFrame:
    """Join the items of each release with those of its predecessor.

    ``items`` has one row per ``release_id`` and ``key_cols``. Its other columns are returned as the
    structs ``new`` and ``old``, null where that side lacks the item; ``how="inner"`` drops those
    rows. ``release_pairs`` has ``release_id`` and ``based_on``, and may include key columns to
    restrict the comparison.
    """
    values = F.struct(
        *(name for name in items.columns if name not in ("release_id", *key_cols))
    )
    extra_join_keys = [name for name in key_cols if name in release_pairs.columns]
    new = items.select("release_id", *key_cols, values.alias("new"))
    old = items.select(
        F.col("release_id").alias("based_on"), *key_cols, values.alias("old")
    )
    new = skew_join(new, release_pairs, ["release_id", *extra_join_keys])
    if how == "inner":
        return skew_join(new, old, ["based_on", *key_cols])
    old = fan_out_join(old, release_pairs, ["based_on", *extra_join_keys])
    return new.join(old, ["release_id", "based_on", *key_cols], how)
