"""Join and partitioning utilities that keep tasks balanced under data skew."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.workspace import scratch_table

MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_HASHED_ROW = 64
ROWS_PER_BLOCK = 500
_BLOOM_FILTER_WORDS = 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``df``.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on that partitioning. A join adjacent to a ``groupBy`` on the same key meets
    neither condition and would process the hot key in one task. Adding a hash of the key to the
    join keys gives the join its own partitioning. Spark still broadcasts a side that is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_expr = f"xxhash64(string({join_keys[0]})) AS _route"
    joined = df.selectExpr("*", hash_expr).join(
        other.selectExpr("*", hash_expr), [*join_keys, "_route"], how
    )
    return joined.drop("_route")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Perform a many-to-many inner equi-join, salting hot keys on both sides.

    AQE detects skew from a join's input size, so a key with small inputs but a huge output would
    run in one task. Each side of such a key is instead salted into blocks, and each pair of blocks
    is joined independently. Both sides are read twice, first to count the rows per key.
    """
    tagged_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    hot_keys = scratch_table(
        tagged_keys.groupBy(*on)
        .agg(
            F.expr(f"count_if(is_left) DIV {rows_per_block} + 1 AS _left_blocks"),
            F.expr(f"count_if(NOT is_left) DIV {rows_per_block} + 1 AS _right_blocks"),
        )
        .filter("_left_blocks > 1 OR _right_blocks > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, list(on))
    salted_keys = [*on, "_left", "_right"]

    def add_salt(df: DataFrame, salt_col: str, other: str) -> DataFrame:
        salt = F.pmod(
            F.xxhash64(*df.columns), F.expr(f"coalesce({salt_col}_blocks, 1)")
        )
        other_salts = F.expr(f"explode(sequence(0, coalesce({other}_blocks, 1) - 1))")
        return (
            skew_join(df, hot_keys, on, "left")
            .select(*df.columns, salt.alias(salt_col), other_salts.alias(other))
            .repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)
        )

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), salted_keys
    )
    return joined.drop("_left", "_right")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame of primitive columns fits ``MAX_BROADCAST_BYTES``.

    A single task scans the rows and stops early once there are more than could possibly fit.
    """
    limited = df.coalesce(1).limit(MAX_BROADCAST_BYTES // _BYTES_PER_HASHED_ROW + 1)
    row_bytes = F.octet_length(F.concat_ws("", *df.columns)) + _BYTES_PER_HASHED_ROW
    return (limited.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_join_if_small(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows that are expensive to shuffle, such as archives or geometries, to a narrow lookup.

    The lookup table is materialized and, if small enough, broadcast to avoid shuffling ``df``.
    Otherwise this falls back to a shuffle join.
    """
    return broadcast_join_stored_if_small(df, scratch_table(lookup), on, how)


def broadcast_join_stored_if_small(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``broadcast_join_if_small``, for a lookup selected from an already materialized table."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    return skew_join(df, lookup.hint("merge"), on, how)


def apply_bloom_filter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in a materialized lookup of any size, plus some false positives.

    ``df`` is not shuffled. Each lookup key sets three bits in one word of a bounded-size Bloom
    filter, which is broadcast. The false positive rate grows with the size of the lookup.
    """
    hash_expr = f"xxhash64(string({key}))"
    word_index = f"pmod(shiftright({hash_expr}, 18), {_BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = lookup.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND ({bitmask} | _bits) = _bits")
    return df.join(F.broadcast(bloom_filter), might_contain, "semi")


def repartition_small_scan(
    df: DataFrame, key: str, order: Sequence[str] = ()
) -> DataFrame:
    """Repartition a scan across all cores, unless it already has at least one partition per core.

    Repartitioned rows are sorted by ``order`` within each partition, so that row order is
    deterministic across task retries.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    repartitioned = df.repartition(parallelism, key)
    return repartitioned.sortWithinPartitions(*order) if order else repartitioned


def with_quantile_slices(
    df: DataFrame,
    value: Column,
    n_slices: int,
    quantile_source: DataFrame | None = None,
) -> DataFrame:
    """Add a ``slice`` column that buckets a numeric ``value`` into ascending, equal-frequency bins.

    The boundaries are approximate quantiles of ``df``, or of ``quantile_source`` if a DataFrame
    that is cheaper to scan is provided.
    """
    probabilities = [i / n_slices for i in range(1, n_slices + 1)]
    values = (df if quantile_source is None else quantile_source).select(
        value.cast("double").alias("v")
    )
    quantiles = values.approxQuantile("v", probabilities, 0.1 / n_slices) or [0.0]
    boundaries = sorted({math.nextafter(quantile, math.inf) for quantile in quantiles})
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_v", outputCol="slice"
    )
    bucketed = bucketizer.transform(df.withColumn("_v", value.cast("double")))
    return bucketed.withColumn("slice", F.col("slice").cast("int")).drop("_v")
