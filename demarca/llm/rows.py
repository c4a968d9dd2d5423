"""Document row keys, and helpers for filtering documents using narrow metadata tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.operators.balance import broadcast_join_if_small
from demarca.workspace import scratch_table


def row_key() -> Column:
    """Return a non-null key shared only by rows with the same ``doc_id`` and ``text``."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row_key")


def id_order() -> list[Column]:
    """Return sort keys for ascending ``doc_id``, nulls last, with ``row_key`` as tie-breaker."""
    return [F.isnull("doc_id").alias("lacks_id"), F.col("doc_id"), F.col("row_key")]


def repartition_for_write(metadata_df: DataFrame) -> DataFrame:
    """Rebalance document metadata rows to avoid writing many small files.

    Otherwise, each input split of the texts would produce its own small file.
    """
    return metadata_df.hint("rebalance")


def filter_kept_rows(docs: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all columns, that ``keep_flags_df`` marks as ``kept``.

    ``keep_flags_df`` has one row, with its ``row_key``, per row of ``docs``. Kept rows are
    deduplicated by key. Only keys with rows to remove are joined to the documents.
    """
    affected_keys_df = scratch_table(
        keep_flags_df.groupBy("row_key")
        .agg(F.bool_or("kept").alias("keep_one"), F.count("*").alias("n_rows"))
        .filter("NOT keep_one OR n_rows > 1")
        .drop("n_rows")
    )
    keyed_df = docs.select(row_key(), F.struct("*").alias("row"))
    flagged_df = broadcast_join_if_small(keyed_df, affected_keys_df, "row_key", "left")
    result_df = flagged_df.filter("keep_one IS NULL").select("row")
    if not affected_keys_df.filter("keep_one").isEmpty():
        duplicate_groups = flagged_df.filter("keep_one").groupBy("row_key")
        result_df = result_df.union(
            duplicate_groups.agg(F.expr("min_by(row, string(row)) AS row")).select(
                "row"
            )
        )
    return result_df.select("row.*")
