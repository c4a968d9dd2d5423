"""Streaming jobs that monitor download progress and retries during a mirror run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from demarca.functions.statuses import is_ok, is_transient
from demarca.functions.times import truncate_to_utc_hour
from demarca.operators.balance import skew_join
from demarca.sources.store import StoredTable
from demarca.streaming.feeds import (
    MAX_LOADS,
    run_available_now,
    foreach_batch_writer,
    replay_table,
    upsert_writer,
)
from demarca.workspace import new_temp_path

RETRY_DELAY = "INTERVAL 5 SECONDS"


def progress_table(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/download_progress", ["hour_start"])


def retry_queue(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/retry_queue", ["entry_id"])


def track_download_progress(attempts: DataFrame, out_dir: str) -> DataStreamWriter:
    """Upsert hourly download counts. Deduplication state retains every attempt ID."""
    hourly_counts_df = (
        attempts.select("attempt_id", "attempted_at", "http_status")
        .dropDuplicates(["attempt_id"])
        .groupBy(truncate_to_utc_hour("attempted_at").alias("hour_start"))
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(is_ok()).alias("n_fetched"),
            F.count_if(is_transient()).alias("n_transient"),
            F.count_if(~is_ok() & ~is_transient()).alias("n_failed"),
        )
    )
    return upsert_writer(
        hourly_counts_df, progress_table(attempts.sparkSession, out_dir)
    )


def track_retry_queue(attempts: DataFrame, out_dir: str) -> DataStreamWriter:
    """Upsert or delete retry queue rows for the entries in each micro-batch.

    A late-arriving success can fall anywhere among an entry's failures, so all failures since its
    last success are retained. They are stored as rows in ``open_attempts``, because an entry that
    keeps failing would outgrow a single state value. Healthy entries appear only in the
    ``successes`` log, which each batch reads only from the time of its earliest failure onward.
    """
    spark = attempts.sparkSession
    queue = retry_queue(spark, out_dir)
    open_attempts = StoredTable(spark, f"{out_dir}/open_attempts", ["entry_id"])
    success_log = StoredTable(spark, f"{out_dir}/successes")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        batch_df = batch_df.select(
            "entry_id", "attempted_at", "attempt_id", "http_status"
        )
        batch_keys_df = batch_df.select("entry_id").distinct()

        def read_matching_rows(table: StoredTable) -> DataFrame | None:
            return (
                skew_join(table.read(), batch_keys_df, "entry_id", "semi")
                if table.exists()
                else None
            )

        failures_df = batch_df.filter(~is_ok())
        successes_df = batch_df.filter(is_ok())
        if success_log.exists():
            min_failure_micros = failures_df.agg(
                F.unix_micros(F.min("attempted_at"))
            ).first()[0]
            successes_df = successes_df.union(
                success_log.read()
                .filter(F.col("micros") >= min_failure_micros)
                .drop("micros")
            )
        if (prior_failures_df := read_matching_rows(open_attempts)) is not None:
            failures_df = failures_df.unionByName(prior_failures_df)
        open_attempts.load(
            _unresolved_failures(failures_df, successes_df),
            covers=prior_failures_df,
            tag=tag,
        )
        queue.load(
            _retry_candidates(open_attempts.read_tagged(tag)),
            read_matching_rows(queue),
            tag=tag,
        )
        # Parquet keeps min/max statistics for data skipping on integers, but not on timestamps.
        new_successes_df = batch_df.filter(is_ok()).withColumn(
            "micros", F.unix_micros("attempted_at")
        )
        success_log.load(new_successes_df, tag=tag)
        for table in (open_attempts, queue, success_log):
            table.compact(beyond=MAX_LOADS)

    return foreach_batch_writer(attempts, queue, process_batch)


def _unresolved_failures(failures_df: DataFrame, successes_df: DataFrame) -> DataFrame:
    """Return the distinct failures with no later success for the same entry."""
    ordering_key = F.struct("attempted_at", "attempt_id")
    latest_success_df = successes_df.groupBy("entry_id").agg(
        F.max(ordering_key).alias("success")
    )
    return (
        skew_join(failures_df, latest_success_df, "entry_id", "left")
        .filter(F.isnull("success") | (ordering_key > F.col("success")))
        .drop("success")
        .distinct()
    )


def _retry_candidates(open_attempts_df: DataFrame) -> DataFrame:
    return (
        open_attempts_df.groupBy("entry_id")
        .agg(
            F.expr("max(struct(attempted_at, attempt_id, http_status)) AS last"),
            F.count("*").alias("n_failures"),
            F.min("attempted_at").alias("failing_since"),
        )
        .filter(is_transient("last.http_status"))
        .selectExpr(
            "entry_id",
            "last.http_status AS last_status",
            "n_failures",
            "failing_since",
            f"last.attempted_at + {RETRY_DELAY} AS retry_at",
        )
    )


def stream_download_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count successful downloads, transient errors and failures per UTC hour of a mirror run."""
    out_dir = out_dir or new_temp_path(spark, "download-progress")
    run_available_now(
        track_download_progress(
            replay_table(spark, data_dir, "download_attempts", out_dir), out_dir
        )
    )
    return progress_table(spark, out_dir).read()


def stream_download_retry_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a retry queue of files whose latest download failed with a transient error."""
    out_dir = out_dir or new_temp_path(spark, "retry-queue")
    run_available_now(
        track_retry_queue(
            replay_table(spark, data_dir, "download_attempts", out_dir), out_dir
        )
    )
    return retry_queue(spark, out_dir).read()
