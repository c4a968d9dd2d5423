"""Jobs that parse and aggregate the messages in free-text file logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demarca.operators.balance import skew_join
from demarca.operators.messages import (
    LOG_KEY,
    distinct_messages,
    message_headers,
    explode_messages,
    with_message_cells,
)
from demarca.sources.tables import Tables
from demarca.workspace import scratch_table


def log_message_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split logs into messages, drop trivial fragments and fingerprint each message with MD5."""
    return (
        explode_messages(Tables(spark, data_dir)["past_logs"])
        .groupBy(
            *LOG_KEY,
            "file_name",
            "severity",
            F.md5("message").alias("fingerprint"),
            "message"
        )
        .agg(F.count("*").alias("n_times"))
    )


def log_message_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each log to one row per file and one column per distinct message in that log.

    ``header`` names the columns by fingerprint; ``cells`` holds the file's corresponding messages.
    """
    logs = Tables(spark, data_dir)["past_logs"]
    logs = logs.withColumn("messages", distinct_messages("error_text", "warning_text"))
    file_messages = (
        logs.withColumn("message", F.explode_outer("messages"))
        .groupBy(*LOG_KEY, "file_name")
        .agg(F.collect_set("message").alias("messages"))
    )
    pivoted = with_message_cells(
        skew_join(file_messages, message_headers(logs, LOG_KEY), LOG_KEY)
    )
    return pivoted.selectExpr(*LOG_KEY, "file_name", "header", "message_cells AS cells")


def log_message_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank message templates (numbers masked) by affected file count within each severity."""
    templates = scratch_table(
        explode_messages(Tables(spark, data_dir)["past_logs"])
        .groupBy(
            "severity", F.regexp_replace("message", "[0-9]+", "#").alias("template")
        )
        .agg(
            F.count_distinct(F.struct(*LOG_KEY, "file_name")).alias("n_files"),
            F.count_distinct("release_id").alias("n_releases"),
            F.count_distinct("message").alias("n_messages"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
    # The window runs over distinct counts only: at most sqrt(2n) of them for n input rows.
    rank_window = Window.partitionBy("severity").orderBy(F.desc("n_files"))
    rank = (
        (F.sum("count").over(rank_window) - F.col("count") + 1)
        .cast("int")
        .alias("rank")
    )
    ranks = (
        templates.groupBy("severity", "n_files")
        .count()
        .select("severity", "n_files", rank)
    )
    return skew_join(templates, ranks, ["severity", "n_files"]).select(
        *templates.columns, "rank"
    )
