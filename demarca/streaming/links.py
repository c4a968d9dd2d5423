"""Streaming job that tracks the latest status of each link."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from demarca.operators.links import link_status
from demarca.sources.tables import status_table
from demarca.streaming.feeds import run_available_now, replay_table, upsert_writer
from demarca.workspace import new_temp_path


def track_link_status(probes: DataFrame, out_dir: str) -> DataStreamWriter:
    """Upsert each URL's latest probe. State stays at one row per URL, even with late data.

    If ``out_dir`` is the data folder, the link rules also read this table.
    """
    return upsert_writer(
        link_status(probes), status_table(probes.sparkSession, out_dir)
    )


def stream_link_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the table of each URL's latest status, which the link rules read."""
    out_dir = out_dir or new_temp_path(spark, "link-status")
    run_available_now(
        track_link_status(
            replay_table(spark, data_dir, "link_probes", out_dir), out_dir
        )
    )
    return status_table(spark, out_dir).read()
