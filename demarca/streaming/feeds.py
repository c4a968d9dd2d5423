"""Source and sink helpers shared by the streaming jobs."""

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from demarca.sources.store import StoredTable
from demarca.sources.tables import SCHEMAS, fetched_probes_table
from demarca.workspace import list_completed_folders, write_with_success_marker

REPLAY_BATCHES = 3
# Compact a table once a read would have to scan more than this many folders.
MAX_LOADS = 50


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the schema of an input table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, out_dir: str
) -> DataFrame:
    """Replay an input table as a stream of roughly ``REPLAY_BATCHES`` micro-batches.

    ``link_probes`` includes probes that were fetched into the data folder. Later runs with the
    same ``out_dir`` process only new files.
    """
    stream_df = _read_batched_stream(
        spark, f"{data_dir}/{table}.parquet", table, f"{out_dir}/feeds/{table}"
    )
    if table == "link_probes":
        return stream_df.union(
            read_parquet_stream(
                spark, f"{fetched_probes_table(spark, data_dir).path}/*", table
            )
        )
    return stream_df


def _read_batched_stream(
    spark: SparkSession, path: str, table: str, copies: str
) -> DataFrame:
    """Stream a table in several micro-batches.

    Batches consist of whole files, so a table with too few is repartitioned into ``copies`` once.
    """
    reader = spark.read.schema(SCHEMAS[table])
    input_files = set(reader.parquet(path).inputFiles())
    staged_folders = list_completed_folders(spark, copies)
    if len(input_files) >= REPLAY_BATCHES and not staged_folders:
        return read_parquet_stream(
            spark, path, table, len(input_files) // REPLAY_BATCHES
        )
    n_partitions = REPLAY_BATCHES
    for file_uri in sorted(input_files):
        file_id = uuid.uuid5(uuid.NAMESPACE_URL, file_uri).hex
        if not any(file_id in folder for folder in staged_folders):
            df = reader.parquet(unquote(file_uri))
            n_partitions = max(n_partitions, df.rdd.getNumPartitions())
            write_with_success_marker(
                df.repartition(n_partitions),
                f"{copies}/{file_id}-{uuid.uuid4().hex[:8]}",
            )
    # A restart must read the files recorded in its checkpoint, but never partially written ones.
    folder_names = ",".join(
        folder.rpartition("/")[2] for folder in list_completed_folders(spark, copies)
    )
    return read_parquet_stream(
        spark, f"{copies}/{{{folder_names}}}", table, n_partitions // REPLAY_BATCHES
    )


def foreach_batch_writer(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each batch's changed rows and a tag.

    The tag is stable across retries. The checkpoint is stored under the target ``table``, so
    multiple streams can share an output folder.
    """
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/checkpoint")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
        )
    )


def upsert_writer(stream_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate into ``table``. Retries are idempotent."""

    def upsert_batch(updates_df: DataFrame, _tag: str) -> None:
        table.load(updates_df)
        table.compact(beyond=MAX_LOADS)

    return foreach_batch_writer(stream_df, table, upsert_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
