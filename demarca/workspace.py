"""Shared storage for intermediate results, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Paths of the scratch tables to delete when the innermost ``scratch_scope`` exits.
_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="demarca-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the URI that tasks use to access ``path`` through ``pyarrow.fs``."""
    file_system, jvm_path = hadoop_path(spark, path)
    uri = file_system.makeQualified(jvm_path).toUri().toASCIIString()
    return uri.replace("s3a://", "s3://", 1).rstrip("/")


def write_with_success_marker(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as Parquet to a new folder, adding a ``_SUCCESS`` marker on completion."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path)


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the folders in ``parent`` that have a ``_SUCCESS`` marker, sorted by name."""
    file_system, pattern = hadoop_path(spark, f"{parent}/*/_SUCCESS")
    markers = file_system.globStatus(pattern) or ()
    return sorted(marker.getPath().getParent().toString() for marker in markers)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read the result back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder to avoid recomputation and truncate lineage.

    Unlike a checkpoint, this allows column pruning and gives the planner accurate size statistics.
    Each table gets its own folder, which is deleted when the enclosing ``scratch_scope`` exits or,
    if there is none, when the application ends.
    """
    path = new_temp_path(rows.sparkSession, "scratch")
    materialized_df = write_table(rows, path)
    if (scratch_paths := _scoped_tables.get(None)) is not None:
        scratch_paths.append(path)
    else:
        file_system, jvm_path = hadoop_path(rows.sparkSession, path)
        file_system.deleteOnExit(jvm_path)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in a block on exit, so that they do not accumulate.

    The block must write out any results it needs to keep; its DataFrames must not be used later.
    """
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            file_system, jvm_path = hadoop_path(spark, path)
            file_system.delete(jvm_path, True)
