"""Read a directory of mirrored releases as the ``release_files`` table.

Tasks list and read files directly with ``pyarrow.fs``, because Spark's built-in file sources skip
empty files and names that start with a dot or an underscore.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demarca.functions.text import has_extension
from demarca.operators.balance import get_shuffle_partitions
from demarca.sources.archives import LINK_PREFIX
from demarca.workspace import arrow_uri, scratch_table

# Archives above this size are linked rather than inlined. Both forms are read the same way.
INLINE_BYTES = 256 * 2**20

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_dir": pa.bool_(),
        "byte_size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def read_mirror(
    spark: SparkSession, path: str, inline_bytes: int = INLINE_BYTES
) -> DataFrame:
    """List every file and directory under ``path``, treating top-level directories as releases.

    ``content`` is loaded only for archives and workbooks.
    """
    root_uri = arrow_uri(spark, path)
    # List the first two levels separately to parallelize the recursive listing across many tasks.
    releases = _list_entries(
        spark.sql("SELECT '' AS file_path, true AS is_dir"), root_uri, False
    )
    children = _list_entries(releases, root_uri, False)
    entries = releases.union(children).union(_list_entries(children, root_uri, True))
    needs_content = ~F.col("is_dir") & has_extension("file_path", "(zip|xlsx)")
    return (
        _with_content(entries.where(needs_content), root_uri, inline_bytes)
        .unionByName(entries.where(~needs_content), allowMissingColumns=True)
        .selectExpr(
            "file_path",
            "substring_index(file_path, '/', 1) AS release_id",
            "is_dir",
            "byte_size",
            "modified_at",
            "content",
        )
    )


def _repartition_by_path(entries: DataFrame) -> DataFrame:
    return entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "file_path"
    )


def _list_entries(parents: DataFrame, root_uri: str, recursive: bool) -> DataFrame:
    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = fs.FileSystem.from_uri(root_uri)
        for directory in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            selector = fs.FileSelector(
                f"{root_path}/{directory}".rstrip("/"), recursive=recursive
            )
            rows = [
                (
                    info.path[len(root_path) + 1 :],
                    not info.is_file,
                    info.size or 0,
                    info.mtime,
                )
                for info in file_system.get_file_info(selector)
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_SCHEMA)

    directories = _repartition_by_path(parents.where("is_dir"))
    return scratch_table(
        directories.mapInArrow(list_directories, from_arrow_schema(_ENTRY_SCHEMA))
    )


def _with_content(files: DataFrame, root_uri: str, inline_bytes: int) -> DataFrame:
    def read_content(file_system: fs.FileSystem, root_path: str, path: str) -> bytes:
        with file_system.open_input_file(f"{root_path}/{path}") as file:
            # Also link any file that starts with the link prefix, so it cannot spoof another URI.
            if file.size() > inline_bytes or file.read(len(LINK_PREFIX)) == LINK_PREFIX:
                return LINK_PREFIX + f"{root_uri}/{quote(path)}".encode()
            file.seek(0)
            return file.read()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        location = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for row_index, path in enumerate(batch["file_path"].to_pylist()):
                yield batch.slice(row_index, 1).append_column(
                    "content", [read_content(*location, path)]
                )

    return _repartition_by_path(files).mapInArrow(
        read_batches, from_arrow_schema(_ENTRY_SCHEMA).add("content", "binary")
    )
