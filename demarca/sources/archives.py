"""Read zip archives on the executors without extracting them to disk.

An archive too large to inline in a row stays in its file, and ``content`` holds a link to it.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from demarca.functions.text import has_extension

STATES = ("ok", "no_content", "not_zip", "corrupt")
# A link consists of this prefix followed by a URI.
LINK_PREFIX = b"\0linked archive\0"
BATCH_BYTES = 16 * 2**20

_CHUNK_BYTES = 2**20
# Signature, size and maximum comment length of the end-of-central-directory record.
_END_SIGNATURE = b"PK\x05\x06"
_END_BYTES = 22
_MAX_COMMENT_BYTES = 65535

_MEMBERS_TYPE = pa.list_(
    pa.struct(
        {
            "member_no": pa.int32(),
            "member_name": pa.string(),
            "packed_bytes": pa.int64(),
            "unpacked_bytes": pa.int64(),
            "crc32": pa.int64(),
            "intact": pa.bool_(),
        }
    )
)


class _InspectionResult(NamedTuple):
    state: str
    members: list[dict]
    archive: zipfile.ZipFile | None = None


def zip_files(files: DataFrame) -> DataFrame:
    """Filter to files with a ``.zip`` extension."""
    return files.where(~F.col("is_dir") & has_extension("file_path", "zip"))


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Replace ``content`` with the archive's ``state`` and ``members``.

    The state is ``no_content`` if the content is null, ``not_zip`` if the end-of-central-directory
    record is missing, ``corrupt`` if the directory is unreadable or a member is not intact, and
    ``ok`` otherwise. A member is ``intact`` if it is unencrypted, decompresses fully and matches
    its CRC-32. Members are streamed during validation.
    """

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states, members = zip(
                *(_inspect_archive(content.as_py())[:2] for content in batch["content"])
            )
            yield (
                batch.drop_columns("content")
                .append_column("state", pa.array(states))
                .append_column("members", pa.array(members, _MEMBERS_TYPE))
            )

    schema = StructType(list(archives.drop("content").schema))
    return archives.mapInArrow(
        inspect_batches,
        schema.add("state", "string").add("members", from_arrow_type(_MEMBERS_TYPE)),
    )


def read_archives(
    archives: DataFrame,
    reader: Callable[[zipfile.ZipFile], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Replace ``content`` with ``state`` and the rows ``reader`` yields for each intact archive.

    Members are streamed rather than materialized as column values, so they can be of any size. An
    archive that is invalid or yields no rows produces one row with all ``schema`` columns null.
    """
    null_row = pa.RecordBatch.from_pylist([{}], schema)

    def attach_archive_columns(
        batch: pa.RecordBatch, buffer: list[tuple]
    ) -> list[pa.RecordBatch]:
        indices, states = zip(
            *(row for *source, chunk in buffer for row in [source] * len(chunk))
        )
        metadata = (
            batch.drop_columns("content")
            .take(list(indices))
            .append_column("state", list(states))
        )
        rows = pa.Table.from_batches([chunk for *_, chunk in buffer]).combine_chunks()
        return pa.table(
            metadata.columns + rows.columns, metadata.schema.names + schema.names
        ).to_batches()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, n_bytes = [], 0
            for row_index, content in enumerate(batch["content"]):
                state, _, archive = _inspect_archive(content.as_py())
                chunks = iter(reader(archive) if state == "ok" else ())
                for chunk in chain([next(chunks, null_row)], chunks):
                    buffer.append((row_index, state, chunk))
                    n_bytes += chunk.get_total_buffer_size()
                    if n_bytes > BATCH_BYTES:
                        yield from attach_archive_columns(batch, buffer)
                        buffer, n_bytes = [], 0
            if buffer:
                yield from attach_archive_columns(batch, buffer)

    metadata_schema = StructType(list(archives.drop("content").schema)).add(
        "state", "string"
    )
    return archives.mapInArrow(
        read_batches, StructType([*metadata_schema, *from_arrow_schema(schema)])
    )


def check_integrity(archives: DataFrame) -> DataFrame:
    """Replace ``content`` with ``state``, plus ``n_members`` and ``unpacked_bytes`` if ``ok``."""
    total_bytes_sql = (
        "aggregate(members, 0L, (total, member) -> total + member.unpacked_bytes)"
    )
    return (
        inspect_archives(archives)
        .selectExpr(
            "*",
            "IF(state = 'ok', bigint(size(members)), NULL) AS n_members",
            f"IF(state = 'ok', {total_bytes_sql}, NULL) AS unpacked_bytes",
        )
        .drop("members")
    )


def _inspect_archive(content: bytes | None) -> _InspectionResult:
    if content is None:
        return _InspectionResult("no_content", [])
    file = _open_content(content)
    file.seek(max(file.seek(0, io.SEEK_END) - _END_BYTES - _MAX_COMMENT_BYTES, 0))
    if _END_SIGNATURE not in file.read()[: len(_END_SIGNATURE) - _END_BYTES]:
        return _InspectionResult("not_zip", [])
    # Corrupt data can raise almost any exception type, depending on the field or codec affected.
    try:
        archive = zipfile.ZipFile(file)
    except MemoryError:
        raise
    except Exception:
        return _InspectionResult("corrupt", [])
    if any(
        max(info.file_size, info.compress_size) >= 2**63 for info in archive.infolist()
    ):
        return _InspectionResult("corrupt", [])

    members = [
        {
            "member_no": member_no,
            "member_name": info.orig_filename,
            "packed_bytes": info.compress_size,
            "unpacked_bytes": info.file_size,
            "crc32": info.CRC,
            "intact": _is_intact(archive, info),
        }
        for member_no, info in enumerate(archive.infolist())
    ]
    state = "ok" if all(member["intact"] for member in members) else "corrupt"
    return _InspectionResult(state, members, archive)


def _open_content(content: bytes) -> BinaryIO:
    if not content.startswith(LINK_PREFIX):
        return io.BytesIO(content)
    file_system, path = fs.FileSystem.from_uri(
        content.removeprefix(LINK_PREFIX).decode()
    )
    return file_system.open_input_file(path)


def _is_intact(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    n_bytes = 0
    try:
        with archive.open(info) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                n_bytes += len(chunk)
    except MemoryError:
        raise
    except Exception:
        return False
    return n_bytes == info.file_size
