"""Read and write record bundles in the seekable Zstandard format on the executors.

Whole records are grouped into independently compressed frames. A skippable frame at the end of the
file, the *seek table*, lists their sizes. Any Zstandard tool can therefore decompress a bundle,
while a reader that knows a record's frame and offset only needs to fetch that frame.

The index committed by Spark determines which bundles are valid. A bundle is renamed to its content
hash only once it is complete, so a failed or retried task never corrupts an indexed bundle.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.llm.texts import sizes_to_offsets, iter_slices
from demarca.workspace import arrow_uri

FRAME_BYTES = 2**20
BUNDLE_BYTES = 256 * 2**20
INDEX_SCHEMA = (
    "record_id STRING, bundle STRING, frame BIGINT, offset BIGINT, length BIGINT"
)

# Magic numbers and struct layouts from the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = "<II"
_TABLE_ENTRY = "<II"
_TABLE_FOOTER = "<IBI"

_MAX_RECORDS_PER_BUNDLE = 500_000
_FRAMES_PER_READ = 8


def write_bundles(
    records_df: DataFrame,
    base_dir: str,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write rows of ``record_id`` and binary ``record`` to a new directory and return the index.

    ``frame_bytes`` is the target uncompressed frame size and ``bundle_bytes`` the target compressed
    bundle size. Records are never split. The index lists each record's bundle, frame, offset in the
    decompressed frame and length. Executors access the directory through ``pyarrow.fs``.
    """
    spark = records_df.sparkSession
    bundles_uri = arrow_uri(spark, f"{base_dir}/bundles")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["record"], frame_bytes)
        )
        for first_frame in frames:
            yield from _write_bundle(
                chain([first_frame], frames), bundles_uri, bundle_bytes
            ).to_batches()

    records_df.select("record_id", "record").mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{base_dir}/index")
    return read_index(spark, base_dir)


def read_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{base_dir}/index")


def read_records(index_df: DataFrame, base_dir: str) -> DataFrame:
    """Return ``record_id`` and ``record`` for the given index rows, reading only their frames."""
    bundles_uri = arrow_uri(index_df.sparkSession, f"{base_dir}/bundles")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            file_system, path = fs.FileSystem.from_uri(f"{bundles_uri}/{bundle}")
            with file_system.open_input_file(path) as file:
                yield from _read_bundle(file, bundle_entries)

    partitioned_df = index_df.repartition(
        "bundle", F.expr(f"frame DIV {_FRAMES_PER_READ}")
    )
    sorted_df = partitioned_df.sortWithinPartitions("bundle", "frame")
    return sorted_df.mapInArrow(read_partition, "record_id STRING, record BINARY")


def read_frame_offsets(file: pa.NativeFile) -> list[int]:
    """Return each frame's start offset and the last frame's end offset, using the seek table."""
    footer_bytes = struct.calcsize(_TABLE_FOOTER)
    footer_start = file.size() - footer_bytes
    n_frames, flags, magic = struct.unpack(
        _TABLE_FOOTER, file.read_at(footer_bytes, footer_start)
    )
    if magic != _SEEKABLE_MAGIC or flags:
        raise ValueError(
            "The bundle does not end in a seek table; it is cut off or damaged."
        )
    table_bytes = n_frames * struct.calcsize(_TABLE_ENTRY)
    seek_table = file.read_at(table_bytes, footer_start - table_bytes)
    return sizes_to_offsets(
        [
            compressed_size
            for compressed_size, _ in struct.iter_unpack(_TABLE_ENTRY, seek_table)
        ]
    ).tolist()


def _write_bundle(
    frames: Iterator[pa.RecordBatch], bundles_uri: str, bundle_bytes: int
) -> pa.Table:
    """Write frames to one bundle until it is full, and return its index entries."""
    file_system, bundles_dir = fs.FileSystem.from_uri(bundles_uri)
    file_system.create_dir(bundles_dir)
    temp_path = f"{bundles_dir}/.{uuid.uuid4().hex}.open"
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    digest = hashlib.sha256()
    seek_entries = []
    index_tables = []
    n_records = 0
    with file_system.open_output_stream(temp_path, compression=None) as file:
        for frame_no, frame in enumerate(frames):
            records = frame["record"].to_pylist()
            offsets = sizes_to_offsets([len(record) for record in records])
            compressed = compressor.compress(b"".join(records))
            file.write(compressed)
            digest.update(compressed)
            seek_entries.append(struct.pack(_TABLE_ENTRY, len(compressed), offsets[-1]))
            # Copy the ids so the source batch's memory can be freed.
            ids = pa.concat_arrays([frame["record_id"]])
            columns = [
                ids,
                np.full(len(frame), frame_no),
                offsets[:-1],
                np.diff(offsets),
            ]
            index_tables.append(
                pa.table(columns, ["record_id", "frame", "offset", "length"])
            )
            n_records += len(frame)
            if file.tell() >= bundle_bytes or n_records >= _MAX_RECORDS_PER_BUNDLE:
                break
        seek_table = b"".join(seek_entries) + struct.pack(
            _TABLE_FOOTER, len(seek_entries), 0, _SEEKABLE_MAGIC
        )
        file.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
    bundle_name = f"{digest.hexdigest()[:32]}.warc.zst"
    file_system.move(temp_path, f"{bundles_dir}/{bundle_name}")
    index = pa.concat_tables(index_tables).combine_chunks()
    return index.add_column(1, "bundle", pa.repeat(bundle_name, len(index)))


def _read_bundle(
    file: pa.NativeFile, entries: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    frame_offsets = read_frame_offsets(file)
    decompressor = zstandard.ZstdDecompressor()
    for frame_no, frame_entries in groupby(entries, itemgetter("frame")):
        start, end = frame_offsets[frame_no : frame_no + 2]
        content = decompressor.decompress(file.read_at(end - start, start))
        ids, offsets, lengths = zip(
            *map(itemgetter("record_id", "offset", "length"), frame_entries)
        )
        records = [
            content[offset : offset + length]
            for offset, length in zip(offsets, lengths)
        ]
        yield pa.record_batch({"record_id": ids, "record": records})
