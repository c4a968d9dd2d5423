"""Pack tokenised documents into training sequences with sum-of-squares bin packing.

Each task packs its documents in a single pass. It counts its open windows (bins) by fill level and
places each document at the level that minimises the sum of squared counts. This keeps windows open
at many levels, so later documents are likely to find an exact fit (Csirik et al., "On the
sum-of-squares algorithm for bin packing", 2006). No shuffle is required.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demarca.llm.tokens import ID_TYPE, Vocabulary

MAX_OPEN_WINDOWS = 4096

_WINDOWS_PER_BATCH = 512
_INFEASIBLE = 2**30
_INTEGER_COLUMNS = "doc_id doc_no doc_tokens start length sequence_id offset".split()
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "ids": pa.binary()}
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_no: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return self._replace(start=self.start + start, ids=ids)


class OpenWindows:
    """A task's partially filled windows, indexed by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_open = 0
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)
        # Change in the sum of squares when a window is removed from or added to each level.
        # Empty and full windows are excluded from the sum.
        self._leaving = np.full(capacity + 1, _INFEASIBLE, np.int32)
        self._arriving = np.ones(capacity + 1, np.int32)
        self._leaving[0] = self._arriving[capacity] = 0

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece, preferring the fullest window on ties, and return the window if now full."""
        max_level = self.capacity - piece.length
        cost_deltas = self._leaving[: max_level + 1] + self._arriving[piece.length :]
        level = max_level - int(cost_deltas[::-1].argmin())
        window = self._at_level[level].pop() if level else []
        window.append(piece)
        if level:
            self._recount(level, -1)
        if level == max_level:
            return window
        self._at_level[level + piece.length].append(window)
        self._recount(level + piece.length, 1)
        return None

    def _recount(self, level: int, delta: int) -> None:
        self.n_open += delta
        count = len(self._at_level[level])
        self._leaving[level] = 1 - 2 * count if count else _INFEASIBLE
        self._arriving[level] = 1 + 2 * count

    def topped_up(self, max_gap: int) -> Iterator[list[Piece]]:
        """Flush all windows, filling gaps larger than ``max_gap`` from the emptiest windows."""
        levels = sorted(self._at_level, reverse=True)
        pending = deque(window for level in levels for window in self._at_level[level])
        while pending:
            window = pending.popleft()
            gap = self.capacity - sum(piece.length for piece in window)
            while gap > max_gap and pending:
                piece = pending[-1].pop()
                if piece.length > gap:
                    pending[-1].append(piece.part(gap, piece.length))
                    piece = piece.part(0, gap)
                elif not pending[-1]:
                    pending.pop()
                window.append(piece)
                gap -= piece.length
            yield window


def fill_windows(
    documents: Iterable[Piece],
    capacity: int,
    max_gap: int,
    max_open: int = MAX_OPEN_WINDOWS,
) -> Iterator[list[Piece]]:
    """Pack a stream of documents, holding at most ``max_open`` windows in memory."""
    windows = OpenWindows(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if full_window := windows.place(document.part(start, start + capacity)):
                yield full_window
        if windows.n_open >= max_open:
            yield from windows.topped_up(max_gap)
            windows = OpenWindows(capacity)
    yield from windows.topped_up(max_gap)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, max_gap: int = 8
) -> DataFrame:
    """Tokenise each ``text``, append EOS and pack into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its token ``ids``, their ``start`` and ``length`` within the
    ``doc_tokens`` of document ``doc_id``, and their ``offset`` in sequence ``sequence_id``. Each
    token belongs to exactly one piece, and the pieces of a sequence are contiguous. A document is
    split if it exceeds ``capacity``, or to fill open windows when they are flushed. At most one
    sequence per task (and per ``MAX_OPEN_WINDOWS`` flush) is more than ``max_gap`` tokens short.

    A null or empty text produces only the EOS token. All rows are packed, including duplicates and
    rows with null ids; ``doc_no`` distinguishes them. Other columns are ignored, and empty input
    produces no rows. Each partition is sorted first so that task retries are deterministic.
    """
    if capacity < 1:
        raise ValueError("A sequence has to hold at least one token.")

    def encode_documents(
        batches: Iterator[pa.RecordBatch], doc_no: int
    ) -> Iterator[Piece]:
        encode = vocabulary.encoder()
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
            ):
                yield Piece(doc_id, doc_no, len(ids) // ID_TYPE.itemsize, 0, ids)
                doc_no += 1

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 33
        windows = fill_windows(encode_documents(batches, base_id), capacity, max_gap)
        for sequence_batch in batched(enumerate(windows, base_id), _WINDOWS_PER_BATCH):
            rows = [
                row
                for sequence in sequence_batch
                for row in _iter_piece_rows(*sequence)
            ]
            yield pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)

    sorted_df = docs.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def _iter_piece_rows(sequence_id: int, window: list[Piece]) -> Iterator[dict]:
    offset = 0
    for piece in window:
        placement = {
            "length": piece.length,
            "sequence_id": sequence_id,
            "offset": offset,
        }
        yield piece._asdict() | placement
        offset += piece.length


def build_padded_sequences(
    pieces_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with its ``ids``, unpadded ``n_tokens`` and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    pad_hex = F.lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id",
        F.concat(ids, F.unhex(F.repeat(pad_hex, n_padding.cast("int")))).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )
