import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from demarca.llm import tokens
from demarca.llm.packing import (
    OpenWindows,
    Piece,
    fill_windows,
    pack_documents,
    build_padded_sequences,
)
from demarca.llm.queries import read_table, training_pieces
from demarca.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, read_table_rows
from tests.support import collect_rows, collect_sorted_tuples


def vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def group_contiguous_pieces(
    pieces: list[dict], group_key: str, offset_key: str
) -> list[list[dict]]:
    """Group pieces by document or sequence, asserting that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        group = groups[piece[group_key]]
        assert piece[offset_key] == (
            group[-1][offset_key] + group[-1]["length"] if group else 0
        )
        assert piece["length"] * 4 == len(piece["ids"]) > 0
        group.append(piece)
    return list(groups.values())


def assert_round_trip(
    pieces: list[dict], rows, vocabulary_name: str, end_id: int
) -> None:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(vocabulary_name)))
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected[doc_id, len(ids), np.array(ids, "<u4").tobytes()] += 1
    assert expected == Counter(
        (
            doc_pieces[0]["doc_id"],
            doc_pieces[0]["doc_tokens"],
            b"".join(piece["ids"] for piece in doc_pieces),
        )
        for doc_pieces in group_contiguous_pieces(pieces, "doc_no", "start")
    )


def sequence_lengths(pieces: list[dict]) -> list[int]:
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    return sorted(sum(piece["length"] for piece in sequence) for sequence in sequences)


def document(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, doc_id, length, 0, bytes(4 * length))


def test_sample_data_round_trips_with_little_padding(spark, sample_dir):
    pieces = collect_rows(training_pieces(read_table(spark, sample_dir, "documents")))
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_round_trip(pieces, rows, "word_bpe_49k.json", 1)
    assert all(piece["ids_crc32"] == zlib.crc32(piece["ids"]) for piece in pieces)
    lengths = sequence_lengths(pieces)
    assert lengths[-1] == 2048 and lengths[1] >= 2040


def test_edge_case_rows(odd_docs):
    pieces = collect_rows(training_pieces(odd_docs))
    assert_round_trip(pieces, EDGE_CASE_DOCUMENTS, "word_bpe_49k.json", 1)
    assert sequence_lengths(pieces)[-1] == 2048


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 50)
    rng = random.Random(2)
    path = vocabulary_path("word_bpe_49k.json")
    symbols = [*"aAe's1.É\u0301Σİ \t\n\x0b\x1c\x85\xa0😀", "<|endoftext|>"]
    text_encoder, word_encoder = (
        Vocabulary.from_file(path, 1, by_word).encoder() for by_word in (False, True)
    )
    for alphabet in (symbols, [*symbols, "\x01"], symbols, " "):
        texts = pa.array(
            [None, *("".join(rng.choices(alphabet, k=n % 40)) for n in range(500))]
        )
        assert list(word_encoder(texts)) == list(text_encoder(texts))


def test_round_trip_and_padding_with_whitespace_preserving_tokenizer(make_docs):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 9) + "\n\n ") for doc_id in range(80)
    ]
    vocabulary = Vocabulary.from_file(
        vocabulary_path("byte_bpe_50k.json"), end_id=50256
    )
    pieces_df = pack_documents(make_docs(rows), vocabulary, capacity=24, max_gap=9)
    assert_round_trip(collect_rows(pieces_df), rows, "byte_bpe_50k.json", 50256)
    expected = []
    for sequence in group_contiguous_pieces(
        collect_rows(pieces_df), "sequence_id", "offset"
    ):
        n_tokens = sum(piece["length"] for piece in sequence)
        padding = b"\x07\0\0\0" * (0 if n_tokens.bit_count() == 1 else 24 - n_tokens)
        expected.append(
            (
                sequence[0]["sequence_id"],
                b"".join(piece["ids"] for piece in sequence) + padding,
            )
        )
    assert collect_sorted_tuples(
        build_padded_sequences(pieces_df, 24, pad_id=7), "sequence_id", "ids"
    ) == sorted(expected)


def test_packing_is_independent_of_row_order_within_partition(make_docs):
    rows = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(40)]
    forward_df, reversed_df = (
        training_pieces(make_docs(input_rows, 1)) for input_rows in (rows, rows[::-1])
    )
    assert collect_sorted_tuples(forward_df) == collect_sorted_tuples(reversed_df)


def test_each_placement_minimises_the_sum_of_squares():
    rng, windows, level_counts = random.Random(1), OpenWindows(20), Counter()

    def placement_cost(level: int, size: int) -> int:
        updated_counts = level_counts + Counter([level + size]) - Counter([level])
        return sum(
            count**2 for fill_level, count in updated_counts.items() if fill_level < 20
        )

    for doc_id in range(2000):
        size = rng.randint(1, 20)
        candidate_levels = [level for level in [0, *level_counts] if level + size <= 20]
        best_level = min(
            candidate_levels, key=lambda level: (placement_cost(level, size), -level)
        )
        full_window = windows.place(document(doc_id, size))
        assert (full_window is not None) == (best_level + size == 20)
        level_counts = (
            level_counts
            + Counter([] if full_window else [best_level + size])
            - Counter([best_level])
        )
    assert (
        Counter(sum(p.length for p in window) for window in windows.topped_up(20))
        == level_counts
    )


def test_partial_windows_are_flushed_at_max_open():
    consumed_ids = []
    stream = (
        consumed_ids.append(doc_id) or document(doc_id, 11) for doc_id in range(1000)
    )
    windows = fill_windows(stream, capacity=20, max_gap=0, max_open=40)
    first = next(windows)
    assert len(consumed_ids) == 40
    assert [sum(piece.length for piece in window) for window in [first, *windows]] == [
        20
    ] * 550


def test_empty_input(make_docs):
    assert training_pieces(make_docs([])).isEmpty()


def test_rejects_zero_capacity(make_docs):
    with pytest.raises(ValueError):
        pack_documents(make_docs([]), Vocabulary("", 1), capacity=0)
