"""Small synthetic corpora and reference implementations of the text processing rules."""

import random
import re
from collections.abc import Callable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.statements import get_job_sql

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row_key row kept keep_one size lot source_key epochs epoch hashes serial text_hash digest"
    " score predicted lang_pred start length offset payload record_id content_key body opening rank"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, tokens = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = [f"x{seed}y{edit_index}"] * rng.randint(
            0, 1
        )
        tokens = tokens or ["gone"]
    return " ".join(tokens)


VERY_LONG_TEXT = generate_text(0, 400_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", None, None),
    (4, "One", "en", "b"),
    (5, "one", "en", "b"),
    (6, "one two", "de", None),
    (7, " one\ttwo ", "de", "É"),
    (8, "one two", "de", "É"),
    (9, "Étoile 😀 é \x00 ΣΟΦΟΣ it's 12 <|endoftext|>", "fr", "B"),
    (10, "étoile 😀 é \x00 ΣΟΦΟΣ it's 12 <|endoftext|>", "fr", "B"),
    (11, generate_text(1, 60), "en", "a"),
    (11, generate_text(1, 60), "en", "a"),
    (11, generate_text(2, 60), "en", "a"),
    (None, generate_text(2, 60), "en", "b"),
    (None, generate_text(3, 40), None, None),
    (None, None, None, None),
    (-5, VERY_LONG_TEXT, "en", "long"),
    (12, VERY_LONG_TEXT + " end", "en", "long"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(query: Callable, data_dir: str, table: str) -> list[dict]:
    """Run the query's reference SQL against ``table`` in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(get_job_sql(query)).to_arrow_table().to_pylist()
