"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns, whatever their names. Empty input produces
empty output. Texts of any length are processed in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.llm.exact_dedup import drop_exact_duplicates
from demarca.llm.jaccard_join import drop_near_duplicates
from demarca.llm.pigeonhole import SimilarityConfig
from demarca.llm.queries import (
    WHITE_SPACE_INSENSITIVE_CHUNKER,
    read_table,
    train_toxicity_classifier,
    plan_training_mix,
    training_pieces,
)
from demarca.llm.toxicity import drop_toxic
from demarca.workspace import new_temp_path, scratch_scope, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the ``labels`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs, train_toxicity_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null and blank texts count as duplicates of each other, as do identical rows.
    """
    return drop_exact_duplicates(docs, WHITE_SPACE_INSENSITIVE_CHUNKER)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents match if their five-word shingles have a Jaccard similarity of at least 0.8. Null and
    blank texts never match. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat and truncate documents to meet the budgets, truncating at most one per source.

    Null is treated as a separate source, and a null text has zero words. A document used in two
    epochs is returned twice. ``n_chars`` is updated for truncated documents.
    """
    mixed_df = plan_training_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    is_truncated = F.length("text") < F.col("n_chars")
    return mixed_df.withColumn(
        "n_chars", F.when(is_truncated, F.length("text")).otherwise(F.col("n_chars"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row, including duplicates. A null text yields only the end token."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequence segments.

    Each stage writes Parquet to a subdirectory named after it, under ``out_dir`` or, by default,
    the session's shared directory. The next stage reads its input from there.
    """
    base_dir = out_dir or new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
