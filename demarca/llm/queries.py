"""Run the corpus operators with production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.llm.exact_dedup import Chunker, exact_duplicates
from demarca.llm.html_extraction import with_main_text
from demarca.llm.jaccard_join import find_similar_groups
from demarca.llm.language import fit_profiles, with_language
from demarca.llm.mixing import MixPlan, plan_mix
from demarca.llm.packing import pack_documents
from demarca.llm.pigeonhole import SimilarityConfig
from demarca.llm.texts import WHITE_SPACE
from demarca.llm.tokens import Vocabulary
from demarca.llm.top_k import top_k
from demarca.llm.toxicity import ToxicityClassifier, fit_classifier, with_toxicity
from demarca.llm.warc import read_archive, sha1_base32, write_archive
from demarca.operators.balance import (
    broadcast_join_if_small,
    skew_join,
    repartition_small_scan,
)
from demarca.workspace import new_temp_path, scratch_table

WHITE_SPACE_INSENSITIVE_CHUNKER = Chunker(ignored=WHITE_SPACE)
SEQUENCE_LENGTH = 2048
ARROW_BATCH_BYTES = 8 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The executor and its Python worker each hold several copies of a batch, all off-heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and configure the session's Arrow batch size for its wide rows."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_toxicity_classifier(
    docs: DataFrame, labels_df: DataFrame
) -> ToxicityClassifier:
    """Train a positive-unlabelled classifier, holding out the first of five folds.

    Documents labelled ``toxic`` are the positives, and all training documents form the unlabelled
    set. The other labels are used only to estimate the class prior over deduplicated texts. Null
    labels are ignored, and a text with multiple labels is toxic if any of them is positive.
    """
    train_df = docs.select("doc_id", "text").filter(~in_fold(0, 5))
    train_labels_df = labels_df.filter(
        ~in_fold(0, 5) & F.isnotnull("doc_id") & F.isnotnull("toxic")
    )
    doc_labels_df = train_labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    labelled_df = scratch_table(
        broadcast_join_if_small(train_df, doc_labels_df, "doc_id")
        .selectExpr(
            "xxhash64(text) AS text_hash", "toxic", "IF(toxic = 1, text, NULL) AS text"
        )
        .distinct()
    )
    text_labels_df = labelled_df.groupBy("text_hash").agg(F.max("toxic").alias("toxic"))
    prior = text_labels_df.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_classifier(labelled_df.filter("toxic = 1"), train_df, prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. ``held_out`` marks those excluded from training."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")
    classifier = train_toxicity_classifier(docs, read_table(spark, data_dir, "labels"))
    scored_df = with_toxicity(docs, classifier)
    return scored_df.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id", order=["doc_id", "text"]
    )
    groups_df = find_similar_groups(docs, SimilarityConfig(width=3, threshold=0.9))
    return groups_df.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages_df = with_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")
    )
    return pages_df.select("page_id", "url", "text", "n_chars")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each page's record metadata.

    Sizes and digests come from the stored payloads. A revisit uses those of its original response.
    """
    archive_dir = out_dir or new_temp_path(spark, "warc")
    records_df = read_archive(
        write_archive(read_table(spark, data_dir, "pages"), archive_dir), archive_dir
    )
    metadata_df = scratch_table(
        records_df.select(
            "page_id",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            sha1_base32("payload").alias("payload_digest"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response_id"),
        )
    )
    responses_df = metadata_df.filter("record_type = 'response'")
    originals_df = (
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits_df = metadata_df.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = skew_join(revisits_df, originals_df, "response_id", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "response_id"
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of all words, with cyclic source weights 5, 2, 1 and up to two epochs."""
    return plan_mix(docs, weights=(5, 2, 1), total_share=1.5, max_epochs=2)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).account()


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    docs = read_table(spark, data_dir, "documents")
    return exact_duplicates(docs, WHITE_SPACE_INSENSITIVE_CHUNKER).drop("row_key")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise vectors to 1/64 and find the top 20 inner-product neighbours of every 20th one."""
    # ``floor`` returns a 64-bit integer. Larger components are already integral or are non-finite.
    quantise_expr = (
        "transform(embedding, x -> if(abs(double(x)) < 1e15, floor(64D * x), 64D * x))"
    )
    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.expr(quantise_expr)
    )
    return top_k(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20, whole_numbers=True
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. ``held_out`` marks those excluded from training."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")
    predictions_df = with_language(docs, fit_profiles(docs.filter(~in_fold(2, 4))))
    return predictions_df.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "lang_pred", "score"
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the word-level vocabulary and EOS id 1, and add checksums.

    The vocabulary is loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env var.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = Vocabulary.from_file(path, end_id=1, by_word=True)
    return pack_documents(docs, vocabulary, SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_no",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return training_pieces(docs, tokenizer_dir).drop("doc_no", "ids")
