"""Update the stored drive listing from raw listing responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.operators.balance import skew_join
from demarca.operators.chains import find_reachable_nodes
from demarca.sources.listings import (
    get_latest_entries,
    parse_pages,
    parse_listing_records,
)
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables, merged_entries_table
from demarca.workspace import new_temp_path, scratch_table

REQUIRED_FIELDS = ("entry_name", "mime_type", "trashed", "modified_at")


def drive_listing_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw listing responses and return the latest typed record for each drive entry.

    Malformed bodies and items without an ID are written to ``rejected_responses`` with the reason.
    """
    out_dir = out_dir or new_temp_path(spark, "listing")
    records = scratch_table(
        parse_listing_records(Tables(spark, data_dir)["drive_pages"])
    )
    rejected = records.filter("problem IS NOT NULL").select(
        "response_id", "item_no", "problem", "found"
    )
    StoredTable(spark, f"{out_dir}/rejected_responses", ["response_id"]).load(rejected)
    return get_latest_entries(records)


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each listing's page tokens to classify it as ``complete``, ``broken`` or ``loop``.

    For a broken listing, ``resume_token`` is the page to refetch; null means the first page.
    """
    responses = Tables(spark, data_dir)["drive_pages"]
    latest_response = F.expr(
        "max(struct(fetched_at, response_id, next_token, size(files) AS n_items))"
    )
    pages = scratch_table(
        parse_pages(responses)
        .filter("files IS NOT NULL")
        .groupBy("listing_id", "page_token")
        .agg(latest_response.alias("page"))
        .select("listing_id", "page_token", "page.*")
        .withColumnRenamed("response_id", "node")
    )
    successors = pages.selectExpr(
        "listing_id", "page_token AS next_token", "node AS successor"
    )
    edges = skew_join(pages, successors, ["listing_id", "next_token"], "left")
    reachable = find_reachable_nodes(
        edges.withColumn("is_start", F.isnull("page_token"))
    )
    listing_stats = (
        edges.join(reachable, "node", "semi")
        .groupBy("listing_id")
        .agg(
            F.count("*").alias("n_pages"),
            F.sum("n_items").alias("n_items"),
            F.expr("bool_or(next_token IS NULL) AS finishes"),
            F.expr("bool_and(successor IS NOT NULL) AS loops"),
            F.expr("max(IF(successor IS NULL, next_token, NULL)) AS resume_token"),
        )
    )
    return (
        responses.select("listing_id")
        .distinct()
        .join(listing_stats, "listing_id", "left")
        .selectExpr(
            "listing_id",
            "CASE WHEN finishes THEN 'complete' WHEN loops THEN 'loop' ELSE 'broken' END AS state",
            "zeroifnull(n_pages) AS n_pages",
            "zeroifnull(n_items) AS n_items",
            "resume_token",
        )
    )


def merge_entries(listing_table: StoredTable, changes: DataFrame) -> None:
    """Upsert entries that are new or have a later ``modified_at``, ignoring stale changes."""
    existing = listing_table.read()
    existing_versions = existing.selectExpr("entry_id", "modified_at AS stored_at")
    upserts = (
        changes.join(existing_versions, "entry_id", "left")
        .filter("stored_at IS NULL OR modified_at > stored_at")
        .withColumn("change", F.expr("IF(stored_at IS NULL, 'inserted', 'updated')"))
    )
    listing_table.load(upserts.select(existing.columns))


def drive_entries_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly listed entries into the stored listing to reflect renamed and trashed entries.

    The ``drive_entries`` table is initialized from the input listing. ``change`` records whether
    each row was ``inserted``, ``updated`` or ``kept``. Changes missing a required field are written
    to ``rejected_changes``. If ``out_dir`` is ``data_dir``, later traversals use the merged listing.
    """
    out_dir = out_dir or new_temp_path(spark, "listing")
    listing_table = merged_entries_table(spark, out_dir)
    if not listing_table.exists():
        entries = Tables(spark, data_dir)["drive_entries"]
        listing_table.load(entries.distinct().withColumn("change", F.lit("kept")))

    missing_fields = F.concat_ws(
        ",", *(F.when(F.isnull(field), field) for field in REQUIRED_FIELDS)
    )
    changes = drive_listing_load(spark, data_dir, out_dir).withColumn(
        "lacking", missing_fields
    )
    rejected_table = StoredTable(spark, f"{out_dir}/rejected_changes", ["entry_id"])
    rejected_table.load(changes.filter("lacking != ''"))
    merge_entries(listing_table, changes.filter("lacking = ''"))
    return listing_table.read()
