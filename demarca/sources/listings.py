"""Parse the drive's raw, paginated folder listing responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.functions.documents import (
    parse_json_object,
    parse_nested_object,
    string_value,
    get_text_value,
)

PAGE_FIELDS = {"nextPageToken": "STRING", "files": "ARRAY<STRING>"}
ITEM_FIELDS = {
    "id": "STRING",
    "name": "STRING",
    "mimeType": "STRING",
    "parents": "ARRAY<STRING>",
    "trashed": "BOOLEAN",
    "size": "STRING",
    "modifiedTime": "STRING",
}
ENTRY_FIELDS = (
    "entry_name",
    "mime_type",
    "parents",
    "trashed",
    "byte_size",
    "modified_at",
)

_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``next_token`` and ``files``. ``files`` is null if the body cannot be parsed."""
    page = F.explode(F.array(parse_json_object("body", PAGE_FIELDS)))
    next_token = get_text_value(F.col("page.nextPageToken")).alias("next_token")
    return pages.withColumn("page", page).select(
        *pages.columns, next_token, "page.files"
    )


def parse_listing_records(pages: DataFrame) -> DataFrame:
    """Return one typed row per item in each distinct response, and one per unparseable response.

    Invalid records have an error code in ``problem`` and the raw input in ``found``.
    """
    item = F.col("item")

    def extract_if_matches(field: str, pattern: str) -> Column:
        return F.when(
            get_text_value(item[field]).rlike(pattern), get_text_value(item[field])
        )

    items = (
        parse_pages(pages.select("response_id", "fetched_at", "body").distinct())
        .selectExpr(
            "*",
            "files IS NULL AS unreadable",
            "IF(files IS NULL, body, NULL) AS bad_body",
        )
        .selectExpr("*", "posexplode_outer(files) AS (item_no, item_text)")
        .filter("unreadable OR item_no IS NOT NULL")
        .withColumn(
            "item", F.explode(F.array(parse_nested_object("item_text", ITEM_FIELDS)))
        )
    )
    is_missing_id = item["id"].isNull()
    has_valid_parents = F.forall(
        item["parents"], lambda x: x.isNull() | string_value(x).isNotNull()
    )
    return items.select(
        "response_id",
        "fetched_at",
        "item_no",
        get_text_value(item["id"]).alias("entry_id"),
        string_value(item["name"]).alias("entry_name"),
        string_value(item["mimeType"]).alias("mime_type"),
        F.when(has_valid_parents, F.transform(item["parents"], string_value)).alias(
            "parents"
        ),
        item["trashed"].alias("trashed"),
        extract_if_matches("size", r"^\d+\z").try_cast("bigint").alias("byte_size"),
        extract_if_matches("modifiedTime", _ISO_TIMESTAMP_PATTERN)
        .try_cast("timestamp")
        .alias("modified_at"),
        F.when(F.col("unreadable"), "unreadable_body")
        .when(is_missing_id, "no_id")
        .alias("problem"),
        F.when(
            is_missing_id, F.coalesce("bad_body", get_text_value(F.col("item_text")))
        ).alias("found"),
    )


def get_latest_entries(records: DataFrame) -> DataFrame:
    """Return the most recently modified record for each entry, breaking ties by latest fetch."""
    recency = F.struct("modified_at", "fetched_at", "response_id", "item_no")
    return (
        records.filter("problem IS NULL")
        .groupBy("entry_id")
        .agg(
            F.max_by(F.struct(*ENTRY_FIELDS), recency).alias("newest"),
            F.count("*").alias("n"),
        )
        .selectExpr("entry_id", "newest.*", "n AS n_sightings")
    )
