"""The input tables and their schemas."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demarca.functions.cells import CELLS, EXTRA_CELLS_COLUMN, validate_required_columns
from demarca.sources.store import StoredTable

COORDS = "ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>"

SCHEMAS = {
    "country_codes": "country_name STRING, m49_code BIGINT, alpha3 STRING",
    "license_list": "license STRING",
    "releases": "release_id STRING, based_on STRING, created_at TIMESTAMP",
    "check_requests": (
        "request_id BIGINT, release_id STRING, check_meta BOOLEAN, check_boundary BOOLEAN,"
        " skip_download BOOLEAN, requested_at TIMESTAMP"
    ),
    "drive_entries": (
        "entry_id STRING, parents ARRAY<STRING>, entry_name STRING, mime_type STRING,"
        " trashed BOOLEAN, byte_size BIGINT, modified_at TIMESTAMP"
    ),
    "drive_pages": (
        "response_id BIGINT, listing_id BIGINT, folder_id STRING, page_token STRING,"
        " fetched_at TIMESTAMP, body STRING"
    ),
    "download_attempts": (
        "attempt_id BIGINT, entry_id STRING, attempted_at TIMESTAMP, http_status INT, body STRING"
    ),
    "release_files": (
        "file_path STRING, release_id STRING, is_dir BOOLEAN, byte_size BIGINT,"
        " modified_at TIMESTAMP, content BINARY"
    ),
    "sheet_rows": (
        "row_id BIGINT, release_id STRING, sheet_path STRING, "
        + ", ".join(f"{cell} STRING" for cell in CELLS)
    ),
    "link_probes": (
        "probe_id BIGINT, url STRING, checked_at TIMESTAMP, http_status INT, elapsed_ms INT"
    ),
    "boundary_features": (
        "feature_id BIGINT, release_id STRING, file_path STRING, crs STRING, unit_name STRING,"
        f" geom_type STRING, coords {COORDS}"
    ),
    "past_logs": (
        "release_id STRING, logged_at TIMESTAMP, file_name STRING, error_text STRING,"
        " warning_text STRING"
    ),
}


def fetched_probes_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of probes fetched since the ``link_probes`` input was delivered."""
    return StoredTable(spark, f"{folder}/link_probes")


def status_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that holds the latest streamed probe for each URL."""
    return StoredTable(spark, f"{folder}/link_status", ["url"])


def merged_entries_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the ``drive_entries`` table with later listings merged in."""
    return StoredTable(spark, f"{folder}/drive_entries", ["entry_id"])


def _extra_cell(column_name: str) -> Column:
    value = F.col(f"`{column_name.replace('`', '``')}`").cast("string")
    return F.struct(F.lit(column_name).alias("title"), value.alias("value"))


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables at ``<folder>/<name>.parquet``, e.g. ``tables["releases"]``.

    Reads include data that jobs have written to the same folder: ``fetched_probes_table`` and
    ``merged_entries_table``. If ``release_ids`` is set, every table with a ``release_id`` column
    is filtered at scan time.
    """

    spark: SparkSession
    folder: str
    release_ids: Sequence[str] | str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if name == "sheet_rows":
            # Reading with the declared schema would silently fill a missing column with nulls.
            validate_required_columns(self._stored_sheet_schema.names, path)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        if (
            name == "link_probes"
            and (
                fetched_probes := fetched_probes_table(self.spark, self.folder)
            ).exists()
        ):
            return df.unionByName(fetched_probes.read())
        if (
            name == "drive_entries"
            and (
                merged_entries := merged_entries_table(self.spark, self.folder)
            ).exists()
        ):
            return merged_entries.read().select(df.columns)
        return self.restrict(df)

    @cached_property
    def _stored_sheet_schema(self) -> StructType:
        return self.spark.read.parquet(f"{self.folder}/sheet_rows.parquet").schema

    def whole_sheet_rows(self) -> DataFrame:
        """Return ``sheet_rows`` with any undeclared columns collected into ``extra_cells``."""
        df = self["sheet_rows"]
        extra_fields = [
            field for field in self._stored_sheet_schema if field.name not in df.columns
        ]
        if not extra_fields:
            return df
        cell_arrays = [
            (
                F.col(EXTRA_CELLS_COLUMN)
                if field.name == EXTRA_CELLS_COLUMN
                else F.array(_extra_cell(field.name))
            )
            for field in extra_fields
        ]
        reader = self.spark.read.schema(StructType([*df.schema, *extra_fields]))
        full_df = self.restrict(reader.parquet(f"{self.folder}/sheet_rows.parquet"))
        return full_df.select(
            *df.columns, F.concat(*cell_arrays).alias(EXTRA_CELLS_COLUMN)
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected releases."""
        if self.release_ids is None or "release_id" not in df.columns:
            return df
        release_ids = (
            [self.release_ids]
            if isinstance(self.release_ids, str)
            else list(self.release_ids)
        )
        return df.filter(F.col("release_id").isin(release_ids))
