"""Build the input tables from release directories on a file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.operators.sheets import extract_links, normalize_cells, sheet_candidates
from demarca.sources.archives import zip_files
from demarca.sources.mirror import read_mirror
from demarca.sources.shapefiles import read_shapefiles
from demarca.sources.sheets import read_code_list
from demarca.sources.web import Fetch, final_status, probe_urls
from demarca.sources.workbooks import read_workbooks
from demarca.workspace import scratch_table, write_table

# The licenses under which boundary data is accepted.
ACCEPTED_LICENSES = (
    "Public Domain",
    "Open Data Commons Open Database License 1.0",
    "Creative Commons Attribution-ShareAlike 2.0",
    "Creative Commons Attribution-ShareAlike 3.0",
    "Creative Commons Attribution 3.0 IGO",
    "Creative Commons Attribution 4.0 International",
    "Creative Commons Attribution - NonCommercial 4.0 International (CC BY-NC 4.0)",
    "Other",
)


def import_mirror(
    spark: SparkSession,
    mirror_dir: str,
    code_list_path: str,
    data_dir: str,
    licenses: Sequence[str] = ACCEPTED_LICENSES,
    fetch: Fetch = final_status,
) -> DataFrame:
    """Write the input tables for a ``skip_download`` check to ``data_dir``, which must be new.

    Parses workbooks and shapefiles, and fetches each distinct URL once. ``code_list_path`` is a CSV
    of country codes. Returns the ``file_path`` and ``reason`` for files that could not be parsed.
    """

    def write_input_table(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{data_dir}/{name}.parquet")

    write_input_table("country_codes", read_code_list(spark, code_list_path))
    write_input_table(
        "license_list",
        spark.range(1).select(F.explode(F.lit(list(licenses))).alias("license")),
    )
    files = write_input_table("release_files", read_mirror(spark, mirror_dir))
    write_input_table(
        "releases",
        files.filter("is_dir AND file_path = release_id").selectExpr(
            "release_id", "string(NULL) AS based_on", "modified_at AS created_at"
        ),
    )

    raw_rows, rejected_workbooks = read_workbooks(sheet_candidates(files))
    urls = (
        extract_links(normalize_cells(write_input_table("sheet_rows", raw_rows)))
        .select("url")
        .distinct()
    )
    probe_id = F.monotonically_increasing_id().alias("probe_id")
    write_input_table("link_probes", probe_urls(urls, fetch).select(probe_id, "*"))

    # Each archive is parsed by a single task, so feature IDs increase in its record order.
    layers = read_shapefiles(
        zip_files(files).select("file_path", "release_id", "content")
    )
    layers = scratch_table(
        layers.withColumn("feature_id", F.monotonically_increasing_id())
    )
    write_input_table(
        "boundary_features",
        layers.filter("feature_no IS NOT NULL").select(
            "feature_id",
            "release_id",
            "file_path",
            "crs",
            "unit_name",
            "geom_type",
            "coords",
        ),
    )
    archive_errors = layers.filter("problem IS NOT NULL").selectExpr(
        "file_path", "problem AS reason"
    )
    return archive_errors.union(rejected_workbooks.select("sheet_path", "reason"))
