"""Views of the input tables shared by multiple jobs."""

from pyspark.sql import DataFrame

from demarca.operators.balance import repartition_small_scan
from demarca.operators.drive import walk_releases
from demarca.operators.intake import build_export_plan, with_outcome
from demarca.operators.links import link_status
from demarca.operators.rules import Lookups, build_lookups, judge
from demarca.operators.sheets import select_sheets, normalize_cells, get_sheet_rows
from demarca.sources.archives import zip_files
from demarca.sources.tables import Tables, status_table


def current_sheets(tables: Tables) -> DataFrame:
    """Return each release with its current sheet, if it has one."""
    return select_sheets(tables["releases"], tables["release_files"])


def current_rows(tables: Tables, sheets: DataFrame | None = None) -> DataFrame:
    """Return the rows of ``sheets`` (default: the current sheets), with blank cells as nulls.

    The result includes ``extra_cells`` if the sheets have columns outside the known schema.
    """
    sheets = current_sheets(tables) if sheets is None else sheets
    return normalize_cells(get_sheet_rows(sheets, tables.whole_sheet_rows()))


def rule_lookups(tables: Tables) -> Lookups:
    """Build the validation rule lookups, using each URL's latest batch or streamed probe."""
    probes = tables["link_probes"]
    if (streamed := status_table(tables.spark, tables.folder)).exists():
        probes = probes.unionByName(streamed.read(), allowMissingColumns=True)
    codes = tables["country_codes"]
    licenses = tables["license_list"]
    return build_lookups(codes, licenses, tables["release_files"], link_status(probes))


def validated_rows(tables: Tables, sheets: DataFrame | None = None) -> DataFrame:
    """Return ``current_rows`` with the result of every metadata validation rule."""
    return judge(current_rows(tables, sheets), rule_lookups(tables))


def intake_files(tables: Tables, releases: DataFrame) -> DataFrame:
    """Return the files under the given releases' Drive folders, with their download outcomes."""
    plan = build_export_plan(walk_releases(releases, tables["drive_entries"]))
    return with_outcome(plan, tables["download_attempts"])


def archives(tables: Tables, *columns: str) -> DataFrame:
    """Return ``file_path``, the extra ``columns`` and ``content`` for every mirrored zip file."""
    archive_files = zip_files(tables["release_files"]).select(
        "file_path", *columns, "content"
    )
    return repartition_small_scan(archive_files, "file_path")


def read_geometries(tables: Tables, *columns: str) -> DataFrame:
    """Read the ID, extra ``columns``, geometry type and coordinates of every boundary feature."""
    return tables["boundary_features"].select(
        "feature_id", *columns, "geom_type", "coords"
    )


def read_repartitioned_geometries(tables: Tables, *columns: str) -> DataFrame:
    """Read geometries, repartitioning small inputs so that compute-heavy jobs use all cores."""
    return repartition_small_scan(read_geometries(tables, *columns), "feature_id")
