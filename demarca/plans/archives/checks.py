"""Stage the archives listed in metadata sheets and validate their boundary files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.operators.balance import skew_join
from demarca.operators.file_check import check_archives, check_listed_archives
from demarca.operators.staging import staged_archives, build_staging_plan
from demarca.plans.inputs import archives, current_rows, read_repartitioned_geometries
from demarca.sources.archives import zip_files
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.workspace import new_temp_path, scratch_scope, scratch_table


def archive_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Copy each current row's archive to ``staging_area`` and flag rows that cannot be staged.

    Previously staged data for these releases is cleared. Size and MD5 are computed by reading the
    staged bytes back.
    """
    out_dir = out_dir or new_temp_path(spark, "staging")
    tables = Tables(spark, data_dir, release_ids)
    plan = build_staging_plan(current_rows(tables), tables["release_files"])
    staging_table = StoredTable(spark, f"{out_dir}/staging_area", ["release_id"])
    staging_table.load(
        staged_archives(plan, tables["release_files"]), covers=tables["releases"]
    )
    checksums = tables.restrict(staging_table.read()).selectExpr(
        "release_id",
        "staged_path",
        "bigint(length(content)) AS n_bytes",
        "md5(content) AS md5",
    )
    staged = skew_join(plan, checksums, ["release_id", "staged_path"], "left")
    return staged.select(*plan.columns, "n_bytes", "md5")


def boundary_file_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Validate each archive's integrity, CRS, coordinate range and geometries; write ``file_log``.

    Each file gets one error text and one warning text, as described in ``check_archives``. The
    stored log also includes the ``details`` column.
    """
    out_dir = out_dir or new_temp_path(spark, "file-log")
    tables = Tables(spark, data_dir, release_ids)
    features = read_repartitioned_geometries(tables, "file_path", "crs")
    log_table = StoredTable(spark, f"{out_dir}/file_log", ["release_id"])
    with scratch_scope(spark):
        results = check_archives(archives(tables, "release_id"), features)
        log_table.load(results, covers=tables["releases"])
    return tables.restrict(log_table.read()).drop("details")


def update_file_log(
    log_table: StoredTable, files: DataFrame, features: DataFrame
) -> int:
    """Check archives that are not logged with their current ``modified_at``; return their count.

    No other archive is opened. The results are upserted in one load, under the next ``run_no``.
    """
    pending = files.select("file_path", "modified_at")
    run_no = 1
    if log_table.exists():
        existing = log_table.read()
        pending = pending.join(existing, pending.columns, "anti")
        run_no = (existing.agg(F.max("run_no")).first()[0] or 1) + 1
    pending = scratch_table(pending.select("file_path"))
    n_pending = pending.count()
    if n_pending or run_no == 1:
        contents = files.select("file_path", "modified_at", "content")
        with scratch_scope(log_table.spark):
            results = check_listed_archives(pending, contents, features)
            log_table.load(results.withColumn("run_no", F.lit(run_no)))
    return n_pending


def file_log_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the ``incremental_log`` table by checking only new and changed archives.

    If the log does not exist yet, it is built in two runs. The first covers the archives in the
    earlier half of the ``modified_at`` range.
    """
    out_dir = out_dir or new_temp_path(spark, "file-log")
    tables = Tables(spark, data_dir)
    files = zip_files(tables["release_files"])
    features = tables["boundary_features"]
    log_table = StoredTable(spark, f"{out_dir}/incremental_log", ["file_path"])
    if not log_table.exists():
        modified_micros = F.unix_micros("modified_at")
        min_plus_max = files.agg(
            F.min(modified_micros) + F.max(modified_micros)
        ).first()[0]
        update_file_log(
            log_table, files.filter(2 * modified_micros < min_plus_max), features
        )
    update_file_log(log_table, files, features)
    return log_table.read().drop("details")
