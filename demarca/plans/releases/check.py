"""End-to-end release check, from drive intake to the published log."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.concurrency import run_concurrently
from demarca.operators.balance import skew_join, with_quantile_slices
from demarca.operators.rules import build_report
from demarca.operators.sheets import select_sheets
from demarca.plans.inputs import current_rows
from demarca.plans.releases import stages
from demarca.sources.csv_logs import log_folder
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.workspace import (
    list_completed_folders,
    new_temp_path,
    scratch_scope,
    scratch_table,
    write_table,
)


class CheckedReleases:
    """A directory of release check results.

    Each run writes ``rows``, ``reports``, ``staging`` and ``logs`` to its own partitions, and only
    then commits its releases to ``ledger`` with their state, counts and log path. Readers filter
    by the ledger, so each release becomes visible atomically and a rerun replaces only the
    releases it covers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.ledger = StoredTable(spark, f"{folder}/ledger", ["release_id"])

    def read(self, dataset: str) -> DataFrame:
        """Read the current ``rows``, ``reports`` or ``staging`` of all finished releases.

        Runs that the ledger no longer references are not scanned.
        """
        ledger = self.ledger.read()
        base_path = f"{self.folder}/{dataset}"
        run_paths = []
        if len(list_completed_folders(self.spark, base_path)) != 1:
            run_paths = [
                f"{base_path}/run={run_id}"
                for (run_id,) in ledger.select("run").distinct().collect()
            ]
        reader = self.spark.read.options(
            basePath=base_path, mergeSchema=len(run_paths) > 1
        )
        df = reader.parquet(*run_paths or [base_path])
        return skew_join(df, ledger, ["release_id", "run"], "semi").drop("run")

    def unfinished(self, releases: DataFrame) -> DataFrame:
        if not self.ledger.exists():
            return releases
        return releases.join(self.ledger.read(), "release_id", "anti")

    def check(
        self, tables: Tables, releases: DataFrame, skip_download: bool = False
    ) -> None:
        """Run all stages for ``releases``, stopping early for any with a failed intake or no sheet.

        With ``skip_download``, the mirror is used as is and the drive tables are not read.
        """
        with scratch_scope(self.spark):
            self._run(
                tables, scratch_table(_release_states(tables, releases, skip_download))
            )

    def _run(self, tables: Tables, states: DataFrame) -> None:
        run_id = f"run-{uuid.uuid4().hex}"

        def get_run_path(dataset: str) -> str:
            return f"{self.folder}/{dataset}/run={run_id}"

        sheets = states.filter("state = 'checked'")
        sheet_rows = scratch_table(current_rows(tables, sheets))

        def check_metadata() -> DataFrame:
            validated = scratch_table(stages.metadata_stage(tables, sheet_rows))
            build_report(sheets, validated).write.parquet(get_run_path("reports"))
            return validated

        def check_boundaries() -> DataFrame:
            return stages.boundary_stage(tables, sheet_rows, get_run_path("staging"))

        metadata, boundaries = run_concurrently(
            self.spark, check_metadata, check_boundaries
        )
        checked_rows = write_table(
            metadata.join(boundaries, "row_id"), get_run_path("rows")
        )

        log_partition = log_folder(F.col("release_id"))
        logs = sheets.select(
            "release_id", log_partition.alias("log"), F.lit(True).alias("check_meta")
        )
        stages.publish_stage(logs, checked_rows, get_run_path("logs"))
        log_path = F.concat(F.lit(f"{get_run_path('logs')}/log="), log_partition)
        self.ledger.load(
            states.join(stages.row_counts(checked_rows), "release_id", "left")
            .fillna(0)
            .withColumn(
                "passed", F.expr("state = 'checked' AND n_meta_failed + n_errors = 0")
            )
            .withColumn("log_path", F.when(F.col("state") == "checked", log_path))
            .withColumn("run", F.lit(run_id))
        )


def _release_states(
    tables: Tables, releases: DataFrame, skip_download: bool
) -> DataFrame:
    """Return each release's ``sheet_path`` and ``state``: ``checked`` or the reason to skip it."""
    sheets = select_sheets(releases, tables["release_files"])
    state = F.when(F.isnull("sheet_path"), "no_sheet").otherwise("checked")
    if not skip_download:
        sheets = sheets.join(stages.intake_stage(tables, releases), "release_id")
        state = F.when(F.col("n_fetched") == 0, "download_failed").otherwise(state)
    return sheets.select("release_id", "sheet_path", state.alias("state"))


def release_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Check the given releases (all by default) and return each sheet row with its findings.

    Metadata failures do not stop the boundary checks. See ``CheckedReleases`` for the stored
    output, which also records skipped releases.
    """
    tables = Tables(spark, data_dir, release_ids)
    results = CheckedReleases(spark, out_dir or new_temp_path(spark, "releases"))
    results.check(tables, tables["releases"])
    return tables.restrict(results.read("rows")).select(
        "release_id", "row_id", "file_name", "failed_rules", "error", "warning"
    )


def check_backlog(
    tables: Tables,
    results: CheckedReleases,
    n_waves: int = 1,
    stop_after: int | None = None,
    skip_download: bool = False,
) -> None:
    """Check unfinished releases in equal-sized batches; an interruption loses at most one batch."""
    pending = results.unfinished(tables["releases"].select("release_id"))
    batches = scratch_table(
        with_quantile_slices(pending, F.hash("release_id"), n_waves)
    )
    for batch_index in range(n_waves)[:stop_after]:
        batch = batches.filter(F.least("slice", F.lit(n_waves - 1)) == batch_index)
        if not (batch.isEmpty() and results.ledger.exists()):
            results.check(tables, batch, skip_download)


def release_check_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the release backlog and return the stored state and counts of each release.

    The first pass stops after half of the releases. The second checks the rest, using only the
    ledger as its checkpoint. Pass the ``out_dir`` of an interrupted run to resume it.
    """
    out_dir = out_dir or new_temp_path(spark, "releases")
    tables = Tables(spark, data_dir)
    check_backlog(tables, CheckedReleases(spark, out_dir), n_waves=2, stop_after=1)
    restarted = CheckedReleases(spark, out_dir)
    check_backlog(tables, restarted)
    return restarted.ledger.read().select(
        "release_id",
        "state",
        "n_rows",
        "n_meta_failed",
        "n_errors",
        "n_warnings",
        "passed",
    )
