"""Streaming validation of archives and sheet rows, with running aggregates of the results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from demarca.operators.balance import apply_bloom_filter, repartition_small_scan
from demarca.operators.rules import GROUPS, Lookups, judge, passes_rules
from demarca.operators.sheets import SHEET_KEY, extract_links, normalize_cells
from demarca.plans.inputs import rule_lookups
from demarca.sources.archives import STATES, check_integrity, zip_files
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.streaming.feeds import (
    MAX_LOADS,
    run_available_now,
    foreach_batch_writer,
    replay_table,
)
from demarca.workspace import new_temp_path, scratch_scope, scratch_table

Measures = dict[str, tuple[Callable[[Column | str], Column], Column]]


def archive_tally(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/archive_tally", ["release_id"])


def sheet_flags(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/sheet_flags", SHEET_KEY)


def merge_batch_totals(
    table: StoredTable, batch_df: DataFrame, measures: Measures, tag: str
) -> None:
    """Aggregate a batch by key and merge it into the stored totals, once per ``tag``.

    Each measure pairs an aggregate function with an input column. The function must also be able
    to merge its own partial results: sum, min or max.
    """
    totals_df = batch_df.groupBy(*table.key).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in measures.items())
    )
    if table.exists():
        existing_df = table.read().join(totals_df.select(*table.key), table.key, "semi")
        totals_df = (
            totals_df.unionByName(existing_df)
            .groupBy(*table.key)
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in measures.items()
                )
            )
        )
    table.load(totals_df, tag=tag)
    table.compact(beyond=MAX_LOADS)


def track_archives(files: DataFrame, out_dir: str) -> DataStreamWriter:
    """Append each archive's state to ``archive_log``, and invalid ones to ``archive_quarantine``.

    Downstream steps read from the log, so an archive is not reopened even if its batch is retried.
    """
    spark = files.sparkSession
    log_table = StoredTable(spark, f"{out_dir}/archive_log")
    quarantine_table = StoredTable(spark, f"{out_dir}/archive_quarantine")
    totals_table = archive_tally(spark, out_dir)
    measures = {
        "n_archives": (F.sum, F.lit(1)),
        **{
            f"n_{state}": (F.sum, F.expr(f"int(state = '{state}')")) for state in STATES
        },
        "unpacked_bytes": (F.sum, F.zeroifnull("unpacked_bytes")),
        "last_arrival": (F.max, F.col("modified_at")),
    }

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        archives_df = zip_files(batch_df).select(
            "file_path", "release_id", "modified_at", "content"
        )
        log_table.load(
            check_integrity(repartition_small_scan(archives_df, "file_path")), tag=tag
        )
        results_df = log_table.read_tagged(tag)
        quarantine_table.load(results_df.filter("state != 'ok'"), tag=tag)
        merge_batch_totals(totals_table, results_df, measures, tag)

    return foreach_batch_writer(files, totals_table, process_batch)


def track_sheet_flags(
    sheet_rows: DataFrame, lookups: Lookups, out_dir: str
) -> DataStreamWriter:
    """Append rows that fail validation to ``sheet_findings`` and update the per-sheet flags."""
    spark = sheet_rows.sparkSession
    findings_table = StoredTable(spark, f"{out_dir}/sheet_findings")
    flags_table = sheet_flags(spark, out_dir)
    measures = {
        "n_rows": (F.sum, F.lit(1)),
        "n_failed": (F.sum, (~passes_rules()).cast("int")),
        **{f"{group}_pass": (F.min, passes_rules(group)) for group in GROUPS},
    }
    # Materialize the link lookup to avoid re-aggregating the probe log in every batch.
    lookups = {**lookups, "links": scratch_table(lookups["links"])}

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        cells_df = normalize_cells(batch_df)
        with scratch_scope(spark):
            results_df = judge(cells_df, _prune_lookups(lookups, cells_df)).persist()
            try:
                findings_table.load(results_df.filter(~passes_rules()), tag=tag)
                merge_batch_totals(flags_table, results_df, measures, tag)
            finally:
                results_df.unpersist()

    return foreach_batch_writer(sheet_rows, flags_table, process_batch)


def _prune_lookups(lookups: Lookups, cells_df: DataFrame) -> Lookups:
    """Use Bloom filters to drop most of the links and paths that a batch does not reference.

    Both lookups grow with the whole mirror and would otherwise be fully shuffled in every batch.
    URLs repeat, so few links remain; materializing them gives Spark a known size so it can
    broadcast them. Paths are as numerous as the rows, so they are joined last to keep their sort
    out of the tasks that run the other joins.
    """
    urls_df = extract_links(cells_df).selectExpr("url AS value")
    paths_df = cells_df.selectExpr("expected_path AS value")
    return {
        **{
            name: lookup_df
            for name, lookup_df in lookups.items()
            if name not in ("links", "paths")
        },
        "links": scratch_table(apply_bloom_filter(lookups["links"], urls_df, "value")),
        "paths": apply_bloom_filter(lookups["paths"], paths_df, "value"),
    }


def stream_archive_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the integrity of archives as they land in the mirror and maintain per-release totals."""
    out_dir = out_dir or new_temp_path(spark, "archive-tally")
    run_available_now(
        track_archives(replay_table(spark, data_dir, "release_files", out_dir), out_dir)
    )
    return archive_tally(spark, out_dir).read()


def stream_sheet_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate sheet rows as editors submit them and maintain each sheet's six pass flags."""
    out_dir = out_dir or new_temp_path(spark, "sheet-flags")
    stream_df = replay_table(spark, data_dir, "sheet_rows", out_dir)
    run_available_now(
        track_sheet_flags(stream_df, rule_lookups(Tables(spark, data_dir)), out_dir)
    )
    return sheet_flags(spark, out_dir).read()
