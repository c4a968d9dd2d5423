"""Jobs that select, prioritize and probe links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions.times import format_utc_date
from demarca.operators import link_model
from demarca.operators.links import link_status
from demarca.operators.sheets import extract_links, normalize_cells
from demarca.plans.inputs import current_rows
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables, fetched_probes_table
from demarca.sources.web import Fetch, final_status, probe_urls
from demarca.workspace import new_temp_path, scratch_table


def link_probe_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct URLs in the current sheets and whether each needs to be probed.

    A URL is ``fresh`` if its latest probe succeeded on the most recent day in the probe log. All
    others are ``unprobed``, ``failing`` or ``stale``.
    """
    tables = Tables(spark, data_dir)
    probes = tables["link_probes"]
    latest_probe_date = probes.agg(format_utc_date(F.max("checked_at"))).scalar()
    state = (
        F.when(F.isnull("link_ok"), "unprobed")
        .when(~F.col("link_ok"), "failing")
        .when(format_utc_date("checked_at") < latest_probe_date, "stale")
        .otherwise("fresh")
    )
    return (
        extract_links(current_rows(tables))
        .groupBy("url")
        .agg(
            F.count("*").alias("n_cells"),
            F.count_distinct("release_id").alias("n_releases"),
        )
        .join(link_status(probes), "url", "left")
        .select(
            "url",
            "n_cells",
            "n_releases",
            F.col("http_status").alias("last_status"),
            F.col("checked_at").alias("last_checked_at"),
            state.alias("state"),
        )
    )


def link_probe_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fetch: Fetch = final_status,
) -> DataFrame:
    """Fetch each distinct URL in all sheets once, following redirects, and return the new probes.

    New probes are appended to the ``link_probes`` table with IDs greater than all existing ones. If
    ``out_dir`` is the data directory, subsequent link validation uses them.
    """
    out_dir = out_dir or new_temp_path(spark, "probes")
    tables = Tables(spark, data_dir)
    probe_log = fetched_probes_table(spark, out_dir)
    existing_probes = (
        tables["link_probes"].union(probe_log.read())
        if probe_log.exists()
        else tables["link_probes"]
    )
    first_id = (existing_probes.agg(F.max("probe_id")).first()[0] or 0) + 1
    urls = extract_links(normalize_cells(tables["sheet_rows"])).select("url").distinct()
    probe_id = (F.monotonically_increasing_id() + first_id).alias("probe_id")
    probe_log.load(probe_urls(urls, fetch).select(probe_id, "*"))
    return probe_log.read().filter(F.col("probe_id") >= first_id)


def link_failure_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to predict which links will fail their next probe, so they can be prioritized.

    For URLs with multiple probes, the latest is held out of training and returned with its
    predicted failure probability ``p_fail``. Pass the ``model`` table to ``link_model.score`` to
    score later probes. ``model_error`` compares the holdout error with a constant baseline.
    """
    out_dir = out_dir or new_temp_path(spark, "link-model")
    probes = Tables(spark, data_dir)["link_probes"]
    latest_probes = link_status(probes).selectExpr("probe_id", "true AS is_latest")
    examples = scratch_table(
        link_model.with_model_features(probes)
        .join(latest_probes, "probe_id", "left")
        .withColumn("held_out", F.expr("is_latest IS TRUE AND n_before > 0"))
    )
    model = StoredTable(spark, f"{out_dir}/model")
    model.replace_all(link_model.train(examples.filter("NOT held_out")))
    predictions = scratch_table(
        link_model.score(examples.filter("held_out"), model.read())
    )
    StoredTable(spark, f"{out_dir}/model_error").replace_all(
        link_model.evaluate(predictions)
    )
    return predictions.select("url", "probe_id", "failed", "p_fail")
