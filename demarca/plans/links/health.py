"""Reports on link availability, outages and host health."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demarca.functions.statuses import is_ok
from demarca.functions.times import format_utc_month
from demarca.operators import links
from demarca.operators.balance import skew_join
from demarca.operators.sheets import extract_links
from demarca.plans.inputs import current_rows
from demarca.sources.tables import Tables


def link_status_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a release's links by status as of the time of each check request."""
    tables = Tables(spark, data_dir)
    requests = tables["check_requests"].withColumnRenamed("requested_at", "moment")
    counts = links.link_counts_as_of(
        requests, extract_links(current_rows(tables)), tables["link_probes"]
    )
    return skew_join(requests, counts, ["release_id", "moment"]).selectExpr(
        "request_id",
        "n_links",
        "n_ok",
        "n_probed - n_ok AS n_bad",
        "n_links - n_probed AS n_unprobed",
    )


def link_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each link's outage periods, to distinguish dead links from transient failures."""
    return links.find_outages(Tables(spark, data_dir)["link_probes"])


def host_link_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probe success rate and median response time per host and month.

    The median is exact. It is computed from a histogram of millisecond latencies, which avoids
    sorting all probes for a high-volume host in one partition.
    """
    group_keys = ["host", "month"]
    probes = Tables(spark, data_dir)["link_probes"]
    probes = probes.withColumns(
        {"host": links.host(), "month": format_utc_month("checked_at")}
    )
    url_counts = probes.groupBy(*group_keys).agg(
        F.count_distinct("url").alias("n_urls")
    )
    histogram = (
        probes.select(*group_keys, "probe_id", "http_status", "elapsed_ms")
        .distinct()
        .groupBy(*group_keys, "elapsed_ms")
        .agg(
            F.count("*").alias("n_probes"),
            F.count("elapsed_ms").alias("n_timed"),
            F.count_if(is_ok()).alias("n_ok"),
            F.count_if(F.isnull("http_status")).alias("n_no_response"),
        )
    )
    host_month_window = Window.partitionBy(*group_keys)
    cumulative_count = F.sum("n_timed").over(host_month_window.orderBy("elapsed_ms"))
    at_or_above_median = 2 * cumulative_count >= F.sum("n_timed").over(
        host_month_window
    )
    return (
        histogram.withColumn("past_half", at_or_above_median)
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("n_probes", "n_ok", "n_no_response")
            ),
            F.expr("min(IF(past_half, elapsed_ms, NULL)) AS median_ms"),
        )
        .join(url_counts, group_keys)
        .selectExpr(
            *group_keys,
            "n_probes",
            "n_urls",
            "n_ok",
            "n_no_response",
            "n_ok / n_probes AS ok_share",
            "median_ms",
        )
    )
