"""Link health derived from the probe log. Probes are heavily skewed towards a few license URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.functions.statuses import is_ok
from demarca.functions.text import ascii_lower
from demarca.operators.balance import skew_join
from demarca.operators.timeline import with_running_aggregates
from demarca.workspace import scratch_table

PROBE_ORDER = ["checked_at", "probe_id"]
# The flag is null for events, so as-of query rows sort after events with the same timestamp.
_AS_OF_ORDER = ["checked_at", "is_question"]
# Releases with at most this many as-of timestamps always use the as-of join strategy.
MAX_AS_OF_TIMESTAMPS = 32


def probe() -> Column:
    """Return the probe as a struct that sorts chronologically."""
    return F.struct(*PROBE_ORDER, "http_status")


def host() -> Column:
    """Extract the lowercase host from ``url`` without the port; empty if it is not a URL."""
    return ascii_lower(F.regexp_extract("url", "://([^/:?#]*)", 1))


def deduplicate_probes(probes: DataFrame) -> DataFrame:
    return probes.select("url", *PROBE_ORDER, "http_status").distinct()


def link_status(probes: DataFrame) -> DataFrame:
    """Return each URL's latest probe, its status and the last success time. Supports streaming."""
    last_ok = F.max(F.when(is_ok(), F.col("checked_at"))).alias("last_ok_at")
    return (
        probes.groupBy("url")
        .agg(F.max(probe()).alias("latest"), last_ok)
        .select(
            "url",
            "latest.probe_id",
            "latest.checked_at",
            "latest.http_status",
            is_ok("latest.http_status").alias("link_ok"),
            "last_ok_at",
        )
    )


def find_outages(probes: DataFrame) -> DataFrame:
    """Group each URL's consecutive failed probes into outages, keyed by the next success."""
    next_success = {"recovery": (F.min, F.when(is_ok(), F.struct(*PROBE_ORDER)))}
    timeline = with_running_aggregates(
        deduplicate_probes(probes),
        "url",
        PROBE_ORDER,
        next_success,
        future=True,
        times_like=probes,
    )
    return (
        timeline.filter(~is_ok())
        .groupBy("url", "recovery")
        .agg(
            F.min(probe()).alias("first"),
            F.max(probe()).alias("last"),
            F.count("*").alias("n"),
        )
        .selectExpr(
            "first.probe_id AS first_probe_id",
            "url",
            "first.checked_at AS started_at",
            "last.checked_at AS last_failed_at",
            "last.http_status AS last_status",
            "n AS n_probes",
            "recovery.checked_at AS recovered_at",
        )
    )


def link_counts_as_of(
    as_of_times: DataFrame,
    links: DataFrame,
    probes: DataFrame,
    max_timestamps: int = MAX_AS_OF_TIMESTAMPS,
) -> DataFrame:
    """Count the total, probed and working links per ``release_id`` as of each ``moment``.

    Each link uses the cheaper of two strategies: an as-of join at each of the release's timestamps,
    or a running sum of its state changes. The join produces too many rows for releases with many
    timestamps, and the running sum does so for frequently probed URLs.
    """
    as_of_times = as_of_times.select("release_id", "moment").distinct()
    timestamp_counts = as_of_times.groupBy("release_id").agg(
        F.count("*").alias("n_moments")
    )
    links = scratch_table(skew_join(links.distinct(), timestamp_counts, "release_id"))
    if links.filter(f"n_moments > {max_timestamps}").isEmpty():
        partial_counts = _counts_by_as_of_join(as_of_times, links, probes)
    else:
        probe_counts = probes.groupBy("url").agg(F.count("*").alias("n_probes"))
        probed_links = skew_join(links, probe_counts, "url")
        use_running_sum = F.expr(f"n_moments > greatest(n_probes, {max_timestamps})")
        partial_counts = _counts_by_as_of_join(
            as_of_times, probed_links.filter(~use_running_sum), probes
        ).unionByName(
            _counts_by_running_sum(
                as_of_times, probed_links.filter(use_running_sum), probes
            )
        )
    key_cols = ["release_id", "moment"]
    count_cols = ["n_probed", "n_ok"]
    totals = (
        partial_counts.groupBy(*key_cols).sum(*count_cols).toDF(*key_cols, *count_cols)
    )
    link_counts = links.groupBy("release_id").agg(F.count("*").alias("n_links"))
    return (
        skew_join(as_of_times, link_counts, "release_id", "left")
        .join(totals, key_cols, "left")
        .fillna(0)
    )


def _union_as_of_rows(events: DataFrame, as_of_rows: DataFrame) -> DataFrame:
    """Union the events with as-of query rows, using ``moment`` as their event time."""
    query_rows = as_of_rows.selectExpr(
        "*", "moment AS checked_at", "true AS is_question"
    )
    return events.unionByName(query_rows, allowMissingColumns=True)


def _counts_by_as_of_join(
    as_of_times: DataFrame, links: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return one row per link and timestamp, based on the URL's latest probe as of that time."""
    as_of_rows = skew_join(links.select("release_id", "url"), as_of_times, "release_id")
    events = _union_as_of_rows(deduplicate_probes(probes), as_of_rows)
    timestamps = probes.select("checked_at").union(as_of_times.select("moment"))
    latest_probe = {"latest": (F.max, F.when(F.isnull("is_question"), probe()))}
    timeline = with_running_aggregates(
        events, "url", _AS_OF_ORDER, latest_probe, times_like=timestamps
    )
    return timeline.filter("is_question AND latest IS NOT NULL").select(
        "release_id",
        "moment",
        F.lit(1).alias("n_probed"),
        is_ok("latest.http_status").cast("int").alias("n_ok"),
    )


def _counts_by_running_sum(
    as_of_times: DataFrame, links: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return one row per release and timestamp with the running sum of link state changes."""
    previous_probe = {"previous": (F.max, probe())}
    changes = (
        with_running_aggregates(
            deduplicate_probes(probes),
            "url",
            PROBE_ORDER,
            previous_probe,
            times_like=probes,
        )
        .withColumn("newly_probed", F.isnull("previous").cast("int"))
        .withColumn(
            "newly_ok", is_ok().cast("int") - is_ok("previous.http_status").cast("int")
        )
        .filter("newly_probed != 0 OR newly_ok != 0")
    )
    changes = skew_join(links.select("release_id", "url"), changes, "url")
    events = scratch_table(_union_as_of_rows(changes, as_of_times))
    running_sums = {
        "n_probed": (F.sum, F.col("newly_probed")),
        "n_ok": (F.sum, F.col("newly_ok")),
    }
    timeline = with_running_aggregates(events, "release_id", _AS_OF_ORDER, running_sums)
    return timeline.filter("is_question").select("release_id", "moment", *running_sums)
