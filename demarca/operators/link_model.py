"""Predict the probability that a link fails its next probe.

The model is a table of failure rates at increasing granularity: overall, by previous status, then
also by the URL's historical failure rate bucket, and then also by host. Each rate is smoothed
towards its parent group's rate with a pseudocount of ``PRIOR_WEIGHT``, so a rare status or unseen
host falls back to the coarser estimate. Training only aggregates counts, so it takes a single pass
over the probes and is deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.functions.statuses import is_ok
from demarca.operators.balance import skew_join
from demarca.operators.links import PROBE_ORDER, deduplicate_probes, host, probe
from demarca.operators.timeline import with_running_aggregates

MODEL_FEATURES = ("last_status", "record", "host")
PRIOR_WEIGHT = 20
_RECORD_CLASSES = 4


def with_model_features(probes: DataFrame) -> DataFrame:
    """Return each distinct probe with its ``failed`` label and pre-probe features (``traits``)."""
    history_aggs = {
        "previous": (F.max, probe()),
        "n_before": (F.sum, F.lit(1)),
        "n_failed_before": (F.sum, (~is_ok()).cast("int")),
    }
    feature_cols = {
        "last_status": F.expr(
            "nvl2(previous, string(zeroifnull(previous.http_status)), 'new')"
        ),
        "record": F.expr(
            f"string({_RECORD_CLASSES} * n_failed_before DIV (n_before + 2))"
        ),
        "host": host(),
    }
    with_history = with_running_aggregates(
        deduplicate_probes(probes), "url", PROBE_ORDER, history_aggs, times_like=probes
    )
    return with_history.select(
        "url",
        "probe_id",
        "n_before",
        (~is_ok()).alias("failed"),
        F.array(*(feature_cols[name] for name in MODEL_FEATURES)).alias("traits"),
    )


def train(examples: DataFrame) -> DataFrame:
    """Train the model by counting probes and failures per ``group``, a prefix of ``traits``."""
    leaf_counts = examples.groupBy("traits").agg(
        F.count("*").alias("n_probes"), F.count_if("failed").alias("n_failed")
    )
    prefixes = (
        f"transform(sequence(0, {len(MODEL_FEATURES)}), n -> slice(traits, 1, n))"
    )
    return (
        leaf_counts.selectExpr(f"explode({prefixes}) AS group", "n_probes", "n_failed")
        .groupBy("group")
        .agg(F.sum("n_probes").alias("n_probes"), F.sum("n_failed").alias("n_failed"))
    )


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the prediction ``p_fail`` and the baseline ``p_constant`` (the training failure rate)."""
    scored = examples.withColumn("p_fail", F.lit(0.5))
    for depth in range(len(MODEL_FEATURES) + 1):
        with_group = scored.withColumn("group", F.slice("traits", 1, depth))
        scored = skew_join(
            with_group, model.filter(F.size("group") == depth), "group", "left"
        )
        if depth == 0:
            scored = scored.withColumn("p_constant", F.expr("n_failed / n_probes"))
        smoothed_rate = (
            f"(n_failed + {PRIOR_WEIGHT} * p_fail) / (n_probes + {PRIOR_WEIGHT})"
        )
        scored = scored.withColumn(
            "p_fail", F.expr(f"coalesce({smoothed_rate}, p_fail)")
        )
        scored = scored.drop(*model.columns)
    return scored


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the mean squared error (Brier score) of the model and of the constant baseline."""
    return scored.selectExpr(
        "count(*) AS n_probes",
        "count_if(failed) AS n_failed",
        "avg(pow(p_fail - int(failed), 2)) AS model_error",
        "avg(pow(p_constant - int(failed), 2)) AS constant_error",
    )
