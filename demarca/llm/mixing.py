"""Mix data sources to target weights with exact token counts.

Each source gets a token budget, where a token is a word, and is repeated for as many full epochs as
fit in that budget. For the final partial epoch, its documents are ordered pseudo-randomly, and
distributed prefix sums of their sizes locate the document and word that exhaust the budget. This
*cutoff* is one row per source. Comparing a document's sampling hash with it determines how much of
the document is sampled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.llm.prefix_sums import with_prefix_sums
from demarca.llm.rows import repartition_for_write
from demarca.llm.texts import WHITE_SPACE
from demarca.operators.balance import broadcast_join_if_small
from demarca.workspace import scratch_table

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = f"[^{WHITE_SPACE}]+"
_WORD_END = f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])"


@dataclass(frozen=True)
class MixPlan:
    """The result of ``plan_mix``, available as sampling statistics or as the mixed documents."""

    docs: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def account(self) -> DataFrame:
        """Return each document's size, source size and target, and words sampled (``taken``)."""
        return broadcast_join_if_small(self.sizes, self.cuts, "source_key").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "epochs * size + CASE WHEN lot < cut_lot THEN size"
            " WHEN lot = cut_lot THEN least(size, cut_words) ELSE 0 END AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows, with all columns, once per epoch in which they are sampled.

        The document at a source's cutoff is truncated after the last word within the budget.
        """
        keyed_df = self.docs.select(
            _source_key(), _sampling_hash(self.seed), F.struct("*").alias("row")
        )
        is_cutoff = "lot = cut_lot AND cut_words > 0"
        n_copies = f"int(epochs) + int(coalesce(lot < cut_lot OR {is_cutoff}, false))"
        exploded_df = broadcast_join_if_small(
            keyed_df, self.cuts, "source_key"
        ).selectExpr(
            "*", f"posexplode(array_repeat(true, {n_copies})) AS (epoch, is_taken)"
        )
        truncated_text = F.array_join(
            F.slice(F.split("row.text", _WORD_END), 1, F.col("cut_words")), ""
        )
        text = F.when(
            F.expr(f"epoch = epochs AND {is_cutoff}"), truncated_text
        ).otherwise(F.col("row.text"))
        return exploded_df.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``total_share`` times the word count of ``docs`` across sources by weight.

    ``weights`` is either a mapping from source to weight, where missing sources get zero, or a list
    assigned round-robin to the sources in code point order. Each source is capped at ``max_epochs``
    epochs, and any shortfall is redistributed to the others by weight. The mix contains each
    source's target, rounded to a whole word. It depends on ``seed`` and the rows, but not on their
    partitioning.

    A null source is treated as a separate source and sorts last. A null text has no words, and a
    null id is treated like any other id. Duplicate rows are all counted and sampled identically: at
    the cutoff, they split the remaining budget equally, rounded down. Texts are counted in full
    regardless of length. Other columns are ignored, and empty input produces an empty mix.
    """
    size = (
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    word_counts_df = docs.select(
        "doc_id", "source", _source_key(), _sampling_hash(seed), size
    )
    sizes_df = scratch_table(repartition_for_write(word_counts_df))
    sources_df = sizes_df.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets_df = _with_targets(
        scratch_table(_with_weights(sources_df, weights)), total_share, max_epochs
    )
    budgets_df = scratch_table(
        targets_df.selectExpr(
            "source_key",
            "source_size",
            "target",
            "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS rest",
        )
    )
    return MixPlan(
        docs,
        sizes_df,
        budgets_df.join(
            _find_epoch_cutoffs(sizes_df, budgets_df), "source_key", "left"
        ),
        seed,
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.to_json(F.array("source")).alias("source_key")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        lookup = F.create_map(
            *(F.lit(value) for item in source_weights.items() for value in item)
        )
        weight = F.nvl2(
            "source", lookup[F.col("source")], F.lit(float(weights.get(None, 0)))
        )
        return sources_df.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    flagged_df = sources_df.withColumn("is_null", F.isnull("source"))
    ranked_df = with_prefix_sums(flagged_df, ["is_null", "source"], {"rank": F.lit(1)})
    weight_cycle = F.lit([float(weight) for weight in weights])
    return ranked_df.select(
        *sources_df.columns, weight_cycle[F.col("rank") % len(weights)].alias("weight")
    )


def _with_targets(
    sources_df: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target``: the source's weight times a common scale factor, limited to its cap.

    Uses water-filling: sources saturate in order of cap / weight. For each source, assume that all
    preceding sources are capped and the others share the remaining budget. The resulting scale is
    never too high and is exact for the first uncapped source, so the maximum is the true scale.
    """
    total_size, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    cumulative_df = with_prefix_sums(
        sources_df.filter(weight > 0).withColumn("full_at", cap / weight),
        ["full_at", "source_key"],
        {"caps_before": cap, "weights_before": weight},
    )
    remaining_words = F.lit(total_share * (total_size or 0)) - F.col("caps_before")
    remaining_weight = F.greatest(F.lit(total_weight) - F.col("weights_before"), weight)
    scale = (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources_df.withColumn("target", F.least(cap.cast("double"), weight * scale))


def _find_epoch_cutoffs(sizes_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Find the cutoff of each source's final partial epoch, omitting sources without one."""
    hash_sizes_df = sizes_df.groupBy("source_key", "lot").agg(
        F.sum("size").alias("size"), F.count("*").alias("n_rows")
    )
    cumulative_df = with_prefix_sums(
        hash_sizes_df, ["lot"], {"before": F.col("size")}, ["source_key"]
    )
    return (
        broadcast_join_if_small(
            cumulative_df, budgets_df.select("source_key", "rest"), "source_key"
        )
        .filter("before < rest AND rest <= before + size")
        .selectExpr(
            "source_key",
            "lot AS cut_lot",
            "int((rest - before) DIV n_rows) AS cut_words",
        )
    )
