"""Source mixing to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources. Siblings split their
parent's budget by weight, capped at each subtree's capacity. A node's shortfall is therefore redistributed
to its siblings first, and moves up a level only when they are all at capacity. Each leaf then contributes
full epochs plus one partial epoch, in an order determined by the seed.

Texts are never shuffled or sorted: the sampling plan is computed from token counts and gives each leaf a
cutoff for its last epoch. Implemented entirely with Spark expressions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.frames import (
    WORD_REGEX,
    text_or_empty,
    unique_column_name,
    with_lookup_row,
)
from moodline.plans.columns import with_once
from moodline.plans.joins import scalar_aggregate
from moodline.plans.workspace import Scratch, materialize

LEVELS = ("domain", "lang", "source")

# Cutoffs are refined by the first byte of the sampling hash, then the second, then the full hash. Each
# pass aggregates 256 uniform buckets per leaf, so only 1/65,536 of a leaf's token counts is ever sorted.
_SHIFTS = (56, 48, 0)


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    `domains` maps sources to domains; unlisted sources default to `other`. `weights` maps any of the
    `LEVELS` to relative sibling weights by name: the default weight is 1, and 0 excludes a subtree.
    The budget is `tokens` if set, otherwise the fraction `share` of the corpus's tokens. Each leaf is
    capped at `max_epochs` times its own token count.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not self.weights.keys() <= set(LEVELS):
            raise ValueError(f"Weights are given by level: {', '.join(LEVELS)}.")
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if min(self.tokens or 0, self.share, self.max_epochs, *weights) < 0:
            raise ValueError("Weights, the budget and max_epochs cannot be negative.")

    def path(self) -> list[Column]:
        """Return one column per hierarchy level. A null language or source becomes an empty string."""
        lang, source = (
            F.coalesce(F.col(name).cast("string"), F.lit("")) for name in LEVELS[1:]
        )
        columns = _lookup_or_default(source, self.domains, "other"), lang, source
        return [column.alias(level) for column, level in zip(columns, LEVELS)]

    def weight(self, level: str) -> Column:
        weights = {
            name: float(weight) for name, weight in self.weights.get(level, {}).items()
        }
        return _lookup_or_default(F.col(level), weights, 1.0)


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding `domain`, `n_tokens`, `epoch` (0-based) and `draw`.

    Requires the columns `doc_id`, `text`, `lang` and `source`. `token_count` defaults to the word count of
    the full text. Within a leaf, each epoch is ordered by `draw`, a hash of the seed, epoch, id and text,
    so the result is deterministic across partitionings and retries. Documents are never split or
    truncated: each leaf contributes the prefix of that order whose token count is closest to its budget.

    Documents with no tokens, such as null texts, are never sampled. Rows with the same id and text,
    including null ids, share a hash and are sampled or dropped together. Empty input gives empty output.
    A null language or source is treated as an empty string. Input columns with the same name as an output
    column are overwritten; all others are preserved.
    """
    if token_count is None:
        token_count = F.regexp_count(text_or_empty(), F.lit(WORD_REGEX))
    n_tokens = F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens")
    leaf_key = F.xxhash64(*config.path())
    doc_hash = F.xxhash64("doc_id", "text")
    with Scratch() as scratch:
        counts_df = scratch.keep(
            docs.select(*config.path(), doc_hash.alias("identity"), n_tokens)
        )
        budgets_df = scratch.keep(plan_budgets(counts_df, config))
        cutoffs_df = materialize(
            _compute_sampling_cutoffs(counts_df, budgets_df, config.seed, scratch)
        )

    plan_col = unique_column_name()
    doc_col = unique_column_name()
    epoch_col = unique_column_name()
    plan, doc = F.col(plan_col), F.col(doc_col)
    joined_df = with_once(
        with_lookup_row(docs, plan_col, leaf_key, cutoffs_df),
        doc_col,
        F.struct(doc_hash.alias("identity"), n_tokens),
    )
    in_last_epoch = (
        _sampling_hash(config.seed, plan.whole_epochs, doc.identity) <= plan.last_draw
    )
    n_epochs = plan.whole_epochs + F.when(in_last_epoch, 1).otherwise(0)
    output_columns = {
        "domain": config.path()[0],
        "n_tokens": doc.n_tokens,
        "epoch": F.col(epoch_col),
        "draw": _sampling_hash(config.seed, F.col(epoch_col), doc.identity),
    }
    return (
        joined_df.filter((n_epochs > 0) & (doc.n_tokens > 0))
        .withColumn(
            epoch_col, F.explode(F.sequence(F.lit(0).cast("long"), n_epochs - 1))
        )
        .withColumns(output_columns)
        .drop(plan_col, doc_col, epoch_col)
    )


def plan_budgets(counts_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's `available` tokens and integer `budget` from the `LEVELS` and `n_tokens` columns."""
    leaves_df = counts_df.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("available"))
    is_included = F.least(*map(config.weight, LEVELS)) > 0
    capacity = F.when(
        is_included, F.floor(F.col("available") * config.max_epochs)
    ).otherwise(0)
    leaves_df = materialize(leaves_df.withColumn("capacity", capacity))

    default_budget = F.floor(
        scalar_aggregate(leaves_df, F.sum("available")) * config.share
    )
    budgets_df = None
    for depth, level in enumerate(LEVELS):
        parent_cols = list(LEVELS[:depth])
        nodes_df = leaves_df.groupBy(*parent_cols, level).agg(
            *(F.sum(c).alias(c) for c in ("available", "capacity"))
        )
        if budgets_df is None:
            nodes_df = nodes_df.withColumn(
                "budget",
                default_budget if config.tokens is None else F.lit(config.tokens),
            )
        else:
            nodes_df = nodes_df.join(
                budgets_df.select(*parent_cols, "budget"), parent_cols
            )
        budgets_df = _allocate_sibling_budgets(
            nodes_df.withColumn("weight", config.weight(level)), parent_cols, level
        )
    return budgets_df


def _allocate_sibling_budgets(
    nodes_df: DataFrame, parent_cols: list[str], level: str
) -> DataFrame:
    """Split the parent's `budget` by water-filling, giving each sibling `min(capacity, rate * weight)`.

    Siblings saturate in order of capacity / weight. For each sibling, assuming that all earlier ones are
    saturated gives a lower bound on the rate, and the maximum of these bounds is the rate. Running totals
    are rounded instead of individual shares, so that the integer budgets sum exactly.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    sibling_window = Window.partitionBy(*parent_cols)
    ordered_window = sibling_window.orderBy(F.try_divide(capacity, weight), level)
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining = F.col("budget") - (F.sum(capacity).over(cumulative_window) - capacity)
    rate_bound = F.try_divide(
        remaining,
        F.sum(weight).over(ordered_window.rowsBetween(0, Window.unboundedFollowing)),
    )
    return (
        nodes_df.withColumn("bound", rate_bound)
        .withColumn(
            "share", F.least(capacity, weight * F.max("bound").over(sibling_window))
        )
        .withColumn(
            "reached", F.round(F.sum("share").over(cumulative_window)).cast("long")
        )
        .withColumn(
            "budget",
            F.col("reached") - F.lag("reached", default=0).over(ordered_window),
        )
        .select(*parent_cols, level, "available", "budget")
    )


def _compute_sampling_cutoffs(
    counts_df: DataFrame, budgets_df: DataFrame, seed: int, scratch: Scratch
) -> DataFrame:
    """Return `whole_epochs` and the partial epoch's hash cutoff `last_draw` (null if none) for each `leaf`."""
    leaf_key = F.xxhash64(*LEVELS)
    remaining = F.col("rest")
    n_tokens = F.col("n_tokens")
    quotas_df = budgets_df.filter(F.col("budget") > 0).select(
        leaf_key.alias("leaf"),
        F.expr("budget div available").alias("whole_epochs"),
        (F.col("budget") % F.col("available")).alias("rest"),
    )
    sample_hash = _sampling_hash(seed, F.col("cut.whole_epochs"), F.col("identity"))
    preceding_tokens = (
        F.sum(n_tokens).over(Window.partitionBy("leaf").orderBy("bucket")) - n_tokens
    )
    cutoffs_df, is_candidate = quotas_df, n_tokens > 0
    for shift in _SHIFTS:
        cutoffs_df = scratch.keep(
            with_lookup_row(counts_df, "cut", leaf_key, cutoffs_df)
            .filter(is_candidate)
            .groupBy(
                "cut.leaf",
                "cut.whole_epochs",
                "cut.rest",
                F.shiftright(sample_hash, shift).alias("bucket"),
            )
            .agg(F.sum(n_tokens).alias("n_tokens"))
            .withColumn("rest", remaining - preceding_tokens)
            .filter(remaining.between(1, n_tokens))
        )
        is_candidate = F.shiftright(sample_hash, shift) == F.col("cut.bucket")
    last_draw = F.try_subtract("bucket", (n_tokens > 2 * remaining).cast("long")).alias(
        "last_draw"
    )
    return quotas_df.drop("rest").join(
        cutoffs_df.select("leaf", last_draw), "leaf", "left"
    )


def _sampling_hash(seed: int, epoch: Column, doc_hash: Column) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), epoch, doc_hash)


def _lookup_or_default(key: Column, mapping: Mapping, default) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))
