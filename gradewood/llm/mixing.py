"""Mix a corpus to target weights using hierarchical token budgets, without Python UDFs.

Columns such as domain, language and source assign each document to a leaf of a tree, and the
budget is allocated top-down by weight. A node's capacity is ``max_epochs`` times its token count.
Any shortfall is redistributed to its siblings first, and only then to its parent's siblings.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewood.cluster import can_broadcast
from gradewood.llm.columns import (
    WORD_PATTERN,
    text_or_empty,
    unique_column_name,
    enrich_from_lookup,
    with_struct_fields,
)
from gradewood.llm.scratch import Scratch


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree: a column and the relative weights of its values among siblings.

    Attributes:
        default: the weight for null and unlisted values. A weight of 0 excludes the value.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError("Weights must be finite and not negative.")

    def weight_of(self, value: Column) -> Column:
        cases = [
            F.when(value == name, float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for corpus mixing.

    Attributes:
        levels: the levels of the hierarchy, ordered from root to leaf.
        total_tokens: the target token count; defaults to the corpus size. The mix is smaller only
            if ``max_epochs`` passes over all leaves with positive weight cannot reach the target.
        max_epochs: the maximum number of times a document can be sampled.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 42

    def __post_init__(self):
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "A recipe needs a level, an epoch and a size that is not negative."
            )


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Fill each leaf's token budget exactly by taking a prefix of its shuffled epochs.

    The order within an epoch depends only on the seed, the epoch, and each document's ``doc_id``
    and token count. Only the last document of a leaf can be truncated.

    Returns one row per selected document and epoch: the input columns, ``n_tokens``, ``epoch``
    (zero-based), ``draw`` (the sort key within the epoch) and ``n_taken`` (the number of leading
    tokens included in the mix). Existing columns with these names are replaced. Null is a distinct
    value at every level. Documents without tokens, such as null and empty texts, are never
    selected, and empty input produces empty output. Rows with the same id and token count,
    including null ids, are selected together; at the cutoff they split the remaining budget
    equally, rounded down.

    Args:
        tokens: the token count of each document; defaults to the word count of ``text``.
    """
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    path = F.array(*[F.col(level.column).cast("string") for level in config.levels])
    docs = docs.withColumn("n_tokens", tokens.cast("bigint"))
    with Scratch(docs.sparkSession, "mix") as scratch:
        sizes = scratch.table(docs.select(path.alias("path"), "doc_id", "n_tokens"))
        sizes = sizes.filter("n_tokens > 0")
        leaves = sizes.groupBy("path").agg(
            F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")
        )
        leaves = scratch.table(leaves)
        join_hint = F.broadcast if can_broadcast(leaves) else lambda df: df
        budgets = leaves.join(plan_budgets(leaves, config), "path").selectExpr(
            "path",
            "docs",
            "budget DIV tokens AS whole_epochs",
            "budget % tokens AS rest",
        )
        budgets = scratch.table(budgets)
        cutoffs = _find_epoch_cutoffs(
            sizes.join(join_hint(budgets), "path"), config.seed, join_hint
        )
        plan = scratch.result(
            budgets.join(cutoffs, "path", "left").withColumnRenamed("path", "key")
        )

    epochs_col = unique_column_name(docs, "picks")
    enriched = enrich_from_lookup(
        docs,
        path,
        join_hint(plan),
        lambda leaf: F.struct(_selected_epochs(leaf, config.seed).alias(epochs_col)),
    )
    return with_struct_fields(enriched, F.explode(epochs_col)).drop(epochs_col)


def plan_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each leaf's integer token ``budget`` from its ``path`` and ``tokens``.

    Leaves with a zero weight at any level are excluded.
    """
    weights = [
        level.weight_of(F.col("path")[i]) for i, level in enumerate(config.levels)
    ]
    included = reduce(and_, [weight > 0 for weight in weights])
    leaves = leaves.withColumn(
        "capacity", F.when(included, F.col("tokens") * config.max_epochs)
    )
    target_tokens = (
        F.sum("tokens") if config.total_tokens is None else F.lit(config.total_tokens)
    )
    budgets = leaves.agg(F.least(target_tokens, F.sum("capacity")).alias("budget"))
    budgets = budgets.withColumn("path", F.array().cast("array<string>"))
    for depth, weight in enumerate(weights):
        nodes = leaves.filter(included).groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        )
        nodes = nodes.agg(F.sum("capacity").alias("capacity")).withColumn(
            "weight", weight
        )
        # Each parent row shares its children's window partition, with a budget and a null weight.
        combined = nodes.unionByName(budgets, allowMissingColumns=True)
        budgets = _allocate_sibling_budgets(
            combined.withColumn("parent", F.slice("path", 1, depth))
        )
    return budgets


def _allocate_sibling_budgets(df: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, capped at their capacities."""
    siblings = Window.partitionBy("parent")
    by_ratio_asc = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    preceding = by_ratio_asc.rowsBetween(Window.unboundedPreceding, -1)
    by_ratio_desc = siblings.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    nodes = df.withColumn("budget", F.max("budget").over(siblings)).filter("weight > 0")
    nodes = nodes.withColumns(
        {
            "left": F.col("budget")
            - F.coalesce(F.sum("capacity").over(preceding), F.lit(0)),
            "weight_left": F.sum("weight").over(by_ratio_desc),
        }
    )
    # A node is capped ("short") if its share of the remaining budget reaches its capacity.
    nodes = nodes.withColumn(
        "short", F.expr("capacity <= left * (weight / weight_left)")
    )
    uncapped_budget, uncapped_weight = (
        F.max(F.when(~F.col("short"), F.col(name))).over(siblings)
        for name in ("left", "weight_left")
    )
    # Round running totals rather than individual shares so that the shares sum to the budget.
    running_total = F.round(uncapped_budget * (F.col("weight_left") / uncapped_weight))
    nodes = nodes.withColumn(
        "up_to", F.when(~F.col("short"), running_total.cast("bigint"))
    )
    share = F.col("up_to") - F.lag("up_to", 1, 0).over(by_ratio_desc)
    return nodes.select("path", F.least("capacity", share).alias("budget"))


def _find_epoch_cutoffs(sizes: DataFrame, seed: int, shared: Callable) -> DataFrame:
    """Find the shuffle key at which each leaf's last epoch ends, and the tokens taken there.

    A leaf's n documents are aggregated into about sqrt(n) key ranges, and only the range that
    exhausts the budget is searched, so no task sorts more than about sqrt(n) rows per leaf.
    """
    bits = F.greatest(F.ceil(F.log2("docs") / 2), F.lit(1)).cast("int")
    keyed = sizes.withColumn("draw", _shuffle_key(seed, F.col("whole_epochs")))
    keyed = keyed.withColumn(
        "range", F.call_function("shiftright", F.col("draw"), 64 - bits)
    )
    last_range = _find_budget_boundary(keyed, "range").select("path", "range", "rest")
    boundary_docs = keyed.drop("rest").join(shared(last_range), ["path", "range"])
    return _find_budget_boundary(boundary_docs, "draw").selectExpr(
        "path", "draw AS last_draw", "rest DIV docs AS last_taken"
    )


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    totals = df.groupBy("path", "rest", order_col).agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")
    )
    offset = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("tokens")
    return totals.withColumn("rest", F.col("rest") - offset).filter(
        "rest > 0 AND rest <= tokens"
    )


def _shuffle_key(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, "doc_id", "n_tokens")


def _selected_epochs(leaf: Column, seed: int) -> Column:
    """Return an array with one struct for each epoch in which the document is selected."""

    def build_selection(epoch: Column) -> Column:
        key = _shuffle_key(seed, epoch)
        is_full = (epoch < leaf["whole_epochs"]) | (key < leaf["last_draw"])
        taken = F.when(is_full, F.col("n_tokens")).when(
            key == leaf["last_draw"], leaf["last_taken"]
        )
        return F.struct(epoch.alias("epoch"), key.alias("draw"), taken.alias("n_taken"))

    epochs = F.sequence(F.lit(0).cast("bigint"), leaf["whole_epochs"])
    return F.filter(F.transform(epochs, build_selection), lambda x: x["n_taken"] > 0)
