"""Exact running totals over ordered groups of any size.

Medians, deciles, ROC AUC and split searches all count rows by distinct value and then take a
cumulative sum of the counts. There are few groups and their cardinality is unbounded, so a plain
window could send a large part of the input to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradewood.sources.folders import materialise

# Groups known to have at most this many values are accumulated without range partitioning.
MAX_UNSLICED_VALUES = 500_000


def running_totals(
    counts: DataFrame,
    group_cols: Sequence[str],
    weights: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Compute cumulative weights over the distinct, ascending ``value`` of each non-null group.

    Adds ``<weight>_up_to`` (including the current row), ``<weight>_total``, the ``next_value``
    in the group and the row's ``slice_no``.

    Args:
        at_most: known upper bound on the values per group. A small bound skips the row count.
    """
    if at_most is None or at_most > MAX_UNSLICED_VALUES:
        counts = materialise(counts)
        if counts.count() > MAX_UNSLICED_VALUES:
            return _accumulate_in_slices(counts, group_cols, weights)
    return _accumulate(counts, group_cols, weights).withColumn("slice_no", F.lit(0))


def _accumulate_in_slices(
    counts: DataFrame, group_cols: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute running totals per range partition, then add the totals of preceding partitions."""
    # Range boundaries are sampled. Checkpointing keeps them stable across both uses and retries.
    partitioned = counts.repartitionByRange(*group_cols, "value")
    partitioned = materialise(
        partitioned.withColumn("slice_no", F.spark_partition_id())
    )
    slice_keys = [*group_cols, "slice_no"]
    slice_totals = partitioned.groupBy(slice_keys).agg(
        F.min("value").alias("value"),
        *[F.sum(weight).alias(weight) for weight in weights],
    )
    offsets = _accumulate(slice_totals, group_cols, weights).selectExpr(
        *slice_keys,
        "next_value AS next_slice_value",
        *[f"{weight}_up_to - {weight} AS {weight}_offset" for weight in weights],
        *[f"{weight}_total" for weight in weights],
    )
    window = Window.partitionBy(slice_keys).orderBy("value")
    local_cols = {
        f"{weight}_up_to": F.sum(weight).over(_cumulative_window(window))
        for weight in weights
    }
    local_cols["next_value"] = F.lead("value").over(window)
    global_cols = {f"{w}_up_to": F.expr(f"{w}_up_to + {w}_offset") for w in weights}
    global_cols["next_value"] = F.coalesce("next_value", "next_slice_value")
    joined = (
        partitioned.withColumns(local_cols)
        .join(offsets, slice_keys)
        .withColumns(global_cols)
    )
    return joined.drop("next_slice_value", *[f"{weight}_offset" for weight in weights])


def _accumulate(
    counts: DataFrame, group_cols: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("value")
    running_window = _cumulative_window(window)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {f"{weight}_up_to": F.sum(weight).over(running_window) for weight in weights}
        | {f"{weight}_total": F.sum(weight).over(full_window) for weight in weights}
        | {"next_value": F.lead("value").over(window)}
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
