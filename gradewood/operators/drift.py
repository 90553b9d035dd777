"""Feature drift and outlier detection relative to the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewood.functions.samples import is_finite
from gradewood.operators.cumulative import running_totals
from gradewood.operators.features import unpivot_features
from gradewood.sources.folders import materialise

BINS = 10

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
_MIN_SHARE = 0.0001


def fit_decile_bins(training_df: DataFrame) -> DataFrame:
    """Return the exact decile ``edges`` and the ten bin ``shares``, one row per ``feature_no``.

    Edge k is the smallest finite value with at least k tenths of the values at or below it.
    """
    counts = (
        _finite_values(training_df)
        .groupBy("feature_no", "value")
        .agg(F.count("*").alias("n"))
    )
    totals = running_totals(counts, ["feature_no"], ["n"])

    def build_decile_sql(column: str) -> str:
        return ", ".join(
            f"min(if({BINS} * n_up_to >= {k} * n_total, {column}, NULL))"
            for k in range(1, BINS)
        )

    bins = totals.groupBy("feature_no").agg(
        F.expr(f"array({build_decile_sql('value')}) AS edges"),
        F.expr(f"array(0, {build_decile_sql('n_up_to')}, sum(n)) AS up_to"),
    )
    shares = f"transform(sequence(1, {BINS}), k -> (up_to[k] - up_to[k - 1]) / up_to[{BINS}])"
    return materialise(bins.selectExpr("feature_no", "edges", f"{shares} AS shares"))


def population_stability_index(
    samples: DataFrame, bins: DataFrame, period: Column
) -> DataFrame:
    """Compute ``value_count`` and ``stability_index`` per non-empty ``feature_no`` and ``period``."""
    broadcast_bins = F.broadcast(bins)  # Only one row per feature.
    bin_index = " + ".join(f"int(edges[{k}] < value)" for k in range(BINS - 1))
    bin_counts = ", ".join(f"sum(if(bin = {k}, n, 0))" for k in range(BINS))
    histograms = (
        _finite_values(
            samples.withColumn("period", period).dropna(subset="period"), "period"
        )
        .join(broadcast_bins.drop("shares"), "feature_no")
        .groupBy("feature_no", "period", F.expr(bin_index).alias("bin"))
        .agg(F.count("*").alias("n"))
        .groupBy("feature_no", "period")
        .agg(F.expr("sum(n) AS value_count"), F.expr(f"array({bin_counts}) AS counts"))
    )
    actual_shares = f"transform(counts, n -> greatest(n / value_count, {_MIN_SHARE}D))"
    expected_shares = f"transform(shares, share -> greatest(share, {_MIN_SHARE}D))"
    psi_terms = (
        f"zip_with({actual_shares}, {expected_shares}, (t, r) -> (t - r) * ln(t / r))"
    )
    return histograms.join(broadcast_bins.drop("edges"), "feature_no").selectExpr(
        "feature_no",
        "period",
        "value_count",
        f"aggregate({psi_terms}, 0D, (a, b) -> a + b) AS stability_index",
    )


def find_outliers(
    samples: DataFrame, bins: DataFrame, multiplier: float = 5
) -> DataFrame:
    """Find values more than ``multiplier`` interdecile ranges beyond the outer training deciles.

    Features with an interdecile range of zero are skipped.
    ``decimal_shift`` is the rounded log10 of the ratio of the value to the training median, which
    points to a misplaced decimal point or a wrong unit. It is null unless the ratio is positive.
    """
    low, median, high = (F.col("edges")[k] for k in (0, BINS // 2 - 1, BINS - 2))
    margin = multiplier * (high - low)
    value = F.col("value")
    broadcast_bounds = F.broadcast(  # At most one row per feature.
        bins.filter(low < high).select(
            "feature_no",
            (low - margin).alias("floor"),
            (high + margin).alias("ceiling"),
            median.alias("training_median"),
        )
    )
    decimal_shift = F.round(F.log10(F.try_divide(value, "training_median"))).try_cast(
        "int"
    )
    return (
        _finite_values(samples, "sample_id")
        .join(broadcast_bounds, "feature_no")
        .filter(~value.between(F.col("floor"), F.col("ceiling")))
        .select("sample_id", "feature_no", "value", "training_median")
        .distinct()
        .withColumn("decimal_shift", decimal_shift)
    )


def _finite_values(samples: DataFrame, *id_cols: str) -> DataFrame:
    return unpivot_features(samples, id_cols).filter(is_finite(F.col("value")))
