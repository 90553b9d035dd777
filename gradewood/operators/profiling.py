"""Data profiling and summary statistics for samples before training."""

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.functions.samples import (
    is_complete,
    has_valid_grade,
    index_to_name,
    row_count,
)
from gradewood.operators.cumulative import running_totals
from gradewood.operators.features import unpivot_features, with_label
from gradewood.schema import ANALYSIS_COLUMNS, FEATURES
from gradewood.sources.tables import create_local_df


def count_rows(samples: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Count rows, distinct samples, complete rows and usable rows per ``dataset``, even if empty.

    Distinct IDs are counted exactly with 64-bit bitmaps, so adjacent IDs share one shuffled row.
    """
    flagged = samples.withColumns(
        {"complete": is_complete(), "graded": has_valid_grade()}
    )
    aggregates = {
        "row_count": "count(*)",
        "sample_count": "bit_count(bit_or(shiftleft(1L, int(sample_id & 63))))",
        "complete_rows": "count_if(complete)",
        "usable_rows": "count_if(complete AND graded)",
    }
    bucket_counts = flagged.groupBy(
        "dataset", F.shiftright("sample_id", 6).alias("word")
    ).agg(*[F.expr(expr).alias(name) for name, expr in aggregates.items()])
    return (
        bucket_counts.unionByName(
            _build_dataset_names_df(samples, datasets), allowMissingColumns=True
        )
        .groupBy("dataset")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in aggregates])
    )


def label_distribution(samples: DataFrame, group_col: str) -> DataFrame:
    """Compute the ``row_count`` and ``row_share`` of each label per group, including null labels."""
    counts = with_label(samples).groupBy(group_col, "label").agg(row_count())
    totals = counts.groupBy(group_col).agg(F.sum("row_count").alias("total"))
    shares = counts.join(totals, group_col).withColumn(
        "row_share", F.expr("row_count / total")
    )
    return shares.drop("total")


def profile_columns(samples: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Profile the missing, invalid, distinct and extreme values of each column per ``dataset``.

    Every statistic, including the exact distinct count, is derived from the value counts.
    """
    group_cols = ["dataset", "feature_no"]
    values = unpivot_features(samples, ["dataset"], ANALYSIS_COLUMNS)
    counts = values.groupBy(*group_cols, "value").agg(F.count("*").alias("n"))
    placeholders = _build_dataset_names_df(samples, datasets).selectExpr(
        "dataset",
        f"explode(sequence(0, {len(ANALYSIS_COLUMNS) - 1})) AS feature_no",
        "0L AS n",
    )
    aggregates = {
        "null_count": "sum(if(value IS NULL, n, 0))",
        "nan_count": "sum(if(isnan(value), n, 0))",
        "infinite_count": "sum(if(abs(value) = double('inf'), n, 0))",
        "finite_count": "sum(if(finite IS NULL, 0, n))",
        "distinct_count": "count(finite)",
        "min_value": "min(finite)",
        "max_value": "max(finite)",
        "mean": "try_divide(sum(finite * n), sum(if(finite IS NULL, 0, n)))",
    }
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("finite", F.expr("if(abs(value) < double('inf'), value, NULL)"))
        .groupBy(group_cols)
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()])
        .select(
            "dataset",
            index_to_name("feature_no", ANALYSIS_COLUMNS).alias("column_name"),
            *aggregates,
        )
    )


def profile_by_label(labelled_df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation and exact median per label and feature."""
    group_cols = ["label", "feature_no"]
    counts = (
        unpivot_features(labelled_df, ["label"])
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("n"))
        .withColumn("mass", F.expr("value * n"))
    )
    totals = running_totals(counts, group_cols, ["n", "mass"])
    sum_of_squares = (
        "if(count(*) = 1, 0, sum(n * pow(value - mass_total / n_total, 2)))"
    )
    lower_median = "min(if(2 * n_up_to >= n_total, value, NULL))"
    upper_median = "min(if(2 * n_up_to > n_total, value, NULL))"
    profile = totals.groupBy(group_cols).agg(
        F.expr("sum(n) AS row_count"),
        F.expr("sum(mass) / sum(n) AS mean"),
        F.expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS std"),
        F.expr(f"({lower_median} + {upper_median}) / 2 AS median_value"),
    )
    feature = index_to_name("feature_no").alias("feature")
    return profile.select("label", feature, "row_count", "mean", "std", "median_value")


def correlations(complete_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair, or null if either is constant.

    The first pass finds each column's mean and range, and the second sums values and products.
    Values are mean-centred to preserve precision for features such as density, whose spread is a
    thousandth of its magnitude. They are also scaled by a power of two so squares cannot overflow.
    """
    stats = complete_df.selectExpr(
        *[f"struct(min({c}), avg({c}), max({c}))" for c in columns]
    )
    centred = complete_df.selectExpr(
        *map(_shift_and_scale_expr, columns, stats.first())
    )
    sums = centred.selectExpr(
        "count(*) AS row_count",
        *[f"sum({name}) AS {name}" for name in columns],
        *[
            f"sum({a} * {b}) AS {a}__{b}"
            for a, b in combinations_with_replacement(columns, 2)
        ],
    ).first()

    def comoment(a: str, b: str) -> float:
        return (
            sums[f"{a}__{b}"] - sums[a] * sums[b] / sums.row_count
            if sums.row_count
            else 0.0
        )

    def correlation(a: str, b: str) -> float | None:
        if comoment(a, a) <= 0 or comoment(b, b) <= 0:
            return None
        coefficient = comoment(a, b) / comoment(a, a) ** 0.5 / comoment(b, b) ** 0.5
        return math.copysign(1, coefficient) if abs(coefficient) > 1 else coefficient

    return create_local_df(
        complete_df.sparkSession,
        [
            (a, b, sums.row_count, correlation(a, b))
            for a, b in combinations(columns, 2)
        ],
        "column_a string, column_b string, row_count bigint, correlation double",
    )


def bin_edges(
    complete_df: DataFrame, num_bins: int, rank_error: float = 0.0005
) -> DataFrame:
    """Compute equal-frequency bin edges for each feature using mergeable quantile sketches."""
    quantiles = [edge_no / num_bins for edge_no in range(1, num_bins)]
    edges = complete_df.approxQuantile(list(FEATURES), quantiles, rank_error)
    total_rows = complete_df.count()
    return create_local_df(
        complete_df.sparkSession,
        [
            (feature, edge_no, edge, total_rows)
            for feature, feature_edges in zip(FEATURES, edges)
            for edge_no, edge in enumerate(feature_edges, start=1)
        ],
        "feature string, edge_no int, edge double, row_count bigint",
    )


def _shift_and_scale_expr(name: str, figures: Sequence[float]) -> str:
    low, mean, high = figures
    if low == high:
        return f"0D AS {name}"
    scale = math.ldexp(0.5, math.frexp(max(-low, high))[1])
    shift = mean / scale if math.isfinite(mean) else (low / scale + high / scale) / 2
    return f"{name} / double('{scale}') - double('{shift}') AS {name}"


def _build_dataset_names_df(samples: DataFrame, datasets: Sequence[str]) -> DataFrame:
    single_row_df = samples.sparkSession.range(0, 1, 1, 1)
    return single_row_df.select(F.explode(F.lit(list(datasets))).alias("dataset"))
