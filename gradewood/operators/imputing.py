"""Impute missing feature values so that a forest can score incomplete samples."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.functions.samples import is_complete, is_finite
from gradewood.operators.cumulative import running_totals
from gradewood.operators.features import unpivot_features
from gradewood.schema import FEATURES


def lower_medians(samples: DataFrame) -> dict[str, float]:
    """Return the exact lower median of each feature's finite values, omitting features with none."""
    values = unpivot_features(samples, []).filter(is_finite(F.col("value")))
    counts = values.groupBy("feature_no", "value").agg(F.count("*").alias("n"))
    upper_half = running_totals(counts, ["feature_no"], ["n"]).filter(
        "2 * n_up_to >= n_total"
    )
    medians = upper_half.groupBy("feature_no").agg(F.min("value")).collect()
    return {FEATURES[feature_no]: median for feature_no, median in medians}


def impute(samples: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace null, NaN and infinite feature values, and count them in ``filled_count``.

    Invalid values become null if their feature has no fill value.
    """
    invalid_flags = {name: ~is_complete([name]) for name in FEATURES}
    imputed_cols = {
        n: F.when(flag, fill_values.get(n)).otherwise(F.col(n))
        for n, flag in invalid_flags.items()
    }
    counted = samples.withColumn(
        "filled_count", sum(flag.cast("int") for flag in invalid_flags.values())
    )
    return counted.withColumns(imputed_cols)
