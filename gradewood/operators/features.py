"""Convert raw samples to labelled, standardised feature vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.functions.draws import SEED, random_bucket
from gradewood.functions.samples import grade_to_label, is_complete, is_usable
from gradewood.functions.scaler import Scaler
from gradewood.schema import FEATURES

NUM_FOLDS = 3


def with_label(samples: DataFrame) -> DataFrame:
    """Add the ``label``: the grade truncated toward zero, or null if it cannot be converted."""
    return samples.withColumn("label", grade_to_label())


def filter_usable(samples: DataFrame) -> DataFrame:
    """Return the samples usable for training or evaluation, with their ``label`` added."""
    return with_label(samples.filter(is_usable()))


def with_fold(
    df: DataFrame, key_cols: Sequence[str], num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a pseudorandom ``fold`` determined by the key, regardless of partitioning or row order."""
    return df.withColumn("fold", random_bucket(key_cols, num_folds, seed).cast("int"))


def label_counts(labelled_df: DataFrame) -> dict[int, int]:
    """Count usable samples per label, in label order. There are at most ``MAX_CLASSES`` labels."""
    return dict(sorted(labelled_df.groupBy("label").count().collect()))


def assemble(
    samples: DataFrame, on_invalid: str = "skip", features: Sequence[str] = FEATURES
) -> DataFrame:
    """Combine the feature columns into an ``assembled_features`` array.

    A row with a null, NaN or infinite value is dropped (``skip``), fails the query (``error``)
    or is kept with nulls replaced by NaN (``keep``).
    """
    vector = F.array(*features)
    if on_invalid == "skip":
        samples = samples.filter(is_complete(features))
    elif on_invalid == "error":
        row_json = F.to_json(F.struct(*features), {"ignoreNullFields": "false"})
        error = F.raise_error(
            F.concat(F.lit("A reading is null, NaN or infinite: "), row_json)
        )
        vector = F.when(is_complete(features), vector).otherwise(error)
    elif on_invalid == "keep":
        vector = F.transform(
            vector, lambda value: F.coalesce(value, F.lit(float("nan")))
        )
    else:
        raise ValueError(
            f"on_invalid must be 'skip', 'error' or 'keep', not {on_invalid!r}."
        )
    return samples.withColumn("assembled_features", vector)


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot ``value_cols`` into ``feature_no`` and ``value``, keeping ``id_cols``."""
    return df.select(
        *id_cols, F.posexplode(F.array(*value_cols)).alias("feature_no", "value")
    )


def scaler_statistics(
    complete_df: DataFrame,
    group_cols: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute ``row_count``, ``mean`` and sample ``std`` per group and ``feature`` in one pass.

    A constant feature (min equals max) gets a ``std`` of exactly 0. Merging partial variances
    could leave a tiny nonzero value, and dividing by that would inflate the scaled values.
    """
    structs_sql = ", ".join(
        f"""struct('{name}' AS feature, {feature_no} AS feature_no, count({name}) AS row_count,
                avg({name}) AS mean, if(min({name}) = max({name}), 0, stddev({name})) AS std)"""
        for feature_no, name in enumerate(features)
    )
    statistics = complete_df.groupBy(*group_cols).agg(
        F.expr(f"array({structs_sql}) AS statistics")
    )
    return statistics.select(*group_cols, F.inline("statistics"))


def fit_scaler(complete_df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Fit a standard scaler. If the input is empty, the scaler maps every value to 0."""
    stats = {
        row.feature: row
        for row in scaler_statistics(complete_df, features=features).collect()
    }
    return Scaler(
        mean=tuple(stats[name].mean or 0.0 for name in features),
        std=tuple(stats[name].std or 0.0 for name in features),
    )


def standardise(
    df: DataFrame, scaler: Scaler, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Filter to complete rows and add ``features``, an array of their standardised values."""
    return df.filter(is_complete(features)).withColumn(
        "features", scaler.column(features)
    )


def out_of_fold_statistics(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Compute :func:`scaler_statistics` for the rows outside each ``fold`` in a single pass."""
    other_folds = f"explode(array_remove(sequence(0, {num_folds - 1}), fold)) AS fold"
    out_of_fold = df.selectExpr(other_folds, *FEATURES)
    # Null placeholder rows don't affect the statistics, but keep folds with no out-of-fold rows.
    all_folds = df.sparkSession.range(0, num_folds, 1, 1).selectExpr("int(id) AS fold")
    return scaler_statistics(
        out_of_fold.unionByName(all_folds, allowMissingColumns=True), ["fold"]
    )
