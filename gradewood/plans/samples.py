"""Queries that profile the samples and prepare them for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.functions.dates import utc_month
from gradewood.functions.samples import index_to_name
from gradewood.operators import drift, features, profiling, splits
from gradewood.operators.training import MAX_BINS
from gradewood.plans.inputs import read_usable_training
from gradewood.schema import FEATURES
from gradewood.sources.tables import DATASETS, read_all_samples, read_table


def label_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each test row's grade to an integer label, returning null if the cast fails.

    Grades are truncated toward zero, not rounded. Sentinel values such as -1 and 999 are preserved.
    """
    labelled = features.with_label(read_table(spark, data_dir, "test_samples"))
    return labelled.select("sample_id", "quality", "label")


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, scorable and trainable rows in each dataset.

    Duplicate rows are included in every count except ``sample_count``.
    """
    return profiling.count_rows(read_all_samples(spark, data_dir), DATASETS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's count and proportion per dataset to show class imbalance.

    Rows with invalid features are included. Grades that cannot be cast are grouped under null.
    """
    return profiling.label_distribution(read_all_samples(spark, data_dir), "dataset")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble an ordered feature vector for each complete training sample.

    Incomplete samples are skipped here; :func:`features.assemble` can also fail on them.
    """
    assembled = features.assemble(
        read_table(spark, data_dir, "training_samples"), "skip"
    )
    return assembled.select("sample_id", "assembled_features")


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and sample standard deviation over the usable training rows."""
    return features.scaler_statistics(read_usable_training(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the complete test rows using training set statistics only.

    Features with zero variance in training become 0. Outliers are not clipped.
    """
    scaler = features.fit_scaler(read_usable_training(spark, data_dir))
    scaled = features.standardise(read_table(spark, data_dir, "test_samples"), scaler)
    return scaled.select("sample_id", "features")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable training sample to a cross-validation fold based on its id.

    Assignments stay stable when other samples are added or removed, or the file layout changes.
    """
    with_folds = features.with_fold(
        read_usable_training(spark, data_dir), ["sample_id"]
    )
    return with_folds.select("sample_id", "label", "fold")


def fold_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold scaler statistics, assigning folds by id modulo the fold count."""
    fold = F.pmod("sample_id", F.lit(features.NUM_FOLDS)).cast("int")
    with_folds = read_usable_training(spark, data_dir).withColumn("fold", fold)
    return features.out_of_fold_statistics(with_folds).drop("feature_no")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, invalid, distinct and extreme values of every column per dataset.

    Columns are profiled independently. Distinct count, range and mean use finite values only.
    """
    return profiling.profile_columns(read_all_samples(spark, data_dir), DATASETS)


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact median of each feature per label."""
    return profiling.profile_by_label(read_usable_training(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and the label.

    Returns one row per pair, computed over the usable training samples.
    """
    return profiling.correlations(
        read_usable_training(spark, data_dir), [*FEATURES, "label"]
    )


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature, using the forest's ``MAX_BINS``.

    Each edge is an observed value, with a rank error of at most 0.1% of the row count.
    """
    return profiling.bin_edges(read_usable_training(spark, data_dir), MAX_BINS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift of the test features from the training data, to decide when to retrain.

    Uses the population stability index (PSI) over the ten bins defined by the training deciles.
    Values above about 0.25 are commonly treated as significant drift.
    """
    bins = drift.fit_decile_bins(read_table(spark, data_dir, "training_samples"))
    samples = read_table(spark, data_dir, "test_samples")
    return drift.population_stability_index(
        samples, bins, utc_month("measured_at")
    ).select(
        index_to_name("feature_no").alias("feature"),
        F.col("period").alias("month_start"),
        "value_count",
        "stability_index",
    )


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag test values that are extreme outliers against the training data, for laboratory review.

    A forest treats outliers like any other high or low value, so they would otherwise go unnoticed.
    """
    bins = drift.fit_decile_bins(read_table(spark, data_dir, "training_samples"))
    outliers = drift.find_outliers(read_table(spark, data_dir, "test_samples"), bins)
    feature = index_to_name("feature_no").alias("feature")
    return outliers.select(
        "sample_id", feature, "value", "training_median", "decimal_shift"
    )


def best_gini_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split with the lowest Gini impurity for each feature.

    Every midpoint between adjacent values is a candidate. Ties go to the lowest threshold.
    """
    return splits.best_split_per_feature(read_usable_training(spark, data_dir))


def gini_tree_grow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a deterministic, interpretable decision tree with a maximum depth of five.

    Node n routes rows at or below its threshold to node 2n, and the rest to node 2n + 1.
    Thresholds are in the original feature units.
    """
    return splits.grow_tree(read_usable_training(spark, data_dir), max_depth=5)
