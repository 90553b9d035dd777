"""Column names and explicit schemas. The library never infers a schema from data."""

# Laboratory measurements, in the order used by the delimited files and all feature vectors.
FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

# The twelve double columns of a lab analysis: the features, followed by the tasters' grade.
ANALYSIS_COLUMNS = (*FEATURES, "quality")
ANALYSIS_SCHEMA = ", ".join(f"{name} double" for name in ANALYSIS_COLUMNS)

# A grade is valid for training if it is in [0, MAX_CLASSES). This bounds all per-label state.
MAX_CLASSES = 100

# The model tables and the prediction log hold one entry for each of the classes 0 to 8.
STORED_CLASSES = 9

SAMPLE_SCHEMA = (
    "sample_id bigint, winery_id bigint, measured_at timestamp, received_at timestamp, "
    + ANALYSIS_SCHEMA
)

# A sample goes left if its standardised feature is <= the threshold. Leaves have feature_no -1.
NODE_SCHEMA = (
    "tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, "
    "class_counts array<double>"
)

# All tables are unordered, and referential integrity is not guaranteed.
TABLE_SCHEMAS = {
    # Keyed by file_id. Different files may have the same path or even the same content.
    "csv_files": (
        "file_id bigint, dataset string, winery_id bigint, file_path string, delivered_at timestamp"
    ),
    # Line numbers are 1-based within each file. Trailing carriage returns are preserved.
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    # Features and grade may be null, NaN or infinite. Only test rows have duplicates, all exact.
    "training_samples": SAMPLE_SCHEMA,
    "validation_samples": SAMPLE_SCHEMA,
    "test_samples": SAMPLE_SCHEMA,
    # A null quality retracts the sample's grade. Rows with the same id are exact duplicates.
    "late_grades": (
        "grade_id bigint, sample_id bigint, quality double, graded_at timestamp, "
        "received_at timestamp"
    ),
    # The label is null if it was unknown; the prediction is null if scoring failed. The
    # probability array is indexed by class. Rows with the same id are exact duplicates.
    "prediction_log": (
        "prediction_id bigint, model_tag string, sample_id bigint, winery_id bigint, "
        "scored_at timestamp, logged_at timestamp, label int, prediction double, "
        "probability array<double>"
    ),
    # The scaler arrays are in feature order. An incompletely saved model has no nodes.
    "saved_models": (
        "model_id bigint, saved_at timestamp, num_trees int, max_depth int, "
        "scaler_mean array<double>, scaler_std array<double>"
    ),
    "model_nodes": f"model_id bigint, {NODE_SCHEMA}",
}
