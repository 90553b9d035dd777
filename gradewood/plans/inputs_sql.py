"""DuckDB SQL fragments shared by multiple queries."""

from gradewood.schema import ANALYSIS_COLUMNS, FEATURES, STORED_CLASSES

FEATURE_LIST = ", ".join(FEATURES)
IS_COMPLETE = (
    "coalesce(" + " AND ".join(f"isfinite({name})" for name in FEATURES) + ", false)"
)
HAS_VALID_GRADE = (
    "coalesce(isfinite(quality) AND quality >= 0 AND quality < 100, false)"
)
LABEL = "TRY_CAST(trunc(quality) AS INTEGER)"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

FEATURE_NAMES = f"""(
    SELECT unnest({list(FEATURES)}) AS feature,
           unnest(range({len(FEATURES)}))::INTEGER AS feature_no
)"""

ALL_SAMPLES = """(
    SELECT 'training' AS dataset, * FROM training_samples
    UNION ALL SELECT 'validation', * FROM validation_samples
    UNION ALL SELECT 'test', * FROM test_samples
)"""

LABELLED_PREDICTIONS = (
    "(SELECT * FROM prediction_log WHERE label IS NOT NULL AND prediction IS NOT NULL)"
)

USABLE_MODELS = (
    "(SELECT * FROM saved_models WHERE model_id IN (SELECT model_id FROM model_nodes))"
)
LATEST_MODEL = (
    f"(SELECT * FROM {USABLE_MODELS} ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
)

_TYPED_COLUMNS = ", ".join(
    f"numbers[{index}] AS {name}" for index, name in enumerate(ANALYSIS_COLUMNS, 1)
)
DATA_LINES = rf"""(
    SELECT *, CASE WHEN {IS_COMPLETE} AND {HAS_VALID_GRADE} THEN {LABEL} END AS label
    FROM (
        SELECT *, {_TYPED_COLUMNS}
        FROM (
            SELECT *, [
                CASE WHEN regexp_full_match(cell, '{DECIMAL_PATTERN}|NaN|-?Inf')
                     THEN TRY_CAST(cell AS DOUBLE) END
                FOR cell IN cells] AS numbers
            FROM (
                SELECT *, [
                    regexp_replace(trim(cell, ' '), '(?s)^"(.*)"$', '\1')
                    FOR cell IN string_split(bare, ';')[:{len(ANALYSIS_COLUMNS)}]] AS cells
                FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS bare FROM csv_lines)
                WHERE line_no <> 1 AND trim(bare, ' ') <> '')))
)"""


def select_usable_rows(table: str) -> str:
    """Build a subquery of the labelled rows that are valid for training or evaluation."""
    return f"(SELECT *, {LABEL} AS label FROM {table} WHERE {IS_COMPLETE} AND {HAS_VALID_GRADE})"


def select_complete_rows(table: str) -> str:
    """Build a subquery of the scorable rows, whose features are all finite."""
    return f"(SELECT * FROM {table} WHERE {IS_COMPLETE})"


def unpivot_features(rows: str, columns: tuple[str, ...] = FEATURES) -> str:
    """Build a subquery that unpivots ``columns`` into ``feature``, ``feature_no`` and ``value``."""
    return f"""(
        SELECT *, unnest({list(columns)}) AS feature, unnest(range({len(columns)})) AS feature_no,
               unnest([{", ".join(columns)}]) AS value
        FROM {rows}
    )"""


def utc_date(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def count_by_class(predictions: str, group_by: str) -> str:
    """Build a subquery of actual, predicted and correct counts per group and ``class_no``."""
    return f"""(
        SELECT {group_by}, class_no,
               count(*) FILTER (class_no = label) AS label_rows,
               count(*) FILTER (class_no = prediction) AS predicted_rows,
               count(*) FILTER (label = prediction) AS correct_rows
        FROM (SELECT *, unnest(list_distinct([label, prediction::INTEGER])) AS class_no
              FROM {predictions})
        GROUP BY ALL
    )"""


def compute_weighted_metrics(predictions: str, group_by: str) -> str:
    """Build a subquery of counts and weighted metrics per group of labelled predictions."""
    return f"""(
        SELECT {group_by}, sum(label_rows)::BIGINT AS row_count,
               sum(c.correct_rows)::BIGINT AS correct_rows,
               sum(c.correct_rows) / row_count AS accuracy,
               sum(label_rows * 2 * c.correct_rows / (label_rows + predicted_rows)) / row_count
                   AS f1,
               sum(label_rows * c.correct_rows / greatest(predicted_rows, 1)) / row_count
                   AS weighted_precision,
               sum(label_rows * c.correct_rows / greatest(label_rows, 1)) / row_count
                   AS weighted_recall
        FROM {count_by_class(predictions, group_by)} c
        GROUP BY {group_by}
    )"""


def format_fixed_point(number: str, decimal_places: int) -> str:
    """Build an expression that formats a number as fixed-point text, rounded half up."""
    return f"round(({number})::DECIMAL(18, 12), {decimal_places})::VARCHAR"


def argmax_class(probability: str) -> str:
    """Build an expression for the most probable class. Ties within 1e-9 go to the lowest class."""
    is_max = f"[p >= list_max({probability}) - 1e-9 FOR p IN {probability}]"
    return f"(list_position({is_max}, true) - 1)::DOUBLE"


def aggregate_per_class(agg_func: str) -> str:
    """Build a list expression that aggregates ``shares`` element-wise."""
    return (
        "["
        + ", ".join(f"{agg_func}(shares[{c + 1}])" for c in range(STORED_CLASSES))
        + "]"
    )


def build_scoring_ctes(
    rows: str, models: str = LATEST_MODEL, standardised: str = "z_entry"
) -> str:
    """Build a WITH clause that scores ``rows``. Callers may append further CTEs.

    ``visits`` holds every node on each decision path, and ``scored`` holds the predictions.
    ``standardised`` may override ``z_entry``, the standardised value of feature ``i`` (1-based).
    """
    z_entry = "if(scaler_std[i] = 0, 0, (readings[i] - scaler_mean[i]) / scaler_std[i])"
    return f"""
    WITH RECURSIVE
    keyed AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_key, [{FEATURE_LIST}] AS readings FROM {rows}),
    scaled AS MATERIALIZED (
        SELECT row_key, model_id,
               [{standardised.replace("z_entry", z_entry)}
                FOR i IN range(1, {len(FEATURES) + 1})] AS z
        FROM keyed, {models}),
    walk AS (
        SELECT row_key, model_id, tree_no, node_no, 0 AS depth, NULL::INTEGER AS parent_no
        FROM scaled JOIN model_nodes USING (model_id) WHERE node_no = 0
        UNION ALL
        SELECT row_key, model_id, tree_no, if(z[feature_no + 1] <= threshold, left_no, right_no),
               depth + 1, node_no
        FROM walk
        JOIN model_nodes USING (model_id, tree_no, node_no)
        JOIN scaled USING (row_key, model_id)
        WHERE feature_no >= 0),
    nodes AS MATERIALIZED (
        SELECT *, [n / list_sum(class_counts) FOR n IN class_counts] AS shares FROM model_nodes),
    visits AS NOT MATERIALIZED (SELECT * FROM walk JOIN nodes USING (model_id, tree_no, node_no)),
    votes AS (
        SELECT row_key, model_id, {aggregate_per_class("sum")} AS raw_prediction,
               {aggregate_per_class("avg")} AS probability
        FROM visits WHERE feature_no < 0 GROUP BY ALL),
    scored AS MATERIALIZED (
        SELECT *, probability[prediction::INTEGER + 1] AS confidence
        FROM (SELECT *, {argmax_class("probability")} AS prediction
              FROM keyed JOIN votes USING (row_key)))
    """
