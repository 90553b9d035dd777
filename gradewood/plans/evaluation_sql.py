"""DuckDB reference queries for :mod:`gradewood.plans.evaluation`."""

from gradewood.plans.inputs_sql import (
    HAS_VALID_GRADE,
    LABELLED_PREDICTIONS,
    LABEL,
    count_by_class,
    format_fixed_point,
    compute_weighted_metrics,
    utc_date,
)

_SCORES = compute_weighted_metrics(LABELLED_PREDICTIONS, "model_tag")
_LABELLED = (
    "(SELECT * FROM prediction_log WHERE label IS NOT NULL AND probability IS NOT NULL)"
)
_CONFIDENT = f"""(
    SELECT *, list_max(probability) AS confidence FROM {LABELLED_PREDICTIONS} WHERE probability IS NOT NULL
)"""

CONFUSION_MATRIX = f"""
SELECT model_tag, label, prediction, count(*) AS row_count FROM {LABELLED_PREDICTIONS} GROUP BY ALL
"""

CLASS_METRICS = f"""
SELECT *, coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS class_precision,
       coalesce(correct_rows / nullif(label_rows, 0), 0) AS class_recall,
       2 * correct_rows / (label_rows + predicted_rows) AS class_f1
FROM {count_by_class(LABELLED_PREDICTIONS, "model_tag")}
"""

WEIGHTED_METRICS = f"""
SELECT model_tag, coalesce(row_count, 0) AS row_count, f1, accuracy,
       weighted_precision, weighted_recall
FROM (SELECT DISTINCT model_tag FROM prediction_log) LEFT JOIN {_SCORES} USING (model_tag)
"""

HIT_RATE = f"""
SELECT *, 100 * correct_rows / nullif(total_rows, 0) AS hit_percent,
       'Correct predictions: ' || correct_rows || ' out of ' || total_rows
           || ' (' || {format_fixed_point("hit_percent", 2)} || '%)' AS line_text
FROM (SELECT model_tag, count(*) FILTER (prediction = label) AS correct_rows,
             count(prediction + label) AS total_rows, count(*) - total_rows AS unjudged_rows
      FROM prediction_log GROUP BY model_tag)
"""

CORRECT_ROWS = """
SELECT prediction_id, model_tag, sample_id, label, prediction
FROM prediction_log WHERE prediction = label
"""

WINERY_METRICS = f"""
SELECT model_tag, winery_id, w.row_count, w.accuracy, w.f1, m.accuracy AS model_accuracy
FROM {compute_weighted_metrics(LABELLED_PREDICTIONS, "model_tag, winery_id")} w JOIN {_SCORES} m USING (model_tag)
"""

ROLLING_METRICS = f"""
WITH dated AS (SELECT *, {utc_date("scored_at")} AS own_day FROM {LABELLED_PREDICTIONS}),
pooled AS (
    SELECT model_tag, scored_day, label, prediction
    FROM (SELECT DISTINCT model_tag, own_day AS scored_day FROM dated) JOIN dated USING (model_tag)
    WHERE own_day BETWEEN scored_day - 27 AND scored_day)
SELECT model_tag, scored_day, row_count, accuracy, f1
FROM {compute_weighted_metrics("pooled", "model_tag, scored_day")}
"""

GRADE_DISTANCE_METRICS = f"""
WITH cells AS ({CONFUSION_MATRIX}),
chance AS (
    SELECT model_tag, sum(a.row_count * b.row_count * pow(a.prediction - b.label, 2))
                      / sum(a.row_count * b.row_count) AS by_chance
    FROM cells a JOIN cells b USING (model_tag) GROUP BY ALL)
SELECT model_tag, count(*) AS row_count, avg(miss) AS mean_error,
       avg(abs(miss)) AS mean_absolute_error, sqrt(avg(miss * miss)) AS root_mean_squared_error,
       avg((abs(miss) <= 1)::INTEGER) AS within_one,
       1 - avg(miss * miss) / nullif(max(by_chance), 0) AS quadratic_kappa
FROM (SELECT *, prediction - label AS miss FROM {LABELLED_PREDICTIONS}) JOIN chance USING (model_tag)
GROUP BY model_tag
"""

REGRADED_METRICS = f"""
WITH winners AS (
    SELECT sample_id, grade_id, CASE WHEN {HAS_VALID_GRADE} THEN {LABEL} END AS late_label
    FROM late_grades
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY graded_at DESC, grade_id DESC) = 1),
versions AS (
    SELECT model_tag, 'logged' AS labels, label, prediction FROM prediction_log
    UNION ALL
    SELECT model_tag, 'current', if(grade_id IS NULL, label, late_label), prediction
    FROM prediction_log LEFT JOIN winners USING (sample_id)),
judged AS (SELECT * FROM versions WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT model_tag, labels, coalesce(row_count, 0) AS row_count, accuracy, f1
FROM (SELECT DISTINCT model_tag, labels FROM versions)
LEFT JOIN {compute_weighted_metrics("judged", "model_tag, labels")} USING (model_tag, labels)
"""

CONFIDENT_MISSES = f"""
SELECT model_tag, label,
       (row_number() OVER (PARTITION BY model_tag, label ORDER BY confidence DESC, prediction_id))
           ::INTEGER AS miss_rank,
       prediction_id, sample_id, prediction, confidence
FROM (SELECT DISTINCT * FROM {_CONFIDENT} WHERE prediction <> label)
QUALIFY miss_rank <= 20
"""

CALIBRATION_TABLE = f"""
SELECT *, sum(row_count * abs(accuracy - mean_confidence)) OVER its_bins
          / sum(row_count) OVER its_bins AS calibration_error
FROM (SELECT model_tag, least(floor(10 * confidence), 9)::INTEGER AS bin_no, count(*) AS row_count,
             avg(confidence) AS mean_confidence, avg((prediction = label)::INTEGER) AS accuracy
      FROM {_CONFIDENT} GROUP BY ALL)
WINDOW its_bins AS (PARTITION BY model_tag)
"""

CONFIDENCE_COVERAGE = f"""
WITH levels AS (SELECT DISTINCT model_tag, least(floor(20 * confidence), 19) AS k FROM {_CONFIDENT})
SELECT model_tag, k / 20 AS min_confidence, count(*) FILTER (20 * confidence >= k) AS covered_rows,
       covered_rows / count(*) AS coverage,
       count(*) FILTER (20 * confidence >= k AND prediction = label) / covered_rows AS accuracy
FROM levels JOIN {_CONFIDENT} USING (model_tag)
GROUP BY model_tag, k
"""

PROBABILITY_LOSSES = f"""
SELECT model_tag, count(*) AS row_count, count(*) FILTER (p = 0) AS zero_rows,
       avg(-ln(greatest(p, 1e-15))) AS log_loss,
       avg(1 - 2 * p + list_sum([entry * entry FOR entry IN probability])) AS brier_score
FROM (SELECT *, if(label BETWEEN 0 AND 8, probability[label::BIGINT + 1], 0) AS p FROM {_LABELLED})
GROUP BY model_tag
"""

CLASS_ROC_AUC = f"""
WITH ranked AS (
    SELECT model_tag, class_no::INTEGER AS class_no, label = class_no AS is_positive,
           (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
           avg((label = class_no)::INTEGER) OVER falling AS share_from_here
    FROM {_LABELLED}, range(9) classes(class_no)
    WINDOW rising AS (PARTITION BY model_tag, class_no ORDER BY probability[class_no + 1]),
           falling AS (PARTITION BY model_tag, class_no ORDER BY probability[class_no + 1] DESC))
SELECT model_tag, class_no, count(*) FILTER (is_positive) AS positive_rows,
       count(*) - positive_rows AS negative_rows,
       (avg(middle_rank) FILTER (is_positive) - (positive_rows + 1) / 2) / nullif(negative_rows, 0)
           AS roc_auc,
       avg(share_from_here) FILTER (is_positive) AS average_precision
FROM ranked GROUP BY model_tag, class_no HAVING positive_rows > 0
"""


def _table(section: str, rows: str, columns: list[str], order: str, limit: int) -> str:
    row_expr = " || ".join(f"""rpad("{name}"::VARCHAR, 15, ' ')""" for name in columns)
    header_expr = " || ".join(f"rpad('{name}', 15, ' ')" for name in columns)
    return f"""
    SELECT model_tag, '{section}', unnest([1, 2]),
           unnest([{header_expr}, repeat('-', {15 * len(columns)})])
    FROM scores
    UNION ALL
    SELECT model_tag, '{section}',
           (2 + row_number() OVER (PARTITION BY model_tag ORDER BY {order}))::INTEGER AS line_no,
           {row_expr}
    FROM {rows} QUALIFY line_no <= 2 + {limit}"""


def _grouped_count_sql(columns: str) -> str:
    return f'(SELECT model_tag, {columns}, count(*) AS "count" FROM {LABELLED_PREDICTIONS} GROUP BY ALL)'


_PAIR = "label, prediction"
SCORE_REPORT_TEXT = f"""
WITH scores AS {_SCORES}
SELECT model_tag, 'count' AS section, 1 AS line_no,
       'Number of test samples: ' || row_count AS line_text
FROM scores
UNION ALL
SELECT model_tag, 'metrics', unnest([1, 2, 3, 4]), unnest([
    'F1 score on test data: ' || {format_fixed_point("f1", 4)},
    'Accuracy on test data: ' || {format_fixed_point("accuracy", 4)},
    'Precision on test data: ' || {format_fixed_point("weighted_precision", 4)},
    'Recall on test data: ' || {format_fixed_point("weighted_recall", 4)}])
FROM scores
UNION ALL SELECT model_tag, 'hits', 1, line_text FROM ({HIT_RATE}) WHERE total_rows > 0
UNION ALL {_table("distribution", _grouped_count_sql("label"), ["label", "count"], "label", 10)}
UNION ALL {_table("samples", LABELLED_PREDICTIONS, ["label", "prediction"], "prediction_id", 15)}
UNION ALL {_table("confusion", _grouped_count_sql(_PAIR), ["label", "prediction", "count"], _PAIR, 50)}
"""

PREDICTIONS_FIXED_WIDTH = """
SELECT prediction_id,
       array_to_string([cell || repeat(' ', 15 - length(cell)) FOR cell IN cells], '') AS line_text
FROM (SELECT prediction_id,
             [prediction_id::VARCHAR, model_tag, coalesce(label::VARCHAR, 'null'),
              coalesce(prediction::VARCHAR, 'null')] AS cells
      FROM prediction_log)
"""
