"""DuckDB SQL equivalents of the queries in :mod:`gradewood.plans.scoring`."""

from gradewood.plans.inputs_sql import (
    DATA_LINES,
    FEATURE_LIST,
    FEATURE_NAMES,
    HAS_VALID_GRADE,
    LABEL,
    LATEST_MODEL,
    USABLE_MODELS,
    select_complete_rows,
    format_fixed_point,
    argmax_class,
    aggregate_per_class,
    compute_weighted_metrics,
    select_usable_rows,
    utc_date,
    build_scoring_ctes,
)
from gradewood.schema import FEATURES, STORED_CLASSES

_TEST_FILES = "(SELECT file_id FROM csv_files WHERE dataset = 'test')"
_TEST_LINES = f"(SELECT * FROM {DATA_LINES} JOIN {_TEST_FILES} USING (file_id))"
_USABLE_LINES = f"(SELECT * FROM {_TEST_LINES} WHERE label IS NOT NULL)"
_VALIDATION = select_usable_rows("validation_samples")
_TEST = select_complete_rows("test_samples")

SCORE_JOB = f"""
{build_scoring_ctes(_USABLE_LINES)},
cells AS (SELECT label, prediction, count(*) AS row_count FROM scored GROUP BY ALL)
SELECT label, prediction, cells.row_count,
       (sum(cells.row_count) OVER (PARTITION BY label))::BIGINT AS label_rows,
       totals.row_count AS total_rows,
       (SELECT count(*) FROM {_TEST_LINES} WHERE label IS NULL) AS rejected_rows,
       correct_rows, accuracy, weighted_precision, weighted_recall, f1
FROM cells, {compute_weighted_metrics("scored", "model_id")} totals
"""

SCORE_EACH_FILE = f"""
{build_scoring_ctes(_USABLE_LINES)},
rejects AS (SELECT file_id, count(*) AS n FROM {_TEST_LINES} WHERE label IS NULL GROUP BY ALL)
SELECT file_id, (SELECT model_id FROM {LATEST_MODEL}) AS model_id,
       coalesce(row_count, 0) AS row_count, coalesce(n, 0) AS rejected_rows,
       coalesce(correct_rows, 0) AS correct_rows, accuracy, f1
FROM {_TEST_FILES}
LEFT JOIN {compute_weighted_metrics("scored", "file_id")} USING (file_id)
LEFT JOIN rejects USING (file_id)
"""

FOREST_SCORE = f"""
{build_scoring_ctes(_TEST)}
SELECT sample_id, model_id, raw_prediction, probability, prediction FROM scored
"""

SAMPLE_PREDICTIONS = f"""
{build_scoring_ctes(f"(SELECT * FROM {_TEST} ORDER BY sample_id LIMIT 15)")}
SELECT (row_number() OVER (ORDER BY sample_id))::INTEGER AS row_no, sample_id, quality, prediction
FROM scored
"""

MONTHLY_FOREST_SCORES = f"""
{build_scoring_ctes(select_usable_rows("test_samples"))},
dated AS (
    SELECT *, date_trunc('month', {utc_date("measured_at")})::DATE AS month_start
    FROM scored WHERE measured_at IS NOT NULL)
SELECT month_start, row_count, accuracy, f1 FROM {compute_weighted_metrics("dated", "month_start")}
"""

HOLDOUT_EVAL = f"""
{build_scoring_ctes(_VALIDATION, USABLE_MODELS)}
SELECT model_id, num_trees, max_depth, row_count, accuracy, weighted_precision, f1,
       (row_number() OVER (ORDER BY round(f1, 12) DESC, model_id))::INTEGER AS model_rank
FROM {compute_weighted_metrics("scored", "model_id")} JOIN saved_models USING (model_id)
"""

METRICS_TEXT = f"""
{build_scoring_ctes(_VALIDATION, USABLE_MODELS)}
SELECT model_id, unnest([1, 2, 3]) AS line_no, unnest([
    'F1 Score: ' || coalesce({format_fixed_point("f1", 4)}, 'null'),
    'Accuracy: ' || coalesce({format_fixed_point("accuracy", 4)}, 'null'),
    'Best Parameters: numTrees=' || num_trees || ', maxDepth=' || max_depth]) AS line_text
FROM {USABLE_MODELS} LEFT JOIN {compute_weighted_metrics("scored", "model_id")} USING (model_id)
"""

_LAST_TWO = f"""(
    SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS recency
    FROM {USABLE_MODELS} QUALIFY recency <= 2
)"""
MODEL_DISAGREEMENT = f"""
{build_scoring_ctes(f"(SELECT *, if({HAS_VALID_GRADE}, {LABEL}, NULL) AS label FROM {_TEST})", _LAST_TWO)},
paired AS (
    SELECT row_key, label, max(prediction) FILTER (recency = 2) AS old_prediction,
           max(prediction) FILTER (recency = 1) AS new_prediction
    FROM scored JOIN {_LAST_TWO} USING (model_id) GROUP BY ALL HAVING count(*) = 2)
SELECT old_prediction, new_prediction, count(*) AS row_count, count(label) AS graded_rows,
       count(*) FILTER (old_prediction = label) AS old_correct,
       count(*) FILTER (new_prediction = label) AS new_correct
FROM paired GROUP BY ALL
"""

FOREST_SIZE_CURVE = f"""
{build_scoring_ctes(_VALIDATION)},
reduced AS (
    SELECT row_key, num_trees, max_depth, {aggregate_per_class("avg")} AS probability
    FROM visits, unnest([1, 10, 25, 50]) t(num_trees), unnest([5, 8, 10]) d(max_depth)
    WHERE tree_no < num_trees AND (depth = max_depth OR depth < max_depth AND feature_no < 0)
    GROUP BY ALL),
predicted AS (
    SELECT num_trees, max_depth, label, {argmax_class("probability")} AS prediction
    FROM reduced JOIN keyed USING (row_key))
SELECT num_trees, max_depth, row_count, accuracy, f1
FROM {compute_weighted_metrics("predicted", "num_trees, max_depth")}
"""

FEATURE_IMPORTANCE = f"""
WITH weighed AS (
    SELECT *, list_sum(class_counts) - list_dot_product(class_counts, class_counts)
                                       / list_sum(class_counts) AS impurity
    FROM model_nodes),
decreases AS (
    SELECT p.model_id, p.tree_no, p.feature_no, p.impurity - l.impurity - r.impurity AS decrease
    FROM weighed p
    JOIN weighed l ON (l.model_id, l.tree_no, l.node_no) = (p.model_id, p.tree_no, p.left_no)
    JOIN weighed r ON (r.model_id, r.tree_no, r.node_no) = (p.model_id, p.tree_no, p.right_no)
    WHERE decrease > 1e-12 * p.impurity),
summed AS (
    SELECT model_id, feature_no, sum(part) AS weight
    FROM (SELECT *, decrease / sum(decrease) OVER (PARTITION BY model_id, tree_no) AS part
          FROM decreases)
    GROUP BY ALL),
scaled AS (
    SELECT *, coalesce(weight / sum(weight) OVER (PARTITION BY model_id), 0) AS importance
    FROM (SELECT * FROM {USABLE_MODELS}, {FEATURE_NAMES})
    LEFT JOIN summed USING (model_id, feature_no))
SELECT model_id, feature, importance,
       (row_number() OVER (PARTITION BY model_id ORDER BY round(importance, 12) DESC, feature_no))
           ::INTEGER AS importance_rank
FROM scaled
"""

PREDICTION_CONTRIBUTIONS = f"""
{build_scoring_ctes(select_complete_rows("validation_samples"))},
credits AS (
    SELECT row_key, p.feature_no,
           sum(v.shares[prediction::INTEGER + 1] - p.shares[prediction::INTEGER + 1]) AS credit
    FROM visits v
    JOIN scored USING (row_key)
    JOIN nodes p ON p.model_id = v.model_id AND p.tree_no = v.tree_no AND p.node_no = v.parent_no
    GROUP BY ALL),
roots AS (
    SELECT model_id, count(*) AS trees, {aggregate_per_class("avg")} AS at_root
    FROM nodes WHERE node_no = 0 GROUP BY ALL)
SELECT sample_id, prediction, confidence, at_root[prediction::INTEGER + 1] AS baseline,
       list(coalesce(credit, 0) / trees ORDER BY feature_no) AS contributions
FROM (SELECT * FROM scored JOIN roots USING (model_id), {FEATURE_NAMES})
LEFT JOIN credits USING (row_key, feature_no)
GROUP BY ALL
"""

_ALTERED = f"""(
    SELECT s.*, feature, feature_no + 1 AS altered, z_value
    FROM {select_complete_rows("validation_samples")} s, {FEATURE_NAMES},
         unnest([-2, -1, 0, 1, 2]) grid(z_value)
)"""
PARTIAL_DEPENDENCE = f"""
{build_scoring_ctes(_ALTERED, standardised="if(i = altered, z_value, z_entry)")}
SELECT feature, z_value, scaler_mean[altered] + z_value * scaler_std[altered] AS raw_value,
       count(*) AS row_count,
       avg(list_dot_product(probability, range(9)::DOUBLE[])) AS expected_grade
FROM scored JOIN saved_models USING (model_id)
GROUP BY ALL
"""

_FIRST_BAD = " ".join(
    f"WHEN isfinite({name}) IS NOT TRUE THEN '{name}'" for name in FEATURES
)
PREDICT_JOB = f"""
{build_scoring_ctes(select_complete_rows(_TEST_LINES))}
SELECT file_id, line_no, (SELECT model_id FROM {LATEST_MODEL}) AS model_id, prediction, confidence,
       CASE {_FIRST_BAD} END AS bad_feature
FROM {_TEST_LINES}
LEFT JOIN (SELECT file_id, line_no, prediction, confidence FROM scored) USING (file_id, line_no)
"""

_DISTINCT_TEST = "(SELECT DISTINCT ON (sample_id) * FROM test_samples)"
_FILLED = ", ".join(
    f"""if(isfinite({name}), {name},
           (SELECT list_sort(list({name}))[(count(*) + 1) // 2]
            FROM training_samples WHERE isfinite({name}))) AS {name}"""
    for name in FEATURES
)
_IMPUTED = f"""(
    SELECT sample_id, {_FILLED},
           len([x FOR x IN [{FEATURE_LIST}] IF isfinite(x) IS NOT TRUE])::INTEGER AS filled_count
    FROM {_DISTINCT_TEST}
)"""
IMPUTE_THEN_SCORE = f"""
{build_scoring_ctes(select_complete_rows(_IMPUTED))}
SELECT sample_id, [{FEATURE_LIST}] AS features, filled_count, prediction, confidence
FROM {_IMPUTED} LEFT JOIN (SELECT sample_id, prediction, confidence FROM scored) USING (sample_id)
"""

_CUTOFF = f"""(
    {build_scoring_ctes(_VALIDATION)}
    SELECT coalesce(list_sort(list(coalesce(probability[label + 1], 0)))[(count(*) + 1) // 10], 0)
    FROM scored
)"""
CONFORMAL_GRADE_SETS = f"""
{build_scoring_ctes(select_complete_rows(_DISTINCT_TEST))}
SELECT sample_id, cutoff,
       [c::INTEGER FOR c IN range({STORED_CLASSES}) IF probability[c + 1] >= cutoff - 1e-9]
           AS grades,
       if({HAS_VALID_GRADE}, list_contains(grades, {LABEL}), NULL) AS is_covered
FROM (SELECT *, {_CUTOFF} AS cutoff FROM scored)
"""

EXPORT_SAVED_MODELS = f"""
{build_scoring_ctes(select_complete_rows("validation_samples"), USABLE_MODELS)}
SELECT model_id, sample_id, tree_count, node_count, prediction, probability
FROM scored JOIN (
    SELECT model_id, count(DISTINCT tree_no)::INTEGER AS tree_count, count(*) AS node_count
    FROM model_nodes GROUP BY ALL) USING (model_id)
"""
