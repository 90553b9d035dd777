"""DuckDB SQL equivalents of the queries in :mod:`gradewood.plans.updates`."""

from gradewood.plans.inputs_sql import (
    DATA_LINES,
    HAS_VALID_GRADE,
    LABELLED_PREDICTIONS,
    LABEL,
    LATEST_MODEL,
    select_complete_rows,
    unpivot_features,
    compute_weighted_metrics,
    utc_date,
    build_scoring_ctes,
)

_SAMPLES = "(SELECT DISTINCT * FROM test_samples)"

GRADE_UPSERT = f"""
WITH winners AS (
    SELECT * FROM late_grades
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY graded_at DESC, grade_id DESC) = 1)
SELECT sample_id, if(grade_id IS NULL, s.quality, w.quality) AS quality, grade_id,
       CASE WHEN grade_id IS NULL THEN 'kept' WHEN s.sample_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM {_SAMPLES} s FULL JOIN winners w USING (sample_id)
"""

PREDICTION_UPSERT = f"""
{build_scoring_ctes(select_complete_rows(_SAMPLES))},
logged AS (
    SELECT * FROM prediction_log WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sample_id ORDER BY scored_at DESC, prediction_id DESC) = 1)
SELECT sample_id, prediction, prediction_id, NULL::BIGINT AS model_id FROM logged
UNION ALL
SELECT sample_id, prediction, NULL, model_id FROM scored ANTI JOIN logged USING (sample_id)
"""

STREAM_CSV_INGEST = f"""
SELECT dataset, label, count(*) AS row_count
FROM {DATA_LINES} LEFT JOIN csv_files USING (file_id)
GROUP BY ALL
"""

STREAM_SCORE = f"""
{build_scoring_ctes(select_complete_rows(_SAMPLES))}
SELECT sample_id, (SELECT model_id FROM {LATEST_MODEL}) AS model_id, prediction, confidence
FROM {_SAMPLES} LEFT JOIN scored USING (sample_id)
"""

STREAM_DAILY_METRICS = f"""
WITH dated AS (SELECT DISTINCT *, {utc_date("scored_at")} AS scored_day FROM {LABELLED_PREDICTIONS})
SELECT model_tag, scored_day, row_count, correct_rows, accuracy, f1
FROM {compute_weighted_metrics("dated", "model_tag, scored_day")}
"""

STREAM_FEATURE_MONITOR = f"""
SELECT week_start, feature, value_count, mean, std,
       coalesce((mean - scaler_mean[feature_no + 1]) / nullif(scaler_std[feature_no + 1], 0), 0)
           AS mean_shift
FROM (SELECT date_trunc('week', {utc_date("measured_at")})::DATE AS week_start, feature, feature_no,
             count(*) AS value_count, avg(value) AS mean, stddev_samp(value) AS std
      FROM {unpivot_features(_SAMPLES)} WHERE isfinite(value) AND measured_at IS NOT NULL
      GROUP BY ALL),
     {LATEST_MODEL}
"""

STREAM_GRADE_JOIN = f"""
SELECT DISTINCT prediction_id, grade_id, model_tag, sample_id, prediction, {LABEL} AS label,
       prediction = {LABEL} AS is_correct
FROM prediction_log JOIN late_grades USING (sample_id)
WHERE prediction IS NOT NULL AND {HAS_VALID_GRADE}
  AND epoch_us(graded_at) - epoch_us(scored_at) BETWEEN 0 AND 336 * 3600 * 1000000::BIGINT
"""
