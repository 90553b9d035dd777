"""DuckDB SQL equivalents of the queries in :mod:`gradewood.plans.samples`."""

from gradewood.plans.inputs_sql import (
    ALL_SAMPLES,
    FEATURE_LIST,
    FEATURE_NAMES,
    IS_COMPLETE,
    HAS_VALID_GRADE,
    LABEL,
    select_complete_rows,
    unpivot_features,
    select_usable_rows,
    utc_date,
)
from gradewood.schema import ANALYSIS_COLUMNS, FEATURES

_TRAINING = select_usable_rows("training_samples")
_DATASETS = "(SELECT unnest(['training', 'validation', 'test']) AS dataset)"
_STATISTICS = """count(value) AS row_count, avg(value) AS mean,
                 if(min(value) = max(value), 0, stddev_samp(value)) AS std"""

LABEL_CAST = f"SELECT sample_id, quality, {LABEL} AS label FROM test_samples"

DATASET_ROW_COUNTS = f"""
SELECT dataset, count(sample_id) AS row_count, count(DISTINCT sample_id) AS sample_count,
       count(*) FILTER ({IS_COMPLETE}) AS complete_rows,
       count(*) FILTER ({IS_COMPLETE} AND {HAS_VALID_GRADE}) AS usable_rows
FROM {_DATASETS} LEFT JOIN {ALL_SAMPLES} USING (dataset)
GROUP BY dataset
"""

CLASS_DISTRIBUTION = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY dataset) AS row_share
FROM (SELECT dataset, {LABEL} AS label, count(*) AS row_count FROM {ALL_SAMPLES} GROUP BY ALL)
"""

ASSEMBLE_FEATURES = f"""
SELECT sample_id, [{FEATURE_LIST}] AS assembled_features FROM {select_complete_rows("training_samples")}
"""

SCALER_STATS = f"""
SELECT f.feature, f.feature_no, {_STATISTICS}
FROM {FEATURE_NAMES} f LEFT JOIN {unpivot_features(_TRAINING)} USING (feature)
GROUP BY ALL
"""

SCALE_FEATURES = f"""
SELECT sample_id, [
    coalesce(([{FEATURE_LIST}][i] - means[i]) / nullif(stds[i], 0), 0) FOR i IN range(1, 12)
] AS features
FROM {select_complete_rows("test_samples")},
     (SELECT list(mean ORDER BY feature_no) AS means, list(std ORDER BY feature_no) AS stds
      FROM ({SCALER_STATS}))
"""

FOLD_SCALER_STATS = f"""
SELECT fold::INTEGER AS fold, f.feature, {_STATISTICS}
FROM (SELECT *, unnest(range(3)) AS fold FROM {FEATURE_NAMES}) f
LEFT JOIN {unpivot_features(_TRAINING)} r ON r.feature = f.feature AND (sample_id % 3 + 3) % 3 <> fold
GROUP BY ALL
"""

FEATURE_PROFILE = f"""
SELECT dataset, feature AS column_name,
       count(sample_id) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count,
       count(*) FILTER (isfinite(value)) AS finite_count,
       count(DISTINCT value) FILTER (isfinite(value)) AS distinct_count,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean
FROM (SELECT *, unnest({list(ANALYSIS_COLUMNS)}) AS feature FROM {_DATASETS})
LEFT JOIN {unpivot_features(ALL_SAMPLES, ANALYSIS_COLUMNS)} USING (dataset, feature)
GROUP BY ALL
"""

CLASS_FEATURE_PROFILE = f"""
SELECT label, feature, count(*) AS row_count, avg(value) AS mean, stddev_samp(value) AS std,
       median(value) AS median_value
FROM {unpivot_features(_TRAINING)}
GROUP BY ALL
"""

FEATURE_CORRELATION = f"""
WITH readings AS MATERIALIZED {unpivot_features(_TRAINING, (*FEATURES, "label"))},
variables AS (SELECT * FROM {FEATURE_NAMES} UNION ALL SELECT 'label', {len(FEATURES)}),
measured AS (
    SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS row_count,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM readings a JOIN readings b USING (sample_id) GROUP BY ALL)
SELECT a.feature AS column_a, b.feature AS column_b,
       coalesce(row_count, 0) AS row_count, correlation
FROM variables a
JOIN variables b ON a.feature_no < b.feature_no
LEFT JOIN measured ON column_a = a.feature AND column_b = b.feature
"""

_WITH_DECILES = f"""
WITH trained AS (
    SELECT feature, value FROM {unpivot_features("training_samples")} WHERE isfinite(value)),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY feature ORDER BY value) AS up_to,
           count(*) OVER (PARTITION BY feature) AS total
    FROM trained),
deciles AS (
    SELECT feature, list(edge ORDER BY k) AS edges
    FROM (SELECT feature, k, min(value) AS edge FROM ranked, range(1, 10) tenths(k)
          WHERE 10 * up_to >= k * total GROUP BY ALL)
    GROUP BY ALL)
"""

FEATURE_DRIFT = f"""
{_WITH_DECILES},
expected AS (
    SELECT feature, count(*) AS total, histogram(len([e FOR e IN edges IF e < value])) AS earlier
    FROM trained JOIN deciles USING (feature) GROUP BY feature),
observed AS (
    SELECT feature, date_trunc('month', {utc_date("measured_at")})::DATE AS month_start,
           count(*) AS value_count, histogram(len([e FOR e IN edges IF e < value])) AS later
    FROM {unpivot_features("test_samples")} JOIN deciles USING (feature)
    WHERE isfinite(value) AND measured_at IS NOT NULL GROUP BY 1, 2)
SELECT feature, month_start, value_count, sum((t - r) * ln(t / r)) AS stability_index
FROM (SELECT *, greatest(coalesce(later[bin], 0) / value_count, 0.0001) AS t,
             greatest(coalesce(earlier[bin], 0) / total, 0.0001) AS r
      FROM observed JOIN expected USING (feature), range(10) bins(bin))
GROUP BY ALL
"""

SUSPECT_READINGS = f"""
{_WITH_DECILES}
SELECT DISTINCT sample_id, feature, value, edges[5] AS training_median,
       CASE WHEN value * edges[5] > 0 THEN round(log10(value / edges[5]))::INTEGER END
           AS decimal_shift
FROM {unpivot_features("test_samples")} JOIN deciles USING (feature)
WHERE isfinite(value) AND edges[1] < edges[9]
  AND value NOT BETWEEN edges[1] - 5 * (edges[9] - edges[1])
                    AND edges[9] + 5 * (edges[9] - edges[1])
"""


def _select_best_splits(rows: str, per: str) -> str:
    """Build a subquery of the best split for each ``per`` value. ``rows`` must have ``node_no``."""
    return f"""(
    WITH readings AS MATERIALIZED (
        SELECT node_no, feature, feature_no, value, label, count(*) AS n
        FROM {unpivot_features(rows)} GROUP BY ALL),
    candidates AS (
        SELECT node_no, feature, feature_no,
               (value + lead(value) OVER (PARTITION BY node_no, feature ORDER BY value)) / 2
                   AS threshold
        FROM (SELECT DISTINCT node_no, feature, feature_no, value FROM readings)
        QUALIFY threshold IS NOT NULL),
    sides AS (
        SELECT node_no, feature, feature_no, threshold, is_left, sum(n) AS size,
               1 - sum(n * n) / (sum(n) * sum(n)) AS impurity
        FROM (SELECT c.*, value <= threshold AS is_left, label, sum(n) AS n
              FROM candidates c JOIN readings USING (node_no, feature, feature_no) GROUP BY ALL)
        GROUP BY ALL),
    cuts AS (
        SELECT node_no, feature, feature_no, threshold, sum(size * impurity) / sum(size) AS gini,
               (sum(size) FILTER (is_left))::BIGINT AS left_rows,
               (sum(size) FILTER (NOT is_left))::BIGINT AS right_rows
        FROM sides GROUP BY ALL)
    SELECT * FROM (SELECT * FROM cuts QUALIFY gini <= min(gini) OVER (PARTITION BY {per}) + 1e-12)
    QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY feature_no, threshold) = 1
    )"""


def _build_tree_level_ctes(depth: int, max_depth: int) -> str:
    """Build the CTEs for one tree level.

    ``nodes<depth>`` holds the node statistics and splits for ``rows<depth>``, and
    ``rows<depth + 1>`` assigns those rows to child nodes.
    """
    return f"""
    nodes{depth} AS MATERIALIZED (
        SELECT n.node_no, {depth} AS node_depth, row_count, n.gini, prediction,
               feature, threshold, feature_no
        FROM (SELECT node_no, sum(n)::BIGINT AS row_count,
                     1 - sum(n * n) / (sum(n) * sum(n)) AS gini,
                     first(label ORDER BY n DESC, label)::DOUBLE AS prediction
              FROM (SELECT node_no, label, count(*) AS n FROM rows{depth} GROUP BY ALL)
              GROUP BY node_no) n
        LEFT JOIN {_select_best_splits(f"rows{depth}", "node_no")} c
            ON c.node_no = n.node_no AND n.gini - c.gini > 1e-12 AND {depth} < {max_depth}),
    rows{depth + 1} AS MATERIALIZED (
        SELECT {FEATURE_LIST}, label,
               2 * node_no + ([{FEATURE_LIST}][feature_no + 1] > threshold)::INTEGER AS node_no
        FROM rows{depth} JOIN nodes{depth} USING (node_no) WHERE feature IS NOT NULL)"""


BEST_GINI_SPLITS = f"""
SELECT feature, threshold, gini, left_rows, right_rows
FROM {_select_best_splits(f"(SELECT *, 1 AS node_no FROM {_TRAINING})", "feature")}
"""

GINI_TREE_GROW = f"""
WITH rows0 AS MATERIALIZED (SELECT *, 1 AS node_no FROM {_TRAINING}),
{",".join(_build_tree_level_ctes(depth, max_depth=5) for depth in range(6))}
SELECT * EXCLUDE (feature_no) FROM ({" UNION ALL ".join(f"FROM nodes{d}" for d in range(6))})
"""
