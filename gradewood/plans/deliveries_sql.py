"""DuckDB reference queries for :mod:`gradewood.plans.deliveries`."""

import string

from gradewood.plans.inputs_sql import (
    DATA_LINES,
    DECIMAL_PATTERN,
    FEATURE_LIST,
    utc_date,
)
from gradewood.schema import ANALYSIS_COLUMNS, FEATURES

CSV_SCAN = f"SELECT file_id, line_no, {FEATURE_LIST}, quality FROM {DATA_LINES}"

CSV_REJECTS = f"""
WITH faults AS (
    SELECT *, CASE WHEN len(cells) < 12 THEN len(cells) + 1 END AS missing,
           list_position(cells, '') AS blank,
           list_position([n IS NULL FOR n IN numbers], true) AS unreadable,
           list_position([NOT isfinite(n) FOR n IN numbers], true) AS endless
    FROM {DATA_LINES} WHERE label IS NULL)
SELECT file_id, line_no,
       CASE WHEN missing > 0 THEN 'too_few_cells' WHEN blank > 0 THEN 'empty_cell'
            WHEN unreadable > 0 THEN 'not_a_number' WHEN endless > 0 THEN 'not_finite'
            ELSE 'label_range' END AS reason,
       {list(ANALYSIS_COLUMNS)}[coalesce(missing, blank, unreadable, endless, 12)] AS column_name,
       line_text
FROM faults
"""

CSV_HEADER_AUDIT = rf"""
WITH headers AS (
    SELECT file_id, [
        translate(trim(replace(cell, '"', ''), ' '),
                  '{string.ascii_uppercase} ', '{string.ascii_lowercase}_')
        FOR cell IN string_split(regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g'), ';')
    ] AS titles
    FROM csv_lines WHERE line_no = 1)
SELECT file_id, dataset, file_path, coalesce(len(titles), 0)::INTEGER AS cell_count,
       CASE WHEN titles IS NULL THEN 'empty'
            WHEN titles = {list(ANALYSIS_COLUMNS)} THEN 'ok'
            WHEN titles = {list(FEATURES)} THEN 'no_quality'
            WHEN list_sort(titles) = list_sort({list(ANALYSIS_COLUMNS)}) THEN 'reordered'
            WHEN list_bool_or([regexp_full_match(t, '{DECIMAL_PATTERN}') FOR t IN titles]) THEN 'no_header'
            ELSE 'unknown' END AS header_status
FROM csv_files LEFT JOIN headers USING (file_id)
"""

CSV_LOAD_TABLE = f"""
SELECT dataset, {utc_date("delivered_at")} AS delivery_day, count(DISTINCT file_id) AS file_count,
       count(label) AS row_count, count(line_no) - count(label) AS rejected_rows,
       avg(label) AS mean_label
FROM csv_files LEFT JOIN {DATA_LINES} USING (file_id)
GROUP BY ALL
"""
