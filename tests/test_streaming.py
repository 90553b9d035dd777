"""Tests that streaming results match batch results regardless of file splits or restarts."""

import random
from itertools import repeat

import pytest

from gradewood.plans import updates, updates_sql
from gradewood.sources.tables import create_local_df, read_table, stream_table
from gradewood.streaming import grades
from gradewood.streaming.grades import PredictionGradeJoiner
from gradewood.streaming.monitoring import DailyMetrics
from tests.compare import assert_matches_sql, assert_rows


def test_skewed_sample_key_is_joined_in_chunks(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(grades, "MAX_PREDICTIONS_PER_PART", 5)
    matches_df = updates.stream_grade_join(spark, awkward_dir)
    assert_matches_sql(matches_df, updates_sql.STREAM_GRADE_JOIN, awkward_dir)


def test_late_grade_prunes_partitions_outside_join_window(spark, tmp_path):
    job = PredictionGradeJoiner(spark, str(tmp_path))

    def make_events(side, *periods):
        df = create_local_df(
            spark, [(period, side) for period in periods], "period long, side string"
        )
        return df.selectExpr(
            *["*", "1L sample_id", "'main' model_tag", "5D prediction", "5 label"],
            *["period prediction_id", f"period * {job.patience_us} scored_us"],
            *["period grade_id", f"period * {job.patience_us} graded_us"],
        )

    for period in range(30):
        job.arrivals.append(make_events("prediction", period), f"batch{period}")
    files = job.arrivals.read().inputFiles()
    assert len({file.split("/side=")[0] for file in files}) == 15

    # Corrupt the files in all other period partitions, so the test fails unless they are pruned.
    for file in tmp_path.glob("arrivals/*/*/side=prediction/period=*/*.parquet"):
        if int(file.parent.name.removeprefix("period=")) not in (1, 2, 28, 29):
            file.write_bytes(b"not Parquet")
    job.store(make_events("grade", 2, 29), "batch30")
    matches_df = job.matches.read().select("prediction_id", "grade_id")
    assert_rows(matches_df, [(1, 2), (2, 2), (28, 29), (29, 29)])


def test_stream_restores_session_config(spark, awkward_dir, tmp_path):
    original_conf = spark.conf.getAll
    log_stream = stream_table(spark, awkward_dir, "prediction_log")
    DailyMetrics(spark, str(tmp_path)).catch_up(log_stream, state_partitions=3)
    assert spark.conf.getAll == original_conf
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
