"""Tests for resolving the directories that store intermediate results."""

import pytest

from gradewood.sources import folders


@pytest.fixture
def name_shared_folder(settings):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    return lambda path: settings({folders.CHECKPOINT_DIR_KEY: path})


def test_job_dirs_are_unique_and_under_configured_dir(
    spark, name_shared_folder, tmp_path
):
    name_shared_folder(f"{tmp_path}/")
    first_dir, second_dir = (
        folders.resolve_job_dir(spark, None, "job") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(f"{tmp_path}/job-")


def test_cluster_requires_configured_shared_dir(spark, name_shared_folder, monkeypatch):
    name_shared_folder("")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR_KEY):
        folders.get_shared_dir(spark)
