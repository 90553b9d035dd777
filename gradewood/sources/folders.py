"""Path, checkpoint and file system helpers for the cluster's shared working directory."""

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode defaults to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradewood-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_job_dir(spark: SparkSession, work_dir: str | None, job_name: str) -> str:
    """Return the job's persistent directory under ``work_dir``, or a single-run path if unset."""
    return (
        f"{work_dir.rstrip('/')}/{job_name}"
        if work_dir
        else make_unique_path(spark, job_name)
    )


def make_run_path(path: str) -> str:
    """Return a unique output path under ``path`` for one run. Run paths sort by timestamp."""
    return (
        f"{path}/run={datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )


def get_sibling_path(path: str, suffix: str) -> str:
    """Return the sibling path formed by appending ``suffix`` to the directory name."""
    return path.rstrip("/") + suffix


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for checkpoints unless a checkpoint directory is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise as Parquet, which is much smaller than a checkpoint and allows column pruning."""
    path = make_unique_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted glob matches under a directory on any Hadoop-compatible file system."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
