"""Queries that parse, validate and load the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from gradewood.jobs.load import DeliveryTable, store_lines
from gradewood.operators import parsing
from gradewood.plans.inputs import read_delivered_lines
from gradewood.schema import ANALYSIS_COLUMNS
from gradewood.sources.folders import resolve_job_dir
from gradewood.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into twelve doubles by position, with null for invalid or missing cells.

    Each file's first line and any blank lines are skipped. An invalid cell does not affect the rest
    of its row, and cells after the twelfth are ignored.
    """
    parsed_df = parsing.parse_lines(read_delivered_lines(spark, data_dir))
    return parsed_df.select(*parsing.LINE_KEY, *ANALYSIS_COLUMNS)


def csv_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the quarantined lines that would fail training, each with its first validation error.

    Checks run in this order: too few cells, empty cell, non-numeric value, non-finite value, grade
    outside [0, 100). The same pass writes the valid lines as typed rows.
    """
    validated_df = parsing.validate_lines(read_delivered_lines(spark, data_dir))
    quarantine_df = parsing.rejected(
        store_lines(validated_df, resolve_job_dir(spark, work_dir, "lines"))
    )
    return quarantine_df.select(*parsing.LINE_KEY, *parsing.FAULT_COLUMNS)


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header for schema mismatches that would break positional column mapping.

    The status is ``ok``, ``empty``, ``no_quality`` (the grade column is missing), ``reordered``,
    ``no_header`` (the first line contains numbers) or ``unknown``.
    """
    files_df = read_table(spark, data_dir, "csv_files").select(
        "file_id", "dataset", "file_path"
    )
    return parsing.audit_headers(read_table(spark, data_dir, "csv_lines"), files_df)


def csv_load_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all listed files into one typed table and return a summary by dataset and delivery day.

    Downstream jobs can read this table instead of reparsing the text. Invalid lines are
    quarantined. Reloading a file overwrites only that file's rows.
    """
    table = DeliveryTable(spark, resolve_job_dir(spark, work_dir, "deliveries"))
    table.load(
        read_table(spark, data_dir, "csv_files"), read_delivered_lines(spark, data_dir)
    )
    return table.daily_summary()
