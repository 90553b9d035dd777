"""Line deduplication against LSM-style sorted runs of line hashes. No Python runs on executors."""

import string
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.llm.columns import (
    WHITESPACE,
    digest,
    row_key,
    text_or_empty,
    enrich_from_lookup,
)
from gradewood.llm.scratch import Scratch
from gradewood.llm.sorted_table import SortedTable, get_or_init_bucket_count
from gradewood.sources.folders import create_marker, glob_paths

_RUN_SCHEMA = "line_hash binary, n_docs bigint, keep_id bigint"
_FINISHED = "_finished"


class Run(NamedTuple):
    """A sorted run of line hashes for a range of batches. The fields form its directory name."""

    level: int
    first_batch: int
    last_batch: int
    attempt: str

    @classmethod
    def of_marker(cls, marker_path: str) -> "Run":
        _, *numbers, attempt = marker_path.split("/")[-2].split("-")
        return cls(*map(int, numbers), attempt)

    @property
    def folder(self) -> str:
        return "-".join(map(str, ["run", *self]))

    def holds(self, batch_id: int) -> bool:
        return self.first_batch <= batch_id <= self.last_batch


class LineFrequencyIndex:
    """An index of the document frequency and maximum document id of every line key seen so far.

    Each batch adds one run at level 0, bucketed and sorted by hash. When a level reaches ``fan_in``
    runs, they are compacted into one run at the next level, so the run count and write
    amplification grow logarithmically with the number of batches. Committed runs are never modified
    or deleted; compacted runs are just no longer read. Concurrent writers are not supported.

    Args:
        path: full path of the directory containing the runs.
        min_length: keys with fewer code points are neither indexed nor dropped.
        min_docs: minimum document frequency for a key to count as common.
        buckets: bucket count for a new index only; defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int = 20,
        min_docs: int = 3,
        fan_in: int = 4,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("A merge needs at least two runs.")
        self.spark, self.path = spark, path
        self.min_length = min_length
        self.min_docs = min_docs
        self.fan_in = fan_in
        self._buckets = get_or_init_bucket_count(spark, path, buckets)

    def add(self, docs: DataFrame, batch_id: int = 0) -> DataFrame:
        """Index a batch's lines and drop those that are common across this and earlier batches.

        Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and
        A to Z lowercased. Lines with a common key are dropped from every document except the one
        with the largest ``doc_id`` containing that key.

        Returns every row, with the remaining lines as ``text``, the original ``n_lines`` and
        ``n_dropped``. Existing columns with these names are overwritten; all others pass through.
        A null or empty text counts as one empty line, and a text with all lines dropped becomes
        empty. Rows in a batch with the same id count as one document, as do those with a null id,
        which sorts below all others. An empty input yields an empty result.

        Args:
            batch_id: non-negative, increasing batch number. Indexing is idempotent per batch, so a
                batch can be retried after an interruption.
        """
        if batch_id < 0:
            raise ValueError("Batch numbers cannot be negative.")
        with Scratch(self.spark, "common-lines") as scratch:
            lines = scratch.table(self._hashed_lines(docs))
            long_df = lines.filter("line_hash IS NOT NULL")
            short_df = lines.filter("line_hash IS NULL")
            if not any(run.holds(batch_id) for run in self.runs()):
                line_docs = long_df.selectExpr(
                    "line_hash", "key.doc_id AS keep_id"
                ).distinct()
                self._write(
                    _aggregate_line_counts(line_docs.withColumn("n_docs", F.lit(1))),
                    0,
                    batch_id,
                    batch_id,
                )
            self.compact()

            # Materialise the common keys so that AQE can split partitions skewed by a hot line.
            line_counts = self.look_up(long_df.select("line_hash").distinct())
            common = scratch.table(line_counts.filter(F.col("n_docs") >= self.min_docs))
            common = common.selectExpr("line_hash AS common_hash", "keep_id").hint(
                "merge"
            )
            is_duplicate = F.expr(
                "line_hash = common_hash AND NOT key.doc_id <=> keep_id"
            )
            retained = long_df.join(common, is_duplicate, "anti").union(short_df)
            retained = retained.groupBy("key").agg(
                F.sort_array(F.collect_set("line_no")).alias("at")
            )
            retained = scratch.result(retained)
        return enrich_from_lookup(
            docs, row_key(), retained, lambda row: _rebuild_text(row["at"])
        )

    def look_up(self, hashes: DataFrame) -> DataFrame:
        """Return ``n_docs`` and ``keep_id`` across all runs for each matching ``line_hash``.

        The hashes are sort-merge joined to each bucketed run, so only matching run rows are
        shuffled.
        """
        hashes = hashes.repartition(self._buckets, "line_hash").hint("merge")
        matches = [
            self._table(run).read().join(hashes, "line_hash", "semi")
            for run in self.runs()
        ]
        return self._merged(matches)

    def runs(self) -> list[Run]:
        """Return the committed runs not superseded by a higher-level run, oldest first."""
        markers = glob_paths(self.spark, self.path, f"run-*/{_FINISHED}")
        active_runs = []
        for run in sorted(
            map(Run.of_marker, markers), key=lambda r: (r.first_batch, -r.level)
        ):
            if not (active_runs and active_runs[-1].holds(run.first_batch)):
                active_runs.append(run)
        return active_runs

    def compact(self) -> None:
        """Merge each level with at least ``fan_in`` runs into one run at the next level."""
        level = 0
        while any(run.level >= level for run in self.runs()):
            level_runs = [run for run in self.runs() if run.level == level]
            if len(level_runs) >= self.fan_in:
                first_batch = level_runs[0].first_batch
                last_batch = level_runs[-1].last_batch
                merged = self._merged([self._table(run).read() for run in level_runs])
                self._write(merged, level + 1, first_batch, last_batch)
            level += 1

    def _hashed_lines(self, docs: DataFrame) -> DataFrame:
        """Return each line's row key, line number and hash (null if the line key is too short)."""
        texts = docs.select(
            row_key().alias("key"), F.split(text_or_empty(), "\n").alias("lines")
        )
        lines = texts.select("key", F.posexplode("lines").alias("line_no", "line"))
        lines = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        line, length = F.col("line"), F.length("line")
        # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
        lowercased = F.when(length == F.octet_length(line), F.lower(line)).otherwise(
            F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
        )
        line_hash = F.when(length >= self.min_length, digest(lowercased))
        return lines.select("key", "line_no", line_hash.alias("line_hash"))

    def _merged(self, dfs: list[DataFrame]) -> DataFrame:
        if len(dfs) < 2:
            return dfs[0] if dfs else self.spark.createDataFrame([], _RUN_SCHEMA)
        # Spark 4.1 treats a union of bucketed scans as bucketed and would aggregate each run
        # separately. Grouping on a derived copy of the key forces a shuffle across runs.
        derived_key = F.substring("line_hash", 1, F.length("line_hash"))
        return _aggregate_line_counts(
            reduce(DataFrame.union, dfs).withColumn("line_hash", derived_key)
        )

    def _write(
        self, rows: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        run = Run(level, first_batch, last_batch, uuid.uuid4().hex[:8])
        self._table(run).append(rows)
        create_marker(self.spark, f"{self.path}/{run.folder}/{_FINISHED}")

    def _table(self, run: Run) -> SortedTable:
        return SortedTable(
            self.spark, f"{self.path}/{run.folder}", _RUN_SCHEMA, self._buckets
        )


def _aggregate_line_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("keep_id").alias("keep_id")
    )


def _rebuild_text(line_numbers: Column) -> Column:
    retained = F.coalesce(line_numbers, F.array().cast("array<int>"))

    def build_result(lines: Column) -> Column:
        return F.struct(
            F.array_join(F.transform(retained, lambda i: F.get(lines, i)), "\n").alias(
                "text"
            ),
            F.size(lines).cast("bigint").alias("n_lines"),
            (F.size(lines) - F.size(retained)).cast("bigint").alias("n_dropped"),
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(F.split(text_or_empty(), "\n")), build_result)[0]
