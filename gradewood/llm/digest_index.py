"""Exact deduplication against a persistent index of text digests. No Python runs on executors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.llm.columns import WHITESPACE, text_or_empty
from gradewood.llm.scratch import Scratch
from gradewood.llm.sorted_table import SortedTable, get_or_init_bucket_count


class DigestIndex:
    """Maps the digest of every text seen so far to its canonical document.

    The index is bucketed and sorted by digest. Each batch is reduced to one row per digest and
    sort-merge joined to the index without shuffling the index, then new digests are appended.
    Texts are never shuffled. Concurrent writers are not supported.

    Args:
        path: the full path of the index directory.
        buckets: used only when the index is created; defaults to the session's shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        buckets = get_or_init_bucket_count(spark, path, buckets)
        self._table = SortedTable(spark, path, "digest binary, keep_id bigint", buckets)

    def read(self) -> DataFrame:
        """Return one row per distinct text, with its ``digest`` and ``keep_id``."""
        return self._table.read()

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.read().hint("merge"), "digest", "anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch internally and against earlier batches, and index its new texts.

        Texts are compared with ASCII whitespace removed; null is treated as empty. An indexed text
        keeps its canonical document. Otherwise the row with the most code points is kept, with ties
        broken by smallest ``doc_id``, nulls last. Among identical rows, only one is kept. Replaying
        a batch is idempotent, whether the earlier run completed or was interrupted.

        Returns one row per input row (none for empty input): ``doc_id``, ``keep_id``,
        ``group_size`` (number of equal texts in this batch), ``kept`` and ``text_sha256``. Other
        columns are not read.
        """
        with Scratch(docs.sparkSession, "exact-copies") as scratch:
            doc_digests = scratch.result(
                docs.select(
                    F.col("doc_id").cast("bigint"),
                    F.unhex(F.sha2(_remove_whitespace(text_or_empty()), 256)).alias(
                        "digest"
                    ),
                    F.length(text_or_empty()).alias("size"),
                    F.monotonically_increasing_id().alias("row_no"),
                )
            )
            sort_key = F.struct(-F.col("size"), F.isnull("doc_id"), "doc_id", "row_no")
            groups = doc_digests.groupBy("digest").agg(
                F.min(sort_key).alias("best"), F.count("*").alias("group_size")
            )
            groups = scratch.table(
                groups.selectExpr(
                    "digest",
                    "group_size",
                    "best.doc_id AS best_id",
                    "best.row_no AS best_row",
                )
            )
            self._table.append(
                self.unseen(groups).withColumnRenamed("best_id", "keep_id")
            )
            canonical_docs = scratch.result(
                groups.join(self.read().hint("merge"), "digest")
            )
        return doc_digests.join(canonical_docs, "digest").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "row_no = best_row AND doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )


def _remove_whitespace(text: Column) -> Column:
    # Literal replacement operates on bytes, whereas a regex would have to decode every text.
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text
