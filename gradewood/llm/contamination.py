"""Benchmark decontamination using spaced seeds.

A document is contaminated if one of its word windows matches a benchmark item's window with at most
s substitutions. Window positions are assigned round-robin to s + 2 groups, and each pair of groups
forms a mask that ignores all other positions. Any s substitutions leave two groups unchanged, so
matching windows always agree under some mask. Joining on the masked hashes therefore has no false
negatives, and each candidate pair is then verified by comparing the full windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewood.functions.arrow import matrix_to_list_array
from gradewood.llm.columns import (
    digest,
    aggregate_for_skewed_join,
    text_or_empty,
    enrich_from_lookup,
)
from gradewood.llm.scratch import Scratch
from gradewood.llm.words import Words, mix64, split_batches

Batches = Iterator[pa.RecordBatch]

# The Bloom filter has at most 2 ** 23 cells of 64 bits (64 MiB). Beyond a few million benchmark
# windows, more false positives reach the join, which does not affect the results.
MAX_FILTER_BITS = 23
_PROBE_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for detecting an overlap.

    Attributes:
        window: window length in words.
        substitutions: maximum number of words that may differ within a window.
        shortest: minimum item length in words. Items that meet it but are shorter than a window
            must match exactly and in full. Items below it could match by chance and are ignored.
    """

    window: int = 13
    substitutions: int = 2
    shortest: int = 8

    def __post_init__(self):
        if not 0 <= self.substitutions <= self.window - 2 or self.shortest < 2:
            raise ValueError(
                "An overlap needs at least two words that are not substituted."
            )

    def tolerance(self, width: int) -> int:
        """Return the number of substitutions allowed in a window of ``width`` words."""
        return self.substitutions if width == self.window else 0

    def seeds(self, hashes: np.ndarray, width: int) -> list[np.ndarray]:
        """Return one array per mask, holding the masked window hash at each position."""
        num_windows = max(len(hashes) - width + 1, 0)
        groups = np.zeros((self.tolerance(width) + 2, num_windows), np.uint64)
        for offset, multiplier in enumerate(mix64(np.arange(width)) | 1):
            groups[offset % len(groups)] += (
                hashes[offset : offset + num_windows] * multiplier
            )
        return [left + right for left, right in combinations(groups, 2)]


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag the documents whose ``text`` overlaps the ``text`` of a benchmark item.

    Words are runs of letters and digits, lowercased and compared by their 64-bit hashes.

    Returns every row, with ``contaminated``, the sorted ``item_ids`` that it overlaps and
    ``overlap_words``, the number of its words in overlaps. Columns with these names are replaced;
    all others pass through and may be null. Null and empty texts on either side never match, and
    duplicate rows and items do not affect the flags. An item with a null ``item_id`` still flags
    documents but is omitted from ``item_ids``. An empty benchmark flags nothing, and empty ``docs``
    gives an empty result.
    """
    spark = docs.sparkSession
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    with Scratch(spark, "contamination") as scratch:
        items = benchmark.select(F.col("item_id").cast("bigint").alias("key"), text)
        items = scratch.table(
            items.mapInArrow(
                partial(_iter_benchmark_windows, overlap=overlap),
                _window_schema("bigint"),
            )
        )
        widths = [
            width for (width,) in items.select(F.size("words")).distinct().collect()
        ]
        bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(items))
        candidates = docs.select(digest(text_or_empty()).alias("key"), text).mapInArrow(
            partial(
                _iter_candidate_windows,
                overlap=overlap,
                widths=widths,
                cells=bloom_filter,
            ),
            _window_schema("binary"),
        )
        candidates = scratch.table(candidates)
        matches = candidates.drop("seeds").join(
            _verify_overlaps(candidates, items, overlap), "words"
        )
        matched_words = matches.selectExpr(
            "key", "explode(sequence(at, at + size(words) - 1)) AS word_no"
        )
        matched_items = matches.selectExpr("key", "explode(item_ids) AS item_id")
        stats = matched_words.unionByName(
            matched_items, allowMissingColumns=True
        ).groupBy("key")
        stats = stats.agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.size(F.collect_set("word_no")).cast("bigint").alias("overlap_words"),
        )
        stats = scratch.result(stats)
    return enrich_from_lookup(
        docs, digest(text_or_empty()), stats, _build_contamination_flags
    )


def _build_contamination_flags(found: Column) -> Column:
    return F.struct(
        found.isNotNull().alias("contaminated"),
        F.coalesce(found["item_ids"], F.array().cast("array<bigint>")).alias(
            "item_ids"
        ),
        F.coalesce(found["overlap_words"], F.lit(0)).alias("overlap_words"),
    )


def _verify_overlaps(
    candidates: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the candidate windows that match an item. Each distinct pair is compared per seed."""
    doc_seeds = (
        candidates.select("words", "seeds")
        .distinct()
        .selectExpr("words", "explode(seeds) AS seed")
    )
    item_seeds = items.groupBy("words", "seeds").agg(
        F.collect_set("key").alias("item_ids")
    )
    item_seeds = item_seeds.selectExpr(
        "words AS item_words", "item_ids", "explode(seeds) AS seed"
    )
    hamming_distance = F.expr(
        "size(filter(zip_with(words, item_words, (a, b) -> a != b), d -> d))"
    )
    max_distance = F.when(
        F.size("words") == overlap.window, overlap.substitutions
    ).otherwise(0)
    matches = doc_seeds.join(item_seeds, "seed").filter(
        (F.size("words") == F.size("item_words")) & (hamming_distance <= max_distance)
    )
    matches = matches.select("words", F.explode_outer("item_ids").alias("item_id"))
    return aggregate_for_skewed_join(
        matches, "words", F.collect_set("item_id").alias("item_ids")
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits pick a cell, its low bits those to set."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    index_bits = min(seeds.count().bit_length() + 1, MAX_FILTER_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _PROBE_SHIFTS
    )
    cell_masks = seeds.groupBy(
        F.shiftrightunsigned("seed", 64 - index_bits).alias("cell")
    )
    cell_masks = cell_masks.agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
    cells = np.zeros(2**index_bits, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    cell_masks = cells.take((seeds >> (65 - len(cells).bit_length())).view(np.int64))
    indices = np.flatnonzero((cell_masks >> (seeds & 63) & 1).astype(bool))
    for shift in _PROBE_SHIFTS[1:]:
        indices = indices[
            (cell_masks[indices] >> (seeds[indices] >> shift & 63) & 1).astype(bool)
        ]
    return indices


def _window_schema(key_type: str) -> str:
    return f"key {key_type}, at bigint, words array<bigint>, seeds array<bigint>"


def _normalise_and_tokenise(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )


def _iter_benchmark_windows(batches: Batches, overlap: OverlapConfig) -> Batches:
    for batch in split_batches(batches):
        words = _normalise_and_tokenise(batch["text"])
        hashes = words.hashes()
        for width in range(min(overlap.shortest, overlap.window), overlap.window + 1):
            row_indices, starts = words.windows(width)
            starts = starts[
                np.minimum(words.counts[row_indices], overlap.window) == width
            ]
            yield _build_window_batch(
                batch, words, hashes, overlap.seeds(hashes, width), starts, width
            )


def _iter_candidate_windows(
    batches: Batches, overlap: OverlapConfig, widths: Sequence[int], cells: Broadcast
) -> Batches:
    """Yield the windows with at least one seed that passes the benchmark's Bloom filter."""
    for batch in split_batches(batches):
        words = _normalise_and_tokenise(batch["text"])
        hashes = words.hashes()
        for width in widths:
            seeds = overlap.seeds(hashes, width)
            starts = np.unique(
                np.concatenate(
                    [_probe_bloom_filter(masked, cells.value) for masked in seeds]
                )
            )
            text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
            yield _build_window_batch(
                batch, words, hashes, seeds, starts[starts + width <= text_ends], width
            )


def _build_window_batch(
    batch: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    seeds: list[np.ndarray],
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    window_seeds = np.column_stack([masked[starts] for masked in seeds])
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "at": starts - words.offsets[row_indices],
            "words": matrix_to_list_array(
                hashes[starts[:, None] + np.arange(width)].view(np.int64)
            ),
            "seeds": matrix_to_list_array(window_seeds.view(np.int64)),
        }
    )
