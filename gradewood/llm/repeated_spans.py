"""Substring deduplication by compacting the De Bruijn graph of a corpus.

Each k-word window is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix, and each text
is a walk. A repeated passage is therefore a sequence of repeated nonbranching paths.

1. Use minimizers to find candidate passages that may contain a repeated window, emitting about one
   row per k / 4 windows. Identical windows have identical minimizers, so there are no false
   negatives. Identical passages are deduplicated and counted.
2. Group the windows of those passages into edges. A repeated edge is a junction if its occurrences
   differ in the preceding or following word.
3. Join the junctions back to their positions to split each walk into maximal nonbranching paths.
   This takes a single join regardless of path length.
4. Hash the words of each path with SHA-256 and detect repeated paths by digest.

An edge hash collision can only add a junction, which is then shared by every walk through it. The
result is therefore unaffected by collisions in the 64-bit window hashes.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.llm.columns import (
    digest,
    aggregate_for_skewed_join,
    text_or_empty,
    enrich_from_lookup,
)
from gradewood.llm.scratch import Scratch
from gradewood.llm.words import (
    Words,
    run_starts,
    iter_text_slices,
    split_batches,
    window_hashes,
)

Batches = Iterator[pa.RecordBatch]

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CUT_TEXT = "text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including repeats within a single text. Repeats are detected on the
    original input. Words are split on ASCII whitespace and compared without normalization.

    Returns every row with the spans removed from ``text`` (which is otherwise unchanged), the
    original word count ``n_words``, ``n_removed``, and the removed ``spans`` as zero-based,
    half-open word ranges. Existing columns with these names are replaced; all others pass through
    and may be null. A null text stays null and has no words. Texts shorter than ``window`` are
    unchanged. Duplicate rows count as repeats, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    with Scratch(docs.sparkSession, "repeated-spans") as scratch:
        texts = docs.select(text_or_empty().alias("text"))
        occurrences = _find_candidate_passages(texts, window, scratch)
        passages = occurrences.groupBy("passage_key").agg(
            F.first("text").alias("text"), F.count("*").alias("copies")
        )
        passages = scratch.table(
            passages.withColumn("passage_no", F.monotonically_increasing_id())
        )
        paths = scratch.table(_compact_paths(passages, window))
        spans = scratch.result(
            _locate_spans(_filter_repeated_paths(paths), occurrences)
        )
    remove_udf = F.arrow_udf(_remove_spans, _CUT_TEXT)
    return enrich_from_lookup(
        docs,
        digest(text_or_empty()),
        spans,
        lambda row: remove_udf("text", row["spans"]),
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Find passages whose windows have a repeated minimizer, with their text key and offset."""
    # A text hash collision is harmless: it only gives both texts extra candidates.
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    minimizer_runs = scratch.table(
        texts.mapInArrow(
            partial(_iter_minimizer_runs, window=window),
            "minimizer bigint, text_hash bigint, start bigint, end bigint",
        )
    )
    repeated = aggregate_for_skewed_join(
        minimizer_runs, "minimizer", F.count("*").alias("uses")
    ).filter("uses > 1")
    candidates = aggregate_for_skewed_join(
        minimizer_runs.join(repeated, "minimizer", "semi"),
        "text_hash",
        F.collect_set(F.struct("start", "end")).alias("stretches"),
    )
    candidates = scratch.table(candidates)
    scratch.drop(minimizer_runs)
    occurrences = (
        texts.join(candidates, "text_hash")
        .select(digest(F.col("text")).alias("key"), "text", "stretches")
        .mapInArrow(
            partial(_iter_passages, window=window),
            "key binary, offset bigint, text binary",
        )
    )
    return scratch.table(occurrences.withColumn("passage_key", digest(F.col("text"))))


def _compact_paths(passages: DataFrame, window: int) -> DataFrame:
    """Split each passage at graph junctions into paths keyed by a digest of their words."""
    edges = passages.select("passage_no", "copies", "text").mapInArrow(
        partial(_iter_edges, window=window),
        "edge bigint, before bigint, after bigint, copies bigint, passage_no bigint, at bigint",
    )
    # A neighbour of 0 marks the start or end of a walk, which also counts as a branch.
    has_branch = {
        side: (F.min(side) != F.max(side)) | (F.min(side) == 0)
        for side in ("before", "after")
    }
    junctions = aggregate_for_skewed_join(
        edges,
        "edge",
        F.sum("copies").alias("uses"),
        has_branch["before"].alias("opens"),
        has_branch["after"].alias("closes"),
    ).filter("uses > 1 AND (opens OR closes)")
    split_points = edges.join(junctions, "edge").selectExpr(
        "passage_no",
        "explode(array(IF(opens, at, NULL), IF(closes, at + 1, NULL))) AS cut",
    )
    split_points = split_points.groupBy("passage_no").agg(
        F.sort_array(F.collect_set("cut")).alias("cuts")
    )
    return passages.join(split_points, "passage_no").mapInArrow(
        partial(_paths, window=window),
        "path binary, passage_key binary, copies bigint, start bigint, end bigint",
    )


def _filter_repeated_paths(paths: DataFrame) -> DataFrame:
    repeated = aggregate_for_skewed_join(
        paths, "path", F.sum("copies").alias("uses")
    ).filter("uses > 1")
    return paths.join(repeated, "path", "semi")


def _locate_spans(paths: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Convert passage-relative path ranges to spans in each distinct text."""
    by_passage = aggregate_for_skewed_join(
        paths, "passage_key", F.collect_list(F.struct("start", "end")).alias("at")
    )
    occurrences = occurrences.select("key", "offset", "passage_key").distinct()
    joined = occurrences.join(by_passage, "passage_key")
    text_spans = F.expr(
        "transform(at, p -> struct(offset + p.start AS start, offset + p.end AS end))"
    )
    return joined.groupBy("key").agg(
        F.flatten(F.collect_list(text_spans)).alias("spans")
    )


def _iter_minimizer_runs(batches: Batches, window: int) -> Batches:
    """Yield runs of consecutive windows that share a minimizer (the smallest half-window hash)."""
    half_width = (window + 1) // 2
    n_candidates = window - half_width + 1
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        text_idx, window_starts = words.windows(window)
        half_hashes = window_hashes(words.hashes(), half_width)
        # Pack the position into the low bits so the leftmost wins ties and the argmin is preserved.
        minima = half_hashes >> 32 << 32 | np.arange(len(half_hashes), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        minimizer_idx = minima[window_starts].astype(np.uint32)
        run_offsets = run_starts(minimizer_idx)
        start = window_starts[run_offsets] - words.offsets[text_idx[run_offsets]]
        yield pa.record_batch(
            {
                "minimizer": half_hashes[minimizer_idx[run_offsets]].view(np.int64),
                "text_hash": batch["text_hash"].take(text_idx[run_offsets]),
                "start": start,
                "end": start + np.diff(run_offsets, append=len(minimizer_idx)),
            }
        )


def _iter_passages(batches: Batches, window: int) -> Batches:
    for batch in split_batches(batches):
        words, rows = Words.of(batch["text"]), []
        candidates = batch.select(["key", "stretches"]).to_pylist()
        for row, (text_start, text_end) in zip(
            candidates, pairwise(words.offsets.tolist())
        ):
            for start, end in _merged(row["stretches"]):
                if text_start + start + window <= text_end:
                    passage = words.passage(
                        text_start + start, min(text_start + end + window - 1, text_end)
                    )
                    rows.append({"key": row["key"], "offset": start, "text": passage})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _iter_edges(batches: Batches, window: int) -> Batches:
    """Yield one edge per window, with its position and the hashes of its neighbouring words."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        hashes = words.hashes()
        text_idx, starts = words.windows(window)
        positions = starts - words.offsets[text_idx]
        neighbours = np.append(hashes.view(np.int64), 0)
        yield pa.record_batch(
            {
                "edge": window_hashes(hashes, window)[starts].view(np.int64),
                "before": np.where(positions > 0, neighbours[starts - 1], 0),
                "after": np.where(
                    positions + window < words.counts[text_idx],
                    neighbours[starts + window],
                    0,
                ),
                "copies": batch["copies"].take(text_idx),
                "passage_no": batch["passage_no"].take(text_idx),
                "at": positions,
            }
        )


def _paths(batches: Batches, window: int) -> Batches:
    for batch in split_batches(batches):
        rows = []
        for passage in batch.to_pylist():
            words = passage["text"].split(b" ")
            for start, next_start in pairwise(passage["cuts"]):
                end = next_start + window - 1
                rows.append(
                    {
                        "path": hashlib.sha256(b" ".join(words[start:end])).digest(),
                        "passage_key": passage["passage_key"],
                        "copies": passage["copies"],
                        "start": start,
                        "end": end,
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace from the corresponding text."""
    merged = [_merged(row_spans or []) for row_spans in spans.to_pylist()]
    cleaned = texts.cast(pa.binary()).to_pylist()
    word_counts = []
    for chunk in iter_text_slices(texts):
        words = Words.of(texts[chunk])
        word_counts.append(words.counts)
        for local_idx, row in enumerate(range(chunk.start, chunk.stop)):
            if merged[row]:
                text_start, text_end = words.offsets[local_idx : local_idx + 2]
                starts = (
                    words.starts[text_start:text_end] - words.text_starts[local_idx]
                )
                bounds = [
                    0,
                    *np.append(starts, len(cleaned[row]))[np.ravel(merged[row])],
                    None,
                ]
                cleaned[row] = b"".join(
                    cleaned[row][a:b] for a, b in zip(bounds[::2], bounds[1::2])
                )
    removed_counts = [
        sum(end - start for start, end in row_spans) for row_spans in merged
    ]
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned, pa.binary()).view(pa.string()),
            pa.array(np.concatenate(word_counts)),
            pa.array(removed_counts, pa.int64()),
            pa.array(merged, _SPANS),
        ],
        ["text", "n_words", "n_removed", "spans"],
    )


def _merged(spans: Iterable[dict]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
