"""Test incremental exact and line deduplication across batches and after interrupted runs."""

import random
import re
from collections import defaultdict

import pytest

from gradewood.llm import line_runs
from gradewood.llm.columns import WHITESPACE
from gradewood.llm.digest_index import DigestIndex
from gradewood.llm.line_runs import LineFrequencyIndex
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    lower_ascii,
    make_rows_with_edge_cases,
)

LONG_TEXT = "a very long text " * 100_000


def test_exact_dedup_keeps_longest_variant_from_earliest_batch(spark, tmp_path):
    def add_batch(rows):
        index = DigestIndex(spark, f"{tmp_path}/it's an index", buckets=len(rows))
        return index.add(documents(spark, rows)).drop("text_sha256")

    first_batch = [
        (3, "a b"),
        (2, "ab"),
        (4, "a\tb"),
        (None, "a\nb"),
        (5, None),
        (6, " "),
        (7, "A b"),
    ]
    first_batch += [(8, LONG_TEXT), (8, LONG_TEXT), (None, "no id"), (9, "a\xa0b")]
    expected = [
        (3, 3, 4, True),
        (2, 3, 4, False),
        (4, 3, 4, False),
        (None, 3, 4, False),
    ]
    expected += [(5, 6, 2, False), (6, 6, 2, True), (7, 7, 1, True), (9, 9, 1, True)]
    expected += [(8, 8, 2, True), (8, 8, 2, False), (None, None, 1, True)]
    assert_rows(add_batch(first_batch), expected)
    for _ in range(2):
        assert_rows(
            add_batch([(1, "a     b"), (10, "new")]),
            [(1, 3, 1, False), (10, 10, 1, True)],
        )
    assert DigestIndex(spark, f"{tmp_path}/it's an index").read().count() == 7


def test_anti_join_does_not_shuffle_digest_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    index.add(documents(spark, [(1, "a")]))
    plan = get_physical_plan(
        index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
    )
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def brute_force_line_dedup(rows, seen_rows):
    """Yield the expected output for a batch, given all rows ingested up to and including it."""

    def normalise_line(line):
        return lower_ascii(line.strip(WHITESPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in seen_rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise_line(line)].add(doc_id)

    def should_keep(key, doc_id):
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key] - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(normalise_line(line), doc_id)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_batch(seed):
    rng = random.Random(seed)
    line_pool = [f"the common line number {n}" for n in range(25)] + [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
    ]
    formatters = [str, str.upper, " {}\r".format, "\x0b{}\t".format, "{}\xa0".format]
    lines_per_doc = [
        [rng.choice(formatters)(rng.choice(line_pool)) for _ in range(n % 9)]
        for n in range(12)
    ]
    return [(rng.randrange(10**9), "\n".join(lines)) for lines in lines_per_doc]


def run_batch(index, rows, batch_id):
    return index.add(documents(index.spark, rows), batch_id)[
        "doc_id", "text", "n_lines", "n_dropped"
    ]


def test_line_dedup_uses_cumulative_counts_across_compactions(spark, tmp_path):
    seen_rows = []
    for batch_id, expected_levels in enumerate([[0], [1], [1, 0], [2], [2, 0]]):
        index, rows = LineFrequencyIndex(
            spark, str(tmp_path), fan_in=2, buckets=2
        ), make_batch(batch_id)
        seen_rows += rows
        assert_rows(
            run_batch(index, rows, batch_id), brute_force_line_dedup(rows, seen_rows)
        )
        assert [run.level for run in index.runs()] == expected_levels
    plan = get_physical_plan(
        index.look_up(spark.range(9).selectExpr("binary(string(id)) AS line_hash"))
    )
    assert (
        len(re.findall(r"\(\d+\) SortMergeJoin", plan))
        == plan.count("Bucketed: true")
        == 2
    )
    assert not re.search(r"Exchange\nInput.*n_docs", plan)


def test_retrying_batch_with_edge_cases_is_idempotent(spark, tmp_path, monkeypatch):
    many_lines = "\n".join(f"the common line number {n}" for n in range(50_000))
    rows = make_rows_with_edge_cases(
        [
            many_lines,
            LONG_TEXT,
            *[text for _, text in make_batch(1) + make_batch(2)][1:],
        ]
    )
    index = LineFrequencyIndex(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(line_runs, "create_marker", lambda *_: 1 / 0)
        run_batch(index, rows, 0)
    assert index.runs() == []
    assert_extra_columns_preserved(
        index.add(documents(spark, rows)), replaced=["n_lines"]
    )
    assert_rows(run_batch(index, rows, 0), brute_force_line_dedup(rows, rows))
