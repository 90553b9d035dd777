"""Test substring deduplication against a brute-force count of all word windows."""

from collections import Counter

from gradewood.llm import repeated_spans
from gradewood.llm.repeated_spans import remove_repeated_spans
from gradewood.llm.words import window_hashes
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    random_words,
    make_rows_with_edge_cases,
    split_words,
)


def brute_force_span_dedup(rows, window):
    def extract_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in extract_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        repeat_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(retained_words)


def assert_matches_brute_force(spark, rows, window):
    actual = remove_repeated_spans(documents(spark, rows), window).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in actual
    ]
    assert_rows(actual, brute_force_span_dedup(rows, window))


def make_small_vocabulary_texts():
    """Generate texts from a tiny vocabulary so the graph has many branches, bubbles and cycles."""
    texts = [" ".join(random_words(size, size, vocabulary=3)) for size in range(5, 60)]
    return [
        *texts,
        "z " * 100,
        "p q " * 4,
        "s t " * 5,
        "only seven words are in this text",
    ]


def test_removes_exactly_the_repeated_windows(spark):
    long = random_words(150_000, seed=1)
    passage = " ".join(random_words(12, seed=2))
    shared_passage_texts = [f"a{n % 50} {passage} b{n}" for n in range(300)]
    texts = [
        *make_small_vocabulary_texts(),
        " ".join(long + long[500:540]),
        "\n".join(long[-7:]),
        *shared_passage_texts,
    ]
    assert_matches_brute_force(spark, make_rows_with_edge_cases(texts), window=7)


def test_window_hash_collisions_do_not_affect_results(spark, monkeypatch):
    def compute_truncated_hashes(hashes, width):
        return window_hashes(hashes, width) >> 58 << 58

    monkeypatch.setattr(repeated_spans, "window_hashes", compute_truncated_hashes)
    assert_matches_brute_force(
        spark, make_rows_with_edge_cases(make_small_vocabulary_texts()), window=7
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    docs_df = documents(
        spark, [(1, " A\n\nx y\tz B\n"), (2, "C  x y z"), (3, None), (4, "x y Z")]
    )
    deduplicated_df = remove_repeated_spans(docs_df, window=3)
    expected = [(" A\n\nB\n", [(1, 4)]), ("C  ", [(1, 4)]), (None, []), ("x y Z", [])]
    assert_rows(deduplicated_df.select("text", "spans"), expected)
    assert_extra_columns_preserved(deduplicated_df, replaced=["spans", "n_words"])
