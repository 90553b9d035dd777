"""Test language identification against a reference naive Bayes model and on held-out documents."""

import math
from collections import Counter

import pytest

from gradewood.llm import language, queries
from gradewood.llm.language import BUCKETS, LanguageIdentifier
from gradewood.llm.tables import read_corpus
from gradewood.sources.tables import create_local_df
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    add_conflicting_columns,
)

# Training data for two synthetic languages.
TRAINING_ROWS = [
    ("ab", "abba baab\nab"),
    ("ab", "Baba abab"),
    ("ab", "Baba abab"),
    ("yü", "üy yab üüy"),
]


def fit(spark, rows):
    return LanguageIdentifier.fit(
        add_conflicting_columns(
            create_local_df(spark, rows, "lang string, text string")
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark, [*TRAINING_ROWS, (None, "zzz"), ("none", None), ("digits", "12 34")]
    )


def compute_expected_posterior(text):
    def extract_ngrams(text):
        padded = f"   {text.lower()} ".replace("\n", " ")
        return [
            padded[end - n : end]
            for end in range(4, len(padded) + 1)
            for n in (1, 2, 3, 4)
        ]

    joint = {}
    for lang, n_docs in Counter(lang for lang, _ in TRAINING_ROWS).items():
        counts = Counter(
            ngram
            for label, sample in TRAINING_ROWS
            if label == lang
            for ngram in extract_ngrams(sample)
        )
        total = counts.total() + 0.1 * BUCKETS
        joint[lang] = n_docs * math.prod(
            (counts[ngram] + 0.1) / total for ngram in extract_ngrams(text)
        )
    return max(joint, key=joint.get), pytest.approx(
        max(joint.values()) / sum(joint.values()), 1e-4
    )


@pytest.mark.parametrize("block_characters", [2**17, 5])
def test_score_matches_naive_bayes_posterior(
    spark, model, monkeypatch, block_characters
):
    monkeypatch.setattr(language, "_BLOCK_CHARACTERS", block_characters)
    texts = ["y", "Ü", "ay", "q", "yab", "üb", "b y", "x\ny", "ÜÜY"]
    predictions_df = model.predict(documents(spark, list(enumerate(texts))))
    actual = {row.text: (row.lang_pred, row.score) for row in predictions_df.collect()}
    assert actual == {text: compute_expected_posterior(text) for text in texts}
    assert_extra_columns_preserved(predictions_df, replaced=["lang_pred", "score"])


def test_predict_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    rows = [
        (1, "abab " * 50_000 + "üüy " * 200_000),
        (None, None),
        (3, ""),
        (3, ""),
        (4, "1 + ½_"),
    ]
    predictions_df = model.predict(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )
    assert model.languages == ["ab", "yü"] and "Exchange" not in get_physical_plan(
        predictions_df
    )
    assert_rows(
        predictions_df.drop("text"),
        [(1, "yü", 1.0), *[(doc_id, "und", 0.0) for doc_id, _ in rows[1:]]],
    )


def test_handles_ties_empty_training_set_and_language_limit(spark, monkeypatch):
    docs_df = documents(spark, [(1, "same")])
    tied_model = fit(spark, [("b", "same"), ("a", "same")])
    assert_rows(tied_model.predict(docs_df)["lang_pred", "score"], [("a", 0.5)])
    assert_rows(fit(spark, []).predict(docs_df)["lang_pred", "score"], [("und", 0.0)])
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="At most 1"):
        fit(spark, TRAINING_ROWS)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs_df = read_corpus(spark, medium_dir, "documents")
    rows = (
        queries.language_id(spark, medium_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) > 200 and sum(
        row.lang == row.lang_pred for row in rows
    ) > 0.98 * len(rows)
