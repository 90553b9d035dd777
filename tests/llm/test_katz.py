"""Test the sharded Katz model against a dictionary-based textbook backoff implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from gradewood.llm import katz, packets, vocabulary
from gradewood.llm.katz import KatzModel
from gradewood.llm.ngrams import good_turing_discounts
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_rows_with_edge_cases,
    split_words,
)

# Words never contain spaces, so these sentinels cannot collide with real tokens.
START, END = " start", " end"


def tokenise(text):
    return [*split_words(lower_ascii(text)), END]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for ngram in self.grams(text):
                for offset in range(order):
                    self.followers[ngram[offset:-1]][ngram[-1]] += 1
        self.spectra = defaultdict(Counter)
        for context, counts in self.followers.items():
            self.spectra[len(context)].update(counts.values())
        self.distribution = cache(self.distribution)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + tokenise(text)
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    def discounted(self, count, n):
        if count > 5 or not n[1] or 6 * n[6] == n[1]:
            return count
        correction = 6 * n[6] / n[1]
        discount = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return count * discount if 0 < discount < 1 else count

    def distribution(self, context):
        counts = self.followers[context]
        count_of_counts = self.spectra[len(context)]
        discounted_counts = {
            word: self.discounted(count, count_of_counts)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        seen_probs = {word: count / total for word, count in discounted_counts.items()}
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        seen_probs, backoff = self.distribution(context)
        if word in seen_probs:
            return seen_probs[word]
        return backoff * (self.probability(context[1:], word) if context else 1)

    def figures(self, text):
        unigrams = self.followers[()]
        counts = [unigrams[token] for token in tokenise(text)]
        total_tokens = unigrams.total()
        unigram_log_prob = sum(
            math.log10((count + 1) / (total_tokens + len(unigrams) + 1))
            for count in counts
        )
        katz_log_prob = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )
        return (
            len(counts),
            sum(count > 0 for count in counts),
            unigram_log_prob,
            katz_log_prob,
        )


def make_zipf_texts(count, seed):
    rng = random.Random(seed)

    def sample_phrase():
        return "of The" if rng.random() < 0.2 else f"w{int(rng.paretovariate(0.5))}"

    return [
        " ".join(sample_phrase() for _ in range(rng.randrange(60)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(("order", "as_if_huge"), [(2, False), (3, True), (4, False)])
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, order, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(katz, "SHARD_TOKENS", 400)
        monkeypatch.setattr(katz, "LANE_TOKENS", 4000)
        monkeypatch.setattr(packets, "FAN_OUT", 4)
        monkeypatch.setattr(vocabulary, "MAX_BROADCAST_WORDS", 20)
    training_rows = make_rows_with_edge_cases(make_zipf_texts(150, seed=1))
    KatzModel.fit(documents(spark, training_rows), str(tmp_path), order)
    model = KatzModel.load(spark, str(tmp_path))
    reference = ReferenceKatzModel([t for _, t in training_rows], order)
    assert (
        model.statistics.lanes == 2 and len(model.statistics.hot.hashes) > 10
    ) == as_if_huge

    rows = [
        *training_rows,
        *enumerate(make_zipf_texts(40, seed=2)),
        (-1, "never seen of the " * 40_000),
    ]
    scored_df = model.score(documents(spark, rows)).drop("perplexity")
    assert_rows(
        scored_df, [(doc_id, *reference.figures(text)) for doc_id, text in rows]
    )
    assert_normalised(model)


def assert_normalised(model):
    """Assert that seen and backoff probabilities sum to one for each stored top-order context."""
    entries = model.entries(model.order).collect()
    if model.order > 2:
        prob_by_suffix = {
            tuple(r.ids): r.probability
            for r in model.entries(model.order - 1).collect()
        }
        lower_order_probs = [prob_by_suffix[tuple(row.ids[1:])] for row in entries]
    else:
        lower_order_probs = model.statistics.unigram(
            np.array([row.ids[-1] for row in entries])
        )
    mass_by_context = {tuple(row.ids[:-1]): row.backoff for row in entries}
    for row, lower_order_prob in zip(entries, lower_order_probs):
        mass_by_context[tuple(row.ids[:-1])] += (
            row.probability - row.backoff * lower_order_prob
        )
    assert np.abs(np.array(list(mass_by_context.values())) - 1).max() < 1e-12


def test_total_discounted_mass_equals_singleton_count():
    count_of_counts = [1000, 400, 220, 140, 100, 75]
    discounts = good_turing_discounts(count_of_counts)
    discounted_mass = sum(
        r * n * (1 - discount)
        for r, (n, discount) in enumerate(zip(count_of_counts, discounts), 1)
    )
    assert discounted_mass == pytest.approx(1000) and discounts[0] == pytest.approx(
        (0.8 - 0.45) / 0.55
    )


def test_empty_model_treats_all_words_as_out_of_vocabulary(spark, tmp_path):
    model = KatzModel.fit(documents(spark, []), str(tmp_path))
    assert_rows(
        model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )
