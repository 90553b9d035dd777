"""Executor-side routines for a Katz backoff model: n-grams, sharding, discounts and weights."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import zstandard

from gradewood.llm.hash_index import HashIndex
from gradewood.llm.packets import ShuffleChannel, pack, unpack
from gradewood.llm.vocabulary import START, WordCounts
from gradewood.llm.words import HASH_MULTIPLIER, run_starts

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return Katz discount factors for counts 1 to ``MAX_DISCOUNTED_COUNT``, and 1 for the rest.

    A count is not discounted if the data is too sparse or repetitive to give a factor in (0, 1).

    Args:
        counts_of_counts: the number of n-grams that occur once, twice, and so on up to
            ``MAX_DISCOUNTED_COUNT + 1`` times.
    """
    mass = np.arange(1, MAX_DISCOUNTED_COUNT + 2) * np.asarray(counts_of_counts, float)
    with np.errstate(all="ignore"):
        correction = mass[-1] / mass[0]
        factors = (mass[1:] / mass[:-1] - correction) / (1 - correction)
    return np.append(np.where((factors > 0) & (factors < 1), factors, 1), 1)


def discount_index(counts: np.ndarray) -> np.ndarray:
    """Return the index of the discount factor for each count."""
    return np.minimum(counts, MAX_DISCOUNTED_COUNT + 1) - 1


def totals_and_backoff_mass(
    mass: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and the mass reserved for unseen words.

    A context with no discounted counts gets a pseudocount of 1 to avoid zero probabilities.

    Args:
        mass: the sum of the context's counts in each discount class.
    """
    reserved = mass @ (1 - factors)
    return mass.sum(axis=-1) + (reserved == 0), reserved + (reserved == 0)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of word ids, from the last word to the first."""
    return reduce(_extend_hashes, ngrams.T[::-1], HASH_MULTIPLIER)


def _extend_hashes(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    extended = ids + (hashes ^ hashes >> 31)
    extended *= HASH_MULTIPLIER
    return extended


def extract_lane_ngrams(
    ids: np.ndarray, offsets: np.ndarray, order: int, lane: int, num_lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams whose second-to-last word is in ``lane``, and their document indices."""
    previous_ids = np.roll(ids, 1)
    previous_ids[offsets[:-1]] = START
    ends = np.flatnonzero(previous_ids - previous_ids // num_lanes * num_lanes == lane)
    doc_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(ends, offsets))
    )
    ngrams = np.empty((len(ends), order), ids.dtype)
    positions = ends - offsets[doc_indices]
    for lag in range(order):
        ngrams[:, -1 - lag] = ids.take(ends - lag, mode="clip")
        ngrams[positions < lag, -1 - lag] = START
    return ngrams, doc_indices


def aggregate_counts(records: np.ndarray) -> np.ndarray:
    """Sum ``count`` by ``gram`` and return the records sorted by context."""
    ngrams = records["gram"]
    key = np.zeros(len(records), np.int64)
    bound = 1
    for column in [*ngrams.T[-2::-1], ngrams[:, -1]]:
        radix = int(column.max(initial=0)) + 1
        if bound * radix >= 2**63:
            distinct, key = np.unique(key, return_inverse=True)
            bound = len(distinct)
        key = key * radix + column.astype(np.int64)
        bound = bound * radix
    sort_indices = np.argsort(key)
    starts = run_starts(key[sort_indices])
    distinct = records.take(sort_indices[starts])
    distinct["count"] = np.add.reduceat(records["count"][sort_indices], starts)
    return distinct


@dataclass(frozen=True)
class Statistics:
    """The model's shard layout and global statistics, available to every task.

    Attributes:
        lanes: the number of passes. N-grams are partitioned by the id of their second-to-last word.
        shards: the number of shards per lane and order.
        hot: the fingerprints of the contexts that are too frequent for one shard.
        factors: the discount factors for each order, starting at 1.
    """

    words: WordCounts
    lanes: int
    shards: int
    hot: HashIndex
    factors: tuple[np.ndarray, ...]

    def record_type(self, order: int, **fields: str) -> np.dtype:
        """Return the structured dtype for an n-gram with additional fields."""
        return np.dtype([("gram", self.words.id_type, (order,)), *fields.items()])

    def channel(self, order: int, table_order: int, **fields: str) -> ShuffleChannel:
        """Create a channel routing n-grams to the shard for their last ``table_order`` words."""
        return ShuffleChannel(
            self.record_type(order, **fields),
            self.shards,
            lambda records: self._placement(records["gram"][:, -table_order:]),
        )

    def unigram(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities. Unknown words count as one token with the reserved mass."""
        words, factors = self.words, self.factors[0]
        mass = np.bincount(
            discount_index(words.uses), words.uses * words.words, len(factors)
        )
        total, reserved = totals_and_backoff_mass(mass, factors)
        counts = words.of(ids)
        return (
            np.where(counts > 0, counts * factors[discount_index(counts)], reserved)
            / total
        )

    def _placement(self, ngrams: np.ndarray) -> np.ndarray:
        """Hash the shortest context suffix that is not a hot key, or else the whole n-gram."""
        hashes = hash_ngrams(ngrams[:, -2:-1])
        hot_rows = np.flatnonzero(self.hot.find(hashes) >= 0)
        for column in ngrams.T[-3::-1]:
            hashes[hot_rows] = extended = _extend_hashes(
                hashes[hot_rows], column[hot_rows]
            )
            hot_rows = hot_rows[self.hot.find(extended) >= 0]
        hashes[hot_rows] = _extend_hashes(hashes[hot_rows], ngrams[:, -1][hot_rows])
        return hashes


class Shard:
    """One row of an n-gram table: distinct n-grams with their counts, ordered by context."""

    def __init__(self, row: dict, statistics: Statistics, order: int):
        self._row = row
        stored = unpack(row["grams"], statistics.record_type(order, count="<i8"))
        self.grams = stored["gram"]
        self.counts = stored["count"]
        contexts = hash_ngrams(self.grams[:, :-1])
        starts = run_starts(contexts)
        self.contexts = contexts[starts]
        self.context_of = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(contexts))
        )

    def by_context(self, column: str) -> np.ndarray:
        """Decompress a column of per-context statistics."""
        return np.frombuffer(zstandard.decompress(self._row[column]), "<f8")

    def probabilities(self, factors: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last word given its context."""
        discounted = self.counts * factors[discount_index(self.counts)]
        return discounted / self.by_context("totals")[self.context_of]

    def look_up(
        self, ngrams: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of seen n-grams, and their probabilities (backoff weights if unseen)."""
        indices = HashIndex(hash_ngrams(self.grams)).find(hash_ngrams(ngrams))
        seen = indices >= 0
        values = self.probabilities(factors)[indices]
        if not seen.all():
            # An unseen context has index -1, which selects the appended backoff weight of 1.
            context_indices = HashIndex(self.contexts).find(
                hash_ngrams(ngrams[~seen, :-1])
            )
            values[~seen] = np.append(self.by_context("backoffs"), 1)[context_indices]
        return seen, values


def pack_counts(records: np.ndarray, statistics: Statistics) -> bytes:
    """Serialise n-grams and their counts for a shard's ``grams`` column."""
    stored = np.empty(
        len(records), statistics.record_type(records["gram"].shape[1], count="<i8")
    )
    stored["gram"], stored["count"] = records["gram"], records["count"]
    return pack(stored)


def pack_context_stats(values: np.ndarray) -> bytes:
    """Compress a shard's per-context statistics, which contain many repeated values."""
    return zstandard.compress(values.astype("<f8").tobytes(), 1)


def context_sums(
    counts: np.ndarray, context_ids: np.ndarray, lower_mass: np.ndarray
) -> np.ndarray:
    """Sum each context's counts by discount class, and append its lower-order mass."""
    num_classes = MAX_DISCOUNTED_COUNT + 1
    mass = np.bincount(
        context_ids * num_classes + discount_index(counts),
        counts,
        len(lower_mass) * num_classes,
    )
    return np.column_stack([mass.reshape(-1, num_classes), lower_mass])
