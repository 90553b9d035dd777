"""Executor-side helpers for vectorized word tokenization and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size to bound memory use and fit in the CPU cache.
SLICE_BYTES = 2**19

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + HASH_MULTIPLIER
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``SLICE_BYTES`` each, without splitting any text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    starts = run_starts(byte_offsets // SLICE_BYTES).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            yield batch[chunk]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash for each full window of ``width`` values."""
    # Polynomial hash with an odd base. Its modular inverse cancels the position in the prefix sums.
    n_windows = max(len(hashes) - width + 1, 0)
    inverse = pow(int(HASH_MULTIPLIER), -1, 2**64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), HASH_MULTIPLIER).cumprod(), out=prefix_sums[1:]
    )
    return (prefix_sums[width:] - prefix_sums[:n_windows]) * np.full(
        n_windows, inverse, np.uint64
    ).cumprod()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in flat arrays. Null texts have no words.

    Attributes:
        data: the concatenated UTF-8 texts, each padded with trailing spaces.
        starts, ends: the byte range of each word.
        text_starts: the byte offset of each text.
        offsets: the index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        # Pad with eight spaces so that every word can be read in 8-byte blocks.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" " * 8
        )
        text_starts = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
        data = np.frombuffer(padded.buffers()[2], np.uint8, text_starts[-1])
        in_word = (data != 32) & ((data < 9) | (data > 13))
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        return cls(
            data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        sums = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offset = 8 + 8 * positions_within_runs(n_tail_blocks)
        tail_blocks = (
            blocks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
        )
        np.add.at(sums, word_idx, mix64(tail_blocks ^ mix64(offset)))
        return mix64(sums + sizes.astype(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        return text_idx, self.offsets[text_idx] + positions_within_runs(window_counts)

    def passage(self, start: int, end: int) -> bytes:
        """Return the words in ``[start, end)``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[end - 1]].tobytes().split()
        )
