"""Executor-side helpers for building, sketching and comparing word shingle sets."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewood.functions.arrow import matrix_to_list_array, list_array_to_matrix
from gradewood.llm.words import (
    Words,
    to_list_array,
    mix64,
    lengths_to_offsets,
    positions_within_runs,
    run_starts,
    iter_text_slices,
    window_hashes,
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles, sets = window_hashes(hashes, width), []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(sorted_shingles[run_starts(sorted_shingles)])
        else:
            sets.append(window_hashes(hashes[start:end], max(end - start, 1)))
    return sets


def shingle_list_array(texts: pa.Array, width: int) -> pa.Array:
    """Return an Arrow list array containing each text's shingle set."""
    sets = [
        shingles
        for chunk in iter_text_slices(texts)
        for shingles in shingle_sets(texts[chunk], width)
    ]
    return to_list_array(
        np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
    )


def compute_sketches(
    texts: pa.Array, width: int, n_half_keys: int, hashes_per_key: int
) -> pa.Array:
    """Compute the size, digest and MinHash LSH half-keys of each text's shingle set."""
    multipliers = mix64(np.arange(n_half_keys * hashes_per_key)).astype(np.uint32) | 1
    sizes, digests = [], []
    half_keys = np.zeros((len(texts), n_half_keys), np.uint64)
    for chunk in iter_text_slices(texts):
        sets = shingle_sets(texts[chunk], width)
        sizes.append(np.array([len(shingles) for shingles in sets]))
        digests += [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        nonempty = np.flatnonzero(sizes[-1])
        values, starts = (
            np.concatenate(sets).astype(np.uint32),
            lengths_to_offsets(sizes[-1])[nonempty],
        )
        # The hashes are already well mixed, so an odd multiplier is enough to permute them.
        minhashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        mixed = mix64(minhashes | multipliers[:, None].astype(np.uint64) << 32)
        half_keys[chunk][nonempty] = (
            mixed.reshape(n_half_keys, hashes_per_key, len(nonempty)).sum(axis=1).T
        )
    columns = [
        np.concatenate(sizes),
        pa.array(digests),
        matrix_to_list_array(half_keys.view(np.int64)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "set_key", "halves"])


def iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[list[pa.RecordBatch]]:
    """Yield complete groups from batches sorted by ``key``, buffering groups that span batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = run_starts(batch[key].to_numpy()).tolist()
        if len(starts) > 1:
            yield [batch[start:end] for start, end in pairwise(starts)]
        pending = [batch[start:] for start in starts[-1:]]
    if pending:
        yield pending


def link_similar_sets(block_pair: pa.RecordBatch, percent: int) -> np.ndarray:
    """Merge the components of similar sets, either within one block or across two blocks.

    Args:
        block_pair: sets sorted by ``side``, with ``halves``, ``shingles`` and the ``root`` of each
            set's current connected component.
        percent: the minimum Jaccard similarity, as a percentage.

    Returns:
        A two-row array: the original roots and the smaller roots they were merged into.
    """
    initial_roots = block_pair["root"].to_numpy()
    side = block_pair["side"].to_numpy()
    half_keys = list_array_to_matrix(block_pair["halves"]).reshape(
        len(initial_roots), 2, -1
    )
    sizes = block_pair["shingles"].value_lengths().to_numpy().astype(np.int64)
    encoded = block_pair["shingles"].flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    in_current_set = np.zeros(len(encoded.dictionary), bool)
    roots = initial_roots.copy()
    n_left = np.count_nonzero(side == 0)
    for i in range(min(n_left, len(initial_roots) - 1)):
        candidates = np.arange(
            n_left if n_left < len(initial_roots) else i + 1, len(initial_roots)
        )
        candidates = candidates[
            (roots[candidates] != roots[i])
            & (100 * sizes[candidates] >= percent * sizes[i])
            & (100 * sizes[i] >= percent * sizes[candidates])
        ]
        candidates = candidates[
            (half_keys[candidates] == half_keys[i]).any(axis=2).all(axis=1)
        ]
        if len(candidates):
            current_codes = codes[offsets[i] : offsets[i + 1]]
            lengths = sizes[candidates]
            in_current_set[current_codes] = True
            is_shared = in_current_set[
                codes[
                    np.repeat(offsets[candidates], lengths)
                    + positions_within_runs(lengths)
                ]
            ]
            in_current_set[current_codes] = False
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * n_shared >= percent * (sizes[i] + lengths - n_shared)
            ]
            if len(matches):
                roots_to_merge = roots[np.append(matches, i)]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.array([initial_roots, roots])[:, initial_roots != roots]
