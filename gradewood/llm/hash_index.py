"""Vectorised lookup of well-mixed 64-bit hashes, several times faster than a sort-based lookup."""

import numpy as np

from gradewood.llm.words import HASH_MULTIPLIER


class HashIndex:
    """A multi-level hash table that maps distinct hashes to their array positions.

    The high bits of a hash select its slot. The few hashes displaced by collisions are rehashed
    into a smaller overflow table. The tables are built lazily on first use.
    """

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._tables: list[np.ndarray] | None = None

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the position of each query hash, or -1 if it is not found."""
        if self._tables is None:
            self._tables = self._build()
        return self._find(queries, queries, 0)

    def _build(self) -> list[np.ndarray]:
        tables = []
        keys = self.hashes
        positions = np.arange(len(self.hashes), dtype=np.int32)
        while len(keys):
            tables.append(
                table := np.full(2 << max(len(keys).bit_length(), 11), -1, np.int32)
            )
            slots = _slot_indices(keys, table)
            table[slots] = positions
            collisions = np.flatnonzero(table.take(slots) != positions)
            keys = keys[collisions] * HASH_MULTIPLIER
            positions = positions[collisions]
        return tables

    def _find(self, queries: np.ndarray, keys: np.ndarray, level: int) -> np.ndarray:
        if level == len(self._tables):
            return np.full(len(queries), -1)
        positions = (
            self._tables[level]
            .take(_slot_indices(keys, self._tables[level]))
            .astype(np.intp)
        )
        collisions = np.flatnonzero(
            (positions >= 0) & (self.hashes.take(positions) != queries)
        )
        positions[collisions] = self._find(
            queries[collisions], keys[collisions] * HASH_MULTIPLIER, level + 1
        )
        return positions


def _slot_indices(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (keys >> (65 - len(table).bit_length())).view(np.int64)
