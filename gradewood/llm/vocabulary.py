"""Build a vocabulary with IDs in descending frequency order and encode texts as token ID arrays.

Tokens are split on ASCII whitespace, lowercased (ASCII only) and identified by a 64-bit hash. An
end-of-text token is appended to every text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.llm.hash_index import HashIndex
from gradewood.llm.packets import broadcast, iter_chunks
from gradewood.llm.scratch import Scratch, write_table
from gradewood.llm.words import (
    Words,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
    split_batches,
)
from gradewood.sources.tables import create_local_df

# Token IDs for out-of-vocabulary words, the start-of-text marker and the most frequent word.
UNKNOWN, START, FIRST_WORD = 0, 1, 2

# Broadcast this many of the most frequent words (at most 32 MiB). The rest are resolved by a join.
MAX_BROADCAST_WORDS = 2**22

_END_HASH = 0
_TOKENS_COUNTED_AT_ONCE = 2**22


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded frequencies of the token IDs.

    N tokens have at most sqrt(2N) distinct frequencies, so this stays small.

    Attributes:
        uses: the distinct frequencies, in descending order.
        words: the number of words with each frequency.
    """

    uses: np.ndarray
    words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.uses @ self.words)

    @property
    def distinct(self) -> int:
        return int(self.words.sum())

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u4" if FIRST_WORD + self.distinct <= 2**32 else "<u8")

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the frequency of each ID, or 0 for ``UNKNOWN`` and ``START``."""
        first_ids = (FIRST_WORD + lengths_to_offsets(self.words)[:-1]).astype(
            self.id_type
        )
        return np.append(0, self.uses)[np.searchsorted(first_ids, ids, "right")]


@dataclass(frozen=True)
class Vocabulary:
    """A stored table that maps each ``word`` hash to its ``id`` and frequency (``uses``)."""

    table: DataFrame
    counts: WordCounts

    @classmethod
    def build(cls, docs: DataFrame, path: str, scratch: Scratch) -> "Vocabulary":
        """Count the tokens in all texts and write the vocabulary to a new directory."""
        word_counts = docs.select("text").mapInArrow(
            _count_words, "word bigint, uses bigint"
        )
        word_counts = word_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        sort_cols = [F.desc("uses"), "word"]
        sorted_words = word_counts.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        position_cols = {
            "range": F.spark_partition_id(),
            "at": F.monotonically_increasing_id(),
        }
        sorted_words = scratch.table(sorted_words.withColumns(position_cols))
        partition_stats = sorted(
            sorted_words.groupBy("range").agg(F.min("at"), F.count("*")).collect()
        )
        offsets = lengths_to_offsets([size for _, _, size in partition_stats]).tolist()
        shifts = [
            (part_id, FIRST_WORD + offset - min_id)
            for (part_id, min_id, _), offset in zip(partition_stats, offsets)
        ]
        shifts = create_local_df(docs.sparkSession, shifts, "range int, shift bigint")
        with_shifts = sorted_words.join(F.broadcast(shifts), "range")
        write_table(with_shifts.selectExpr("word", "at + shift AS id", "uses"), path)
        scratch.drop(sorted_words)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        table = spark.read.schema("word bigint, id bigint, uses bigint").parquet(path)
        histogram = (
            table.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
        )
        return cls(
            table,
            WordCounts(histogram["uses"].to_numpy(), histogram["count"].to_numpy()),
        )

    def encode(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        """Return a temporary table with a unique ``text_no`` and binary ``ids`` replacing ``text``."""
        id_type = self.counts.id_type
        has_rare_words = self.counts.distinct > MAX_BROADCAST_WORDS
        broadcast_index = broadcast(docs.sparkSession, self._common_words())

        @F.arrow_udf("ids binary, rare array<bigint>")
        def encode_common(texts: pa.Array) -> pa.Array:
            arrays = [
                _encode(texts[chunk], broadcast_index.value, id_type)
                for chunk in iter_text_slices(texts)
            ]
            return pa.concat_arrays(arrays)

        encoded = (
            docs.withColumn("text", encode_common("text"))
            .select("*", "text.*")
            .drop("text")
        )
        encoded = encoded.withColumn("text_no", F.monotonically_increasing_id())
        encoded = scratch.table(encoded if has_rare_words else encoded.drop("rare"))
        broadcast_index.destroy()
        return self._fill_in_rare_words(encoded, scratch) if has_rare_words else encoded

    def _common_words(self) -> HashIndex:
        """Build the index of frequent words to broadcast, ordered by ID."""
        common_words = self.table.filter(F.col("id") < FIRST_WORD + MAX_BROADCAST_WORDS)
        hashes = np.empty(min(self.counts.distinct, MAX_BROADCAST_WORDS), np.int64)
        for batch in (
            common_words.selectExpr(f"int(id - {FIRST_WORD})", "word")
            .toArrow()
            .to_batches()
        ):
            hashes[batch[0].to_numpy()] = batch[1].to_numpy()
        return HashIndex(hashes.view(np.uint64))

    def _fill_in_rare_words(self, encoded: DataFrame, scratch: Scratch) -> DataFrame:
        id_type = self.counts.id_type
        unresolved = encoded.select("text_no", F.posexplode("rare").alias("at", "word"))
        rare_words = self.table.filter(F.col("id") >= FIRST_WORD + MAX_BROADCAST_WORDS)
        matches = unresolved.join(rare_words, "word").groupBy("text_no")
        matches = matches.agg(F.collect_list(F.array("at", "id")).alias("found"))

        @F.arrow_udf("binary")
        def fill_rare_ids(encoded_texts: pa.Array, matches: pa.Array) -> pa.Array:
            filled = encoded_texts.to_pylist()
            for row, pairs in enumerate(matches.to_pylist()):
                if pairs:
                    positions, rare_ids = np.array(pairs).T
                    ids = np.frombuffer(filled[row], id_type).copy()
                    ids[np.flatnonzero(ids == UNKNOWN)[positions]] = rare_ids
                    filled[row] = ids.tobytes()
            return pa.array(filled, pa.binary())

        filled = encoded.join(matches, "text_no", "left").withColumn(
            "ids", fill_rare_ids("ids", "found")
        )
        filled = scratch.table(filled.drop("rare", "found"))
        scratch.drop(encoded)
        return filled


def decode_ids(texts: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary texts into a flat token ID array and the offsets of the text boundaries."""
    texts = texts.cast(pa.binary())
    _, byte_offsets, data = texts.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    offsets = (byte_offsets - byte_offsets[0]) // id_type.itemsize
    return np.frombuffer(data, id_type, offsets[-1], byte_offsets[0]), offsets


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    hashes = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_HASH)
    return hashes, lengths_to_offsets(words.counts + 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = (_token_hashes(batch["text"])[0] for batch in split_batches(batches))
    for chunk in iter_chunks(tokens, _TOKENS_COUNTED_AT_ONCE):
        yield pa.record_batch(
            list(np.unique(chunk, return_counts=True)), ["word", "uses"]
        )


def _encode(texts: pa.Array, common_words: HashIndex, id_type: np.dtype) -> pa.Array:
    """Return each text's token IDs and the hashes of its words missing from ``common_words``."""
    hashes, offsets = _token_hashes(texts)
    ranks = common_words.find(hashes.view(np.uint64))
    ids = np.where(ranks >= 0, FIRST_WORD + ranks, UNKNOWN).astype(id_type)
    unknown_idx = np.flatnonzero(ids == UNKNOWN)
    return pa.StructArray.from_arrays(
        [
            pa.array([ids[start:end].tobytes() for start, end in pairwise(offsets)]),
            to_list_array(
                hashes[unknown_idx], np.diff(np.searchsorted(unknown_idx, offsets))
            ),
        ],
        ["ids", "rare"],
    )
