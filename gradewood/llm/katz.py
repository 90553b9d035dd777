"""An unpruned n-gram language model with Katz backoff, trained on the full corpus.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context count.
An unseen n-gram gets the probability of its last n - 1 words times the context's backoff weight.
That weight is the mass freed by discounting, divided by the lower-order mass of all words not seen
in the context, so the conditional probabilities sum to one for every context.

Each order is stored as a table of bounded-size shards. N-grams are sharded by the last context
word, plus more words for hot contexts, so frequent words and phrases do not skew tasks. The work is
split into a few lanes that run sequentially, which bounds peak shuffle disk usage.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.cluster import MAX_BROADCAST_ROWS
from gradewood.functions.arrow import matrix_to_list_array
from gradewood.llm import ngrams
from gradewood.llm.hash_index import HashIndex
from gradewood.llm.ngrams import MAX_DISCOUNTED_COUNT, Shard, Statistics
from gradewood.llm.packets import (
    CHUNK_RECORDS,
    PACKET_SCHEMA,
    ShuffleChannel,
    broadcast,
    iter_chunks,
)
from gradewood.llm.scratch import Scratch, write_table
from gradewood.llm.vocabulary import (
    FIRST_WORD,
    START,
    Vocabulary,
    WordCounts,
    decode_ids,
)
from gradewood.llm.words import mix64, run_starts, iter_text_slices
from gradewood.sources.tables import create_local_df

SHARD_TOKENS = CHUNK_RECORDS
LANE_TOKENS = 2**24
MAX_LANES = 4

# A hot context covers at least 1 / MAX_HOT_CONTEXTS of all tokens, capping their number per order.
MAX_HOT_CONTEXTS = 2**20

_TABLE_SCHEMA = (
    "shard bigint, grams binary, totals binary, backoffs binary, lane bigint"
)
_COUNTED_SCHEMA = (
    "shard bigint, grams binary, lower binary, spectrum array<bigint>, hot array<bigint>, "
    "split array<bigint>, split_sums array<array<double>>"
)
_SUMMARY_SCHEMA = (
    "lanes int, shards bigint, hot array<bigint>, factors array<array<double>>"
)
_SCORE_TYPE = np.dtype([("text_no", "<i8"), ("score", "<f8")])


@dataclass(frozen=True)
class KatzModel:
    """A model stored as tables in a directory: ``vocabulary``, ``grams-<n>`` and ``summary``."""

    path: str
    vocabulary: Vocabulary
    statistics: Statistics

    @classmethod
    def fit(cls, docs: DataFrame, path: str, order: int = 3) -> "KatzModel":
        """Train on the full ``text`` of every row and save the model to a new directory.

        A null text is treated as empty and contributes only an end token. Duplicate rows are all
        counted. An empty input yields a model with no vocabulary that assigns probability 1 to
        every text.
        """
        if order < 2:
            raise ValueError("Backing off needs an order of 2 or more.")
        spark = docs.sparkSession
        with Scratch(spark, "katz-fit") as scratch:
            vocabulary = Vocabulary.build(docs, f"{path}/vocabulary", scratch)
            texts = vocabulary.encode(docs.select("text"), scratch)
            model = cls(path, vocabulary, _unigram_statistics(vocabulary.counts, order))
            while model.order < order:
                model = model._with_next_order(texts, scratch)
        stats = model.statistics
        summary = (
            stats.lanes,
            stats.shards,
            stats.hot.hashes.view(np.int64),
            list(stats.factors),
        )
        write_table(
            create_local_df(spark, [summary], _SUMMARY_SCHEMA), f"{path}/summary"
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a saved model."""
        summary = spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        vocabulary = Vocabulary.load(spark, f"{path}/vocabulary")
        hot = HashIndex(np.array(summary.hot, np.int64).view(np.uint64))
        factors = tuple(map(np.array, summary.factors))
        statistics = Statistics(
            vocabulary.counts, summary.lanes, summary.shards, hot, factors
        )
        return cls(path, vocabulary, statistics)

    @property
    def order(self) -> int:
        return len(self.statistics.factors)

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log10 probability of each full ``text``, including its end token.

        Returns one row per input row regardless of id (none for an empty input), with ``doc_id``,
        ``n_tokens``, ``n_known`` (tokens seen in training), ``score``, ``perplexity`` and
        ``base_score``, a unigram baseline with add-one smoothing. A null text is scored as empty,
        and all out-of-vocabulary words map to a single token. Other columns are not read.
        """
        words = self.vocabulary.counts
        shared = broadcast(docs.sparkSession, self.statistics)

        @F.arrow_udf("n_tokens bigint, n_known bigint, base_score double")
        def score_unigrams(texts: pa.Array) -> pa.Array:
            parts = [
                _compute_unigram_scores(texts[part], words)
                for part in iter_text_slices(texts)
            ]
            return pa.concat_arrays(parts)

        with Scratch(docs.sparkSession, "katz-score") as scratch:
            texts = self.vocabulary.encode(docs.select("doc_id", "text"), scratch)
            lanes = range(self.statistics.lanes)
            lane_scores = [
                self._score_lane(texts, lane, shared, scratch) for lane in lanes
            ]
            scores = reduce(DataFrame.union, lane_scores).groupBy("text_no")
            scores = scores.agg(F.sum("score").alias("score"))
            scored = texts.withColumn("ids", score_unigrams("ids")).join(
                scores, "text_no"
            )
            scored = scratch.result(scored.select("doc_id", "ids.*", "score"))
        return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))

    def entries(self, order: int) -> DataFrame:
        """Return one row per n-gram of the given order (2 or higher), for inspection or export.

        Each row has the n-gram's vocabulary ``ids``, its ``count`` and ``probability``, and the
        ``backoff`` weight of its context.
        """
        table = self._table(order)
        shared = broadcast(table.sparkSession, self.statistics)
        return table.mapInArrow(
            partial(_unpack_shards, shared=shared, order=order),
            "ids array<bigint>, count bigint, probability double, backoff double",
        )

    def _table(self, order: int) -> DataFrame:
        reader = self.vocabulary.table.sparkSession.read.schema(_TABLE_SCHEMA)
        return reader.parquet(f"{self.path}/grams-{order}")

    def _with_next_order(self, texts: DataFrame, scratch: Scratch) -> "KatzModel":
        """Count the n-grams of the next order and write them with their backoff weights."""
        spark, stats = texts.sparkSession, self.statistics
        shared = broadcast(spark, stats)
        lane_dfs = [
            self._count_lane(texts, lane, shared, scratch)
            for lane in range(stats.lanes)
        ]
        counts = reduce(DataFrame.union, lane_dfs)

        spectrum = counts.select(
            *[F.sum(F.get("spectrum", n)) for n in range(MAX_DISCOUNTED_COUNT + 1)]
        )
        factors = ngrams.good_turing_discounts(
            [count or 0 for count in spectrum.first()]
        )
        hot = counts.select(F.explode("hot")).toArrow()[0].to_numpy().view(np.uint64)
        hot = HashIndex(np.union1d(stats.hot.hashes, hot))
        stats = replace(stats, hot=hot, factors=(*stats.factors, factors))

        split = counts.select(F.inline(F.arrays_zip("split", "split_sums"))).groupBy(
            "split"
        )
        split = split.agg(
            *[F.sum(F.get("split_sums", n)) for n in range(MAX_DISCOUNTED_COUNT + 2)]
        )
        contexts, *sums = (column.to_numpy() for column in split.toArrow().columns)
        split_contexts = HashIndex(contexts.view(np.uint64))
        shared = broadcast(spark, (stats, split_contexts, np.column_stack(sums)))
        weighted = counts.select("shard", "grams", "lower", "lane").mapInArrow(
            partial(_compute_backoff_weights, shared=shared), _TABLE_SCHEMA
        )
        write_table(weighted, f"{self.path}/grams-{self.order + 1}", "lane")
        scratch.drop(*lane_dfs)
        return replace(self, statistics=stats)

    def _count_lane(
        self, texts: DataFrame, lane: int, shared: Broadcast, scratch: Scratch
    ) -> DataFrame:
        """Count a lane's n-grams and attach the lower-order probability of each."""
        order = self.order + 1
        # Bigrams get that probability by word id; longer n-grams query the lower-order table first.
        table_order = max(self.order, 2)
        packets = texts.select("ids").mapInArrow(
            partial(
                _emit_count_packets,
                shared=shared,
                order=order,
                lane=lane,
                table_order=table_order,
            ),
            PACKET_SCHEMA,
        )
        temp_tables = []
        if table_order < order:
            packets = _counts_channel(self.statistics, order, table_order).relay(
                packets
            )
            temp_tables = [scratch.table(packets)]
            lookup = partial(_lookup_lower_order, shared=shared)
            packets = self._meet(*temp_tables, table_order, lane, lookup, PACKET_SCHEMA)
        packets = _counts_channel(self.statistics, order, order).relay(packets)
        counts = packets.groupBy("shard").applyInArrow(
            lambda packets: _count_shard(packets, shared.value), _COUNTED_SCHEMA
        )
        counts = scratch.table(counts.withColumn("lane", F.lit(lane)))
        scratch.drop(*temp_tables)
        return counts

    def _score_lane(
        self, texts: DataFrame, lane: int, shared: Broadcast, scratch: Scratch
    ) -> DataFrame:
        """Sum the log probabilities of a lane's tokens per text."""
        temp_tables = []

        def score_with_backoff(tokens: DataFrame, order: int) -> DataFrame:
            """Score the n-grams seen at this order and back off to the next lower for the rest."""
            tokens = scratch.table(
                _tokens_channel(self.statistics, order).relay(tokens)
            )
            scorer = partial(_score_shard_tokens, shared=shared, order=order)
            results = self._meet(
                tokens, order, lane, scorer, f"{PACKET_SCHEMA}, unseen boolean"
            )
            results = scratch.table(results)
            scratch.drop(tokens)
            temp_tables.append(results)
            scores, unseen = (
                results.filter(cond).drop("unseen") for cond in ("!unseen", "unseen")
            )
            return (
                scores.union(score_with_backoff(unseen, order - 1))
                if order > 2
                else scores
            )

        emit_packets = partial(_emit_token_packets, shared=shared, lane=lane)
        tokens = texts.select("text_no", "ids").mapInArrow(emit_packets, PACKET_SCHEMA)
        channel = _scores_channel(self.statistics)
        sums = channel.relay(score_with_backoff(tokens, self.order)).groupBy("shard")
        sums = sums.applyInArrow(
            lambda packets: _to_arrow_table(_sum_by_text(channel.receive(packets))),
            "text_no bigint, score double",
        )
        sums = scratch.table(sums)
        scratch.drop(*temp_tables)
        return sums

    def _meet(
        self, packets: DataFrame, order: int, lane: int, work: Callable, schema: str
    ) -> DataFrame:
        """Cogroup materialised packets with their shards and apply ``work`` to each group.

        To limit skew, packets for a hot shard are salted and the shard is replicated across tasks.
        """
        task_counts = packets.groupBy("shard").agg(
            F.ceil(F.sum("records") / (2 * SHARD_TOKENS)).alias("tasks")
        )
        if self.statistics.shards <= MAX_BROADCAST_ROWS:
            task_counts = F.broadcast(task_counts)
        salted = packets.join(task_counts, "shard").selectExpr(
            "shard AS asked", "pmod(xxhash64(packet), tasks) AS task", "packet"
        )
        replicas = (
            self._table(order).filter(F.col("lane") == lane).join(task_counts, "shard")
        )
        replicas = replicas.withColumn(
            "task", F.expr("explode(sequence(0, tasks - 1))")
        )
        cogrouped = salted.groupBy("asked", "task").cogroup(
            replicas.groupBy("shard", "task")
        )
        return cogrouped.applyInArrow(
            lambda packets, rows: work(packets, rows.to_pylist()), schema
        )


def _hot_context_threshold(words: WordCounts) -> float:
    return max(SHARD_TOKENS / 4, words.tokens / MAX_HOT_CONTEXTS)


def _unigram_statistics(words: WordCounts, order: int) -> Statistics:
    lanes = min(words.tokens // LANE_TOKENS + 1, MAX_LANES)
    shards = max(math.ceil(words.tokens / lanes / SHARD_TOKENS), 1)
    hot_words = FIRST_WORD + np.arange(
        words.words[words.uses > _hot_context_threshold(words)].sum()
    )
    contexts = [hot_words[:, None], *(np.full((1, n), START) for n in range(1, order))]
    hot = np.concatenate(
        [ngrams.hash_ngrams(ids.astype(words.id_type)) for ids in contexts]
    )
    spectrum = [
        words.words[words.uses == n].sum() for n in range(1, MAX_DISCOUNTED_COUNT + 2)
    ]
    return Statistics(
        words, lanes, shards, HashIndex(hot), (ngrams.good_turing_discounts(spectrum),)
    )


def _counts_channel(
    statistics: Statistics, order: int, table_order: int
) -> ShuffleChannel:
    extra_fields = {"lower": "<f8"} if order == table_order > 2 else {}
    return statistics.channel(order, table_order, count="<i8", **extra_fields)


def _tokens_channel(statistics: Statistics, order: int) -> ShuffleChannel:
    return statistics.channel(order, order, text_no="<i8")


def _scores_channel(statistics: Statistics) -> ShuffleChannel:
    return ShuffleChannel(
        _SCORE_TYPE, statistics.shards, lambda records: mix64(records["text_no"])
    )


def _build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _to_arrow_table(records: np.ndarray) -> pa.Table:
    return pa.table({name: records[name].copy() for name in records.dtype.names})


def _iter_lane_ngrams(
    batches: Iterator[pa.RecordBatch], statistics: Statistics, order: int, lane: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in iter_text_slices(batch["ids"]):
            ids, offsets = decode_ids(batch["ids"][part], statistics.words.id_type)
            yield batch[part], *ngrams.extract_lane_ngrams(
                ids, offsets, order, lane, statistics.lanes
            )


def _emit_count_packets(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    order: int,
    lane: int,
    table_order: int,
) -> Iterator[pa.RecordBatch]:
    channel = _counts_channel(shared.value, order, table_order)
    lane_grams = _iter_lane_ngrams(batches, shared.value, order, lane)
    for records in iter_chunks(
        _build_records(channel.dtype, grams, 1) for _, grams, _ in lane_grams
    ):
        yield channel.send(ngrams.aggregate_counts(records))


def _lookup_lower_order(
    packets: pa.Table, rows: list[dict], shared: Broadcast
) -> pa.Table:
    statistics = shared.value
    order = len(statistics.factors) + 1
    queries = _counts_channel(statistics, order, order - 1).receive(packets)
    shard = Shard(*rows, statistics, order - 1)
    _, lower_probs = shard.look_up(queries["gram"][:, 1:], statistics.factors[-1])
    output_channel = _counts_channel(statistics, order, order)
    records = _build_records(
        output_channel.dtype, queries["gram"], queries["count"], lower_probs
    )
    return pa.table(output_channel.send(ngrams.aggregate_counts(records)))


def _count_shard(packets: pa.Table, statistics: Statistics) -> pa.Table:
    """Compute a shard's n-gram counts and its partial aggregates for the global statistics."""
    order = len(statistics.factors) + 1
    records = ngrams.aggregate_counts(
        _counts_channel(statistics, order, order).receive(packets)
    )
    grams, counts = records["gram"], records["count"]
    contexts = ngrams.hash_ngrams(grams[:, :-1])
    lower_probs = records["lower"] if order > 2 else statistics.unigram(grams[:, -1])

    is_split = statistics.hot.find(contexts) >= 0
    split_contexts, split_idx = np.unique(contexts[is_split], return_inverse=True)
    sums = ngrams.context_sums(
        counts[is_split], split_idx, np.bincount(split_idx, lower_probs[is_split])
    )
    hot = ngrams.hash_ngrams(grams[counts > _hot_context_threshold(statistics.words)])
    return pa.table(
        {
            "shard": packets["shard"][:1],
            "grams": [ngrams.pack_counts(records, statistics)],
            "lower": [
                ngrams.pack_context_stats(
                    np.add.reduceat(lower_probs, run_starts(contexts))
                )
            ],
            "spectrum": [
                [
                    np.count_nonzero(counts == n)
                    for n in range(1, MAX_DISCOUNTED_COUNT + 2)
                ]
            ],
            "hot": [hot.view(np.int64)],
            "split": [split_contexts.view(np.int64)],
            "split_sums": pa.array([sums.tolist()], pa.list_(pa.list_(pa.float64()))),
        }
    )


def _compute_backoff_weights(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    statistics, split_contexts, split_sums = shared.value
    for row in _iter_rows(batches):
        shard = Shard(row, statistics, len(statistics.factors))
        sums = ngrams.context_sums(
            shard.counts, shard.context_of, shard.by_context("lower")
        )
        split_idx = split_contexts.find(shard.contexts)
        sums[split_idx >= 0] = split_sums[split_idx[split_idx >= 0]]
        totals, backoff_mass = ngrams.totals_and_backoff_mass(
            sums[:, :-1], statistics.factors[-1]
        )
        lower_unseen_mass = np.maximum(1 - sums[:, -1], np.finfo(float).eps)
        yield pa.record_batch(
            {
                "shard": [row["shard"]],
                "grams": [row["grams"]],
                "totals": [ngrams.pack_context_stats(totals)],
                "backoffs": [
                    ngrams.pack_context_stats(backoff_mass / totals / lower_unseen_mass)
                ],
                "lane": [row["lane"]],
            }
        )


def _unpack_shards(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, order: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        shard = Shard(row, shared.value, order)
        yield pa.record_batch(
            {
                "ids": matrix_to_list_array(shard.grams.astype(np.int64)),
                "count": shard.counts.copy(),
                "probability": shard.probabilities(shared.value.factors[order - 1]),
                "backoff": shard.by_context("backoffs")[shard.context_of],
            }
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch[i : i + 1].to_pylist()


def _emit_token_packets(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, lane: int
) -> Iterator[pa.RecordBatch]:
    order = len(shared.value.factors)
    channel = _tokens_channel(shared.value, order)
    tokens = (
        _build_records(channel.dtype, grams, batch["text_no"].to_numpy()[text_idx])
        for batch, grams, text_idx in _iter_lane_ngrams(
            batches, shared.value, order, lane
        )
    )
    yield from map(channel.send, iter_chunks(tokens))


def _score_shard_tokens(
    packets: pa.Table, rows: list[dict], shared: Broadcast, order: int
) -> pa.Table:
    """Return a shard's partial scores per text and the tokens that need further backoff."""
    statistics = shared.value
    tokens = _tokens_channel(statistics, order).receive(packets)
    grams = tokens["gram"]
    text_ids = tokens["text_no"]
    seen = np.zeros(len(tokens), bool)
    values = np.ones(len(tokens))
    if rows:
        seen, values = Shard(*rows, statistics, order).look_up(
            grams, statistics.factors[order - 1]
        )
    results = {}
    if order > 2:
        channel = _tokens_channel(statistics, order - 1)
        results[True] = channel.send(
            _build_records(channel.dtype, grams[~seen, 1:], text_ids[~seen])
        )
    else:
        values[~seen] *= statistics.unigram(grams[~seen, -1])
    scores = _sum_by_text(_build_records(_SCORE_TYPE, text_ids, np.log10(values)))
    results[False] = _scores_channel(statistics).send(scores)
    return pa.Table.from_batches(
        batch.append_column("unseen", pa.repeat(unseen, len(batch)))
        for unseen, batch in results.items()
    )


def _sum_by_text(scores: np.ndarray) -> np.ndarray:
    text_ids, text_idx = np.unique(scores["text_no"], return_inverse=True)
    return _build_records(_SCORE_TYPE, text_ids, np.bincount(text_idx, scores["score"]))


def _compute_unigram_scores(texts: pa.Array, words: WordCounts) -> pa.Array:
    ids, offsets = decode_ids(texts, words.id_type)
    counts = words.of(ids)
    log_probs = np.log10((counts + 1) / (words.tokens + words.distinct + 1))
    n_known = np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64)
    return pa.StructArray.from_arrays(
        [np.diff(offsets), n_known, np.add.reduceat(log_probs, offsets[:-1])],
        ["n_tokens", "n_known", "base_score"],
    )
