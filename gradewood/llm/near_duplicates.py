"""Near-duplicate detection using MinHash LSH with tensored banding.

Each shingle set gets two collections of m half-keys, each a hash of a few minhashes. Every pair of
a left and a right half-key is the key of one hash table, so m * m tables need only the minhashes
of m. Sets that share a bucket in any table are candidates, and are linked only if their exact
Jaccard similarity meets the threshold.

Candidate pairs are never materialised. Sets are compared in bounded-size blocks, where each task
skips pairs that are already connected and returns one edge per set:

1. Sets are grouped into blocks by shared bucket. A group too large for one block is randomly
   partitioned twice, which connects near-identical copies regardless of their number.
2. A bucket is unresolved if it spans multiple blocks and multiple components. Sets in these buckets
   are pruned if they have too many unique shingles to match any other set, which eliminates texts
   that only share a passage. The remaining blocks are compared with every block with which they
   share an unresolved bucket, so no candidate is missed.

The cost is superlinear only for large groups of similar sets that fall below the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewood.llm import shingles
from gradewood.llm.columns import aggregate_for_skewed_join, row_key, enrich_from_lookup
from gradewood.llm.components import connected_components
from gradewood.llm.scratch import Scratch

# Target number of shingles per block. Each set counts as at least 1/512 of a block.
BLOCK_SHINGLES = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        percent: the minimum Jaccard similarity between shingle sets, as a percentage.
        shingle_words: the number of words per shingle.
        half_key_hashes: the number of minhashes per half-key.
        miss: the false negative rate, i.e. the probability that a pair exactly at the threshold
            shares no bucket. It falls steeply above the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    half_key_hashes: int = 4
    miss: float = 1e-4

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.miss < 1):
            raise ValueError(
                "The percentage must lie in (0, 100] and the miss rate in (0, 1)."
            )

    @property
    def half_keys(self) -> int:
        """The number of half-keys in each of the left and right collections."""
        mismatch_prob = 1 - (self.percent / 100) ** self.half_key_hashes
        return math.ceil(math.log(self.miss / 2, mismatch_prob)) if mismatch_prob else 1


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of similar texts.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each text is represented by the set
    of its 64-bit shingle hashes; a text shorter than one shingle becomes a single shingle. A text
    that is null or has no words has an empty set and is never linked.

    Returns every row, with ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in its group)
    and ``kept`` (whether ``doc_id`` equals ``component_id``). Existing columns with these names are
    replaced; all others pass through. Duplicate rows count as one document and get the same result.
    A row with a null id is linked normally, but is kept only if every id in its group is null.
    Empty input produces empty output.
    """
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        texts = docs.select(row_key().alias("key"), "text")
        sketches = scratch.table(_compute_sketches(texts, config))
        sets = sketches.filter("n_shingles > 0").groupBy("set_key")
        sets = sets.agg(
            F.min(F.struct("key", "node", "n_shingles", "halves")).alias("first")
        )
        sets = scratch.table(sets.select("set_key", "first.*"))

        bucketed = scratch.table(
            sets.join(_find_shared_buckets(sets, config, scratch), "node")
        )
        candidates = scratch.table(_with_shingles(bucketed, texts, config))
        blocks = scratch.table(
            _with_block_counts(bucketed.select("node", "home", "n_shingles", "buckets"))
        )
        roots = connected_components(
            _find_intra_block_edges(blocks, candidates, config), scratch
        )

        unresolved = scratch.table(_filter_unresolved_buckets(blocks, roots))
        if not unresolved.isEmpty():
            edges = _find_cross_block_edges(unresolved, candidates, config, scratch)
            roots = connected_components(roots.union(edges), scratch)
        groups = scratch.result(_assign_component_ids(sketches, sets, roots))
    return enrich_from_lookup(docs, row_key(), groups, _build_membership_struct)


def _build_membership_struct(group: Column) -> Column:
    return F.struct(
        group["n_shingles"].alias("n_shingles"),
        group["component_id"].alias("component_id"),
        F.col("doc_id").eqNullSafe(group["component_id"]).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    @F.arrow_udf("n_shingles bigint, set_key binary, halves array<bigint>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return shingles.compute_sketches(
            texts, config.shingle_words, 2 * config.half_keys, config.half_key_hashes
        )

    sketches = texts.select("key", sketch_udf("text").alias("sketch"))
    return sketches.select(
        "key", "sketch.*", F.monotonically_increasing_id().alias("node")
    )


def _find_shared_buckets(
    sets: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return each set's shared ``buckets`` and the smallest node id in them, as ``home``."""
    # A table key can be shared only if both its halves are, so drop unique half-keys first.
    half_keys = sets.select("node", F.posexplode("halves").alias("place", "half"))
    shared = aggregate_for_skewed_join(
        half_keys, "half", F.count("*").alias("uses")
    ).filter("uses > 1")
    is_left = F.col("place") < config.half_keys
    sides = half_keys.join(shared, "half", "semi").groupBy("node")
    sides = sides.agg(
        F.collect_list(F.when(is_left, F.col("half"))).alias("left"),
        F.collect_list(F.when(~is_left, F.col("half"))).alias("right"),
    )
    sides = scratch.table(sides.filter("size(left) > 0 AND size(right) > 0"))
    keys_expr = "flatten(transform(left, a -> transform(right, b -> xxhash64(a, b))))"
    members = sides.selectExpr("node", f"explode({keys_expr}) AS bucket")
    buckets = aggregate_for_skewed_join(
        members, "bucket", F.min("node").alias("first_node"), F.count("*").alias("size")
    )
    by_node = members.join(buckets.filter("size > 1"), "bucket").groupBy("node")
    return by_node.agg(
        F.min("first_node").alias("home"), F.collect_list("bucket").alias("buckets")
    )


def _with_shingles(
    sets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return shingles.shingle_list_array(texts, config.shingle_words)

    node_texts = (
        texts.join(sets, "key")
        .select("node", "halves", "text")
        .dropDuplicates(["node"])
    )
    return node_texts.select("node", "halves", shingles_udf("text").alias("shingles"))


def _with_block_counts(sets: DataFrame) -> DataFrame:
    """Add ``parts``, the number of blocks required for each set's ``home`` group."""
    weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // 512))
    # A block must hold several sets regardless of their size, or it has no pairs to compare.
    num_blocks = F.least(F.sum(weight) / BLOCK_SHINGLES, F.count("*") / 8)
    return sets.join(
        aggregate_for_skewed_join(sets, "home", F.ceil(num_blocks).alias("parts")),
        "home",
    )


def _block(salt: Column) -> Column:
    partition = F.pmod(F.xxhash64("node", salt), F.col("parts"))
    return F.xxhash64("home", salt, partition)


def _find_intra_block_edges(
    blocks: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    salted = blocks.selectExpr("*", "explode(sequence(1, least(parts, 2))) AS dealing")
    assignments = salted.select(
        _block(F.col("dealing")).alias("meeting"),
        F.lit(0).alias("side"),
        "node",
        F.col("node").alias("root"),
    )
    return _verify_candidates(assignments, candidates, config)


def _summarise_block_buckets(sets: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per ``block`` and ``bucket``, with the block's ``low`` and ``high`` root.

    Similar sets share most of their buckets, so this is far smaller than a row per set and bucket.
    """
    blocks = sets.groupBy("block", *group_cols).agg(
        F.min("root").alias("low"),
        F.max("root").alias("high"),
        F.array_distinct(F.flatten(F.collect_list("buckets"))).alias("bucket"),
    )
    return blocks.withColumn("bucket", F.explode("bucket"))


def _filter_unresolved_buckets(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep only the buckets that may contain undiscovered edges, dropping sets that have none.

    Each set is reassigned to the smallest ``home`` among its block's unresolved buckets, which
    consolidates fragmented groups.
    """
    sets = blocks.join(roots, "node", "left").withColumns(
        {"root": F.coalesce("root", "node"), "block": _block(F.lit(1).cast("bigint"))}
    )
    block_buckets = _summarise_block_buckets(sets, "home")
    is_unresolved = F.expr("count(*) > 1 AND min(low) < max(high)").alias("open")
    buckets = aggregate_for_skewed_join(
        block_buckets, "bucket", is_unresolved, F.min("home").alias("home")
    ).filter("open")
    unresolved = (
        block_buckets.select("block", "bucket").join(buckets, "bucket").groupBy("block")
    )
    unresolved = unresolved.agg(
        F.collect_list("bucket").alias("open"), F.min("home").alias("home")
    )
    sets = sets.drop("home").join(unresolved, "block")
    sets = sets.withColumn("buckets", F.array_intersect("open", "buckets"))
    return sets.filter("size(buckets) > 0").select(
        "node", "root", "home", "n_shingles", "buckets"
    )


def _find_cross_block_edges(
    sets: DataFrame, candidates: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    sets = scratch.table(_filter_by_shingle_overlap(sets, candidates, config))

    # A component larger than one block gets dedicated blocks, which need no mutual comparison.
    by_component = sets.withColumnRenamed("home", "mates").withColumn(
        "home", F.col("root")
    )
    blocks = _with_block_counts(by_component).selectExpr(
        "node",
        "root",
        "n_shingles",
        "buckets",
        "IF(parts > 1, root, NULL) AS sole_root",
        "IF(parts > 1, ~root, mates) AS home",
    )
    blocks = scratch.table(
        _with_block_counts(blocks).withColumn("block", _block(F.lit(0)))
    )

    block_buckets = scratch.table(_summarise_block_buckets(blocks, "sole_root"))
    block_pairs = _find_candidate_block_pairs(
        scratch.table(_deduplicate_buckets(block_buckets))
    ).selectExpr("xxhash64(blocks) AS meeting", "posexplode(blocks) AS (side, block)")
    assignments = block_pairs.join(blocks, "block").select(
        "meeting", "side", "node", "root"
    )
    return _verify_candidates(assignments, candidates, config)


def _filter_by_shingle_overlap(
    sets: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep sets that share enough shingles with the union of the others to meet the threshold."""
    exploded = candidates.join(sets, "node", "semi").selectExpr(
        "node", "explode(shingles) AS shingle"
    )
    counts = exploded.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("sets")
    )
    unique_counts = (
        counts.filter("sets = 1").groupBy("node").agg(F.count("*").alias("private"))
    )
    num_shared = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    return sets.join(unique_counts, "node", "left").filter(
        100 * num_shared >= config.percent * F.col("n_shingles")
    )


def _deduplicate_buckets(block_buckets: DataFrame) -> DataFrame:
    """Deduplicate buckets that span the same blocks, since they produce the same block pairs.

    A large group has one such bucket per hash table. Block ids are hashes, so their XOR serves as
    a fingerprint for a set of blocks.
    """
    spans = block_buckets.groupBy("bucket").agg(F.bit_xor("block").alias("span"))
    representatives = spans.groupBy("span").agg(F.min("bucket").alias("bucket"))
    return block_buckets.join(representatives, "bucket", "semi")


def _find_candidate_block_pairs(block_buckets: DataFrame) -> DataFrame:
    """Find the single blocks and block pairs in which two components may share a bucket."""
    # Exclude each bucket's largest component from the left side to avoid self-joining its blocks.
    sizes = (
        block_buckets.filter("sole_root IS NOT NULL")
        .groupBy("bucket", "sole_root")
        .count()
    )
    largest = aggregate_for_skewed_join(
        sizes, "bucket", F.max(F.struct("count", "sole_root")).alias("largest")
    )
    largest = largest.select("bucket", "largest.sole_root")
    other_blocks = block_buckets.join(largest, ["bucket", "sole_root"], "anti")
    pairs = other_blocks.alias("a").join(block_buckets.alias("b"), "bucket")
    pairs = pairs.filter("a.block <= b.block OR b.sole_root IS NOT NULL")
    pairs = pairs.filter("a.low < b.high OR b.low < a.high")
    blocks = F.sort_array(F.array_distinct(F.array("a.block", "b.block")))
    return pairs.select(blocks.alias("blocks")).distinct()


def _verify_candidates(
    assignments: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets of the candidates in each comparison group (``meeting``)."""
    joined = assignments.join(candidates.select("node", "halves", "shingles"), "node")
    joined = joined.repartition("meeting").sortWithinPartitions("meeting", "side")
    return joined.mapInArrow(
        partial(_link_block_pairs, percent=config.percent), "node bigint, root bigint"
    )


def _link_block_pairs(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for groups in shingles.iter_complete_groups(batches, "meeting"):
        edges = np.hstack(
            [shingles.link_similar_sets(group, percent) for group in groups]
        )
        yield pa.record_batch({"node": edges[0], "root": edges[1]})


def _assign_component_ids(
    rows: DataFrame, sets: DataFrame, roots: DataFrame
) -> DataFrame:
    nodes = sets.join(roots, "node", "left")
    nodes = nodes.selectExpr("set_key", "coalesce(root, node) AS root")
    members = rows.select("key", "n_shingles", "set_key").distinct()
    linked = members.join(nodes, "set_key")
    component_ids = aggregate_for_skewed_join(
        linked, "root", F.min("key.doc_id").alias("component_id")
    )
    empty = members.filter("n_shingles = 0").select("key", "n_shingles", "key.doc_id")
    return (
        linked.join(component_ids, "root")
        .select("key", "n_shingles", "component_id")
        .union(empty)
    )
