"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from gradewood.functions.arrow import list_array_to_matrix
from gradewood.llm import near_duplicates
from gradewood.llm.components import connected_components
from gradewood.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from gradewood.llm.scratch import Scratch
from gradewood.llm.shingles import compute_sketches
from gradewood.sources.tables import create_local_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    replace_words,
    lower_ascii,
    random_words,
    make_rows_with_edge_cases,
    split_words,
)


def brute_force_near_duplicates(rows, percent):
    def get_shingles(words):
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }

    shingle_sets = [get_shingles(split_words(lower_ascii(text))) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(a & b)
        if n_shared and 100 * n_shared >= percent * (len(a) + len(b) - n_shared):
            merged_group = groups[i] | groups[j]
            for index in merged_group:
                groups[index] = merged_group
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        component_id = min({rows[index][0] for index in group} - {None}, default=None)
        yield doc_id, len(shingles), component_id, doc_id == component_id


def make_near_duplicate_texts():
    """Generate loose and tight clusters, a chain, a shared passage, and pairs at the threshold."""
    rng = random.Random(1)
    sizes = [120, 200, 300, 60, 104, 99_000]
    loose, tight, chain, passage, boundary, long = map(random_words, sizes, range(6))
    texts = [
        replace_words(loose, rng.sample(range(120), rng.randint(1, 4)), n)
        for n in range(250)
    ]
    texts += [replace_words(tight, [rng.randrange(200)], n) for n in range(100)]
    texts += [replace_words(tight, rng.sample(range(200), 3), n) for n in range(20)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 6)]
    texts += [" ".join(passage + random_words(4 + n // 3, 100 + n)) for n in range(60)]
    texts += [" ".join(boundary[:size]) for size in (104, 89, 76)] + [
        " ".join(boundary).upper()
    ] * 30
    texts += [
        " ".join(long),
        replace_words(long, [5, 50_000]),
        "a b c d",
        "A\tb c d ",
        "a b c",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "block_shingles"), [(85, 3000), (80, 2**18)])
def test_groups_match_brute_force(spark, monkeypatch, percent, block_shingles):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    rows = make_rows_with_edge_cases(make_near_duplicate_texts())
    grouped_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(percent)
    )
    columns = ["doc_id", "n_shingles", "component_id", "kept"]
    assert_rows(grouped_df[columns], brute_force_near_duplicates(rows, percent))
    assert_extra_columns_preserved(grouped_df, replaced=["kept"])


def test_bucket_deduplication_preserves_candidate_block_pairs(spark):
    blocks = [random.Random(n).getrandbits(63) for n in range(6)]
    blocks_per_bucket = [blocks[:4]] * 50 + [blocks[3:5], blocks[3:5], blocks[5:]]
    rows = [
        (block, None, 0, 1, bucket)
        for bucket, members in enumerate(blocks_per_bucket)
        for block in members
    ]
    schema = "block bigint, sole_root bigint, low bigint, high bigint, bucket bigint"
    buckets_df = create_local_df(spark, rows, schema)
    deduplicated_df = near_duplicates._deduplicate_buckets(buckets_df)
    assert {row.bucket for row in deduplicated_df.collect()} == {0, 50, 52}
    assert_rows(
        near_duplicates._find_candidate_block_pairs(deduplicated_df),
        near_duplicates._find_candidate_block_pairs(buckets_df).collect(),
    )


def test_half_key_collision_rate_matches_theory():
    config, n_pairs = SimilarityConfig(80), 3000
    texts = [
        " ".join(random_words(104, n)[:size])
        for n in range(n_pairs)
        for size in (104, 84)
    ]
    sketches = compute_sketches(
        pa.array(texts), 5, 2 * config.half_keys, config.half_key_hashes
    )
    half_keys = list_array_to_matrix(sketches.field("halves")).reshape(
        n_pairs, 2, 2, config.half_keys
    )
    matches = half_keys[:, 0] == half_keys[:, 1]
    assert matches.mean() == pytest.approx(0.8**4, abs=0.01)
    assert matches.any(axis=2).all(axis=1).mean() > 0.999


def test_connected_components_maps_chain_and_hub_to_minimum_node(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(100, 400)]
    with Scratch(spark, "test") as scratch:
        actual = connected_components(
            create_local_df(spark, edges * 2, "node bigint, root bigint"), scratch
        ).collect()
    assert_rows(
        actual,
        [(n, 0) for n in range(1, 60)] + [(n, 100) for n in [*range(101, 400), 999]],
    )
