"""Test spaced-seed contamination detection against a brute-force comparison of all windows."""

import random
import re
from itertools import combinations, product

import pytest

from gradewood.llm import contamination
from gradewood.llm.contamination import flag_contamination
from gradewood.sources.tables import create_local_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    replace_words,
    random_words,
    add_conflicting_columns,
    make_rows_with_edge_cases,
)


def brute_force_contamination(rows, items):
    def get_windows(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        width = width or min(len(words), 13)
        return [
            words[start : start + width]
            for start in range(len(words) - width + 1)
            if width >= 8
        ]

    for doc_id, text in rows:
        matched_ids, overlap_positions = set(), set()
        for item_id, item_text in items:
            for item_window in get_windows(item_text, None):
                for start, doc_window in enumerate(get_windows(text, len(item_window))):
                    if sum(a != b for a, b in zip(doc_window, item_window)) <= 2 * (
                        len(item_window) == 13
                    ):
                        matched_ids.add(item_id)
                        overlap_positions.update(range(start, start + len(item_window)))
        yield doc_id, bool(matched_ids), sorted(matched_ids - {None}), len(
            overlap_positions
        )


def run_flag_contamination(spark, rows, items):
    benchmark_df = add_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )
    return flag_contamination(documents(spark, rows), benchmark_df)


@pytest.mark.parametrize("filter_bits", [23, 1])
def test_matches_windows_with_at_most_two_substitutions(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(contamination, "MAX_FILTER_BITS", filter_bits)
    exact, long, short, tiny, null_id_words = map(
        random_words, [13, 30, 9, 7, 14], range(5)
    )
    items = [
        *enumerate(map(" ".join, [exact, long, short, tiny, long[5:20]])),
        (5, None),
        (6, ""),
    ]
    items += [(None, " ".join(null_id_words)), items[0]]
    texts = [
        f"so {replace_words(exact, positions)}"
        for n in (1, 2, 3)
        for positions in combinations(range(13), n)
    ]
    texts += [
        replace_words(long, random.Random(n).sample(range(30), n % 9))
        for n in range(40)
    ]
    texts += [
        f"a b {replace_words(*edit)} c"
        for edit in product([short, tiny, null_id_words], [[], [3]])
    ]
    texts += [
        "«" + ",\n".join(exact).upper() + "»",
        " ".join(exact[:7]),
        " ".join(exact[7:]),
    ]
    rows = make_rows_with_edge_cases(texts)
    flagged_df = run_flag_contamination(spark, rows, items)
    columns = ["doc_id", "contaminated", "item_ids", "overlap_words"]
    assert_rows(flagged_df[columns], brute_force_contamination(rows, items))
    assert_extra_columns_preserved(flagged_df, replaced=["item_ids"])


def test_overlap_at_end_of_long_text_is_flagged_unless_benchmark_is_empty(spark):
    words = random_words(200_000, seed=1)
    rows = [(1, " ".join(words))]
    assert (
        run_flag_contamination(spark, rows, [(7, " ".join(words[-20:]))])
        .first()
        .overlap_words
        == 20
    )
    assert not run_flag_contamination(spark, rows, []).first().contaminated
