"""Helpers for building small test corpora with edge cases. All texts are synthetic."""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é\xa0É",
    "a\x00 a\x00\x00",
]
EDGE_CASE_TEXTS += ["\U0001f377 " * 9]

# Names that collide with the operators' own columns, in mixed case, plus some edge-case names.
CONFLICTING_COLUMNS = (
    "key Key_ found FIELDS picks spans n_words n_lines kept score lang_pred item_ids epoch draw "
    "n_tokens node digest text_no ids rare segment path a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(count: int, seed: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_words(
    words: Sequence[str], positions: Sequence[int], suffix: object = ""
) -> str:
    """Join the words into a string, substituting synthetic words at the given positions."""
    return " ".join(
        f"x{i}y{suffix}" if i in positions else word for i, word in enumerate(words)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (id, text) pairs and add the conflicting columns."""
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def make_rows_with_edge_cases(texts: Sequence[str]) -> list[tuple]:
    """Build (id, text) rows, plus edge-case texts, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a known id"),
        (None, texts[2]),
        (None, None),
    ]


def assert_extra_columns_preserved(result: DataFrame, replaced: Sequence[str]) -> None:
    row = result.first().asDict()
    assert all(
        (row[name] == "extra") == (name not in replaced) for name in CONFLICTING_COLUMNS
    )
