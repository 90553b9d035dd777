"""Column expressions and joins that the corpus operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ASCII white space that separates words.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """A text column with the empty text for null."""
    return F.coalesce(name, F.lit(""))


def digest(value: Column) -> Column:
    """Sixteen bytes that stand for a text of any length."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Tells documents apart even if ids are null or repeated. Only repeated rows share it."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def aggregate_for_skewed_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by a key, for joining back to rows in which that key may be hot.

    The key is returned as an aggregate, so the result counts as unpartitioned. The join then has a
    shuffle on either side, which adaptive execution needs in order to split a hot partition.
    """
    groups = rows.groupBy(F.col(key).alias("grouped_by"))
    return groups.agg(F.first(key).alias(key), *aggregates).drop("grouped_by")


def unique_column_name(rows: DataFrame, wanted: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {name.lower() for name in rows.columns}
    while wanted in taken:
        wanted += "_"
    return wanted


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns with the same names."""
    name = unique_column_name(rows, "fields")
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def enrich_from_lookup(
    rows: DataFrame, key: Column, facts: DataFrame, derive: Callable[[Column], Column]
) -> DataFrame:
    """Look up each row's facts and add the fields of the struct that is derived from them.

    Args:
        facts: at most one row for each value of its column ``key``.
        derive: gets that row as a struct, or null if there is none.
    """
    key_name = unique_column_name(rows, "key")
    found = unique_column_name(rows, "found")
    facts = facts.select(F.col("key").alias(key_name), F.struct("*").alias(found))
    joined = rows.withColumn(key_name, key).join(facts, key_name, "left")
    return with_struct_fields(joined, derive(F.col(found))).drop(key_name, found)
