"""Sampling and top-N selection on large DataFrames without a full sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewood.functions.draws import SEED, random_fraction


def draw_sample(
    df: DataFrame, key_cols: Sequence[str], size: int, total_rows: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample ``size`` of ``total_rows`` rows, taking the lowest per-key random values.

    Rows are pre-filtered to those that could be among the lowest, with a margin of over ten
    standard deviations. The sort handles little more than the sample, regardless of input size.
    """
    random_value = random_fraction(key_cols, seed)
    margin = 10 * size**0.5 + 100
    return (
        df.filter(random_value < (size + margin) / max(total_rows, 1))
        .orderBy(random_value)
        .limit(size)
    )


def take_lowest_by_key(df: DataFrame, key_col: str, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest values of a non-null key, numbered by ``row_no``.

    The maximum key of any ``count`` rows is an upper bound. That filter is pushed down to the scan,
    where Parquet statistics skip most of a table whose keys increase over time.
    """
    upper_bound = max(
        (row[key_col] for row in df.select(key_col).take(count)), default=None
    )
    lowest_rows = df.filter(F.col(key_col) <= upper_bound).orderBy(key_col).limit(count)
    return lowest_rows.withColumn(
        "row_no", F.row_number().over(Window.orderBy(key_col))
    )
