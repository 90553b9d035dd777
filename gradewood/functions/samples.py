"""Column expressions over a sample's features and grade."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradewood.schema import FEATURES, MAX_CLASSES


def is_finite(value: Column) -> Column:
    """Check for a finite value; null for null. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_complete(features: Sequence[str] = FEATURES) -> Column:
    """Check that every feature is finite, so the sample can be scored. Never returns null."""
    condition = " AND ".join(f"abs(`{name}`) < double('inf')" for name in features)
    return F.expr(f"({condition}) IS TRUE")


def has_valid_grade() -> Column:
    """Check that the grade is within the supported class range; null for a null grade."""
    return F.expr(f"quality >= 0 AND quality < {MAX_CLASSES}")


def is_usable() -> Column:
    """Check that the sample is valid for training or evaluation."""
    return is_complete() & has_valid_grade()


def grade_to_label() -> Column:
    """Truncate the grade toward zero, returning null if it does not fit in a 32-bit integer."""
    return F.expr(
        "CASE WHEN quality > -2147483649 AND quality < 2147483648 THEN int(quality) END"
    )


def valid_label_or_null() -> Column:
    """Return the label if the grade is within the supported class range, otherwise null."""
    return F.when(has_valid_grade(), grade_to_label())


def is_correct_prediction(prediction_col: str = "prediction") -> Column:
    """Check that the prediction equals the label; null if either is null."""
    return F.col(prediction_col) == F.col("label")


def index_to_name(index: Column | str, names: Sequence[str] = FEATURES) -> Column:
    """Map a zero-based index to its name for output, so only the index needs to be shuffled."""
    quoted_names = ", ".join(f"'{name}'" for name in names)
    return F.get(F.expr(f"array({quoted_names})"), index)


def row_count() -> Column:
    """Return a ``count(*)`` aggregate aliased as ``row_count``."""
    return F.count("*").alias("row_count")
