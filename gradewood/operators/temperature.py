"""Temperature scaling (Guo et al., 2017) for any number of models in one prediction log scan.

An iterative solver would scan the log once per iteration. Instead, each task sums the loss and its
derivative at fixed Chebyshev nodes in log T. Both are smooth in log T, so a model's interpolating
polynomial is accurate to about nine digits and can be minimised without rereading the data.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.polynomial import Chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.functions.arrow import matrix_to_list_array, list_array_to_matrix

# The search range is [1 / MAX_TEMPERATURE, MAX_TEMPERATURE].
MAX_TEMPERATURE = 20.0

_POINTS_PER_SIDE = 32
_BISECTIONS = 60

# Chebyshev nodes in ascending order, centred on log 1 = 0.
_LOG_TEMPERATURES = math.log(MAX_TEMPERATURE) * np.sin(
    np.arange(-_POINTS_PER_SIDE, _POINTS_PER_SIDE + 1) / _POINTS_PER_SIDE * math.pi / 2
)


def fit_temperature(predictions_df: DataFrame, group_col: str) -> DataFrame:
    """Return the ``temperature`` that minimises log loss per group, and the loss before and after.

    Rows whose label has no positive probability are excluded, as scaling cannot reduce their loss.
    """
    valid_df = predictions_df.filter("get(probability, label) > 0").select(
        group_col, "label", "probability"
    )
    key_type = valid_df.schema[group_col].dataType.simpleString()
    partial_sums_df = valid_df.mapInArrow(
        _sum_batches,
        f"{group_col} {key_type}, row_count bigint, loss array<double>, slope array<double>",
    )
    points_df = (
        partial_sums_df.selectExpr(
            group_col,
            "row_count",
            "posexplode(arrays_zip(loss, slope)) AS (point, sums)",
        )
        .groupBy(group_col, "point")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(sums.loss) / sum(row_count) AS loss"),
            F.expr("sum(sums.slope) / sum(row_count) AS slope"),
        )
    )
    curves_df = points_df.groupBy(group_col, "row_count").agg(
        F.expr("sort_array(collect_list((point, loss, slope))) AS curve")
    )

    @F.arrow_udf("temperature double, loss_before double, loss_after double")
    def minimise_loss(losses: pa.Array, slopes: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _find_optimal_temperature,
                list_array_to_matrix(losses),
                list_array_to_matrix(slopes),
            )
        )

    fitted_df = curves_df.withColumn("fit", minimise_loss("curve.loss", "curve.slope"))
    return fitted_df.select(group_col, "row_count", "fit.*")


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        groups = batch.column(0).dictionary_encode(null_encoding="encode")
        group_index = groups.indices.to_numpy().astype(np.intp)
        label = batch["label"].to_numpy()
        probability = list_array_to_matrix(batch["probability"]).T
        max_probability = probability.max(axis=0)
        label_logit = np.log(
            probability[label, np.arange(len(batch))] / max_probability
        )

        # Take logs relative to each sample's maximum probability so exponentiation cannot overflow.
        active_class_probs = np.ascontiguousarray(probability[probability.any(axis=1)])
        is_positive = active_class_probs > 0
        logits = np.log(np.where(is_positive, active_class_probs / max_probability, 1))
        losses, slopes = [], []
        for inverse_temperature in np.exp(-_LOG_TEMPERATURES):
            weights = np.exp(inverse_temperature * logits) * is_positive
            weight_sum = weights.sum(axis=0)
            losses.append(
                np.bincount(
                    group_index, np.log(weight_sum) - inverse_temperature * label_logit
                )
            )
            slopes.append(
                np.bincount(
                    group_index,
                    label_logit - (weights * logits).sum(axis=0) / weight_sum,
                )
            )

        sums = [
            matrix_to_list_array(np.column_stack(curve)) for curve in (losses, slopes)
        ]
        yield pa.record_batch(
            [groups.dictionary, np.bincount(group_index), *sums],
            [batch.schema.names[0], "row_count", "loss", "slope"],
        )


def _find_optimal_temperature(loss: np.ndarray, slope: np.ndarray) -> dict[str, float]:
    """Find the temperature that minimises the interpolated loss.

    ``slope`` is the derivative of the loss with respect to -1/T and is non-decreasing in T.
    """
    if not slope.any():
        temperature = 1.0
        loss_after = loss[_POINTS_PER_SIDE]
    elif slope[0] >= 0:
        temperature = 1 / MAX_TEMPERATURE
        loss_after = loss[0]
    elif slope[-1] <= 0:
        temperature = MAX_TEMPERATURE
        loss_after = loss[-1]
    else:
        slope_poly, loss_poly = (
            Chebyshev.fit(_LOG_TEMPERATURES, values, len(values) - 1)
            for values in (slope, loss)
        )
        first_positive_index = np.argmax(slope > 0)
        low, high = _LOG_TEMPERATURES[
            first_positive_index - 1 : first_positive_index + 1
        ]
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            low, high = (low, middle) if slope_poly(middle) > 0 else (middle, high)
        temperature = math.exp(low)
        loss_after = loss_poly(low)
    loss_before = loss[_POINTS_PER_SIDE]
    return {
        "temperature": temperature,
        "loss_before": loss_before,
        "loss_after": min(loss_after, loss_before),
    }
