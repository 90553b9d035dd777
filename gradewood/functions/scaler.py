"""A fitted standardisation, applied to columns or to a matrix of readings."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Scaler(NamedTuple):
    """``(value - mean) / std`` for each feature, or 0 where the deviation is 0.

    MLlib's scaler multiplies by ``1 / std`` instead of dividing. The two differ in the last bit,
    which decides the way of a reading that lies on a threshold, so ``by_reciprocal`` marks the
    scaler of a pipeline that MLlib saved.
    """

    mean: tuple[float, ...]
    std: tuple[float, ...]
    by_reciprocal: bool = False

    def select(self, positions: Sequence[int]) -> "Scaler":
        """The standardisation of some of the features."""
        mean, std = (
            tuple(values[at] for at in positions) for values in (self.mean, self.std)
        )
        return Scaler(mean, std, self.by_reciprocal)

    def column(self, features: Sequence[str]) -> Column:
        """The standardised features as one array."""
        entries = []
        for name, mean, std in zip(features, self.mean, self.std, strict=True):
            if std == 0:
                entries.append("0D")
            elif self.by_reciprocal:
                entries.append(f"(`{name}` - double('{mean}')) * double('{1 / std}')")
            else:
                entries.append(f"(`{name}` - double('{mean}')) / double('{std}')")
        return F.expr(f"array({', '.join(entries)})")

    def matrix(self, readings: np.ndarray) -> np.ndarray:
        """The same for a matrix with one row per sample."""
        varies = np.array(self.std) != 0
        std = np.where(varies, self.std, 1.0)
        with np.errstate(over="ignore"):
            centred = readings - np.array(self.mean)
            scaled = centred * (1 / std) if self.by_reciprocal else centred / std
        return np.where(varies, scaled, 0.0)
