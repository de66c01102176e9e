"""Z-score scaling with the population standard deviation. MLlib's scaler uses the sample standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame

from coopscope.functions.numbers import finite_or_zero, is_finite
from coopscope.functions.sql import array, double, named_columns, string, struct
from coopscope.schemas import FEATURES


@dataclass(frozen=True, eq=False)
class Scaler:
    """Standardizes feature columns for the model. Missing values are filled with 0 before scaling."""

    features: tuple[str, ...]
    row_count: int
    means: np.ndarray
    deviations: np.ndarray

    @property
    def columns(self) -> list[str]:
        """The names of the scaled columns."""
        return [f"scaled_{name}" for name in self.features]

    @property
    def total_variance(self) -> int:
        """The mean squared norm of a scaled row. Each non-constant feature contributes 1."""
        return int(np.count_nonzero(self.deviations))

    @property
    def factors(self) -> np.ndarray:
        """The multipliers applied after centring. A constant feature scales to 0."""
        return np.divide(
            1.0,
            self.deviations,
            out=np.zeros(len(self.features)),
            where=self.deviations > 0,
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the scaled columns."""
        scaled = {
            column: (
                f"({finite_or_zero(name)} - {double(mean)}) * {double(factor)}"
                if factor
                else "0d"
            )
            for column, name, mean, factor in zip(
                self.columns, self.features, self.means, self.factors, strict=True
            )
        }
        return rows.select("*", *named_columns(**scaled))

    def scale(self, points: np.ndarray) -> np.ndarray:
        return (points - self.means) * self.factors

    def unscale(self, points: np.ndarray) -> np.ndarray:
        return points * self.deviations + self.means

    def to_record(self) -> dict[str, Any]:
        """Return the scaler as a JSON-serializable dict."""
        return {
            "features": list(self.features),
            "row_count": self.row_count,
            "means": self.means.tolist(),
            "deviations": self.deviations.tolist(),
        }

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Self:
        means = np.array(record["means"])
        deviations = np.array(record["deviations"])
        return cls(tuple(record["features"]), record["row_count"], means, deviations)


def _mean_sql(value: str) -> str:
    """Return a SQL aggregate for the mean. Like `_variance_sql`, it avoids rounding error on a constant column."""
    return f"if(min({value}) = max({value}), min({value}), avg({value}))"


def _variance_sql(value: str) -> str:
    return f"if(min({value}) = max({value}), 0d, var_pop({value}))"


def build_moment_aggregates(features: Sequence[str]) -> list[Column]:
    """Build aggregates over zero-filled features: `row_count`, and the arrays `means` and `variances`."""
    return named_columns(
        row_count="count(*)",
        means=array(map(_mean_sql, features)),
        variances=array(map(_variance_sql, features)),
    )


def fit_scaler(rows: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Fit a scaler in a single scan."""
    zero_filled = rows.select(
        *named_columns(**{name: finite_or_zero(name) for name in features})
    )
    (stats,) = zero_filled.agg(*build_moment_aggregates(features)).collect()
    means, variances = np.nan_to_num(
        np.array([stats.means, stats.variances], dtype=float)
    )
    return Scaler(tuple(features), stats.row_count, means, np.sqrt(variances))


def compute_scaler_stats(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per feature with its missing count, and its mean and standard deviation as in `fit_scaler`."""
    prepared = rows.select(
        *named_columns(**{name: finite_or_zero(name) for name in features}),
        *named_columns(**{f"has_{name}": is_finite(name) for name in features}),
    )
    feature_stats = (
        struct(
            feature_index=str(index),
            feature_name=string(name),
            row_count="count(*)",
            missing_count=f"count_if(NOT has_{name})",
            mean_value=_mean_sql(name),
            std_dev=f"sqrt({_variance_sql(name)})",
        )
        for index, name in enumerate(features)
    )
    return prepared.agg(*named_columns(records=array(feature_stats))).selectExpr(
        "inline_outer(records)"
    )
