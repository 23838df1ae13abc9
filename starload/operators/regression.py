"""Single-pass weighted least squares, using Spark to aggregate the fixed-size normal equations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

# A small ridge penalty keeps the system solvable when features are collinear or always zero.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class NormalEquations:
    """X'WX (`gram`) and X'Wy (`moment`), which are additive across disjoint sets of rows."""

    gram: np.ndarray
    moment: np.ndarray

    @classmethod
    def empty(cls, num_features: int) -> NormalEquations:
        return cls(np.zeros((num_features, num_features)), np.zeros(num_features))

    def __add__(self, other: NormalEquations) -> NormalEquations:
        return NormalEquations(self.gram + other.gram, self.moment + other.moment)

    def solve(self) -> np.ndarray:
        """Solve for the coefficients. Features that are always zero get a coefficient of 0."""
        scale = np.sqrt(np.diag(self.gram))
        scale[scale == 0] = 1
        scaled_gram = self.gram / np.outer(scale, scale) + _RIDGE_PENALTY * np.eye(
            len(scale)
        )
        coefficients = np.linalg.solve(scaled_gram, self.moment / scale) / scale
        # Round to float32 so the model does not depend on floating-point summation order.
        return np.nan_to_num(coefficients.astype(np.float32)).astype(float)


def build_normal_equations(
    rows: DataFrame,
    features: Sequence[Column],
    target: Column,
    weight: Column,
    group: Column,
) -> dict[object, NormalEquations]:
    """Collect the normal equations for each `group`, which must have low cardinality."""
    num_features = len(features)
    terms = [
        term.cast("double").alias(f"x{i}") for i, term in enumerate([*features, target])
    ]
    row_idx, col_idx = (indices[:-1] for indices in np.triu_indices(num_features + 1))
    products = [expr(f"sum(weight * x{i} * x{j})") for i, j in zip(row_idx, col_idx)]
    prepared = rows.select(*terms, weight.alias("weight"), group.alias("group"))

    equations = {}
    for group_key, *sums in prepared.groupBy("group").agg(*products).collect():
        matrix = np.zeros((num_features + 1, num_features + 1))
        matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = sums
        equations[group_key] = NormalEquations(
            matrix[:num_features, :num_features], matrix[:num_features, num_features]
        )
    return equations


def predict_linear(features: Sequence[Column], coefficients: np.ndarray) -> Column:
    return sum(
        feature * float(coefficient)
        for feature, coefficient in zip(features, coefficients)
    )


def fit_linear(
    rows: DataFrame,
    features: Sequence[Column],
    target: Column,
    weight: Column | None = None,
) -> Column:
    """Fit `target` on `rows` and return the prediction expression. Input values must be non-null."""
    weight = lit(1.0) if weight is None else weight
    equations = build_normal_equations(rows, features, target, weight, lit(0))
    return predict_linear(
        features, equations.get(0, NormalEquations.empty(len(features))).solve()
    )
