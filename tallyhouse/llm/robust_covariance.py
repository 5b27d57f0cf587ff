"""Minimum covariance determinant (MCD) estimates for any number of groups, without sampling.

A concentration step, or C-step (Rousseeuw and Van Driessen, Technometrics 1999), selects the rows
nearest to the current estimate and refits on that subset. Here each step is a single aggregation:
moments are summed per group and narrow distance band, and the nearest bands are then combined. A
task only ever needs one row per band to fit a group.

Three adjustments adapt the method to text statistics:

- Each row has a `precision` weight from 0 to 1 that multiplies its squared deviations. Features of
  short texts have higher variance and would otherwise all be outliers.
- The covariance is regularized by adding 1 to its diagonal, so vectors must be scaled such that a
  difference of 1 is negligible. This keeps it invertible when a feature is 0 in most rows.
- Each group is shrunk toward the global estimate with pseudo-observations, giving a smooth
  transition from the global estimate for small groups to their own data for large ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log2, posexplode

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import checkpoint_iteration, materialize

BANDS_PER_DOUBLING = 8
ESTIMATE = "center array<double>, whitening array<double>, log_determinant double"


@dataclass(frozen=True)
class McdSettings:
    """Settings for fitting MCD estimates.

    Each estimate uses the nearest `coverage` fraction of a group, after padding the group with
    `prior_rows` pseudo-observations. Iteration stops when no determinant has a relative change
    above `tolerance` per dimension, or after `max_steps`.
    """

    coverage: float = 0.7
    prior_rows: float = 50.0
    tolerance: float = 0.01
    max_steps: int = 25

    def __post_init__(self):
        if not 0.5 <= self.coverage < 1 or self.prior_rows <= 0 or self.max_steps < 1:
            raise ValueError(
                "expected coverage from 0.5 to below 1, and the others positive"
            )


@dataclass(frozen=True)
class Estimate:
    center: np.ndarray
    scatter: np.ndarray

    def as_row(self) -> dict[str, list[float] | float]:
        """Return the estimate as a row, with a row-major, lower triangular `whitening` matrix."""
        cholesky_factor = np.linalg.cholesky(self.scatter + np.eye(len(self.center)))
        return {
            "center": self.center.tolist(),
            "whitening": np.linalg.inv(cholesky_factor).ravel().tolist(),
            "log_determinant": 2 * float(np.log(np.diag(cholesky_factor)).sum()),
        }

    def as_columns(self) -> dict[str, Column]:
        return {name: lit(value) for name, value in self.as_row().items()}


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `vector` from `center`, times `precision`."""
    components = (
        " + ".join(
            f"whitening[{i * dimensions + j}] * (vector[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return expr(f"precision * ({' + '.join(f'pow({term}, 2)' for term in components)})")


def fit_groups(df: DataFrame, dimensions: int, settings: McdSettings) -> DataFrame:
    """Fit an MCD estimate per `group` from `vector` and `precision`, none of which may be null.

    `df` is scanned once per step, so it should be materialized.
    """
    prior = _fit_global(df, dimensions, settings)
    schema = f"{df.select('group').schema.toDDL()}, {ESTIMATE}, change double"

    def refit_group(bands: pa.Table) -> pa.Table:
        moments = np.array(bands.sort_by("band")["moments"].to_pylist())
        row = _estimate_from_nearest_bands(
            moments, prior, settings.prior_rows, settings.coverage
        ).as_row()
        row["change"] = abs(
            row["log_determinant"] - bands["log_determinant"][0].as_py()
        )
        return pa.table(
            {"group": bands["group"][:1]} | {name: [v] for name, v in row.items()}
        )

    def run_c_step(with_estimates: DataFrame) -> DataFrame:
        bands = _moments_by_band(
            with_estimates, ["group", "log_determinant"], dimensions
        )
        return bands.groupBy("group").applyInArrow(refit_group, schema)

    estimates = materialize(run_c_step(df.withColumns(prior.as_columns())))
    for _ in range(settings.max_steps - 1):
        if not estimates.filter(
            col("change") > settings.tolerance * dimensions
        ).count():
            break
        estimates = checkpoint_iteration(
            estimates, run_c_step(lookup_join(df, estimates, ["group"]))
        )
    return estimates.drop("change")


def _fit_global(df: DataFrame, dimensions: int, settings: McdSettings) -> Estimate:
    estimate = _initial_estimate(df, dimensions)
    for _ in range(settings.max_steps):
        bands = _moments_by_band(
            df.withColumns(estimate.as_columns()), [], dimensions
        ).collect()
        if not bands:
            break
        previous = estimate.as_row()["log_determinant"]
        moments = np.array([band.moments for band in sorted(bands)])
        estimate = _estimate_from_nearest_bands(
            moments, estimate, 0.0, settings.coverage
        )
        if (
            abs(estimate.as_row()["log_determinant"] - previous)
            <= settings.tolerance * dimensions
        ):
            break
    return estimate


def _initial_estimate(df: DataFrame, dimensions: int) -> Estimate:
    """Build a robust initial estimate from medians and interquartile ranges, accurate to 0.5."""
    values = df.select(posexplode("vector"))
    histogram = values.groupBy("pos", F.round(col("col") * 2) / 2).count().collect()
    quartiles = np.zeros((dimensions, 3))
    for axis in {row[0] for row in histogram}:
        value, count = np.array(
            sorted(row[1:] for row in histogram if row[0] == axis)
        ).T
        quartiles[axis] = value[
            np.searchsorted(np.cumsum(count) / count.sum(), [0.25, 0.5, 0.75])
        ]
    q1, median, q3 = quartiles.T
    return Estimate(
        median, np.diag(((q3 - q1) / (2 * NormalDist().inv_cdf(0.75))) ** 2)
    )


def _moments_by_band(df: DataFrame, keys: Sequence[str], dimensions: int) -> DataFrame:
    """Aggregate `moments` by `keys` and distance `band`.

    The array holds the row count, followed by the precision-weighted sums of 1, x and x * x.
    """
    features = [f"vector[{i}]" for i in range(dimensions)]
    products = [
        f"{features[i]} * {features[j]}" for i, j in zip(*np.tril_indices(dimensions))
    ]
    sums = ", ".join(f"sum(precision * {term})" for term in ["1", *features, *products])
    band = floor(log2(1 + squared_distance(dimensions)) * BANDS_PER_DOUBLING).alias(
        "band"
    )
    return df.groupBy(*keys, band).agg(
        expr(f"array(count(*), {sums})").alias("moments")
    )


def _estimate_from_nearest_bands(
    moments: np.ndarray, prior: Estimate, prior_rows: float, coverage: float
) -> Estimate:
    """Fit an estimate from the prior's pseudo-observations and the nearest bands.

    Bands are added in order until `coverage` is reached; the last gets a fractional weight.
    """
    dimensions = len(prior.center)
    counts = moments[:, 0]
    target_rows = coverage * (counts.sum() + prior_rows) - prior_rows
    weights = np.clip((target_rows - (np.cumsum(counts) - counts)) / counts, 0, 1)
    count, precision, first_moments, products = np.split(
        weights @ moments, [1, 2, 2 + dimensions]
    )
    second_moments = np.zeros((dimensions, dimensions))
    second_moments[np.tril_indices(dimensions)] = products
    second_moments += np.tril(second_moments, -1).T

    center = (first_moments + prior_rows * prior.center) / (precision + prior_rows)
    central_moments = second_moments - np.outer(first_moments, center)
    central_moments -= np.outer(center, first_moments - precision * center)
    shift = prior.center - center
    prior_moments = prior_rows * (prior.scatter + np.outer(shift, shift))
    corrected_moments = central_moments * _consistency_factor(coverage, dimensions)
    return Estimate(center, (corrected_moments + prior_moments) / (count + prior_rows))


def _consistency_factor(coverage: float, dimensions: int) -> float:
    """Return the variance ratio of a normal population to its nearest `coverage` fraction."""
    quantile = chi_squared_quantile(coverage, dimensions)
    dof = dimensions + 2
    variance = 2 / (9 * dof)
    return coverage / NormalDist(1 - variance, variance**0.5).cdf(
        (quantile / dof) ** (1 / 3)
    )
