"""Minimum covariance determinant (MCD) estimates for many groups at once, using only DataFrame functions.

Uses the concentration step (C-step) from Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance
Determinant Estimator" (1999): refitting the mean and covariance on the rows nearest to an estimate improves it. Each
step pre-aggregates rows into narrow distance bins before the shuffle, so large groups don't cause skew.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.frames import broadcast_if_small
from recordflow.operators.keyed import first_per_key
from recordflow.sources.workspace import materialize

_BINS_PER_LOG_UNIT = 24
_RANDOM_STARTS, _TRIAL_STEPS = 8, 2
_MAX_STEPS, _SETTLED = 12, 0.02
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at a positive ``value``."""
    half = value / 2
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``probability`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class RobustCovariance:
    """Estimates the robust mean and covariance of the columns ``names`` within each ``scope``.

    The fit uses the most concentrated ``support`` fraction of rows. Adding 1 to every variance keeps the estimate
    usable when most rows have the same value, so each column must be scaled to units of its smallest meaningful spread.
    """

    def __init__(self, names: Sequence[str], support: float):
        self._names, self._support = list(names), support
        self._pairs = list(combinations_with_replacement(range(len(names)), 2))
        self._moments = {f"mean_{i}": name for i, name in enumerate(names)}
        self._moments |= {
            f"cell_{i}_{j}": f"{names[i]} * {names[j]}" for i, j in self._pairs
        }
        self._inversion = [self._sweep(pivot) for pivot in range(len(names))]
        deviations = [f"({name} - mean_{i})" for i, name in enumerate(names)]
        terms = (
            f"{1 + (i != j)} * cell_{i}_{j} * {deviations[i]} * {deviations[j]}"
            for i, j in self._pairs
        )
        self.squared_distance: Column = F.expr(f"abs({' + '.join(terms)})")

    def fit(self, points: DataFrame) -> DataFrame:
        """Return one estimate per ``scope``. Join it to rows to evaluate their Mahalanobis ``squared_distance``.

        C-steps are initialised from the medians and from several small random subsets. After two steps, only the
        candidate with the smallest determinant is iterated to convergence, then refitted on all of its inliers.
        ``points`` is scanned once per step.
        """
        initial_estimates = self._median_start(points).unionByName(
            self._random_starts(points), allowMissingColumns=True
        )
        estimates = materialize(initial_estimates)
        size_bytes = estimates.count() * 8 * len(estimates.columns)
        distance_window = Window.partitionBy("scope", "start").orderBy("shell")
        support_size = self._support * F.sum("rows").over(
            Window.partitionBy("scope", "start")
        )
        support_weight = F.least(
            F.lit(1),
            (support_size - F.sum("rows").over(distance_window)) / F.col("rows") + 1,
        )

        def refit(previous: DataFrame, weight: Column, fraction: float) -> DataFrame:
            joined = points.join(broadcast_if_small(previous, size_bytes), "scope")
            bins = self._sums(joined, _distance_bin(self.squared_distance))
            return materialize(
                self._estimates(
                    bins.withColumn("weight", weight), self._widening(fraction)
                )
            )

        for _ in range(_TRIAL_STEPS):
            estimates = refit(estimates, support_weight, self._support)
        estimates = first_per_key(
            estimates, ["scope"], [F.round("log_det", 9), "start"]
        )
        prev_log_det = math.inf
        for _ in range(_MAX_STEPS):
            log_det = estimates.agg(
                F.sum(F.col("log_det") * F.col("rows")) / F.sum("rows")
            ).first()[0]
            if log_det is None or prev_log_det - log_det < _SETTLED:
                break
            estimates = refit(estimates, support_weight, self._support)
            prev_log_det = log_det
        cutoff_bin = _distance_bin(
            F.lit(chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._names)))
        )
        reweighted = refit(
            estimates, (F.col("shell") <= cutoff_bin).cast("int"), _REWEIGHTING_QUANTILE
        )
        return broadcast_if_small(
            reweighted.drop("start", "rows", "log_det"), size_bytes
        )

    def _median_start(self, points: DataFrame) -> DataFrame:
        """Build a diagonal initial estimate from medians and IQRs. Rounding keeps the percentile state small."""
        columns = []
        for i, name in enumerate(self._names):
            quartiles = F.percentile(
                F.floor(F.col(name) * 10 + 0.5) / 10, [0.25, 0.5, 0.75]
            )
            variance = ((quartiles[2] - quartiles[0]) / _NORMAL_IQR) ** 2
            columns += [
                quartiles[1].alias(f"mean_{i}"),
                (-1 / (variance + 1)).alias(f"cell_{i}_{i}"),
            ]
        off_diagonal = {f"cell_{i}_{j}": F.lit(0.0) for i, j in self._pairs if i != j}
        return (
            points.groupBy("scope")
            .agg(*columns)
            .withColumns({"start": F.lit(0), **off_diagonal})
        )

    def _random_starts(self, points: DataFrame) -> DataFrame:
        """Build initial estimates from minimal random subsets, which are the most likely to be free of outliers."""
        random_rank = F.row_number().over(
            Window.partitionBy("scope", "start").orderBy(
                F.xxhash64("start", *self._names)
            )
        )
        replicated = points.withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.lit(_RANDOM_STARTS)))
        )
        sampled = replicated.withColumn("draw", random_rank).filter(
            F.col("draw") <= len(self._names) + 1
        )
        return self._estimates(
            self._sums(sampled, F.lit(0)).withColumn("weight", F.lit(1)), 1.0
        )

    def _sums(self, df: DataFrame, distance_bin: Column) -> DataFrame:
        sums = (
            F.expr(f"sum({value}) AS {name}") for name, value in self._moments.items()
        )
        return df.groupBy("scope", "start", distance_bin.alias("shell")).agg(
            F.count("*").alias("rows"), *sums
        )

    def _widening(self, fraction: float) -> float:
        """Return the consistency factor for a covariance fitted on the central ``fraction`` of a normal sample."""
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, len(self._names)), len(self._names) + 2
        )

    def _estimates(self, bins: DataFrame, consistency_factor: float) -> DataFrame:
        """Compute the means and swept covariance from ``bins``, weighted by the ``weight`` column."""
        averages = (
            F.expr(f"sum(weight * {name}) / sum(weight * rows) AS {name}")
            for name in self._moments
        )
        covariance = {
            f"cell_{i}_{j}": F.expr(
                f"{consistency_factor}D * (cell_{i}_{j} - mean_{i} * mean_{j}) + {int(i == j)}"
            )
            for i, j in self._pairs
        }
        grouped = bins.filter("weight > 0").groupBy("scope", "start")
        fitted = grouped.agg(
            F.sum("rows").alias("rows"), F.lit(0.0).alias("log_det"), *averages
        )
        for columns in (covariance, *self._inversion):
            fitted = fitted.withColumns(columns)
        return fitted

    def _sweep(self, pivot: int) -> dict[str, Column]:
        """Build one sweep operator step. Sweeping all pivots yields the negated inverse and accumulates ``log_det``."""

        def pivot_cell(i: int) -> str:
            return f"cell_{min(i, pivot)}_{max(i, pivot)}"

        def sweep_cell(i: int, j: int) -> str:
            if pivot not in (i, j):
                return f"cell_{i}_{j} - {pivot_cell(i)} * {pivot_cell(j)} / {pivot_cell(pivot)}"
            return f"{-1 if i == j else f'cell_{i}_{j}'} / {pivot_cell(pivot)}"

        cells = {f"cell_{i}_{j}": F.expr(sweep_cell(i, j)) for i, j in self._pairs}
        return {**cells, "log_det": F.expr(f"log_det + ln({pivot_cell(pivot)})")}


def _distance_bin(squared_distance: Column) -> Column:
    return F.floor(F.log1p(squared_distance) * _BINS_PER_LOG_UNIT)
