"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

A group's estimate is the mean and covariance of the fixed-size subset of its points with the smallest covariance
determinant. It is approximated by concentration steps, or C-steps (Rousseeuw and Van Driessen 1999): select the points
nearest to the current estimate and refit, which never increases the determinant. Each group is initialized twice, from
its mean and from its median.

Each step is a single aggregation over all points. Moments are summed per distance bin, with partial aggregation, and
the nearest bins are then combined, so no group is ever sorted or collected into one task. Bins are narrowest around
the previous step's distance cutoff, and the bin containing the cutoff is weighted proportionally.

Input rows have a ``group`` column and coordinates ``x0``, ``x1``... Estimates have ``center_i``, the lower triangle
``precision_i_j`` of the inverse covariance, and the covariance's ``log_det``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oresift.llm.corpus import save, save_with_metrics
from oresift.operators.relational import skew_join, top_k, union_all

# Width of the narrowest bin relative to the squared-distance cutoff, and the number of bins per e-fold growth in width.
_FINEST_BIN, _BINS_PER_WIDENING = 0.002, 4
_REWEIGHTING_SHARE = 0.975
_CHAIN = ["group", "start"]


def chi_square_cdf(value: float, degrees: int) -> float:
    """Return the chi-square CDF at ``value`` for the given degrees of freedom."""
    half_value, shape = value / 2, degrees / 2
    powers = (shape + i for i in range(int(value) + 60))
    terms = (
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )
    return math.fsum(terms) if value > 0 else 0.0


def chi_square_quantile(share: float, degrees: int) -> float:
    """Return the chi-square quantile for cumulative probability ``share``, found by bisection."""
    low, high = 0.0, 100.0 + 10 * degrees
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


@dataclass(frozen=True)
class RobustCovarianceEstimator:
    """MCD estimator that fits the ``support`` fraction of each group; the remaining points may be arbitrary outliers.

    The square of each entry in ``floors`` is added to that coordinate's variance, so a mostly constant coordinate still
    has a nonzero scale. An estimate has converged once a step reduces its log determinant by less than ``tolerance``.
    """

    floors: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.01
    most_steps: int = 30

    def __post_init__(self):
        if min(self.floors) <= 0 or not 0.5 <= self.support < 1 or self.most_steps < 1:
            raise ValueError(
                "floors and most_steps must be positive, and support from 0.5 to below 1"
            )

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance for rows that contain both point and estimate columns."""
        deltas = [f"(x{i} - center_{i})" for i in self._axes]
        terms = (
            f"{1 + (i != j)} * precision_{i}_{j} * {deltas[i]} * {deltas[j]}"
            for i, j in self._cells
        )
        return F.abs(F.expr(" + ".join(terms)))

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit one estimate per ``group``: pick the better of the two initializations, then refit on its inliers."""
        estimates, converged = self._starts(points), []
        for step in itertools.count(1):
            is_done = (
                F.col("log_det") > F.col("last_log_det") - self.tolerance
            ) | F.lit(step == self.most_steps)
            updated = self._concentrate(points, estimates)
            updated, metrics = save_with_metrics(
                updated, "estimates", n=F.count_if(~is_done)
            )
            converged.append(updated.filter(is_done))
            estimates = updated.filter(~is_done)
            if not metrics["n"]:
                break
        best = save(
            top_k(union_all(converged), ["group"], ["log_det", "start"], 1),
            "raw-estimates",
        )
        inlier_cutoff = chi_square_quantile(_REWEIGHTING_SHARE, len(self.floors))
        inliers = skew_join(points, best, "group").filter(
            self.squared_distance() <= inlier_cutoff
        )
        return self._estimate(
            inliers.groupBy("group").agg(*self._moments()), _REWEIGHTING_SHARE, "group"
        )

    def _moments(self) -> list[Column]:
        terms = {f"sum_{i}": f"x{i}" for i in self._axes} | {
            f"sum_{i}_{j}": f"x{i} * x{j}" for i, j in self._cells
        }
        return [
            F.expr(f"sum({term}) AS {name}")
            for name, term in {"n": "1D", **terms}.items()
        ]

    def _spread(self, share: float) -> dict[str, str]:
        """Build mean and consistency-corrected covariance SQL from the moments of the nearest ``share`` of points."""
        degrees = len(self.floors)
        correction = share / chi_square_cdf(
            chi_square_quantile(share, degrees), degrees + 2
        )
        covariance = {
            (i, j): f"{correction!r}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n"
            for i, j in self._cells
        }
        return self._columns([f"sum_{i} / n" for i in self._axes], covariance)

    def _columns(
        self, center: Sequence[str], covariance: dict[tuple[int, int], str]
    ) -> dict[str, str]:
        """Build SQL expressions for ``center_i`` and ``cell_i_j``, adding the squared floors to the diagonal."""
        cells = {
            f"cell_{i}_{j}": f"{covariance.get((i, j), '0D')} + {self.floors[i] ** 2 * (i == j)!r}D"
            for i, j in self._cells
        }
        return {f"center_{i}": value for i, value in enumerate(center)} | cells

    def _estimate(
        self, moments: DataFrame, share: float, *passthrough_cols: str
    ) -> DataFrame:
        estimate_exprs = (
            f"{value} AS {name}" for name, value in self._spread(share).items()
        )
        return self._invert(moments.selectExpr(*passthrough_cols, *estimate_exprs))

    def _invert(self, covariances: DataFrame) -> DataFrame:
        """Invert the covariance with the sweep operator. It negates the inverse, and its pivots give ``log_det``."""
        other_cols = [
            name for name in covariances.columns if not name.startswith("cell_")
        ]
        swept = covariances.withColumn("log_det", F.lit(0.0))
        for k in self._axes:
            pivot, row_k = f"cell_{k}_{k}", [
                f"cell_{max(i, k)}_{min(i, k)}" for i in self._axes
            ]
            cells = {
                (i, j): f"cell_{i}_{j} - {row_k[i]} * {row_k[j]} / {pivot}"
                for i, j in self._cells
            }
            cells |= {
                (max(i, k), min(i, k)): f"{row_k[i]} / {pivot}" for i in self._axes
            } | {(k, k): f"-1 / {pivot}"}
            updated = (f"{value} AS cell_{i}_{j}" for (i, j), value in cells.items())
            swept = swept.selectExpr(
                *other_cols, f"log_det + ln({pivot}) AS log_det", *updated
            )
        return swept.selectExpr(
            *other_cols,
            "log_det",
            *(f"-cell_{i}_{j} AS precision_{i}_{j}" for i, j in self._cells),
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Compute two initial estimates per group: mean with covariance, and medians with IQR-based variances."""
        quartiles = (
            F.expr(f"percentile(x{i}, array(0.25, 0.5, 0.75)) AS q{i}")
            for i in self._axes
        )
        summaries = points.groupBy("group").agg(*self._moments(), *quartiles)
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        variances = {(i, i): f"pow((q{i}[2] - q{i}[0]) / 1.349, 2)" for i in self._axes}
        inits = {
            "mean": self._spread(1.0),
            "median": self._columns([f"q{i}[1]" for i in self._axes], variances),
        }
        structs = (
            f"struct('{init_name}' AS start, {', '.join(f'{value} AS {name}' for name, value in columns.items())})"
            for init_name, columns in inits.items()
        )
        estimates = self._invert(
            summaries.selectExpr("group", f"inline(array({', '.join(structs)}))")
        )
        cutoff = chi_square_quantile(self.support, len(self.floors))
        return save(
            estimates.withColumns({"log_det": F.lit(math.inf), "cut": F.lit(cutoff)}),
            "estimates",
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step: refit each estimate on its nearest points and update the squared-distance cutoff ``cut``."""
        scale = _FINEST_BIN * _BINS_PER_WIDENING
        log_ratio = F.ln(
            F.greatest(self.squared_distance() / F.col("cut"), F.lit(1e-9))
        )
        binned = skew_join(points, estimates, "group").groupBy(
            *_CHAIN,
            "log_det",
            "cut",
            F.ceil(_BINS_PER_WIDENING * F.asinh(log_ratio / scale)).alias("bin"),
        )
        bins = binned.agg(*self._moments())
        chain_window = Window.partitionBy(*_CHAIN)
        support_size = F.ceil(self.support * F.sum("n").over(chain_window))
        remaining = (
            support_size - F.sum("n").over(chain_window.orderBy("bin")) + F.col("n")
        )
        selected_bins = bins.withColumn(
            "share", F.least(F.lit(1.0), remaining / F.col("n"))
        ).filter("share > 0")
        support_moments = selected_bins.groupBy(*_CHAIN).agg(
            F.max("log_det").alias("last_log_det"),
            F.max(
                F.col("cut") * F.exp(scale * F.sinh(F.col("bin") / _BINS_PER_WIDENING))
            ).alias("cut"),
            *(
                F.expr(f"sum(share * {name}) AS {name}")
                for name in bins.columns[bins.columns.index("n") :]
            ),
        )
        return self._estimate(
            support_moments, self.support, *_CHAIN, "last_log_det", "cut"
        )
