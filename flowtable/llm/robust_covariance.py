"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in pure Spark SQL.

A group's MCD estimate is the mean and covariance of the fixed-size subset with the smallest covariance determinant.
It is found with Rousseeuw and Van Driessen's concentration steps (C-steps): select the points nearest to the current
estimate and re-estimate from them. Each step is one aggregation. Points are summed in narrow distance bins and the
nearest bins are combined, so a group's points are never sorted or collected, regardless of its size.
Estimates are stored in a DataFrame with the columns ``mean{i}``, ``precision{i}_{j}`` for i <= j, and ``log_det``.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtable.operators.joins import lookup_join
from flowtable.plans.workspace import materialize, temporary_folder

_BINS_PER_DOUBLING = 16
_REWEIGHTING_QUANTILE = 0.975
_NUM_RANDOM_STARTS = 2
# Warm-up steps use only these fractions of the support, to fit the local shape before a tight cluster can be included.
_WARM_UP_FRACTIONS = (0.25, 0.5)


class RobustDistances:
    """Compute squared Mahalanobis distances from the reweighted MCD estimate of each row's group.

    ``features`` must be scaled so that a difference of 1 is negligible: every variance is regularized by adding 1,
    so a feature that is constant within a group does not make all other values infinitely distant. A group with
    fewer than ``least_rows`` distinct points falls back to the estimate of its parent group, which drops the last
    key, and ultimately to the global estimate. Null is treated as a regular key value. Points are deduplicated
    within each group so that heavily repeated points cannot dominate the estimate.
    """

    def __init__(
        self,
        features: Sequence[Column],
        keys: Sequence[str],
        support: float,
        steps: int,
        least_rows: int,
    ):
        self._features = {f"x{i}": feature for i, feature in enumerate(features)}
        self._axes = range(len(features))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._pools = [
            _hash_group_key(keys[:num_keys]) for num_keys in range(len(keys), -1, -1)
        ]
        self._support = support
        self._steps = steps
        self._least_rows = least_rows

    def fit(self, df: DataFrame) -> DataFrame:
        """Return one estimate per ``group``, falling back to a parent group's estimate where needed."""
        with temporary_folder(df.sparkSession, "covariance") as temp_dir:
            columns = {**self._features, "pools": F.array(*self._pools)}
            points = materialize(
                df.withColumns(columns).select(*columns).distinct(),
                f"{temp_dir}/points",
            )
            estimates = self._fit_pools(
                points.select(*self._features, F.explode("pools").alias("pool")),
                temp_dir,
            )
            groups = points.select("pools").distinct()
            candidates = groups.select(
                F.col("pools")[0].alias("group"),
                F.posexplode("pools").alias("width", "pool"),
            )
            return materialize(
                _first(
                    lookup_join(candidates, estimates, ["pool"], "inner"),
                    "group",
                    "width",
                ).drop("pool")
            )

    def measure(
        self, df: DataFrame, estimates: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the squared distance as ``output_col``, which is null for groups without an estimate."""
        joined = lookup_join(
            df.withColumns({**self._features, "group": self._pools[0]}),
            estimates,
            ["group"],
        )
        return joined.select(*df.columns, self._distance().alias(output_col))

    def _fit_pools(self, points: DataFrame, temp_dir: str) -> DataFrame:
        keys = ["pool", "start"]
        estimates = materialize(self._starts(points), f"{temp_dir}/start")
        trials = points.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.lit(1 + _NUM_RANDOM_STARTS)))
        )
        for step, fraction in enumerate([*_WARM_UP_FRACTIONS, *[1] * self._steps]):
            joined = lookup_join(trials, estimates, keys, "inner")
            estimates = materialize(
                self._concentrate(joined, keys, fraction * self._support),
                f"{temp_dir}/step-{step}",
            )
        best_estimates = _first(estimates, "pool", "log_det", "start").drop("start")

        # Consistency correction: the innermost points of a normal sample underestimate its variance by a known factor.
        dim = len(self._axes)
        shrinkage = (
            _chi_square_cdf(_chi_square_quantile(self._support, dim), dim + 2)
            / self._support
        )
        is_inlier = self._distance() * shrinkage <= _chi_square_quantile(
            _REWEIGHTING_QUANTILE, dim
        )
        inliers = lookup_join(points, best_estimates, ["pool"], "inner").filter(
            is_inlier
        )
        return self._estimates(
            inliers.groupBy("pool").agg(*self._moments("avg")), ["pool"]
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build each pool's initial estimates: the classical one and spherical ones at the median and random points."""
        # An exact median keeps a count per distinct value, so round to limit the cardinality.
        centres = [[f"median(round(x{i}, 1))" for i in self._axes]]
        for seed in range(_NUM_RANDOM_STARTS):
            centres.append(
                [
                    f"min_by(x{i}, xxhash64({seed}, {', '.join(self._features)}))"
                    for i in self._axes
                ]
            )
        classical = [f"avg({term})" for term in self._moment_terms()]
        spherical = [
            centre + [f"{centre[i]} * {centre[j]}" for i, j in self._pairs]
            for centre in centres
        ]
        starts = ", ".join(
            f"struct({index}, {', '.join(exprs)})"
            for index, exprs in enumerate([classical, *spherical])
        )
        pools = points.groupBy("pool").agg(
            F.count("*").alias("n"), F.expr(f"array({starts}) AS starts")
        )
        pools = pools.filter(F.col("n") >= self._least_rows)
        exploded_starts = F.inline("starts").alias("start", *self._moment_names())
        return self._estimates(pools.select("pool", exploded_starts), ["pool", "start"])

    def _concentrate(
        self, joined: DataFrame, keys: list[str], support: float
    ) -> DataFrame:
        distance_bin = F.floor(F.log2(1 + self._distance()) * _BINS_PER_DOUBLING).alias(
            "shell"
        )
        bins = joined.groupBy(*keys, distance_bin).agg(
            F.count("*").alias("n"), *self._moments("sum")
        )
        window = Window.partitionBy(*keys)
        n_support = F.ceil(F.sum("n").over(window) * support)
        n_closer = F.sum("n").over(window.orderBy("shell")) - F.col("n")
        # Weight the bin at the cutoff by the fraction of its points needed to reach the support size.
        weighted = bins.withColumn(
            "part", F.least((n_support - n_closer) / F.col("n"), F.lit(1.0))
        ).filter("part > 0")
        means = [
            F.expr(f"sum(part * {name}) / sum(part * n) AS {name}")
            for name in self._moment_names()
        ]
        return self._estimates(weighted.groupBy(*keys).agg(*means), keys)

    def _estimates(self, moments: DataFrame, keys: list[str]) -> DataFrame:
        """Compute the mean, precision matrix and covariance log determinant from the first and second moments."""
        dim = len(self._axes)
        cov_terms = (
            f"m{min(i, j)}_{max(i, j)} - m{i} * m{j} + {int(i == j)}D"
            for i in self._axes
            for j in self._axes
        )
        swept = moments.withColumn(
            "swept", _sweep(F.expr(f"array({', '.join(cov_terms)})"), dim)
        )
        return swept.selectExpr(
            *keys,
            *(f"m{i} AS mean{i}" for i in self._axes),
            *(f"-swept[{i * dim + j}] AS precision{i}_{j}" for i, j in self._pairs),
            f"swept[{dim * dim}] AS log_det",
        )

    def _distance(self) -> Column:
        terms = (
            f"{1 + (i != j)} * precision{i}_{j} * (x{i} - mean{i}) * (x{j} - mean{j})"
            for i, j in self._pairs
        )
        return F.expr(f"abs({' + '.join(terms)})")

    def _moment_names(self) -> list[str]:
        return [f"m{i}" for i in self._axes] + [f"m{i}_{j}" for i, j in self._pairs]

    def _moment_terms(self) -> list[str]:
        return [f"x{i}" for i in self._axes] + [f"x{i} * x{j}" for i, j in self._pairs]

    def _moments(self, agg_func: str) -> list[Column]:
        named_terms = zip(self._moment_names(), self._moment_terms())
        return [F.expr(f"{agg_func}({term}) AS {name}") for name, term in named_terms]


def _sweep(matrix: Column, dim: int) -> Column:
    """Sweep all pivots of a flattened symmetric matrix; return its negated inverse followed by its log determinant."""

    def sweep_axis(cells: Column, axis: Column) -> Column:
        pivot = cells[axis * (dim + 1)]

        def update_cell(value: Column, index: Column) -> Column:
            row = (index / dim).cast("int")
            column = index % dim
            return (
                F.when(row == dim, value + F.ln(pivot))
                .when((row == axis) & (column == axis), -1 / pivot)
                .when((row == axis) | (column == axis), value / pivot)
                .otherwise(
                    value - cells[row * dim + axis] * cells[axis * dim + column] / pivot
                )
            )

        return F.transform(cells, update_cell)

    return F.aggregate(F.lit(list(range(dim))), F.array_append(matrix, 0.0), sweep_axis)


def _hash_group_key(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(len(keys)), *keys, *(F.isnull(key) for key in keys))


def _first(df: DataFrame, key: str, *order: str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def _chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _chi_square_cdf(value: float, dof: int) -> float:
    return _wilson_hilferty_distribution(dof).cdf(math.cbrt(value / dof))


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of (chi-square / degrees of freedom)."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))
