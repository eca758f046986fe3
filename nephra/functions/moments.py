"""Count, mean, min, max and standard deviation as mergeable partial aggregates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Aggregate = Callable[..., str]
"""Builds the SQL for an aggregate call over a group or a window, e.g. ``aggregate("sum", "total")``."""


def over_group(function: str, *arguments: str) -> str:
    return f"{function}({', '.join(arguments)})"


def moment_agg_exprs(value_expr: str) -> list[Column]:
    """Return aggregate expressions that reduce a group's values to the summary columns for :meth:`Moments.pool`."""
    n, total, variance, min_value, max_value = (
        over_group(name, value_expr)
        for name in ("count", "sum", "var_pop", "min", "max")
    )
    return Moments(n, total, f"{variance} * {n}", min_value, max_value).as_summary()


@dataclass(frozen=True)
class Moments:
    """SQL expressions for the count, sum, sum of squared deviations from the mean, min and max of a set of values."""

    n: str
    total: str
    squares: str
    low: str
    high: str

    @classmethod
    def pool(cls, aggregate: Aggregate = over_group) -> Moments:
        """Combine many summary rows in one pass.

        The between-group sum of squares, sum(n * (row mean - mean)^2), is expressed with covariances. Spark
        updates those incrementally, which avoids the precision loss of a naive sum of squares on large values
        with low variance.
        """
        n, total, ss_within = (
            aggregate("sum", column) for column in ("n", "total", "squares")
        )
        cov_total, cov_n = (
            aggregate("covar_pop", column, "try_divide(total, n)")
            for column in ("total", "n")
        )
        ss_between = f"{aggregate('count', 'total')} * ({cov_total} - try_divide({total}, {n}) * {cov_n})"
        sums = (
            f"zeroifnull({expr})" for expr in (n, total, f"{ss_within} + {ss_between}")
        )
        return cls(*sums, aggregate("min", "low"), aggregate("max", "high"))

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets (Chan, Golub and LeVeque, 1979)."""
        n = f"({self.n} + {other.n})"
        ss_between = f"try_divide(pow({self.mean} - {other.mean}, 2) * {self.n} * {other.n}, {n})"
        return Moments(
            n,
            f"({self.total} + {other.total})",
            f"({self.squares} + {other.squares} + zeroifnull({ss_between}))",
            f"least({self.low}, {other.low})",
            f"greatest({self.high}, {other.high})",
        )

    def summary_sql(self) -> dict[str, str]:
        """Return the SQL for the five summary columns. ``total`` is null for an empty set."""
        return {**vars(self), "total": f"IF({self.n} > 0, {self.total}, NULL)"}

    def as_summary(self) -> list[Column]:
        return [
            F.expr(f"{expr} AS {name}") for name, expr in self.summary_sql().items()
        ]

    @property
    def mean(self) -> str:
        return f"try_divide({self.total}, {self.n})"

    @property
    def std(self) -> str:
        """Sample standard deviation: null for fewer than two values and exactly 0 if all values are equal."""
        return f"""CASE WHEN {self.n} < 2 THEN NULL WHEN {self.low} = {self.high} THEN 0
                        ELSE sqrt(greatest({self.squares}, 0) / ({self.n} - 1)) END"""
