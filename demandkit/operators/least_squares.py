"""Least squares as sums of products and one small elimination per row.

A fit needs only the sums of products of its predictors and its outcome. They
come from one aggregation per series, or from running sums per row, which give
the fit at every point in time without fitting anything twice. Solving works on
a matrix of a few numbers within each row. All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

#: A predictor is left out if the earlier ones explain all but this share of it.
UNEXPLAINED = 1e-10


def product_sums(predictors: list[Column], outcome: Column, over: WindowSpec | None = None) -> Column:
    """Sums of all products of the predictors and the outcome, as a matrix.

    A row that lacks one of them counts in none. Without ``over`` this is an
    aggregate; with it, a window expression.
    """
    upper = _products(predictors, outcome, over)
    k = len(predictors) + 1
    return F.array(*[F.array(*[upper[min(i, j), max(i, j)] for j in range(k)]) for i in range(k)])


def _products(predictors: list[Column], outcome: Column, over: WindowSpec | None) -> dict[tuple[int, int], Column]:
    """The upper half of ``product_sums``."""
    terms = [*predictors, outcome]
    complete = outcome.isNotNull()
    for p in predictors:
        complete = complete & p.isNotNull()

    def total(a: Column, b: Column) -> Column:
        found = F.coalesce(F.sum(F.when(complete, a * b)) if over is None else F.sum(F.when(complete, a * b)).over(over), F.lit(0.0))
        return found.cast("double")

    return {(i, j): total(a, terms[j]) for i, a in enumerate(terms) for j in range(i, len(terms))}


def solved(sums: Column, n_predictors: int) -> Column:
    """The matrix of ``product_sums`` after eliminating each predictor in turn.

    Its last column holds the coefficients and, at the end, the residual sum of
    squares. The rest is the inverse of the predictors' products, zero in the
    rows and columns of those that are left out.
    """

    def eliminate(m: Column, p: Column) -> Column:
        pivot = m[p][p]
        usable = pivot > UNEXPLAINED * sums[p][p]

        def cell(value: Column, row: Column, i: Column, j: Column) -> Column:
            return (
                F.when(~usable, F.when((i == p) | (j == p), 0.0).otherwise(value))
                .when((i == p) & (j == p), 1 / pivot)
                .when(i == p, value / pivot)
                .when(j == p, -value / pivot)
                .otherwise(value - row[p] * m[p][j] / pivot)
            )

        return F.transform(m, lambda row, i: F.transform(row, lambda value, j: cell(value, row, i, j)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(n_predictors - 1)), sums, eliminate)


def with_predicted(df: DataFrame, predictors: list[str], outcome: str, over: WindowSpec, name: str, only: Column | None = None) -> DataFrame:
    """Add what the least-squares fit of the rows in ``over`` expects of each row's outcome.

    It is null where a predictor is. The elimination is that of ``solved``, but
    each number is a column of its own, which is much faster for a fit per row.
    Where ``only`` is given, other rows count in the sums but aren't returned.
    """
    k, kept = len(predictors), df.columns
    sums = _products([F.col(p) for p in predictors], F.col(outcome), over)
    df = df.select("*", *[value.alias(f"_sum_{i}_{j}") for (i, j), value in sums.items() if i < k])
    df = df if only is None else df.where(only)
    cells = {(i, j): F.col(f"_sum_{min(i, j)}_{max(i, j)}") for i in range(k) for j in range(k + 1)}
    diagonal = [f"_sum_{i}_{i}" for i in range(k)]
    for p in range(k):
        pivot = cells[p, p]
        usable = pivot > UNEXPLAINED * F.col(diagonal[p])
        after = {}
        for i in range(k):
            for j in range(p + 1, k + 1):
                value = cells[i, j]
                after[i, j] = F.when(usable, value / pivot).otherwise(0.0) if i == p else F.when(usable, value - cells[i, p] * cells[p, j] / pivot).otherwise(value)
        df = df.select(*kept, *diagonal, *[value.alias(f"_cell_{p}_{i}_{j}") for (i, j), value in after.items()])
        cells = {(i, j): F.col(f"_cell_{p}_{i}_{j}") for i, j in after}
    return df.select(*kept, sum((cells[i, k] * F.col(x) for i, x in enumerate(predictors)), F.lit(0.0)).alias(name))


def coefficient(fit: Column, i: int, n_predictors: int) -> Column:
    """Coefficient ``i`` of a solved fit, null if its predictor is left out."""
    return F.when(fit[i][i] > 0, fit[i][n_predictors])


def n_kept(fit: Column, n_predictors: int) -> Column:
    """How many predictors a solved fit uses."""
    return sum((F.when(fit[i][i] > 0, 1).otherwise(0) for i in range(n_predictors)), F.lit(0))


def predicted(fit: Column, at: list[Column]) -> Column:
    """The outcome that a solved fit expects for these predictors."""
    return sum((fit[i][len(at)] * x for i, x in enumerate(at)), F.lit(0.0))


def leverage(fit: Column, at: list[Column]) -> Column:
    """What the coefficients' uncertainty adds to the variance of a new outcome, in residual variances."""
    return sum((fit[i][j] * x * y for i, x in enumerate(at) for j, y in enumerate(at)), F.lit(0.0))
