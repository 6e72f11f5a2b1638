"""Mixing documents to target shares of tokens.

Targets name a share of all tokens for the values of some columns, such as
source, language and topic. Spark sums the tokens of every combination of
named values; iterative proportional fitting then rakes these sums to one
column's targets after the other until all hold. The ratio of a combination's
fitted tokens to those it has is the rate at which its documents are drawn,
and a hash of the document decides each draw.

The table of combinations is as large as the targets make it: values without
a target are summed as one, so its size never depends on the data.

Defined cases: nulls and unnamed values together keep the share they have and
the named ones divide the rest. Targets of values without tokens are spread
over the others. Documents without tokens are drawn at their combination's
rate, or never where it has no tokens. Repeated rows are drawn alike. Other
columns pass through, except those named like the columns added here.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
RATE_COLUMNS = ["n_tokens", "draw_rate", "copies"]


@dataclass
class Rates:
    """Draw rates by combination: one axis per column, its last place for unnamed values."""

    targets: dict[str, dict[str, float]]
    rates: np.ndarray
    #: Largest distance of a fitted share from its target.
    gap: float


def estimated_tokens(text: Column) -> Column:
    """Words of a text, each counted as 1.3 tokens."""
    return F.coalesce(F.ceil(F.regexp_count(text, F.lit(WORD)) * 1.3), F.lit(0)).cast("long")


def rake(tokens: np.ndarray, shares: list[np.ndarray], rounds: int = 500, tolerance: float = 1e-9) -> tuple[np.ndarray, float]:
    """Scale a table until its sums along every axis have the wanted shares.

    Returns the fitted table, which sums to 1, and the largest remaining gap.
    """
    fitted = tokens / tokens.sum()
    gap = math.inf
    for _ in range(rounds):
        for axis, share in enumerate(shares):
            now = fitted.sum(axis=tuple(a for a in range(fitted.ndim) if a != axis))
            factor = np.divide(share, now, out=np.zeros_like(share), where=now > 0)
            fitted = fitted * factor.reshape([-1 if a == axis else 1 for a in range(fitted.ndim)])
        gap = max(np.abs(fitted.sum(axis=tuple(a for a in range(fitted.ndim) if a != axis)) - share).max() for axis, share in enumerate(shares))
        if gap < tolerance:
            break
    return fitted, float(gap)


def _place(column: str, named: dict[str, float]) -> Column:
    """Number of a value among the named ones; the last number is for all others."""
    places = [F.when(F.col(column) == value, F.lit(i)) for i, value in enumerate(named)]
    return F.coalesce(*places, F.lit(len(named)))


def _wanted(now: np.ndarray, named: dict[str, float]) -> np.ndarray:
    """Shares to rake to: targets scaled to what the unnamed values leave."""
    total = now.sum()
    share = np.append(np.array(list(named.values()), dtype=float), 0.0)
    share[now == 0] = 0
    rest = now[-1] / total if share.sum() else 1.0
    share = share / share.sum() * (1 - rest) if share.sum() else share
    share[-1] = rest
    return share / share.sum()


def fit_rates(df: DataFrame, targets: dict[str, dict[str, float]], tokens: Column, budget: float | None = None) -> Rates:
    """Draw rates that bring the expected tokens to the targets.

    ``budget`` is the share of all tokens to draw. By default it is as large
    as it can be without drawing any document twice.
    """
    columns = list(targets)
    places = [_place(c, targets[c]).alias(f"place_{i}") for i, c in enumerate(columns)]
    sums = df.select(*places, tokens.alias("tokens")).groupBy(*[f"place_{i}" for i in range(len(columns))]).agg(F.sum("tokens").alias("tokens"))
    table = np.zeros([len(targets[c]) + 1 for c in columns])
    for row in sums.collect():  # at most one row for each combination of named values
        table[tuple(row[:-1])] = row[-1] or 0
    if not table.sum():
        return Rates(targets, np.zeros_like(table), 0.0)
    shares = [_wanted(table.sum(axis=tuple(a for a in range(table.ndim) if a != axis)), targets[c]) for axis, c in enumerate(columns)]
    fitted, gap = rake(table, shares)
    ratio = np.divide(fitted * table.sum(), table, out=np.zeros_like(table), where=table > 0)
    return Rates(targets, ratio * (budget if budget is not None else 1 / ratio.max()), gap)


def draw(df: DataFrame, rates: Rates, tokens: Column, key_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add each document's tokens, draw rate and number of copies to take.

    A rate of 1.3 gives one copy, and a second to three documents in ten.
    """
    places = [_place(c, named) for c, named in rates.targets.items()]
    index = F.lit(0)
    for place, size in zip(places, rates.rates.shape):
        index = index * size + place
    flat = F.array(*[F.lit(float(r)) for r in rates.rates.ravel()])
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(key_col)), F.lit(1 << 40)) / float(1 << 40)
    return df.withColumns({"n_tokens": tokens, "draw_rate": F.get(flat, index)}).withColumn(
        "copies", (F.floor("draw_rate") + (chance < F.col("draw_rate") - F.floor("draw_rate")).cast("int")).cast("int")
    )
