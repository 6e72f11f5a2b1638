"""Numeric transforms and period labels used before modelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_positive(column) -> Column:
    """Natural logarithm where the value is positive, else null."""
    x = _col(column).cast("double")
    return F.when(x > 0, F.ln(x))


def box_cox(column, lam: float) -> Column:
    """Box-Cox transform of positive values; ``ln`` at lambda 0, null elsewhere."""
    x = _col(column).cast("double")
    if lam == 0:
        return F.when(x > 0, F.ln(x))
    return F.when(x > 0, (F.pow(x, F.lit(float(lam))) - 1.0) / F.lit(float(lam)))


def inverse_box_cox(column, lam: float) -> Column:
    """Back-transform of :func:`box_cox`."""
    z = _col(column).cast("double")
    if lam == 0:
        return F.exp(z)
    return F.pow(z * F.lit(float(lam)) + 1.0, F.lit(1.0 / lam))


def round_half_even(column) -> Column:
    """Round to the nearest integer with halves to even, exactly."""
    return F.bround(_col(column).cast("decimal(38,6)"), 0).cast("bigint")


def period_labels(position, frequency: int = 52, start_year: int = 1, start_period: int = 1) -> tuple[Column, Column]:
    """Forecasting period and sub-period of a zero-based row position.

    With ``k = position + start_period - 1`` the period is
    ``start_year + k div frequency`` and the sub-period ``k mod frequency + 1``.
    """
    k = _col(position) + F.lit(start_period - 1)
    period = (F.lit(start_year) + F.floor(k / frequency)).cast("int")
    sub = (F.pmod(k, F.lit(frequency)) + 1).cast("int")
    return period, sub
