"""demandkit: weekly demand analytics on Spark.

Operators take and return DataFrames and work on every series of a table at
once: cleaning and reshaping of sales extracts, event normalization against a
prior-year baseline, profiling, smoothing and decomposition, unit-root tests,
and exponential-smoothing and seasonal ARIMA models with forecasts.
"""

from demandkit.columns import DIMENSIONS

__all__ = ["DIMENSIONS"]
