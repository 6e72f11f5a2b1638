"""Time-series models fitted for every series of a table at once.

Spark packs each series into one row of arrays; Python workers fit the rows
of an Arrow batch together with NumPy, vectorised across series, so the cost
of the interpreter is paid once per batch and not once per series. Fitting is
deterministic per series, so a retried task reproduces its output exactly.
"""
