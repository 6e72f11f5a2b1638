"""Relational operators on the sales tables.

All of them are compositions of Spark's DataFrame operations, so Catalyst
prunes columns, pushes filters into the scan and plans partial aggregation.
"""
