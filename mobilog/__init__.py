"""mobilog: a PySpark warehouse for mobile-app clickstream logs.

The package cleans raw app events, re-cuts client sessions, adds geography and
then reports traffic, activity streaks, silence, new devices, retention,
ordered funnels and first-touch attribution.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans whole chains at once; only
``mobilog.sources`` and ``mobilog.plans`` touch storage.
"""

__all__ = ["schemas", "session"]
