"""geoheat: hot-zone and hot-cell (Getis-Ord Gi*) analysis of located, timestamped events on Spark.

The analyses live in :mod:`geoheat.plans` (DataFrames in, DataFrames out) and
:mod:`geoheat.jobs` (the same over a folder of Parquet tables); streaming
versions are in :mod:`geoheat.streaming.jobs`.
"""
