"""citescope: research-publication analytics as composable Spark DataFrame jobs.

The package turns a raw publication feed and an organization registry into the
(publication, organization) pair extract, and the extract into time series,
leaderboards and map-ready rollups. Every operator is a function of DataFrames
built from Spark's own expressions, so the same code runs on a 10,000-row
extract or on a whole corpus.
"""

from citescope.functions.metrics import METRICS, resolve_metric

__all__ = ["METRICS", "resolve_metric"]
