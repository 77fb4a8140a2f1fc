"""Small column and row operations the reports are built from.

Each is one or two Spark calls; they are named so that report code reads as the
steps it performs and so callers can reuse them with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from citescope.functions.formatting import fixed_decimals
from citescope.functions.metrics import resolve_metric

# Display decimals of each metric: counts and citations whole, the attention score to one place.
METRIC_DECIMALS = {"publications": 0, "altmetrics_score": 1, "times_cited": 0}


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old -> new mapping; other columns keep their names."""
    return df.withColumnsRenamed(dict(mapping))


def select_metric(df: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Keep the key columns and the one metric chosen by name or dashboard label."""
    return df.select(*keys, resolve_metric(metric))


def format_metrics(df: DataFrame) -> DataFrame:
    """Render the metric columns present in ``df`` as display text with their fixed decimals."""
    return df.withColumns({m: fixed_decimals(m, d) for m, d in METRIC_DECIMALS.items() if m in df.columns})
