"""Validation reports on the publication feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.dates import parse_date


def invalid_publication_dates(current: DataFrame) -> DataFrame:
    """Publications whose non-null date text is not a readable calendar date; text as delivered."""
    return current.where(F.col("date").isNotNull() & parse_date(F.col("date")).isNull()).select("id", "date")
