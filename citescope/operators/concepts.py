"""Concept-term trends: how many current publications carry each extracted concept per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.dates import month_label, parse_date


def concept_trends(current: DataFrame) -> DataFrame:
    """``month``, ``concept`` and ``publications``: distinct current publications per month and concept.

    A concept listed twice in one record counts once for it; null concepts and
    publications without a readable date are left out. Common concepts are hot keys,
    so the count is a partial aggregate combined before the shuffle.
    """
    terms = current.select(
        "id",
        F.trunc(parse_date(F.col("date")), "MM").alias("month_start"),
        F.explode(F.array_distinct(F.col("concepts.concept"))).alias("concept"),
    )
    return (
        terms.where(F.col("month_start").isNotNull() & F.col("concept").isNotNull())
        .groupBy("month_start", "concept")
        .agg(F.count(F.lit(1)).alias("publications"))
        .select(month_label("month_start").alias("month"), "concept", "publications")
    )
