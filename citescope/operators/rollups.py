"""Site, country and topic rollups: pair counts, top attention score and citations.

Rows are (publication, organization) pairs, so a paper with three organizations
counts three times and its citations add three times. Each rollup keeps only rows
whose group keys are all non-null. All aggregates are partial (map-side) aggregates,
so a hot organization or country is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SITE_KEYS = ("name", "latitude", "longitude", "country_code", "country")
COUNTRY_KEYS = ("country_code", "country")


def _keys_present(keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _score():
    s = F.col("score")
    return F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(s)


def summed_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: publications = non-null pubids, altmetrics_score = max score, times_cited = sum (0 if none)."""
    return (
        df.where(_keys_present(keys))
        .groupBy(*keys)
        .agg(
            F.count("pubid").alias("publications"),
            F.max(_score()).alias("altmetrics_score"),
            F.coalesce(F.sum("times_cited"), F.lit(0)).cast("bigint").alias("times_cited"),
        )
    )


def org_site_metrics(df: DataFrame) -> DataFrame:
    """Per organization site (name, latitude, longitude, country_code, country)."""
    return summed_metrics(df, SITE_KEYS)


def country_metrics(df: DataFrame) -> DataFrame:
    """Per (country_code, country), computed from the rows rather than from site rollups."""
    return summed_metrics(df, COUNTRY_KEYS)


def topic_org_metrics(rows: DataFrame) -> DataFrame:
    """Per organization name: publications, max score and the **mean** of non-null times_cited."""
    return (
        rows.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count("pubid").alias("publications"),
            F.max(_score()).alias("altmetrics_score"),
            F.avg("times_cited").alias("times_cited"),
        )
    )
