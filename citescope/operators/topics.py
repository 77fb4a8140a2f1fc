"""Keyword topic analysis: topic rows, the per-organization leaderboard and its map points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.metrics import resolve_metric
from citescope.functions.text import VACCINE_KEYWORDS, contains_any
from citescope.operators.rollups import topic_org_metrics

SITE_COLUMNS = ("name", "latitude", "longitude", "country")


def filter_keywords(df: DataFrame, keywords: Sequence[str] = VACCINE_KEYWORDS, column: str = "preferred") -> DataFrame:
    """Rows whose ``column`` contains any keyword (literal, case-sensitive); null text never matches."""
    return df.where(contains_any(F.col(column), list(keywords)))


def topic_site_metrics(rows: DataFrame) -> DataFrame:
    """One row per distinct (name, latitude, longitude, country) site of the topic rows.

    Each site carries its organization name's metrics over all of that name's topic
    rows, so two sites sharing a name show the combined totals. Rows are aggregated
    per site first; the per-name totals then come from a window over those few site
    rows, so the raw rows are shuffled once and no join is needed.
    """
    s = F.col("score")
    sites = (
        rows.where(F.col("name").isNotNull())
        .groupBy(*SITE_COLUMNS)
        .agg(
            F.count("pubid").alias("_n"),
            F.max(F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(s)).alias("_max"),
            F.sum("times_cited").alias("_sum"),
            F.count("times_cited").alias("_cnt"),
        )
    )
    by_name = Window.partitionBy("name")
    cited = F.sum("_cnt").over(by_name)
    return sites.select(
        *SITE_COLUMNS,
        F.sum("_n").over(by_name).cast("bigint").alias("publications"),
        F.max("_max").over(by_name).alias("altmetrics_score"),
        F.when(cited > 0, F.sum("_sum").over(by_name) / cited).alias("times_cited"),
    )


def topic_map_points(rows: DataFrame, metric: str = "publications") -> DataFrame:
    """Map points of every topic site: name, latitude, longitude, country and the name's metric."""
    m = resolve_metric(metric)
    return topic_site_metrics(rows).select(*SITE_COLUMNS, m)


__all__ = ["filter_keywords", "topic_org_metrics", "topic_site_metrics", "topic_map_points"]
