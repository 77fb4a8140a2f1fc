"""The dashboard reports, each a DataFrame over prepared pair rows.

Prepared rows carry ``pubid, date (DATE), name, latitude, longitude, country,
country_code (alpha-3), score, times_cited, preferred``; both the parsed extract
and the whole-corpus pair table can be prepared into that shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.metrics import resolve_metric
from citescope.functions.text import VACCINE_KEYWORDS
from citescope.operators import rollups, timeseries, topics
from citescope.operators.ordering import top_rows, with_position
from citescope.operators.projections import format_metrics, select_metric

METRIC_COLUMNS = ("publications", "altmetrics_score", "times_cited")


def _by_metric(metric: str, keys: Sequence[str]):
    return [F.col(metric).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]


def cumulative_publications(prepared: DataFrame) -> DataFrame:
    """``date, cumulative_publications``: pairs with a pubid dated on or before each date."""
    return timeseries.cumulative_publications(prepared)


def monthly_publications(prepared: DataFrame) -> DataFrame:
    """``month, publications, median_publications`` with empty months as zero."""
    return timeseries.monthly_publications(prepared)


def topic_leaderboard(
    prepared: DataFrame, metric: str = "publications", keywords: Sequence[str] = VACCINE_KEYWORDS
) -> DataFrame:
    """Organizations publishing on the keywords, numbered by ``metric`` descending, then name."""
    m = resolve_metric(metric)
    board = rollups.topic_org_metrics(topics.filter_keywords(prepared, keywords))
    return with_position(board.select("name", *METRIC_COLUMNS), _by_metric(m, ["name"]))


def topic_leaderboard_display(
    prepared: DataFrame, metric: str = "publications", keywords: Sequence[str] = VACCINE_KEYWORDS
) -> DataFrame:
    """The topic leaderboard with metrics rendered as text: counts and citations with 0 decimals, score with 1."""
    return format_metrics(topic_leaderboard(prepared, metric, keywords))


def topic_map_points(
    prepared: DataFrame, metric: str = "publications", keywords: Sequence[str] = VACCINE_KEYWORDS
) -> DataFrame:
    """Every site of every topic organization, sized by the organization's metric."""
    return topics.topic_map_points(topics.filter_keywords(prepared, keywords), metric)


def org_map_points(prepared: DataFrame, metric: str = "publications") -> DataFrame:
    """One point per organization site: name, latitude, longitude, country and the site's metric."""
    return select_metric(rollups.org_site_metrics(prepared), ["name", "latitude", "longitude", "country"], metric)


def top_sites_preview(prepared: DataFrame, n: int = 5) -> DataFrame:
    """The n sites with the most publications, then by the site keys ascending."""
    sites = rollups.org_site_metrics(prepared)
    order = _by_metric("publications", list(rollups.SITE_KEYS))
    return top_rows(sites, order, n)


def country_choropleth(prepared: DataFrame, metric: str = "publications") -> DataFrame:
    """``country_code`` (alpha-3), ``country`` and the chosen metric per country."""
    return select_metric(rollups.country_metrics(prepared), ["country_code", "country"], metric)


def country_leaderboard(prepared: DataFrame, metric: str = "publications") -> DataFrame:
    """Countries with all three metrics, numbered by ``metric`` descending, then code and name."""
    m = resolve_metric(metric)
    board = rollups.country_metrics(prepared).select("country_code", "country", *METRIC_COLUMNS)
    return with_position(board, _by_metric(m, ["country_code", "country"]))


def leaderboard_of(board: DataFrame, metric: str, keys: Sequence[str]) -> DataFrame:
    """Number the rows of a metrics table by ``metric`` descending, then ``keys`` ascending."""
    m = resolve_metric(metric)
    return with_position(board.select(*keys, *METRIC_COLUMNS), _by_metric(m, list(keys)))
