"""Refresh entry points: write every dashboard report as its own table.

Each refresh reads its input once into a written table (the prepared extract or the
prepared pair table) and computes every report from that table, so the parse or the
corpus build is not repeated per report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.functions.metrics import resolve_metric
from citescope.operators import current as current_ops
from citescope.operators import extract as extract_ops
from citescope.operators.affiliations import frequent_org_ids
from citescope.operators.prepare import prepare_extract
from citescope.operators.rollups import org_site_metrics
from citescope.plans import reports
from citescope.plans.ingest import PREPARED, ingest_extract_lines
from citescope.storage import read_table, write_table

REPORT_COUNTS_SCHEMA = "report string, rows bigint"
# What places a value of a selectable view on the map.
VIEW_COLUMNS = {"name": "string", "latitude": "double", "longitude": "double", "country_code": "string", "country": "string"}


def dashboard_reports(metric: str) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The seven dashboard reports over prepared extract rows, with the given metric."""
    m = resolve_metric(metric)
    return {
        "cumulative_publications": reports.cumulative_publications,
        "monthly_publications": reports.monthly_publications,
        "topic_leaderboard": lambda df: reports.topic_leaderboard(df, m),
        "topic_map_points": lambda df: reports.topic_map_points(df, m),
        "org_map_points": lambda df: reports.org_map_points(df, m),
        "country_choropleth": lambda df: reports.country_choropleth(df, m),
        "country_leaderboard": lambda df: reports.country_leaderboard(df, m),
    }


def corpus_reports() -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The six whole-corpus reports over the prepared pair table."""
    return {
        "corpus_cumulative_publications": reports.cumulative_publications,
        "corpus_monthly_publications": reports.monthly_publications,
        "corpus_topic_leaderboard": lambda df: reports.topic_leaderboard(df, "publications"),
        "corpus_topic_map_points": lambda df: reports.topic_map_points(df, "publications"),
        "corpus_org_site_metrics": org_site_metrics,
        "corpus_country_leaderboard": lambda df: reports.country_leaderboard(df, "publications"),
    }


def write_reports(
    spark: SparkSession,
    base: DataFrame,
    base_name: str,
    builders: dict[str, Callable[[DataFrame], DataFrame]],
    out_dir: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write each report of ``base`` to ``out_dir/<name>``; return (report, rows) per written table."""
    counts = [(base_name, base.count())]
    for name, build in builders.items():
        path = f"{out_dir}/{name}"
        write_table(build(base), path, mode)
        counts.append((name, read_table(spark, path).count()))
    return spark.createDataFrame(counts, REPORT_COUNTS_SCHEMA)


def refresh_dashboard_reports(
    spark: SparkSession, lines: DataFrame, iso: DataFrame, out_dir: str, metric: str = "publications"
) -> DataFrame:
    """Parse, quarantine and prepare extract lines, then write the seven dashboard reports."""
    builders = dashboard_reports(metric)
    paths = ingest_extract_lines(spark, lines, iso, out_dir)
    prepared = read_table(spark, paths["prepared"])
    return write_reports(spark, prepared, PREPARED, builders, out_dir)


def write_selection(
    spark: SparkSession, lines: DataFrame, iso: DataFrame, out_dir: str,
    keywords: Sequence[str], topic_metric: str, organization_metric: str, country_metric: str,
) -> DataFrame:
    """Write the dashboard's three selectable views for the chosen keywords and metrics, each as a table.

    Returns the rows of all three, with the view's name and the chosen metric as ``value``. An unknown
    metric is rejected before anything is written.
    """
    topic, organization, country = (resolve_metric(m) for m in (topic_metric, organization_metric, country_metric))
    prepared = read_table(spark, ingest_extract_lines(spark, lines, iso, out_dir)["prepared"])
    views = {
        "topic": (reports.topic_map_points(prepared, topic, keywords), topic),
        "organizations": (reports.org_map_points(prepared, organization), organization),
        "countries": (reports.country_choropleth(prepared, country), country),
    }
    written = []
    for view, (rows, metric) in views.items():
        missing = [F.lit(None).cast(kind).alias(c) for c, kind in VIEW_COLUMNS.items() if c not in rows.columns]
        shaped = rows.select("*", *missing).select(F.lit(view).alias("view"), *VIEW_COLUMNS, F.col(metric).cast("double").alias("value"))
        write_table(shaped, f"{out_dir}/{view}")
        written.append(read_table(spark, f"{out_dir}/{view}"))
    return reduce(DataFrame.unionByName, written)


def refresh_corpus_reports(
    spark: SparkSession, pubs: DataFrame, orgs: DataFrame, iso: DataFrame, out_dir: str
) -> DataFrame:
    """Build and write the prepared whole-corpus pair table, then write the six corpus reports."""
    hot = frequent_org_ids(pubs)
    full = prepare_extract(extract_ops.build_full_extract(current_ops.current_publications(pubs), orgs, hot), iso)
    full_path = f"{out_dir}/full_extract"
    write_table(full, full_path)
    return write_reports(spark, read_table(spark, full_path), "full_extract", corpus_reports(), out_dir)
