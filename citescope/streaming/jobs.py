"""Stream jobs over the tables of one folder: each reads its table as a stream and returns what it maintains.

Every call works in a fresh folder; a deployment passes its own folders to the functions in
``current``, ``corpus`` and ``ingest`` and so resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citescope.plans.jobs import country_codes, organizations
from citescope.storage import fresh_dir
from citescope.streaming import corpus, current, ingest, live


def _landing(data_dir: str, name: str) -> str:
    """Where a table's files land. As a pattern it stands for one file as well as for a folder of many."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def current_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of each publication, maintained from the feed."""
    work = fresh_dir(spark, "stream_current")
    return current.run_current_publications(spark, _landing(data_dir, "publications"), f"{work}/table", f"{work}/checkpoint")


def live_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of each publication, looked up in the stream's state instead of stored tables."""
    work = fresh_dir(spark, "stream_live")
    return live.run_live_publications(spark, _landing(data_dir, "publications"), f"{work}/table", f"{work}/checkpoint")


def corpus_monthly_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pair counts of the corpus, maintained from the feed."""
    work = fresh_dir(spark, "stream_monthly")
    return corpus.run_corpus_monthly_publications(spark, _landing(data_dir, "publications"), work, f"{work}/checkpoint")


def corpus_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts, top score and citations per country, maintained from the feed."""
    work = fresh_dir(spark, "stream_country")
    orgs, iso = organizations(spark, data_dir), country_codes(spark, data_dir)
    return corpus.run_corpus_country_metrics(spark, _landing(data_dir, "publications"), orgs, iso, work, f"{work}/checkpoint")


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared extract, ingested from the stream of extract lines."""
    work = fresh_dir(spark, "stream_ingest")
    ingest.run_export_ingest(spark, _landing(data_dir, "extract_export"), country_codes(spark, data_dir), work, f"{work}/checkpoint")
    return ingest.prepared_table(spark, work)


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the extract lines that arrived and write the dashboard reports; one row per table."""
    work = fresh_dir(spark, "incremental")
    return ingest.refresh_reports_incrementally(
        spark, _landing(data_dir, "extract_export"), country_codes(spark, data_dir), work, f"{work}/checkpoint"
    )
