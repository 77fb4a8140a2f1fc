"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

The folder holds ``publications``, ``organizations``, ``country_codes`` and
``extract_export`` as Parquet tables named ``<table>.parquet``. Jobs that write
tables put them in a fresh folder under the session's checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope import schemas
from citescope.functions.dates import parse_date
from citescope.functions.text import VACCINE_KEYWORDS
from citescope.operators import (
    affiliations, board_history, bursts, collaborations, completeness, concepts, countries, deliveries, distinct_counts, history, impact,
    influence, map_tiles as tiles, org_profiles, preprints, profile, repairs, rollups, timeseries, title_search, topics, validation,
)
from citescope.operators import corpus as corpus_ops
from citescope.operators import current as current_ops
from citescope.operators import extract as extract_ops
from citescope.operators.prepare import prepare_extract as prepare_rows
from citescope.plans import current_table, reports
from citescope.plans.ingest import ingest_extract_lines
from citescope.plans.publish import publish_strict_extract as publish_strictly
from citescope.plans.refresh import refresh_corpus_reports, refresh_dashboard_reports, write_selection
from citescope.sources import jsonl, tables
from citescope.storage import fresh_dir, read_table, write_table

# Keywords of the example custom topic.
CUSTOM_KEYWORDS = ("wastewater", "surveillance")
# Changes of the extract are reported since this moment unless the caller names another.
CHANGES_SINCE = datetime(2022, 1, 1, tzinfo=timezone.utc)
# Months are estimated from what had arrived by then.
KNOWN_UNTIL = datetime(2022, 1, 1, tzinfo=timezone.utc)
# Days of the example period, both included.
PERIOD = (date(2020, 3, 15), date(2021, 6, 30))
SEARCH_TEXT = "Vaccine hesitancy"


def table_path(data_dir: str, name: str) -> str:
    """Path of source table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# ---- inputs ------------------------------------------------------------------------------------

def publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw publication feed."""
    return tables.scan_publications(spark, table_path(data_dir, "publications"))


def organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The organization registry."""
    return tables.scan_organizations(spark, table_path(data_dir, "organizations"))


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ISO 3166-1 lookup."""
    return tables.scan_country_codes(spark, table_path(data_dir, "country_codes"))


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lines of the JSON-lines extract files."""
    return tables.scan_extract_lines(spark, table_path(data_dir, "extract_export"))


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of each publication id, lazily."""
    return current_ops.current_publications(publications(spark, data_dir))


def parsed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed extract lines with the extract schema, keyed by line_id."""
    return jsonl.parse_extract_lines(extract_lines(spark, data_dir))


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared extract, lazily: parsed lines renamed, dated and with alpha-3 codes."""
    return prepare_rows(parsed_extract(spark, data_dir), country_codes(spark, data_dir))


def full_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of the current corpus with flattened fields; frequent organizations are joined apart."""
    hot = affiliations.frequent_org_ids(publications(spark, data_dir))
    return extract_ops.build_full_extract(current_records(spark, data_dir), organizations(spark, data_dir), hot)


def corpus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole-corpus pair table prepared like the extract (dates, month, alpha-3 codes)."""
    return prepare_rows(full_extract(spark, data_dir), country_codes(spark, data_dir))


def _written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(spark, label)
    write_table(df, path)
    return read_table(spark, path).select(*df.columns)


# ---- publication feed and pair extract ----------------------------------------------------------

def current_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current-publications table (one row per id, latest delivery) and return it."""
    path = fresh_dir(spark, "current_publications")
    current_table.merge_into_current(spark, publications(spark, data_dir), path)
    return current_table.read_current(spark, path)


def build_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 10,000-pair dashboard extract, save it as JSON lines and return the saved rows."""
    ext = extract_ops.build_extract_from_feed(publications(spark, data_dir), organizations(spark, data_dir), 10_000)
    path = fresh_dir(spark, "extract_jsonl")
    jsonl.sink_extract_jsonl(ext, path)
    return jsonl.scan_extract_jsonl(spark, path)


def build_full_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole-corpus pair table and return it."""
    return _written(spark, full_extract(spark, data_dir), "full_extract")


def export_extract_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the extract through JSON-lines files in a fresh folder."""
    ext = extract_ops.build_extract_from_feed(publications(spark, data_dir), organizations(spark, data_dir), 10_000)
    path = fresh_dir(spark, "export_jsonl")
    jsonl.sink_extract_jsonl(ext, path, mode="errorifexists")
    return jsonl.scan_extract_jsonl(spark, path)


def explode_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pubid, org_id) for every element of every current publication's organization array."""
    return affiliations.affiliation_pairs(current_records(spark, data_dir))


def unmatched_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization ids cited by current publications but missing from the registry."""
    return affiliations.unmatched_affiliations(current_records(spark, data_dir), organizations(spark, data_dir))


def invalid_publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return current publications whose date text is not a readable calendar date."""
    return _written(spark, validation.invalid_publication_dates(current_records(spark, data_dir)), "invalid_dates")


def unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry organizations whose country code is missing or has no alpha-3 equivalent."""
    return countries.unknown_country_codes(organizations(spark, data_dir), country_codes(spark, data_dir))


def country_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry organizations whose country text differs from the lookup name of their code."""
    return countries.country_name_mismatches(organizations(spark, data_dir), country_codes(spark, data_dir))


def country_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alpha-3 codes proposed from country names for organizations with a missing or unknown code."""
    return countries.country_code_repairs(organizations(spark, data_dir), country_codes(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per publication and how its citations and score changed between the first and the current."""
    return deliveries.redelivery_report(publications(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publications that first arrived months after their date, per month of arrival and publication."""
    return deliveries.late_arrivals(publications(spark, data_dir))


def organization_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The h-index of every organization that current publications name."""
    return impact.organization_h_index(current_records(spark, data_dir), organizations(spark, data_dir))


def country_relative_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations of each country's publications relative to others of the same year and type."""
    cited = current_records(spark, data_dir).select("id", "year", "type", "metrics.times_cited", "research_orgs")
    hot = affiliations.frequent_org_ids(publications(spark, data_dir))
    return impact.country_relative_impact(
        _written(spark, cited, "cited"), organizations(spark, data_dir), country_codes(spark, data_dir), hot
    )


def organization_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint publications of every two organizations of the current corpus."""
    return collaborations.organization_collaborations(current_records(spark, data_dir), organizations(spark, data_dir))


def affiliations_as_of_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every pair with the organization's name and site on the publication's date."""
    current = current_records(spark, data_dir).withColumn("date", parse_date("date"))
    pairs = current.select(F.col("id").alias("pubid"), F.explode("research_orgs").alias("org_id"), "date")
    versions = tables.scan_organization_history(spark, table_path(data_dir, "organization_history"))
    return _written(spark, history.affiliations_as_of(_written(spark, pairs, "dated_pairs"), versions), "affiliations_as_of")


def extract_changes(spark: SparkSession, data_dir: str, cutoff: datetime = CHANGES_SINCE) -> DataFrame:
    """Pairs that entered or left the 10,000-pair extract, or changed score, since ``cutoff``."""
    return extract_ops.extract_changes(publications(spark, data_dir), cutoff)


def expected_final_months(spark: SparkSession, data_dir: str, cutoff: datetime = KNOWN_UNTIL) -> DataFrame:
    """Publications per month known at ``cutoff``, expected in the end, and arrived by now."""
    return completeness.expected_final_months(publications(spark, data_dir), cutoff)


def publications_in_period(
    spark: SparkSession, data_dir: str, first: date = PERIOD[0], last: date = PERIOD[1], countries: list[str] | None = None
) -> DataFrame:
    """Write the daily sketches, then count the different publications of a period per country and in all from them."""
    hot = affiliations.frequent_org_ids(publications(spark, data_dir))
    daily = distinct_counts.daily_country_sketches(
        current_records(spark, data_dir), organizations(spark, data_dir), country_codes(spark, data_dir), hot
    )
    # In order of the day, so that a period reads few files.
    return distinct_counts.publications_in_period(_written(spark, daily.sort("date"), "daily_sketches"), first, last, countries)


def topic_search(spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT, n: int = 100) -> DataFrame:
    """Write the title index and return the ``n`` publications most relevant for a search text."""
    path = fresh_dir(spark, "title_index")
    title_search.write_title_index(current_records(spark, data_dir), path)
    return title_search.search_titles(spark, path, text, n)


def concept_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which concepts were named far more often than usual."""
    return bursts.concept_bursts(current_records(spark, data_dir))


def organization_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of organizations in the network of joint publications."""
    return influence.organization_influence(organization_collaborations(spark, data_dir), organizations(spark, data_dir))


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the map cells of all zoom levels with the organization sites in them."""
    return _written(spark, tiles.map_tiles(corpus_org_site_metrics(spark, data_dir)), "map_tiles")


def country_leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the corpus country leaderboard as it stood at the end of every month."""
    versions = tables.scan_organization_history(spark, table_path(data_dir, "organization_history"))
    board = board_history.country_leaderboard_history(publications(spark, data_dir), versions, country_codes(spark, data_dir))
    return _written(spark, board, "country_leaderboard_history")


def organization_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the profile of every organization that current publications name."""
    columns = ["id", "research_orgs", "concepts", "metrics", "altmetrics"]
    current = _written(spark, current_records(spark, data_dir).select(*columns), "profiled")
    registry = organizations(spark, data_dir)
    joint = _written(spark, collaborations.organization_collaborations(current, registry), "collaborations")
    return _written(spark, org_profiles.organization_profiles(current, joint, registry), "organization_profiles")


def preprint_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprints whose published version is in the corpus too, with that version."""
    return preprints.preprint_versions(_written(spark, current_records(spark, data_dir).select("id", "type", "title"), "titles"))


# ---- extract files ----------------------------------------------------------------------------

def scan_extract_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of the well-formed stored extract lines."""
    return parsed_extract(spark, data_dir)


def affiliation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The organizations behind the extract lines of older files, which have no organization id."""
    lines = extract_lines(spark, data_dir).where(~F.array_contains(F.json_object_keys("line"), "org_id"))
    versions = tables.scan_organization_history(spark, table_path(data_dir, "organization_history"))
    return repairs.affiliation_repairs(jsonl.parse_extract_lines(lines), organizations(spark, data_dir), versions)


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored lines, write the malformed ones to the quarantine table and return it."""
    out = fresh_dir(spark, "quarantine")
    paths = ingest_extract_lines(spark, extract_lines(spark, data_dir), country_codes(spark, data_dir), out)
    return read_table(spark, paths["quarantine"]).select("line_id", "file", "line")


def prepare_extract(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Write the quarantine and the prepared extract table; return the prepared rows.

    With ``strict``, an unreadable date or an unknown country fails the job.
    """
    out = fresh_dir(spark, "prepare")
    paths = ingest_extract_lines(spark, extract_lines(spark, data_dir), country_codes(spark, data_dir), out, strict=strict)
    return read_table(spark, paths["prepared"]).select(*schemas.PREPARED_COLUMNS)


def publish_strict_extract(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """Publish the prepared extract unless a date or country is unreadable; return what fails.

    ``published`` is the folder of the published extract, a fresh one by default.
    """
    out = fresh_dir(spark, "publish")
    return publish_strictly(
        spark, extract_lines(spark, data_dir), country_codes(spark, data_dir), out, published or f"{out}/published"
    )


# ---- extract reports ----------------------------------------------------------------------------

def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pairs with a publication id per publication date."""
    return timeseries.daily_counts(prepared(spark, data_dir))


def cumulative_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of extract pairs by date: the dashboard's cumulative area chart."""
    return reports.cumulative_publications(prepared(spark, data_dir))


def monthly_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pairs per calendar month, empty months as zero, with the median month: the bar chart."""
    return reports.monthly_publications(prepared(spark, data_dir))


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows whose article title mentions vaccine, vaccination or antibody."""
    return topics.filter_keywords(prepared(spark, data_dir)).select("line_id", "pubid", "name", "preferred")


def topic_leaderboard(
    spark: SparkSession, data_dir: str, metric: str = "publications", keywords: Sequence[str] = VACCINE_KEYWORDS
) -> DataFrame:
    """Organizations publishing on vaccines, numbered by pairs: the dashboard's topic table."""
    return reports.topic_leaderboard(prepared(spark, data_dir), metric, keywords)


def topic_leaderboard_by_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vaccine topic leaderboard numbered by mean times cited."""
    return reports.topic_leaderboard(prepared(spark, data_dir), "Times Cited")


def topic_leaderboard_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vaccine topic leaderboard with metrics rendered as display text."""
    return reports.topic_leaderboard_display(prepared(spark, data_dir), "publications")


def topic_leaderboard_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic leaderboard for the keywords wastewater and surveillance."""
    return reports.topic_leaderboard(prepared(spark, data_dir), "publications", CUSTOM_KEYWORDS)


def topic_map_points(
    spark: SparkSession, data_dir: str, metric: str = "publications", keywords: Sequence[str] = VACCINE_KEYWORDS
) -> DataFrame:
    """Every site of every vaccine-topic organization, sized by the name's pairs."""
    return reports.topic_map_points(prepared(spark, data_dir), metric, keywords)


def topic_map_points_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccine-topic sites sized by the organization name's top attention score."""
    return reports.topic_map_points(prepared(spark, data_dir), "Altmetrics Score")


def org_site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization site: pairs, top attention score and total citations."""
    return rollups.org_site_metrics(prepared(spark, data_dir))


def org_map_points(spark: SparkSession, data_dir: str, metric: str = "publications") -> DataFrame:
    """Organization map points sized by pairs: the research-organization bubble map."""
    return reports.org_map_points(prepared(spark, data_dir), metric)


def org_map_points_by_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization map points sized by total times cited."""
    return reports.org_map_points(prepared(spark, data_dir), "Times Cited")


def top_sites_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five organization sites with the most pairs."""
    return reports.top_sites_preview(prepared(spark, data_dir), 5)


def country_choropleth(spark: SparkSession, data_dir: str, metric: str = "publications") -> DataFrame:
    """Pairs per country by alpha-3 code: the choropleth map."""
    return reports.country_choropleth(prepared(spark, data_dir), metric)


def country_choropleth_by_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total times cited per country by alpha-3 code."""
    return reports.country_choropleth(prepared(spark, data_dir), "Times Cited")


def country_leaderboard(spark: SparkSession, data_dir: str, metric: str = "publications") -> DataFrame:
    """Countries numbered by pairs, with top score and total citations: the country table."""
    return reports.country_leaderboard(prepared(spark, data_dir), metric)


def country_leaderboard_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country leaderboard numbered by top attention score."""
    return reports.country_leaderboard(prepared(spark, data_dir), "Altmetrics Score")


def extract_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every prepared-extract column."""
    return profile.null_profile(prepared(spark, data_dir).select(*schemas.PREPARED_COLUMNS))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each numeric extract column."""
    return profile.describe_numeric(prepared(spark, data_dir), schemas.NUMERIC_PREPARED_COLUMNS)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary with sketch-based quartiles for very large extracts."""
    return profile.describe_numeric_approx(prepared(spark, data_dir), schemas.NUMERIC_PREPARED_COLUMNS)


# ---- whole-corpus reports -----------------------------------------------------------------------
# Pairs are aggregated per organization id before the registry join; see operators.corpus.

def corpus_cumulative_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of pairs by date over the whole current corpus."""
    return corpus_ops.corpus_cumulative_publications(current_records(spark, data_dir))


def corpus_monthly_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per month over the whole current corpus, zeros filled, with the median month."""
    return corpus_ops.corpus_monthly_publications(current_records(spark, data_dir))


def corpus_topic_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vaccine topic leaderboard over the whole current corpus."""
    board = corpus_ops.corpus_topic_org_metrics(
        current_records(spark, data_dir), organizations(spark, data_dir), country_codes(spark, data_dir), VACCINE_KEYWORDS
    )
    return reports.leaderboard_of(board, "publications", ["name"])


def corpus_topic_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites of vaccine-topic organizations over the whole current corpus."""
    sites = corpus_ops.corpus_topic_sites(
        current_records(spark, data_dir), organizations(spark, data_dir), country_codes(spark, data_dir), VACCINE_KEYWORDS
    )
    return sites.select("name", "latitude", "longitude", "country", "publications")


def corpus_org_site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization site over the whole current corpus."""
    return corpus_ops.corpus_site_metrics(
        current_records(spark, data_dir), organizations(spark, data_dir), country_codes(spark, data_dir)
    )


def corpus_country_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which countries have the most high-attention research, over the whole current corpus."""
    board = corpus_ops.corpus_country_metrics(
        current_records(spark, data_dir), organizations(spark, data_dir), country_codes(spark, data_dir)
    )
    return reports.leaderboard_of(board, "publications", ["country_code", "country"])


def publisher_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which publishers carry the most pairs of the current corpus, with top score and citations."""
    return reports.leaderboard_of(corpus_ops.publisher_metrics(current_records(spark, data_dir)), "publications", ["publisher"])


def concept_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current publications per month and extracted concept term."""
    return concepts.concept_trends(current_records(spark, data_dir))


# ---- refresh entry points -----------------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the stored extract lines and write every dashboard report; one row per written table."""
    out = fresh_dir(spark, "dashboard")
    return refresh_dashboard_reports(spark, extract_lines(spark, data_dir), country_codes(spark, data_dir), out)


def dashboard_selection(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = VACCINE_KEYWORDS, topic_metric: str = "Times Cited",
    organization_metric: str = "Altmetrics Score", country_metric: str = "Times Cited",
) -> DataFrame:
    """Write the dashboard's selectable views for the caller's keywords and metrics; return their rows."""
    out = fresh_dir(spark, "selection")
    return write_selection(
        spark, extract_lines(spark, data_dir), country_codes(spark, data_dir), out,
        keywords, topic_metric, organization_metric, country_metric,
    )


def corpus_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and prepare the whole-corpus pair table and write every corpus report."""
    out = fresh_dir(spark, "corpus_dashboard")
    return refresh_corpus_reports(
        spark, publications(spark, data_dir), organizations(spark, data_dir), country_codes(spark, data_dir), out
    )
