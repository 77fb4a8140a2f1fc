"""Whole-corpus rollups computed without unnesting every pair into the registry join.

The registry has one row per organization id, so joining it to the pairs never adds
or removes pairs. Two consequences keep corpus work small and skew-free:

- Series over dates need no registry at all: a publication stands for as many pairs
  as its organization array has elements.
- Rollups over registry attributes (site, country, organization name) aggregate the
  pairs per organization id first, combined map-side, and join the registry to one
  row per id. However many pairs a hot organization has, the join sees it once;
  the per-id partial metrics are then merged per group (counts and sums add,
  maxima take the maximum, means are total over count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.dates import parse_date
from citescope.functions.text import contains_any
from citescope.operators.countries import normalize_country_code
from citescope.operators.rollups import COUNTRY_KEYS, SITE_KEYS
from citescope.operators.topics import SITE_COLUMNS
from citescope.operators import timeseries


def _pairs_of(current: DataFrame) -> F.Column:
    return F.coalesce(F.size("research_orgs"), F.lit(0))


def dated_publications(current: DataFrame) -> DataFrame:
    """Current publications with organizations, dated by the extract's date rule, with their pair count."""
    return current.where(_pairs_of(current) > 0).select(
        F.col("id").alias("pubid"), parse_date(F.col("date")).alias("date"), _pairs_of(current).alias("pairs")
    )


def corpus_cumulative_publications(current: DataFrame) -> DataFrame:
    """Running total of corpus pairs by publication date."""
    return timeseries.cumulative_publications(dated_publications(current), F.col("pairs"))


def corpus_monthly_publications(current: DataFrame) -> DataFrame:
    """Corpus pairs per month with empty months as zero, and the median month."""
    return timeseries.monthly_publications(dated_publications(current), F.col("pairs"))


def metrics_per_org(current: DataFrame, keywords: Sequence[str] | None = None) -> DataFrame:
    """Per non-null organization id: pairs, top score, citation total and the count of cited pairs.

    With ``keywords``, only publications whose title contains one of them count.
    """
    pubs = current if keywords is None else current.where(contains_any(F.col("title.preferred"), list(keywords)))
    s = F.col("altmetrics.score")
    pairs = pubs.select(
        F.explode("research_orgs").alias("org_id"),
        F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(s).alias("score"),
        F.col("metrics.times_cited").alias("times_cited"),
    )
    return (
        pairs.where(F.col("org_id").isNotNull())
        .groupBy("org_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("score").alias("_max"),
            F.sum("times_cited").alias("_sum"),
            F.count("times_cited").alias("_cited"),
        )
    )


def _located(per_org: DataFrame, orgs: DataFrame, iso: DataFrame) -> DataFrame:
    registry = orgs.select(
        F.col("id").alias("org_id"),
        "name",
        *[F.col(f"address.{c}").alias(c) for c in ("latitude", "longitude", "country_code", "country")],
    )
    return normalize_country_code(per_org.join(registry, "org_id", "inner"), iso, "country_code")


def _merged(per_org: DataFrame, keys: Sequence[str]) -> DataFrame:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return per_org.where(present).groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("publications"),
        F.max("_max").alias("altmetrics_score"),
        F.coalesce(F.sum("_sum"), F.lit(0)).cast("bigint").alias("times_cited"),
    )


def corpus_site_metrics(current: DataFrame, orgs: DataFrame, iso: DataFrame) -> DataFrame:
    """Per organization site of the corpus: pairs, top score and total citations."""
    return _merged(_located(metrics_per_org(current), orgs, iso), SITE_KEYS)


def corpus_country_metrics(current: DataFrame, orgs: DataFrame, iso: DataFrame) -> DataFrame:
    """Per (alpha-3 code, country) of the corpus: pairs, top score and total citations."""
    return _merged(_located(metrics_per_org(current), orgs, iso), COUNTRY_KEYS)


def corpus_topic_org_metrics(current: DataFrame, orgs: DataFrame, iso: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per organization name over the corpus topic pairs: pairs, top score and mean citations."""
    located = _located(metrics_per_org(current, keywords), orgs, iso).where(F.col("name").isNotNull())
    cited = F.sum("_cited")
    return located.groupBy("name").agg(
        F.sum("_n").cast("bigint").alias("publications"),
        F.max("_max").alias("altmetrics_score"),
        F.when(cited > 0, F.sum("_sum") / cited).alias("times_cited"),
    )


def corpus_topic_sites(current: DataFrame, orgs: DataFrame, iso: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Every distinct topic site with its organization name's corpus topic metrics.

    Per-id partials are merged per site, then a window over the name adds up the
    name's sites, so two sites sharing a name both carry the combined totals.
    """
    located = _located(metrics_per_org(current, keywords), orgs, iso).where(F.col("name").isNotNull())
    sites = located.groupBy(*SITE_COLUMNS).agg(
        F.sum("_n").alias("_n"), F.max("_max").alias("_max"), F.sum("_sum").alias("_sum"), F.sum("_cited").alias("_cited")
    )
    by_name = Window.partitionBy("name")
    cited = F.sum("_cited").over(by_name)
    return sites.select(
        *SITE_COLUMNS,
        F.sum("_n").over(by_name).cast("bigint").alias("publications"),
        F.max("_max").over(by_name).alias("altmetrics_score"),
        F.when(cited > 0, F.sum("_sum").over(by_name) / cited).alias("times_cited"),
    )


def publisher_metrics(current: DataFrame) -> DataFrame:
    """Per publisher: pairs, top attention score and total citations, each publication weighted by its pairs."""
    pairs, score = F.size("research_orgs"), F.col("altmetrics.score")
    return (
        current.where((pairs > 0) & F.col("publisher.name").isNotNull())
        .groupBy(F.col("publisher.name").alias("publisher"))
        .agg(
            F.sum(pairs).cast("bigint").alias("publications"),
            F.max(F.when(~F.isnan(score), score)).alias("altmetrics_score"),
            F.coalesce(F.sum(pairs * F.col("metrics.times_cited")), F.lit(0)).cast("bigint").alias("times_cited"),
        )
    )
