"""Whole-corpus monthly and country reports maintained while publications stream in.

Every micro-batch merges its deliveries into the current-publications table. What the merge
changed, new records counted as +1 and the ones they replace as -1, is summed and
appended as the batch's share of the totals, once per batch id. A report adds up the shares, so
it is current after every batch and a re-delivery takes back its earlier pairs.

Country totals are kept per score: only so can a maximum fall when the version holding it
is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citescope.functions.dates import month_label, parse_date
from citescope.operators.countries import normalize_country_code
from citescope.operators.timeseries import fill_months, with_monthly_median
from citescope.plans.current_table import changes_of, merge_into_current
from citescope.storage import complete_parts, read_parts, read_table, write_part
from citescope.streaming.feeds import publication_stream, run_until_caught_up


def maintain_totals(
    spark: SparkSession, stream: DataFrame, work_dir: str, checkpoint: str, name: str, schema: str,
    share_of: Callable[[DataFrame], DataFrame], report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run the feed stream until caught up; return the report as the last batch wrote it.

    ``share_of(changes)`` is what a batch adds to the totals, ``report(shares)`` the table made of all of them. It has a
    row per month or country, so each batch writes it whole.
    """
    table, shares, reports = (f"{work_dir}/{part}" for part in ("current_publications", "shares", "report"))

    def current_report() -> DataFrame:
        return report(read_parts(spark, list(complete_parts(spark, shares).values()), schema))

    def apply(batch: DataFrame, epoch: int) -> None:
        merge_into_current(spark, batch, table, str(epoch))
        write_part(share_of(changes_of(spark, table, str(epoch))), shares, str(epoch))
        write_part(current_report(), reports, str(epoch))

    run_until_caught_up(stream, apply, checkpoint, name)
    written = complete_parts(spark, reports)
    return read_table(spark, written[max(written, key=int)]) if written else current_report()


# ---- monthly pair counts -----------------------------------------------------------------------

MONTH_SHARE = "month_start date, pairs bigint"


def monthly_share(changes: DataFrame) -> DataFrame:
    """Signed pair counts per month of the changed records; the registry join never changes pair counts."""
    return add_months(
        changes.where(F.size("research_orgs") > 0)
        .select(
            F.trunc(parse_date(F.col("date")), "MM").alias("month_start"),
            (F.col("sign") * F.size("research_orgs")).cast("bigint").alias("pairs"),
        )
        .where(F.col("month_start").isNotNull())
    )


def add_months(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month_start").agg(F.sum("pairs").cast("bigint").alias("pairs"))


def monthly_report(shares: DataFrame) -> DataFrame:
    """Pair counts per month, from the first to the last one holding pairs, empty ones as zero."""
    held = add_months(shares).where(F.col("pairs") > 0).withColumnRenamed("pairs", "publications")
    return with_monthly_median(fill_months(held)).select(
        month_label("month_start").alias("month"), "publications", "median_publications"
    )


def run_corpus_monthly_publications(
    spark: SparkSession, landing: str, work_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly pair counts of the current corpus, revised as late and re-delivered records stream in."""
    stream = publication_stream(spark, landing, max_files_per_trigger)
    return maintain_totals(
        spark, stream, work_dir, checkpoint, "corpus_monthly_publications", MONTH_SHARE, monthly_share, monthly_report
    )


# ---- per-country metrics -----------------------------------------------------------------------

COUNTRY_SHARE = "country_code string, country string, score double, pairs bigint, times_cited bigint"


def _sums() -> list:
    return [F.sum(c).cast("bigint").alias(c) for c in ("pairs", "times_cited")]


def country_share(changes: DataFrame, orgs: DataFrame, iso: DataFrame) -> DataFrame:
    """Signed pair counts and citations per (alpha-3 code, country, score) of the changed records.

    Changed pairs are summed per (organization id, score) before the registry join, so
    the join sees each organization once per distinct score, however many pairs it has.
    """
    s = F.col("altmetrics.score")
    pairs = changes.select(
        F.col("sign").cast("bigint").alias("pairs"),
        F.explode("research_orgs").alias("org_id"),
        (F.col("sign") * F.coalesce("metrics.times_cited", F.lit(0))).alias("times_cited"),
        F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(s).alias("score"),
    )
    per_org = pairs.where(F.col("org_id").isNotNull()).groupBy("org_id", "score").agg(*_sums())
    registry = orgs.select(
        F.col("id").alias("org_id"),
        F.col("address.country").alias("country"),
        F.col("address.country_code").alias("country_code"),
    )
    coded = normalize_country_code(per_org.join(registry, "org_id", "inner"), iso, "country_code")
    known = coded.where(F.col("country_code").isNotNull() & F.col("country").isNotNull())
    return known.groupBy("country_code", "country", "score").agg(*_sums())


def country_report(shares: DataFrame) -> DataFrame:
    """Pairs, top score and citations per country."""
    held = shares.groupBy("country_code", "country", "score").agg(*_sums()).where(F.col("pairs") > 0)
    return held.groupBy("country_code", "country").agg(
        F.sum("pairs").cast("bigint").alias("publications"),
        F.max("score").alias("altmetrics_score"),
        F.sum("times_cited").cast("bigint").alias("times_cited"),
    )


def run_corpus_country_metrics(
    spark: SparkSession, landing: str, orgs: DataFrame, iso: DataFrame, work_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-country pair counts, top score and total citations of the current corpus, kept current."""
    stream = publication_stream(spark, landing, max_files_per_trigger)
    return maintain_totals(
        spark, stream, work_dir, checkpoint, "corpus_country_metrics", COUNTRY_SHARE,
        lambda changes: country_share(changes, orgs, iso), country_report,
    )
