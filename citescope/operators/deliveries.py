"""How the publication feed arrives: re-deliveries per publication and publications that come late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions.dates import month_label, names_month, parse_date


def redelivery_report(pubs: DataFrame) -> DataFrame:
    """Per publication id: deliveries, versions, and citations and score of the first and the current one.

    Rows equal in id and ``ingested_at`` are copies: they count as deliveries but as one version.
    A change is null where either value is; a NaN score counts as missing.
    """
    score = F.col("altmetrics.score")
    facts = F.struct(
        "ingested_at", F.col("metrics.times_cited").alias("times_cited"), F.when(~F.isnan(score), score).alias("score")
    )
    # Copies are collapsed first, so an id delivered very often is counted before the shuffle.
    versions = pubs.groupBy("id", "ingested_at").agg(F.count("*").alias("copies"), F.min(facts).alias("facts"))
    ends = versions.groupBy("id").agg(
        F.sum("copies").alias("deliveries"), F.count("*").alias("versions"),
        F.min("facts").alias("first"), F.max("facts").alias("last"),
    )
    return ends.select(
        "id", "deliveries", "versions",
        F.col("first.ingested_at").alias("first_ingested_at"), F.col("last.ingested_at").alias("ingested_at"),
        F.col("first.times_cited").alias("first_times_cited"), F.col("last.times_cited").alias("times_cited"),
        (F.col("last.times_cited") - F.col("first.times_cited")).alias("times_cited_change"),
        F.col("first.score").alias("first_score"), F.col("last.score").alias("score"),
        (F.col("last.score") - F.col("first.score")).alias("score_change"),
    )


def months_of(month: Column) -> Column:
    """A month as a number that rises by one from month to month."""
    return F.year(month) * 12 + F.month(month)


def first_deliveries(pubs: DataFrame) -> DataFrame:
    """When each publication first arrived, and the months of arrival and of its date: (ingested_at, arrived, dated).

    ``dated`` is null where the date of that delivery names no month.
    """
    first = pubs.groupBy("id").agg(F.min(F.struct("ingested_at", "date")).alias("first")).select("first.*")
    arrival = F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone()))
    return first.select(
        "ingested_at", F.trunc(arrival, "MM").alias("arrived"), F.when(names_month(F.col("date")), F.trunc(parse_date(F.col("date")), "MM")).alias("dated")
    )


def late_arrivals(pubs: DataFrame) -> DataFrame:
    """Publications per month of arrival and month of publication, where the arrival is the later.

    A publication counts once, by its first delivery; one whose date names no month is left out.
    ``published`` is the number of all publications of that month, whenever they arrived.
    """
    # One row per pair of months from here on.
    counts = first_deliveries(pubs).where("dated is not null").groupBy("arrived", "dated").agg(F.count("*").alias("publications"))
    published = F.sum("publications").over(Window.partitionBy("dated")).alias("published")
    return counts.select("arrived", "dated", "publications", published).where("arrived > dated").select(
        month_label("arrived").alias("arrival_month"), month_label("dated").alias("publication_month"),
        (months_of(F.col("arrived")) - months_of(F.col("dated"))).cast("int").alias("months_late"), "publications", "published",
    )
