"""The country leaderboard as it stood at the end of every past month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citescope.operators.current import latest_per_key
from citescope.operators.deliveries import months_of


def _in_force(versions: DataFrame, key: str, last: Column) -> DataFrame:
    """Adds ``until``, the month before the key's next version or ``last``; ``since`` is the version's first month."""
    following = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return versions.withColumn("until", F.coalesce(following - 1, last))


def country_leaderboard_history(pubs: DataFrame, history: DataFrame, iso: DataFrame) -> DataFrame:
    """The whole-corpus country leaderboard at the end of every month from the first delivery to the last.

    Returns month, position, country_code, country, publications, altmetrics_score and times_cited. A month knows
    only what had been delivered by its end, and places organizations where the registry had them on its last day.
    Months are those of UTC.

    A record counts in all months until its next delivery. Records are added up per organization, first and last
    month before they are repeated for the months between, so the repeated rows follow the number of organizations
    and months, not that of publications, and an organization on very many publications is one row a month.
    """
    arrival = months_of(F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone())))
    score = F.col("altmetrics.score")
    delivered = pubs.select(
        "id", "ingested_at", arrival.alias("since"), "research_orgs",
        F.when(~F.isnan(score), score).alias("score"), F.col("metrics.times_cited").alias("times_cited"),
    )
    span = F.broadcast(delivered.agg(F.min("since").alias("first"), F.max("since").alias("last")))

    monthly = latest_per_key(delivered.withColumn("key", F.struct("id", "since")), "key")
    records = _in_force(monthly.crossJoin(span), "id", F.col("last"))
    pairs = records.select("since", "until", "score", "times_cited", F.explode("research_orgs").alias("org_id"))
    merged = [F.sum("n").alias("n"), F.max("score").alias("score"), F.sum("times_cited").alias("times_cited")]
    stays = pairs.where("org_id is not null").withColumn("n", F.lit(1)).groupBy("org_id", "since", "until").agg(*merged)
    per_month = stays.withColumn("month", F.explode(F.sequence("since", "until"))).groupBy("org_id", "month").agg(*merged)

    # Of several versions that start in one month, the last holds on the month's last day.
    versions = history.select(F.struct("id", months_of(F.col("valid_from")).alias("since")).alias("key"), "valid_from", "address")
    versions = latest_per_key(versions, "key", "valid_from").select("key.*", "address.country", "address.country_code").crossJoin(span)
    placed = _in_force(versions, "id", F.col("last")).where("until >= first and since <= last").join(
        F.broadcast(iso.select("alpha2", "alpha3")), F.col("country_code") == F.col("alpha2")
    )
    months = F.sequence(F.greatest("since", "first"), F.least("until", "last"))
    sites = placed.where("country is not null and alpha3 is not null").select(
        F.col("id").alias("org_id"), F.explode(months).alias("month"), F.col("alpha3").alias("country_code"), "country"
    )
    board = per_month.join(sites, ["org_id", "month"]).groupBy("month", "country_code", "country").agg(*merged)
    order = Window.partitionBy("month").orderBy(F.col("n").desc(), "country_code", "country")
    name = F.date_format(F.make_date(F.expr("cast((month - 1) div 12 as int)"), (F.col("month") - 1) % 12 + 1, F.lit(1)), "yyyy-MM")
    return board.select(
        name.alias("month"), F.row_number().over(order).alias("position"), "country_code", "country",
        F.col("n").alias("publications"), F.col("score").alias("altmetrics_score"),
        F.coalesce("times_cited", F.lit(0)).alias("times_cited"),
    )
