"""What a reader sees of an organization: its metrics, topics, partners and most noticed publications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _first_of_each(rows: DataFrame, value: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` values per org_id as a list named ``value``.

    Each partition keeps its own first ``n`` before the shuffle, so a task gets few rows of an organization however many it has.
    """
    place = F.row_number().over(Window.partitionBy("org_id").orderBy(*order, value))
    first = rows.withColumn("place", place).where(F.col("place") <= n)
    return first.groupBy("org_id").agg(F.array_sort(F.collect_list(F.struct("place", value)))[value].alias(value))


def organization_profiles(current: DataFrame, joint: DataFrame, orgs: DataFrame, n: int = 5) -> DataFrame:
    """One row for every organization that current publications name, also those missing in the registry.

    Returns org_id, name, publications, altmetrics_score, times_cited and three lists of up to ``n`` entries, highest first:
    concepts and partners by number of publications, top_publications by attention score. A publication counts once for
    an organization and a concept once for a publication, however often they are repeated.

    ``joint`` has the joint ``publications`` of every two organizations (org_a, org_b). ``current`` is read several times and
    should be a stored table.
    """
    score = F.col("altmetrics.score")
    named = current.select(
        F.explode(F.array_distinct(F.array_compact("research_orgs"))).alias("org_id"), F.col("id").alias("top_publications"),
        F.when(~F.isnan(score), score).alias("score"), F.col("metrics.times_cited").alias("times_cited"),
        F.array_distinct(F.array_compact("concepts.concept")).alias("concepts"),
    )
    metrics = named.groupBy("org_id").agg(
        F.count("*").alias("publications"), F.max("score").alias("altmetrics_score"),
        F.coalesce(F.sum("times_cited"), F.lit(0)).alias("times_cited"),
    )
    concepts = named.select("org_id", F.explode("concepts").alias("concepts")).groupBy("org_id", "concepts").agg(F.count("*").alias("shared"))
    partners = joint.select(F.col("org_a").alias("org_id"), F.col("org_b").alias("partners"), "publications").union(
        joint.select("org_b", "org_a", "publications")
    )
    lists = {
        "concepts": _first_of_each(concepts, "concepts", [F.col("shared").desc()], n),
        "partners": _first_of_each(partners, "partners", [F.col("publications").desc()], n),
        "top_publications": _first_of_each(
            named.select("org_id", "top_publications", "score").where("score is not null"), "top_publications", [F.col("score").desc()], n
        ),
    }
    profiles = metrics.join(orgs.select(F.col("id").alias("org_id"), "name"), "org_id", "left")
    for rows in lists.values():
        profiles = profiles.join(rows, "org_id", "left")
    return profiles.select(
        "org_id", "name", "publications", "altmetrics_score", "times_cited",
        *[F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in lists],
    )
