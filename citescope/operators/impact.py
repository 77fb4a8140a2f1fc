"""Citation measures of organizations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.operators.affiliations import attach_organizations, explode_affiliations
from citescope.operators.countries import normalize_country_code


def organization_h_index(current: DataFrame, orgs: DataFrame) -> DataFrame:
    """Publications and h-index of every organization that current publications name.

    The h-index is the largest h for which h publications have h or more citations each. It is
    the best of min(citations, publications cited at least so often) over the distinct citation
    counts, so publications are counted per organization and citation count before any sorting.
    Missing citations count as 0; organizations outside the registry have a null name.
    """
    cited = F.coalesce(F.col("metrics.times_cited"), F.lit(0)).alias("cited")
    named = current.select(F.explode(F.array_distinct("research_orgs")).alias("org_id"), cited).where("org_id is not null")
    counts = named.groupBy("org_id", "cited").agg(F.count("*").alias("n"))
    at_least = F.sum("n").over(Window.partitionBy("org_id").orderBy(F.col("cited").desc()))
    per_org = counts.withColumn("at_least", at_least).groupBy("org_id").agg(
        F.sum("n").alias("publications"), F.max(F.greatest(F.least("cited", "at_least"), F.lit(0))).cast("bigint").alias("h_index")
    )
    names = orgs.select(F.col("id").alias("org_id"), "name")
    return per_org.join(names, "org_id", "left").select("org_id", "name", "publications", "h_index")


def country_relative_impact(cited: DataFrame, orgs: DataFrame, iso: DataFrame, hot_ids: list[str] | None = None) -> DataFrame:
    """How often each country's publications are cited compared with others of their year and type.

    ``cited`` holds current publications (id, year, type, times_cited, research_orgs) and is read twice. A
    publication's citations are divided by the mean of its year and type over all publications, and
    ``relative_impact`` is the mean of that over a country's publications. Publications that lack a year,
    type or citation count, or whose mean is 0, are left out. ``hot_ids`` names very frequent organizations,
    which are joined apart.
    """
    known = cited.where("year is not null and type is not null and times_cited is not null")
    expected = known.groupBy("year", "type").agg(F.avg("times_cited").alias("expected")).where("expected > 0")
    placed = attach_organizations(explode_affiliations(known).where("org_id is not null"), orgs, hot_ids)
    coded = normalize_country_code(placed.select("id", "year", "type", "times_cited", "address.country_code"), iso)
    once = coded.where("country_code is not null").dropDuplicates(["id", "country_code"])
    # Publications of one year and type share the mean, so their citations are summed first.
    sums = once.groupBy("country_code", "year", "type").agg(F.sum("times_cited").alias("cited"), F.count("*").alias("n"))
    return sums.join(expected, ["year", "type"]).groupBy("country_code").agg(
        F.sum("n").alias("publications"), (F.sum(F.col("cited") / F.col("expected")) / F.sum("n")).alias("relative_impact")
    )
