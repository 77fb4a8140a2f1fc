"""Finding the organization that an extract line without an organization id stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a line and a registry row both say of an organization.
SITE = ("name", "latitude", "longitude", "country_code", "country")


def registry_versions(orgs: DataFrame, history: DataFrame) -> DataFrame:
    """Every distinct name and site an organization has or had: (org_id, name, latitude, longitude, country_code, country)."""
    address = [F.col(f"address.{c}").alias(c) for c in SITE[1:]]
    columns = [F.col("id").alias("org_id"), "name", *address]
    return orgs.select(*columns).union(history.select(*columns)).distinct()


def affiliation_repairs(rows: DataFrame, orgs: DataFrame, history: DataFrame) -> DataFrame:
    """The organization behind each row: (line_id, pubid, name, org_id, matches).

    ``rows`` holds extract rows (line_id, pubid, research_orgs and the fields of ``SITE``) that lack an
    organization id; such a row stands for one element of its ``research_orgs``. A single distinct element
    is the match. Of several, those match whose name and site, now or in an earlier version, equal the row's,
    nulls included. Null elements and ids that the registry never held have null fields. ``matches`` is
    the number of distinct matches, and ``org_id`` is the match if there is only one: a tie stays open.

    The registry is joined on the id and all fields, so the rows of a very frequent organization
    are the only ones that share a key, and adaptive execution may split them.
    """
    elements = F.array_distinct("research_orgs")
    facts = ["line_id", "pubid", "name"]
    single = rows.where(F.size(elements) == 1).select(*facts, elements[0].alias("org_id"), F.lit(1).alias("matches"))
    none = rows.where(F.coalesce(F.size(elements), F.lit(0)) < 1).select(
        *facts, F.lit(None).cast("string").alias("org_id"), F.lit(0).alias("matches")
    )
    several = rows.where(F.size(elements) > 1).select("line_id", "pubid", *SITE, F.explode(elements).alias("element"))

    versions = registry_versions(orgs, history)
    unnamed = several.where(" and ".join(f"{c} is null" for c in SITE)).select(F.col("element").alias("org_id")).distinct()
    strangers = unnamed.join(versions, "org_id", "left_anti").select("org_id", *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in SITE])
    known = versions.union(strangers).select("org_id", *[F.col(c).alias(f"known_{c}") for c in SITE], F.lit(True).alias("match"))
    same = F.col("element").eqNullSafe(F.col("org_id"))
    for c in SITE:
        same = same & F.col(c).eqNullSafe(F.col(f"known_{c}"))
    matched = several.join(known, same, "left").groupBy("line_id").agg(
        F.first("pubid").alias("pubid"), F.first("name").alias("name"),
        F.max("org_id").alias("org_id"), F.count("match").cast("int").alias("matches"),
    )
    only = F.when(F.col("matches") == 1, F.col("org_id")).alias("org_id")
    return single.union(none).union(matched.select(*facts, only, "matches"))
