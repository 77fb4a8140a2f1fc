"""Publication-organization pairs: the unnest, the registry join and the flat projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope import schemas


def explode_affiliations(pubs: DataFrame) -> DataFrame:
    """One row per element of ``research_orgs``, keeping every publication column plus ``org_id``.

    Null elements and ids repeated within one array each give a row; a null or empty
    array gives none (``explode``, not ``explode_outer``). Ids are not trimmed.
    """
    return pubs.withColumn("org_id", F.explode("research_orgs"))


def affiliation_pairs(pubs: DataFrame) -> DataFrame:
    """The bare (pubid, org_id) pairs of the given publications."""
    return pubs.select(F.col("id").alias("pubid"), F.explode("research_orgs").alias("org_id"))


# Largest share threshold: with few shuffle partitions, an id is frequent from 1% of all elements.
MAX_HOT_SHARE = 0.01


def default_hot_share(spark) -> float:
    """An id is frequent when it alone would fill about two shuffle partitions."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return min(MAX_HOT_SHARE, 2.0 / max(partitions, 1))


def frequent_org_ids(pubs: DataFrame, share: float | None = None) -> list[str]:
    """Organization ids holding at least ``share`` of all affiliation elements of ``pubs``.

    ``share`` defaults to :func:`default_hot_share`. At most ``1 / share`` ids can
    qualify, so the list (and the registry rows broadcast for it) has a proven size
    bound. The count is a narrow aggregate over the organization arrays alone,
    combined map-side.
    """
    share = default_hot_share(pubs.sparkSession) if share is None else share
    per_id = (
        pubs.select(F.explode("research_orgs").alias("org_id"))
        .where(F.col("org_id").isNotNull())
        .groupBy("org_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row: the number of non-null elements.
    total = per_id.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return []
    return [r.org_id for r in per_id.where(F.col("n") >= F.lit(share * total)).collect()]


def attach_organizations(pairs: DataFrame, orgs: DataFrame, hot_ids: list[str] | None = None) -> DataFrame:
    """Left outer equi-join of pairs to the registry on ``org_id = id``; unknown ids keep null fields.

    The registry grows with the corpus, so no strategy is forced for the bulk of the
    pairs: Spark broadcasts the registry only when its measured size is under the
    broadcast threshold. Pairs of ``hot_ids`` (see :func:`frequent_org_ids`) are split
    off and joined to a broadcast of just those registry rows, so a very frequent
    organization never lands whole in one join task. Pairs without an organization match
    nothing and are spread by their publication.
    """
    registry = orgs.select(F.col("id").alias("_org_key"), F.col("name"), F.col("address"))
    # No registry id starts with a NUL character.
    spread = F.coalesce(F.col("org_id"), F.concat(F.lit("\x00"), F.xxhash64("id").cast("string")))
    if not hot_ids:
        return pairs.join(registry, spread == registry["_org_key"], "left").drop("_org_key")
    is_hot = F.col("org_id").isin(list(hot_ids))
    hot_pairs = pairs.where(is_hot)
    cold_pairs = pairs.where(F.col("org_id").isNull() | ~is_hot)
    # At most len(hot_ids) rows: the registry is unique on id.
    hot_registry = F.broadcast(registry.where(F.col("_org_key").isin(list(hot_ids))))
    hot_joined = hot_pairs.join(hot_registry, hot_pairs["org_id"] == hot_registry["_org_key"], "left")
    cold_joined = cold_pairs.join(registry, spread == registry["_org_key"], "left")
    return hot_joined.unionByName(cold_joined).drop("_org_key")


def _nan_to_null(c):
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def flatten_fields(joined: DataFrame) -> DataFrame:
    """Project the nested publication and registry fields to the 21 extract columns.

    ``id`` becomes ``pubid``, the journal title ``title``, the publisher name ``name_1``;
    ``concept`` holds the concept values in order and ``score`` turns NaN into null.
    """
    return joined.select(
        F.col("id").alias("pubid"),
        F.col("title.preferred").alias("preferred"),
        F.col("year"),
        F.col("date"),
        F.col("journal.title").alias("title"),
        F.col("name"),
        F.col("publisher.name").alias("name_1"),
        F.col("type"),
        F.col("concepts.concept").alias("concept"),
        F.col("research_orgs"),
        F.col("metrics.times_cited").alias("times_cited"),
        F.col("metrics.recent_citations").alias("recent_citations"),
        _nan_to_null(F.col("altmetrics.score")).alias("score"),
        *[F.col(f"address.{f.name}").alias(f.name) for f in schemas.ADDRESS.fields],
        F.col("org_id"),
    )


def unmatched_affiliations(current: DataFrame, orgs: DataFrame) -> DataFrame:
    """Organization ids that current publications use but the registry lacks, with pair and publication counts.

    Repeats are counted within each publication's array, so the pairs are summed per id before the
    shuffle and the anti join sees one row per distinct id however skewed the affiliations are.
    """
    named = current.select("research_orgs", F.explode(F.array_distinct("research_orgs")).alias("org_id"))
    repeats = F.size("research_orgs") - F.size(F.array_remove("research_orgs", F.col("org_id")))
    per_id = (
        named.where(F.col("org_id").isNotNull())
        .groupBy("org_id")
        .agg(F.sum(repeats).cast("bigint").alias("pairs"), F.count(F.lit(1)).alias("publications"))
    )
    known = orgs.select(F.col("id").alias("org_id"))
    return per_id.join(known, "org_id", "left_anti").select("org_id", "pairs", "publications")
