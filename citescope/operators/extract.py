"""The pair extract: every (publication, organization) pair of the current corpus, or its top n."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.operators.affiliations import attach_organizations, explode_affiliations, flatten_fields
from citescope.operators.current import current_publications, latest_per_key

def _score_key():
    s = F.col("altmetrics.score")
    return F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(s)


def build_full_extract(current: DataFrame, orgs: DataFrame, hot_ids: list[str] | None = None) -> DataFrame:
    """All pairs of the given current publications with flattened publication and registry fields.

    Row order carries no meaning; the row count is the number of array elements.
    ``hot_ids`` names very frequent organizations whose pairs are joined apart.
    """
    return flatten_fields(attach_organizations(explode_affiliations(current), orgs, hot_ids))


def top_n_by_score(extract: DataFrame, n: int | None = 10_000) -> DataFrame:
    """The n highest-scoring pairs: score descending with nulls last, then pubid and org_id.

    ``n=None`` keeps every row and skips the sort as well.
    """
    if n is None:
        return extract
    return extract.orderBy(
        F.col("score").desc_nulls_last(), F.col("pubid").asc_nulls_last(), F.col("org_id").asc_nulls_last()
    ).limit(n)


def _top_keys(current: DataFrame, n: int, keys: list[str]) -> DataFrame:
    """Keys of the n best current publications with organizations, by score then id.

    Every pair of a publication shares its score and pubid, and every publication with
    a non-empty array gives at least one pair, so the top n pairs come from these n
    publications. The top-k carries only the key columns.
    """
    ranked = current.where(F.size("research_orgs") > 0).select(*keys, _score_key().alias("_score"))
    return ranked.orderBy(F.col("_score").desc_nulls_last(), F.col("id").asc_nulls_last()).limit(n).select(*keys)


def _extract_of(chosen: DataFrame, orgs: DataFrame, n: int) -> DataFrame:
    # Only the registry rows the chosen pairs use; Spark broadcasts the few ids when small.
    used = explode_affiliations(chosen).select(F.col("org_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    registry = orgs.join(used, "id", "left_semi")
    return top_n_by_score(build_full_extract(chosen, registry), n)


def build_extract(current: DataFrame, orgs: DataFrame, n: int | None = 10_000) -> DataFrame:
    """The dashboard extract from current publications (one row per id): the n highest-scoring pairs.

    Pairs, not publications, are counted, so the limit may split a publication.
    """
    if n is None:
        return build_full_extract(current, orgs)
    chosen = current.join(_top_keys(current, n, ["id"]), "id", "left_semi")
    return _extract_of(chosen, orgs, n)


def build_extract_from_feed(feed: DataFrame, orgs: DataFrame, n: int | None = 10_000) -> DataFrame:
    """The dashboard extract straight from the raw feed.

    The dedupe that finds current records runs on narrow key columns only; the chosen
    versions' full rows then come from a second scan of the feed filtered by a
    semi-join on (id, ingested_at), so the wide rows are never shuffled.
    """
    if n is None:
        return build_full_extract(current_publications(feed), orgs)
    keys = _top_keys(current_publications(feed), n, ["id", "ingested_at"])
    chosen = latest_per_key(feed.join(keys, ["id", "ingested_at"], "left_semi"), "id", "ingested_at")
    return _extract_of(chosen.select(*feed.columns), orgs, n)


def top_pairs(feed: DataFrame, n: int = 10_000) -> DataFrame:
    """The pairs of :func:`build_extract_from_feed` as (pubid, org_id, score), without registry fields."""
    ranked = current_publications(feed).where(F.size("research_orgs") > 0).select(
        F.col("id").alias("pubid"), "research_orgs", _score_key().alias("score")
    )
    best = ranked.orderBy(F.col("score").desc_nulls_last(), F.col("pubid").asc_nulls_last()).limit(n)
    return top_n_by_score(best.select("pubid", F.explode("research_orgs").alias("org_id"), "score"), n)


def extract_changes(feed: DataFrame, cutoff: datetime, n: int = 10_000) -> DataFrame:
    """Pairs that entered or left the extract, or changed score, since ``cutoff``.

    The earlier extract is built from the deliveries before ``cutoff``. Returns (pubid, org_id, change,
    score_before, score_after) with change = entered, left or rescored; unchanged pairs are left out.
    """
    before = top_pairs(feed.where(F.col("ingested_at") < F.lit(cutoff)), n).withColumn("_when", F.lit("before"))
    both = before.unionByName(top_pairs(feed, n).withColumn("_when", F.lit("after")))
    # Repeats of a pair within one extract share its score.
    scores = [F.max(F.when(F.col("_when") == when, F.col("score"))).alias(f"score_{when}") for when in ("before", "after")]
    seen = [F.max(F.col("_when") == when).alias(f"_{when}") for when in ("before", "after")]
    change = (
        F.when(~F.col("_before"), "entered").when(~F.col("_after"), "left")
        .when(~F.col("score_before").eqNullSafe(F.col("score_after")), "rescored")
    )
    pairs = both.groupBy("pubid", "org_id").agg(*scores, *seen).withColumn("change", change)
    return pairs.where("change is not null").select("pubid", "org_id", "change", "score_before", "score_after")
