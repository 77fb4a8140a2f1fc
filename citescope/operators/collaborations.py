"""Organizations that publish together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def organization_collaborations(current: DataFrame, orgs: DataFrame) -> DataFrame:
    """Joint publications of every two organizations: (org_a, org_b, name_a, name_b, publications).

    ``org_a`` comes before ``org_b``, and a publication counts once however often it repeats an id. Ids outside
    the registry have a null name. Pairs are counted before the shuffle, and names join the counts.
    """
    ids = F.array_sort(F.array_distinct(F.array_compact("research_orgs")))
    first = current.select(ids.alias("ids")).select("ids", F.posexplode("ids").alias("at", "org_a"))
    later = F.slice("ids", F.col("at") + 2, F.size("ids"))
    joint = first.select("org_a", F.explode(later).alias("org_b")).groupBy("org_a", "org_b").agg(F.count("*").alias("publications"))
    for side in ("a", "b"):
        joint = joint.join(orgs.select(F.col("id").alias(f"org_{side}"), F.col("name").alias(f"name_{side}")), f"org_{side}", "left")
    return joint.select("org_a", "org_b", "name_a", "name_b", "publications")
