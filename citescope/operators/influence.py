"""Influence of organizations in the network of joint publications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from citescope.storage import fresh_dir, read_table, write_table

#: Share of its influence that an organization passes on to its partners.
PASSED_ON = 0.85
#: Largest relative change of a value at which the steps end.
TOLERANCE = 1e-6
#: Steps between two written tables.
STEPS = 4


def organization_influence(joint: DataFrame, orgs: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """Influence of every organization with partners: (org_id, name, influence), summing to 1.

    ``joint`` has the joint ``publications`` of every two organizations (org_a, org_b). Each organization passes on a share
    of its influence to its partners, by number of joint publications, and all get an equal part of the rest (PageRank with
    weights). Joint work counts both ways, so the steps can be accelerated (Chebyshev iteration): each at least
    nearly halves the error in any network, and some twenty are enough however many organizations there are.

    Every few steps the values are written as a table, so a lost executor costs little.
    """
    spark = joint.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = fresh_dir(spark, label)
        write_table(df, path)
        return read_table(spark, path)

    either = joint.select("org_a", "org_b", "publications").union(joint.select("org_b", "org_a", "publications"))
    links = stored(either.toDF("giver", "org_id", "weight"), "links")
    weights = links.groupBy("giver").agg(F.sum("weight").alias("total"))
    given = links.join(weights, "giver").select("giver", "org_id", (F.col("weight") / F.col("total")).alias("share"))
    # A link of nothing to itself brings an organization's own values to where its shares are added up.
    shares = stored(given.union(weights.select("giver", F.col("giver").alias("org_id"), F.lit(0.0))), "shares")
    own = F.col("giver") == F.col("org_id")
    size = shares.where(own).count()

    found = shares.where(own).select("org_id", F.lit(1 / max(size, 1)).alias("influence"), F.lit(0.0).alias("before"))
    change, pace = float(size > 0), 0.0
    while change > tolerance:
        for _ in range(STEPS):
            pace = 1 / (1 - passed_on**2 * pace / 4) if pace > 1 else 1 / (1 - passed_on**2 / 2) if pace else 1.0
            received = shares.join(found.withColumnRenamed("org_id", "giver"), "giver").groupBy("org_id").agg(
                F.sum(F.col("share") * F.col("influence")).alias("received"),
                F.max(F.when(own, F.col("influence"))).alias("last"), F.max(F.when(own, F.col("before"))).alias("before"),
            )
            plain = (1 - passed_on) / size + passed_on * F.col("received")
            found = received.select(
                "org_id", (F.col("before") + pace * (plain - F.col("before"))).alias("influence"), F.col("last").alias("before")
            )
        seen = Observation()
        found = stored(found.observe(seen, F.max(F.abs(F.col("influence") / F.col("before") - 1)).alias("change")), "influence")
        change = seen.get["change"]
    names = orgs.select(F.col("id").alias("org_id"), "name")
    return found.join(names, "org_id", "left").select("org_id", "name", "influence")
