"""Delivery reports, h-index and code repairs on hand-made publications."""

import datetime

from citescope import schemas
from citescope.operators.affiliations import attach_organizations, explode_affiliations
from citescope.operators.countries import country_code_repairs
from citescope.operators.deliveries import late_arrivals, redelivery_report
from citescope.operators.impact import organization_h_index
from tests.fixtures import ISO, ORGS, org, pub

T = datetime.datetime


def _pubs(spark, rows):
    return spark.createDataFrame(rows, schemas.PUBLICATIONS)


# All deliveries below are made up for the test.
DELIVERIES = [
    pub("a", "t", "2020-01-31", ["g1"], 5, 1.0, T(2020, 2, 1)),
    pub("a", "t", "2020-03-01", ["g1"], 3, float("nan"), T(2020, 5, 1)),
    pub("a", "t", "2020-03-01", ["g1"], 3, float("nan"), T(2020, 5, 1)),
    pub("b", "t", "2020-01-05", ["g1"], None, None, T(2020, 1, 9)),
    pub("c", "t", "2020", ["g1"], 1, 2.0, T(2021, 1, 9)),
    pub("d", "t", "n.d.", None, 1, 2.0, T(2021, 1, 9)),
]


def test_redelivery_report(spark):
    got = {r.id: r for r in redelivery_report(_pubs(spark, DELIVERIES)).collect()}
    a, b = got["a"], got["b"]
    assert (a.deliveries, a.versions, a.times_cited_change, a.first_score, a.score, a.score_change) == (3, 2, -2, 1.0, None, None)
    assert (b.deliveries, b.versions, b.times_cited_change) == (1, 1, None) and len(got) == 4


def test_late_arrivals_count_first_deliveries_that_name_a_month(spark):
    got = [tuple(r) for r in late_arrivals(_pubs(spark, DELIVERIES)).collect()]
    assert got == [("2020-02", "2020-01", 1, 1, 2)]


def test_h_index_counts_a_publication_once(spark):
    rows = [pub(f"p{i}", "t", None, ["g1", "g1", None, "gone"] if i < 4 else ["g1"], c, None) for i, c in enumerate((9, 3, 3, None, 0))]
    orgs = spark.createDataFrame(ORGS, schemas.ORGANIZATIONS)
    got = {r.org_id: (r.name, r.publications, r.h_index) for r in organization_h_index(_pubs(spark, rows), orgs).collect()}
    assert got == {"g1": ("Alder University", 5, 3), "gone": (None, 4, 3)}


def test_repairs_come_from_exact_country_names(spark):
    orgs = [*ORGS, org("x1", "X", "Germany", None, 0.0, 0.0), org("x2", "X", "germany", "ZZ", 0.0, 0.0), ("x3", "X", None)]
    got = country_code_repairs(
        spark.createDataFrame(orgs, schemas.ORGANIZATIONS), spark.createDataFrame(ISO, schemas.COUNTRY_CODES)
    )
    assert {tuple(r) for r in got.collect()} == {("x1", None, "Germany", "DEU"), ("x2", "ZZ", "germany", None), ("x3", None, None, None)}


def test_pairs_without_an_organization_are_spread(spark):
    from pyspark.sql import functions as F

    rows = [pub(f"p{i}", "t", None, [None], 0, None) for i in range(100)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        orgs = spark.createDataFrame(ORGS, schemas.ORGANIZATIONS)
        joined = attach_organizations(explode_affiliations(_pubs(spark, rows)), orgs)
        per_part = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(per_part) > 1 and sum(r["count"] for r in per_part) == 100
