"""Merging deliveries into the current-publications table."""

import datetime


from citescope import schemas
from citescope.operators.current import current_publications
from citescope.plans.current_table import changes_of, merge_into_current, read_current
from tests.fixtures import pub

T = datetime.datetime


# The deliveries below are made up for the test.
def _df(spark, rows):
    return spark.createDataFrame(rows, schemas.PUBLICATIONS)


def test_latest_delivery_wins_and_copies_collapse(spark):
    rows = [
        pub("a", "old", "2020-01-01", ["x"], 1, 1.0, T(2021, 1, 1)),
        pub("a", "new", "2020-01-01", ["x", "y"], 2, 2.0, T(2021, 2, 1)),
        pub("a", "new", "2020-01-01", ["x", "y"], 2, 2.0, T(2021, 2, 1)),
        pub("a", "late", "2020-01-01", ["z"], 3, 3.0, T(2020, 12, 1)),
        pub("b", "only", None, None, None, None, T(2021, 1, 1)),
    ]
    got = {r.id: r.title.preferred for r in current_publications(_df(spark, rows)).collect()}
    assert got == {"a": "new", "b": "only"}


def test_merging_again_adds_nothing(spark, scratch):
    table = f"{scratch}/current"
    first = [pub("a", "v1", "2020-01-01", ["x"], 1, 1.0, T(2021, 1, 1)),
             pub("b", "v1", "2020-02-01", ["y"], 1, 1.0, T(2021, 1, 1))]
    second = [pub("a", "v2", "2020-01-01", ["x", "z"], 2, 2.0, T(2021, 3, 1)),
              pub("b", "late", "2020-02-01", [], 0, 0.0, T(2020, 1, 1))]
    merge_into_current(spark, _df(spark, first), table, "0")
    merge_into_current(spark, _df(spark, second), table, "1")
    changes = sorted((r.id, r.title.preferred, r.sign) for r in changes_of(spark, table, "1").collect())
    assert changes == [("a", "v1", -1), ("a", "v2", 1)]
    stored = lambda: spark.read.option("recursiveFileLookup", "true").parquet(table).count()
    assert stored() == 3
    for _ in range(2):
        merge_into_current(spark, _df(spark, first + second), table)
        merge_into_current(spark, _df(spark, second), table, "1")
    assert stored() == 3
    assert {r.id: r.title.preferred for r in read_current(spark, table).collect()} == {"a": "v2", "b": "v1"}
