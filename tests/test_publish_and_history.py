"""Strict publishing, selectable views and dated affiliations on hand-made rows."""

import datetime
import json

import pytest

from citescope import schemas
from citescope.operators.extract import extract_changes
from citescope.operators.history import affiliations_as_of
from citescope.plans.publish import publish_strict_extract, published_extract
from citescope.plans.refresh import write_selection
from tests.fixtures import ISO, pub

D = datetime.date
T = datetime.datetime


# The extract lines are made up for the test.
def _lines(spark, *rows):
    lines = [(i, "f", row if isinstance(row, str) else json.dumps(row)) for i, row in enumerate(rows)]
    return spark.createDataFrame(lines, schemas.EXTRACT_LINES)


def test_a_failing_extract_leaves_the_published_one(spark, scratch):
    iso = spark.createDataFrame(ISO, schemas.COUNTRY_CODES)
    good = {"pubid": "a", "date": "2020-02", "country_code": ISO[0][0]}
    published = f"{scratch}/published"
    assert publish_strict_extract(spark, _lines(spark, good, "{broken"), iso, f"{scratch}/1", published).isEmpty()
    bad = [{"pubid": "b", "date": "2020-02-30"}, {"pubid": "c", "country_code": ISO[0][0].lower()}, good]
    failures = publish_strict_extract(spark, _lines(spark, *bad), iso, f"{scratch}/2", published)
    expected = {(0, "date", "2020-02-30"), (0, "country_code", None), (1, "country_code", ISO[0][0].lower())}
    assert {tuple(r) for r in failures.collect()} == expected
    assert [(r.pubid, r.date) for r in published_extract(spark, published).collect()] == [("a", D(2020, 2, 1))]
    assert publish_strict_extract(spark, _lines(spark, good, good), iso, f"{scratch}/3", published).isEmpty()
    assert published_extract(spark, published).count() == 2


def test_an_unknown_metric_is_rejected_before_anything_is_written(spark, scratch):
    iso = spark.createDataFrame(ISO, schemas.COUNTRY_CODES)
    with pytest.raises(ValueError, match="unknown metric"):
        write_selection(spark, _lines(spark), iso, f"{scratch}/out", ["vaccine"], "publications", "Publications", "papers")
    rows = write_selection(spark, _lines(spark), iso, f"{scratch}/out", [], "publications", "Publications", "Times Cited")
    assert rows.isEmpty()


def test_affiliations_take_the_version_of_the_day(spark):
    pairs = [("p1", "g", D(2020, 5, 1)), ("p2", "g", D(2020, 4, 30)), ("p3", "g", D(2019, 1, 1)), ("p4", "g", None), ("p5", None, D(2021, 1, 1))]
    versions = [("g", D(2020, 5, 1), None, None), ("g", D(2020, 1, 1), "Old name", None), ("g", D(2020, 1, 1), "Old name", None)]
    got = affiliations_as_of(
        spark.createDataFrame(pairs + pairs[:1], "pubid string, org_id string, date date"),
        spark.createDataFrame(versions, schemas.ORGANIZATION_HISTORY),
    )
    assert sorted((r.pubid, r.valid_from, r.name) for r in got.collect()) == [
        ("p1", D(2020, 5, 1), None), ("p1", D(2020, 5, 1), None), ("p2", D(2020, 1, 1), "Old name"),
        ("p3", None, None), ("p4", None, None), ("p5", None, None),
    ]


def test_extract_changes_compare_both_extracts(spark):
    feed = spark.createDataFrame([
        pub("a", "t", None, ["g", "g", None], 0, 5.0, T(2020, 1, 1)), pub("b", "t", None, ["g"], 0, 1.0, T(2020, 1, 1)),
        pub("b", "t", None, ["h"], 0, 9.0, T(2022, 1, 1)), pub("a", "t", None, ["g", None], 0, float("nan"), T(2022, 1, 1)),
    ], schemas.PUBLICATIONS)
    got = {tuple(r) for r in extract_changes(feed, T(2021, 1, 1)).collect()}
    assert got == {
        ("a", "g", "rescored", 5.0, None), ("a", None, "rescored", 5.0, None), ("b", "g", "left", 1.0, None), ("b", "h", "entered", None, 9.0),
    }
    assert extract_changes(feed, T(2023, 1, 1)).isEmpty()
