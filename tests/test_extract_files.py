"""JSON-lines parsing, quarantine and round trips through JSON-lines and CSV files."""

import pytest
from pyspark.sql import functions as F

from citescope import schemas
from citescope.sources import csv as csv_source
from citescope.sources import jsonl

# Made-up extract lines for the test, including deliberately broken ones.
LINES = [
    (1, '{"pubid": "p1", "times_cited": "12", "score": "51.5", "year": 2020, "concept": ["a", null]}'),
    (2, '   {"pubid": "p2", "times_cited": 7, "name": "Caf\\u00e9"}   '),
    (3, '{"pubid": "p3"}'),
    (4, ""),
    (5, "   \t "),
    (6, '{"pubid": "p6", "name": "trunc'),
    (7, '{"pubid": "p7"} trailing'),
    (8, '{"pubid": "p8"}{"pubid": "p9"}'),
    (9, '{"pubid": "p10"} ]'),
    (10, '{"pubid": "p11"} }'),
    (11, '[{"pubid": "p12"}]'),
    (12, "{'pubid': 'p13'}"),
    (13, '{"pubid": "p14", "times_cited": "many", "latitude": "x"}'),
    (14, '{"pubid": "p15"}, {"pubid": "p16"}'),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(i, "f.jsonl", t) for i, t in LINES], schemas.EXTRACT_LINES)


def test_every_line_is_blank_row_or_quarantined(lines):
    rows = {r.line_id: r for r in jsonl.parse_extract_lines(lines).collect()}
    bad = {r.line_id for r in jsonl.quarantine_lines(lines).collect()}
    assert set(rows) == {1, 2, 3, 13}
    assert bad == {6, 7, 8, 9, 10, 11, 12, 14}
    assert rows[1].times_cited == 12 and rows[1].score == 51.5 and rows[1].year == 2020
    assert rows[1].concept == ["a", None]
    assert rows[2].times_cited == 7 and rows[2].name == "Café"
    assert rows[3].times_cited is None and rows[3].concept is None
    assert rows[13].times_cited is None and rows[13].latitude is None


def _extract_rows(spark):
    return spark.createDataFrame(
        [
            ("p1", "Café, \"quoted\"\nsecond line", 2020, "2020-01-01", "J", "N", "P", "article", [], ["a", None],
             1, None, 0.1 + 0.2, "C", None, None, 1.5, -2.25, "US", None, "a"),
            ("p2", "", None, None, None, None, None, None, None, None, None, None, None, None, None, None, None,
             None, None, None, None),
            ("p3", "  padded  ", 2021, " 2021 ", None, None, None, None, ["x"], [], 5, 6, 1e-300, "大学",
             "", None, None, None, None, None, None),
        ],
        schemas.EXTRACT,
    )


def test_jsonl_round_trip_is_exact(spark, scratch):
    df = _extract_rows(spark)
    path = f"{scratch}/jsonl"
    jsonl.sink_extract_jsonl(df, path)
    back = jsonl.scan_extract_jsonl(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        jsonl.sink_extract_jsonl(df, path)
    jsonl.sink_extract_jsonl(df, path, mode="overwrite")


def test_csv_round_trip_keeps_types_nulls_and_empty_text(spark, scratch):
    df = _extract_rows(spark).withColumn("line_id", F.monotonically_increasing_id())
    df = df.select("line_id", *schemas.EXTRACT_COLUMNS)
    path = f"{scratch}/csv"
    csv_source.sink_extract_csv(df, path)
    back = csv_source.scan_extract_csv(spark, path, leading=("line_id",))
    assert sorted(back.collect()) == sorted(df.collect())
