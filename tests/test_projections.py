"""The small row and column operations, on the hand-built corpus and on tiny tables."""

import pytest

from citescope.operators import projections


def test_select_metric_and_rejects_unknown(spark):
    df = spark.createDataFrame([("a", 1, 2.0, 3)], "k string, publications bigint, altmetrics_score double, times_cited bigint")
    assert projections.select_metric(df, ["k"], "Times Cited").columns == ["k", "times_cited"]
    with pytest.raises(ValueError):
        projections.select_metric(df, ["k"], "score")


def test_rename_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "title int, name_1 int, other int")
    assert projections.rename_columns(df, {"title": "journal_name"}).columns == ["journal_name", "name_1", "other"]


def test_format_metrics_renders_present_columns(spark):
    df = spark.createDataFrame([("a", 2, 0.15, 2.5)], "name string, publications bigint, altmetrics_score double, times_cited double")
    row = projections.format_metrics(df).first()
    assert (row.publications, row.altmetrics_score, row.times_cited) == ("2", "0.1", "2")
