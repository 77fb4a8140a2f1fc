"""Reports over the hand-built corpus, each value worked out by hand."""

import datetime

import pytest

from citescope.operators import current, extract, rollups, timeseries, topics
from citescope.operators.prepare import prepare_extract
from citescope.plans import reports
from tests.fixtures import frames

D = datetime.date


@pytest.fixture(scope="module")
def prepared(spark):
    pubs, orgs, iso = frames(spark)
    ext = extract.build_extract(current.current_publications(pubs), orgs, 10_000)
    return prepare_extract(ext, iso).cache()


def test_extract_order_and_pairs(spark):
    pubs, orgs, _ = frames(spark)
    rows = extract.build_extract(current.current_publications(pubs), orgs, 10_000).collect()
    assert [(r.pubid, r.org_id) for r in rows] == [
        ("p1", "g1"), ("p1", "g2"), ("p2", "g1"), ("p2", "g3"), ("p3", "g3"), ("p3", "g4"),
        ("p4", "g2"), ("p4", "g9"), ("p5", "g5"), ("p8", "g1"), ("p6", "g1"), ("p6", "g2"),
    ]
    first5 = extract.build_extract(current.current_publications(pubs), orgs, 5).collect()
    assert [(r.pubid, r.org_id) for r in first5][-1] == ("p3", "g3")


def test_daily_and_cumulative(prepared):
    daily = {r.date: r.publications for r in timeseries.daily_counts(prepared).collect()}
    assert daily == {D(2020, 1, 15): 4, D(2020, 1, 20): 2, D(2020, 3, 2): 2, D(2020, 4, 10): 3}
    cum = reports.cumulative_publications(prepared).orderBy("date").collect()
    assert [r.cumulative_publications for r in cum] == [4, 6, 8, 11]


def test_monthly_zero_month_and_median(prepared):
    rows = reports.monthly_publications(prepared).orderBy("month").collect()
    assert [(r.month, r.publications) for r in rows] == [("2020-01", 6), ("2020-02", 0), ("2020-03", 2), ("2020-04", 3)]
    assert {r.median_publications for r in rows} == {2.5}


def test_site_metrics(prepared):
    got = {(r.name, r.latitude): (r.publications, r.altmetrics_score, r.times_cited)
           for r in rollups.org_site_metrics(prepared).collect()}
    assert got == {
        ("Alder University", 42.25): (4, 900.0, 15),
        ("Birch Institute", 51.75): (3, 900.0, 14),
        ("Alder University", 36.75): (2, 800.0, 9),
        ("Dune Lab", 52.5): (1, 500.0, 0),
    }


def test_country_metrics(prepared):
    got = {r.country_code: (r.publications, r.altmetrics_score, r.times_cited)
           for r in rollups.country_metrics(prepared).collect()}
    assert got == {"USA": (6, 900.0, 24), "GBR": (3, 900.0, 14), "DEU": (1, 500.0, 0), "NAM": (1, 700.0, 5)}


def test_keyword_rows_and_topic_board(prepared):
    rows = topics.filter_keywords(prepared).collect()
    assert sorted(r.pubid for r in rows) == ["p1", "p1", "p3", "p3", "p4", "p4", "p8"]
    board = reports.topic_leaderboard(prepared).orderBy("position").collect()
    assert [(r.position, r.name, r.publications, r.altmetrics_score, r.times_cited) for r in board] == [
        (1, "Alder University", 3, 900.0, 5.0),
        (2, "Birch Institute", 2, 900.0, 6.5),
        (3, "Cedar Hospital", 1, 700.0, 5.0),
    ]
    by_cited = reports.topic_leaderboard(prepared, "Times Cited").orderBy("position").collect()
    assert [r.name for r in by_cited] == ["Birch Institute", "Alder University", "Cedar Hospital"]


def test_topic_map_points_share_name_totals(prepared):
    pts = {(r.name, r.latitude): r.publications for r in reports.topic_map_points(prepared).collect()}
    assert pts == {
        ("Alder University", 42.25): 3,
        ("Alder University", 36.75): 3,
        ("Birch Institute", 51.75): 2,
        ("Cedar Hospital", None): 1,
    }


def test_leaderboards_number_rows(prepared):
    board = reports.country_leaderboard(prepared, "altmetrics_score").orderBy("position").collect()
    assert [r.country_code for r in board] == ["GBR", "USA", "NAM", "DEU"]
    top = reports.top_sites_preview(prepared, 2).collect()
    assert [(r.position, r.name, r.latitude) for r in top] == [(1, "Alder University", 42.25), (2, "Birch Institute", 51.75)]


def test_unknown_metric_is_rejected(prepared):
    with pytest.raises(ValueError):
        reports.country_leaderboard(prepared, "citations")
    with pytest.raises(ValueError):
        reports.topic_map_points(prepared, "Score")


def test_empty_extract_gives_empty_reports(prepared):
    empty = prepared.limit(0)
    for build in (reports.cumulative_publications, reports.monthly_publications, reports.topic_leaderboard,
                  reports.topic_map_points, reports.org_map_points, reports.country_choropleth,
                  reports.country_leaderboard):
        df = build(empty)
        assert df.count() == 0
        assert len(df.columns) >= 2
