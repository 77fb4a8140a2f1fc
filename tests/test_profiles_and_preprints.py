"""Profiles, past leaderboards and preprint versions on made-up rows."""

import datetime
import random

from citescope import schemas
from citescope.operators.board_history import country_leaderboard_history
from citescope.operators.collaborations import organization_collaborations
from citescope.operators.org_profiles import organization_profiles
from tests.fixtures import frames, pub

US, GB = ("United States", None, None, None, None, "US", None), ("United Kingdom", None, None, None, None, "GB", None)


def test_past_boards_know_only_what_had_arrived(spark):
    day = lambda m, d=15: datetime.datetime(2021, m, d)
    rows = [
        pub("a", "t", None, ["g1", "g1", "g9", None], 5, 2.0, day(1)),
        pub("a", "t", None, ["g1"], 7, float("nan"), day(4, 1)),
        pub("a", "t", None, ["g1"], 9, 1.0, day(4, 2)),
        pub("b", "t", None, ["g2"], None, None, day(2, 28)),
        pub("c", "t", None, None, 1, 9.0, day(5)),
    ]
    versions = [("g1", datetime.date(2020, 1, 1), "n", US), ("g1", datetime.date(2021, 3, 1), "n", GB), ("g1", datetime.date(2021, 3, 31), "n", US),
                ("g1", datetime.date(2021, 5, 31), "n", GB), ("g1", datetime.date(2021, 6, 1), "n", US), ("g2", datetime.date(2021, 3, 2), "n", GB)]
    history = spark.createDataFrame(versions + versions[:2], schemas.ORGANIZATION_HISTORY)
    _, _, iso = frames(spark)
    got = country_leaderboard_history(spark.createDataFrame(rows + rows[:1], schemas.PUBLICATIONS), history, iso).collect()
    assert sorted(tuple(r) for r in got) == [
        ("2021-01", 1, "USA", "United States", 2, 2.0, 10),
        ("2021-02", 1, "USA", "United States", 2, 2.0, 10),
        ("2021-03", 1, "USA", "United States", 2, 2.0, 10),
        ("2021-03", 2, "GBR", "United Kingdom", 1, None, 0),
        ("2021-04", 1, "GBR", "United Kingdom", 1, None, 0),
        ("2021-04", 2, "USA", "United States", 1, 1.0, 9),
        ("2021-05", 1, "GBR", "United Kingdom", 2, 1.0, 9),
    ]
    assert country_leaderboard_history(spark.createDataFrame([], schemas.PUBLICATIONS), history, iso).count() == 0


def test_profiles_list_the_highest_first(spark):
    terms = lambda *names: [(n,) for n in names]
    rows = [
        pub("p1", "t", None, ["g1", "g2", "g1", None], 3, 1.0, concepts=terms("b", "a", "b", None)),
        pub("p2", "t", None, ["g1", "x"], None, float("nan"), concepts=terms("c")),
        pub("p3", "t", None, ["g1", "g3"], 4, 8.0, concepts=terms("c")),
        pub("p4", "t", None, ["g1", "g3"], 0, 1.0),
        pub("p5", "t", None, [None], 0, 1.0),
    ]
    pubs, orgs, _ = frames(spark, rows)
    got = {r.org_id: tuple(r)[1:] for r in organization_profiles(pubs, organization_collaborations(pubs, orgs), orgs, 3).collect()}
    assert got["g1"] == ("Alder University", 4, 8.0, 7, ["c", "a", "b"], ["g3", "g2", "x"], ["p3", "p1", "p4"])
    assert got["x"] == (None, 1, None, 0, ["c"], ["g1"], [])
    assert set(got) == {"g1", "g2", "g3", "x"}
