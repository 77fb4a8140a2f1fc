"""Edge inputs of the scalar functions, the unnest and the country-code joins."""

import datetime

import pytest

from citescope import schemas
from citescope.functions.dates import parse_date
from citescope.functions.formatting import fixed_decimals
from citescope.functions.text import contains_any
from citescope.operators import affiliations, countries, rollups

D = datetime.date


def test_parse_date_forms(spark):
    texts = ["2020", "2020-05", "2020-05-03T10:00:00", " 2020-05-03 ", "junk", "2020-02-30", "2021-13-01",
             "31/12/2020", "", "n.d.", None, "2020-05-03T25:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [D(2020, 1, 1), D(2020, 5, 1), D(2020, 5, 3), D(2020, 5, 3)] + [None] * 8


def test_parse_date_strict_raises(spark):
    df = spark.createDataFrame([("2020-02-30",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_date("t", strict=True)).collect()
    ok = spark.createDataFrame([("2020-02-29",), (None,)], "t string")
    assert [r[0] for r in ok.select(parse_date("t", strict=True)).collect()] == [D(2020, 2, 29), None]


def test_fixed_decimals_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (1234.5,), (-2.5,), (None,)], "x double")
    assert [r[0] for r in df.select(fixed_decimals("x", 0)).collect()] == ["0", "2", "2", "1234", "-2", None]
    df1 = spark.createDataFrame([(0.15,), (0.25,), (0.35,), (1234.25,)], "x double")
    assert [r[0] for r in df1.select(fixed_decimals("x", 1)).collect()] == ["0.1", "0.2", "0.3", "1234.2"]
    big = spark.createDataFrame([(1234567,)], "x bigint")
    assert big.select(fixed_decimals("x", 0)).first()[0] == "1234567"


def test_keyword_match_is_literal_and_case_sensitive(spark):
    titles = ["vaccines", "Vaccine", "VACCINE", "anti-vaccine", "vaccine‐induced", "antibodies", None, "antibody"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(contains_any("t", ["vaccine", "vaccination", "antibody"])).collect()]
    assert got == [True, False, False, True, True, False, False, True]
    assert df.where(contains_any("t", [])).count() == 0


def test_explode_keeps_nulls_and_repeats(spark):
    # Made-up publications and organization ids for the test.
    df = spark.createDataFrame([("a", ["x", "x", None]), ("b", []), ("c", None)], "id string, research_orgs array<string>")
    rows = affiliations.affiliation_pairs(df).collect()
    assert sorted((r.pubid, r.org_id or "") for r in rows) == [("a", ""), ("a", "x"), ("a", "x")]


def test_country_code_normalization(spark):
    iso = spark.createDataFrame([("GB", "GBR", "United Kingdom"), ("NA", "NAM", "Namibia")], schemas.COUNTRY_CODES)
    df = spark.createDataFrame([("GB",), ("NA",), ("ZZ",), (None,), ("gb",)], "country_code string")
    got = [r[0] for r in countries.normalize_country_code(df, iso).collect()]
    assert sorted(got, key=str) == sorted(["GBR", "NAM", None, None, None], key=str)
    with pytest.raises(Exception):
        countries.normalize_country_code(df, iso, on_unknown="error").collect()
    chained = countries.name_to_alpha3(countries.alpha2_to_name(df, iso), iso)
    assert sorted((r.country_code, r.alpha3) for r in chained.collect() if r.alpha3) == [("GB", "GBR"), ("NA", "NAM")]


def test_nan_score_does_not_win_max(spark):
    df = spark.createDataFrame(
        [("p", "n", 1.0, 2.0, "USA", "X", float("nan"), 1), ("q", "n", 1.0, 2.0, "USA", "X", 1.0, None)],
        "pubid string, name string, latitude double, longitude double, country_code string, country string, "
        "score double, times_cited bigint",
    )
    row = rollups.org_site_metrics(df).first()
    assert (row.publications, row.altmetrics_score, row.times_cited) == (2, 1.0, 1)
    assert rollups.topic_org_metrics(df).first().altmetrics_score == 1.0


def test_frequent_organizations_are_joined_apart_with_the_same_result(spark):
    from citescope.operators import affiliations as aff

    # Made-up feed for the test: "hot" is on most publications, one element is null.
    pubs = spark.createDataFrame(
        [(f"p{i}", ["hot", f"o{i % 7}"] if i % 5 else ["hot", None]) for i in range(200)] + [("q", ["cold"])],
        "id string, research_orgs array<string>",
    )
    orgs = spark.createDataFrame(
        [("hot", "Hot Org", None), ("o1", "One", None), ("cold", "Cold", None)], schemas.ORGANIZATIONS
    )
    hot = aff.frequent_org_ids(pubs, share=0.2)
    assert hot == ["hot"]
    pairs = aff.explode_affiliations(pubs)
    split = aff.attach_organizations(pairs, orgs, hot).select("id", "org_id", "name")
    plain = aff.attach_organizations(pairs, orgs).select("id", "org_id", "name")
    assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str)
    assert split.count() == 401
