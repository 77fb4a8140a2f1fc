"""Invariants that hold on any input, checked on generated tables and generated text."""

import datetime
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citescope.functions.dates import parse_date
from citescope.operators import countries
from citescope.plans import jobs, reports
from tests.helpers import bag


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_monthly_counts_sum_to_the_last_cumulative_value(spark, data_dir):
    rows = jobs.prepared(spark, data_dir).where(F.col("pubid").isNotNull()).cache()
    monthly = reports.monthly_publications(rows).agg(F.sum("publications")).first()[0]
    last = reports.cumulative_publications(rows).orderBy(F.col("date").desc()).first().cumulative_publications
    assert monthly == last


def test_reports_do_not_depend_on_partitioning(spark, data_dir):
    rows = jobs.prepared(spark, data_dir).cache()
    for build in (reports.country_leaderboard, reports.topic_leaderboard, reports.topic_map_points, reports.monthly_publications):
        assert bag(build(rows).collect()) == bag(build(rows.repartition(13, "pubid")).collect())


def test_lookup_codes_are_unique_and_name_chain_equals_code_conversion(spark, data_dir):
    iso = jobs.country_codes(spark, data_dir)
    assert iso.select("alpha2").distinct().count() == iso.count() == iso.select("alpha3").distinct().count()
    assert iso.select("country_name").distinct().count() == iso.count()
    codes = jobs.organizations(spark, data_dir).select(F.col("address.country_code").alias("country_code"))
    chained = countries.name_to_alpha3(countries.alpha2_to_name(codes, iso), iso).select("alpha3")
    direct = countries.normalize_country_code(codes, iso).select(F.col("country_code").alias("alpha3"))
    assert bag(chained.collect()) == bag(direct.collect())


def _python_date(text):
    """Brute-force statement of the date rule."""
    if text is None:
        return None
    t = text.strip()
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
            return datetime.date.fromisoformat(t)
        if re.fullmatch(r"\d{4}-\d{2}", t):
            return datetime.date(int(t[:4]), int(t[5:7]), 1)
        if re.fullmatch(r"\d{4}", t):
            return datetime.date(int(t), 1, 1)
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", t):
            return datetime.datetime.fromisoformat(t).date()
    except ValueError:
        return None
    return None


_piece = st.sampled_from(["2020", "2021", "1999", "0999", "-", "T", ":", "00", "01", "02", "12", "13", "29", "30", "31",
                          "59", "60", "24", " ", "/", "x", "9"])
_texts = st.one_of(st.none(), st.lists(_piece, min_size=0, max_size=8).map("".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(_texts, min_size=1, max_size=40))
def test_parse_date_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    # Years below 1000 are left out of the comparison: Python's date type has no year 0.
    expected = []
    for t in texts:
        d = _python_date(t)
        expected.append(d if d is None or d.year >= 1000 else None)
    assert [g if g is None or g.year >= 1000 else None for g in got] == expected


def test_extract_from_feed_equals_extract_from_current_records(spark, data_dir):
    from citescope.operators import extract

    feed, orgs = jobs.publications(spark, data_dir), jobs.organizations(spark, data_dir)
    for n in (1, 37, 10_000):
        a = extract.build_extract_from_feed(feed, orgs, n)
        b = extract.build_extract(jobs.current_records(spark, data_dir), orgs, n)
        c = extract.top_n_by_score(extract.build_full_extract(jobs.current_records(spark, data_dir), orgs), n)
        assert bag(a.collect()) == bag(b.collect()) == bag(c.collect())
