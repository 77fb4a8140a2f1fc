"""Distributed positions, running totals and exact quartiles against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from citescope.operators.ordering import running_total, with_position
from citescope.operators.profile import describe_numeric, describe_numeric_approx, null_profile


def test_position_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(f"n{i:04d}", rnd.choice([None, 1.0, 2.0, 3.0, 5.0])) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, m double").repartition(7)
    out = with_position(df, [F.col("m").desc_nulls_last(), F.col("name")]).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    got = sorted(out, key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 501))
    assert [(r.name, r.m) for r in got] == expected


def test_running_total_matches_prefix_sums(spark):
    rows = [(i, i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, w int").repartition(5)
    out = {r.k: r.cum for r in running_total(df, [F.col("k")], F.col("w"), "cum").collect()}
    acc = 0
    for k, w in rows:
        acc += w
        assert out[k] == acc


def test_exact_quartiles_match_linear_interpolation(spark):
    rnd = random.Random(3)
    a = [rnd.choice([1, 2, 2, 3, 10, 11, None]) for _ in range(401)]
    b = [rnd.random() * 100 for _ in range(10)]
    df = spark.createDataFrame([(a[i], b[i] if i < len(b) else None, None) for i in range(len(a))],
                               "a bigint, b double, c double")
    got = {r.column: r for r in describe_numeric(df, ["a", "b", "c"]).collect()}
    for name, values in (("a", [x for x in a if x is not None]), ("b", b)):
        arr = np.array(values, dtype=float)
        row = got[name]
        assert row["count"] == len(arr)
        assert abs(row.mean - arr.mean()) < 1e-9
        assert abs(row.std - arr.std(ddof=1)) < 1e-9
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert abs(row[col] - np.quantile(arr, q)) < 1e-9
        assert (row.min, row.max) == (arr.min(), arr.max())
    assert got["c"]["count"] == 0 and got["c"].mean is None and got["c"].p50 is None


def test_single_value_has_no_deviation(spark):
    df = spark.createDataFrame([(5.0,)], "x double")
    row = describe_numeric(df, ["x"]).first()
    assert (row["count"], row.std, row.p25, row.p75) == (1, None, 5.0, 5.0)


def test_approximate_quartiles_are_values_near_the_rank(spark):
    values = list(range(1000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    row = describe_numeric_approx(df, ["x"]).first()
    for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert row[col] in values and abs(row[col] - q * 1000) <= 10


def test_null_profile_counts_each_column(spark):
    df = spark.createDataFrame([(None, "a", []), (1, None, None), (None, "", [None])], "x int, y string, z array<string>")
    assert {r.column: r.nulls for r in null_profile(df).collect()} == {"x": 2, "y": 1, "z": 1}
