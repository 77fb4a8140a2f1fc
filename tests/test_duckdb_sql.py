"""Every batch job equals its DuckDB statement, on a scale-factor table set and on the odd tables."""

import pytest

from citescope.plans import duckdb_sql, jobs
from tests.helpers import bag, duck, run_sql

NAMES = sorted(n for n in duckdb_sql.DUCKDB_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_sql_statement(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = run_sql(duck(data_dir), duckdb_sql.DUCKDB_SQL[name])
    assert list(df.columns) == cols
    assert bag(df.collect()) == bag(expected)


def test_approximate_summary_meets_its_rank_bound(spark, data_root):
    import bisect

    data_dir = f"{data_root}/sf0.01"
    got = {r.column: r for r in jobs.describe_numeric_approx(spark, data_dir).collect()}
    exact = {r.column: r for r in jobs.describe_numeric(spark, data_dir).collect()}
    con = duck(data_dir)
    _, rows = run_sql(con, duckdb_sql.PREPARED_EXTRACT_SQL)
    cols, _ = run_sql(con, duckdb_sql.PREPARED_EXTRACT_SQL + " LIMIT 0")
    for name in ("year", "times_cited", "recent_citations", "score", "latitude", "longitude", "month"):
        i = cols.index(name)
        values = sorted(float(r[i]) for r in rows if r[i] is not None)
        row, ref = got[name], exact[name]
        assert row["count"] == len(values) == ref["count"]
        assert (row.min, row.max) == (values[0], values[-1])
        assert abs(row.mean - ref.mean) <= 1e-9 * max(1.0, abs(ref.mean))
        assert abs(row.std - ref.std) <= 1e-9 * max(1.0, abs(ref.std))
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = row[col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, f"{name} {col} is not a value of the column"
            assert min(abs(r - q * n) for r in (lo, hi - 1)) <= 0.01 * n or lo <= q * n <= hi
