"""Bursts, influence, period counts, title search, repairs, estimates and map cells against plain versions."""

import datetime
import math
import random

import numpy as np
import pytest

from citescope import schemas
from citescope.operators.bursts import concept_bursts
from citescope.operators.distinct_counts import daily_country_sketches, publications_in_period
from citescope.operators.influence import organization_influence
from citescope.operators.map_tiles import map_tiles
from citescope.operators.repairs import affiliation_repairs
from citescope.plans import duckdb_sql, jobs
from tests.fixtures import frames, org, pub
from tests.helpers import duck, run_sql


def _pubs(spark, rows):
    return spark.createDataFrame(rows, schemas.PUBLICATIONS)


# ---- bursts ------------------------------------------------------------------------------------

def _plain_bursts(r, d):
    """Cheapest of all state sequences, found by trying every one; r and d are named and all publications per month."""
    p = sum(r) / sum(d)
    if p >= 0.5:
        return []
    cost = lambda i, q: -r[i] * math.log(q) - (d[i] - r[i]) * math.log(1 - q)
    n = len(d)

    def total(states):
        rises = sum(b and not a for a, b in zip((0, *states), states))
        return sum(cost(i, 2 * p if s else p) for i, s in enumerate(states)) + rises * math.log(n)

    every = [tuple(k >> i & 1 for i in range(n)) for k in range(1 << n)]
    best = min(every, key=lambda s: (round(total(s), 9), sum(s)))
    starts = [i for i in range(n) if best[i] and not (i and best[i - 1])]
    runs = [(i, next((j for j in range(i, n) if not best[j]), n) - 1) for i in starts]
    return [(a, b, sum(r[a : b + 1]), sum(cost(i, p) - cost(i, 2 * p) for i in range(a, b + 1))) for a, b in runs]


def test_bursts_equal_the_best_of_all_sequences(spark):
    rng = random.Random(5)
    months = [f"2020-{m:02d}" for m in range(1, 10)]
    named = {c: [rng.choice([0, 0, 1, 2, 6, 9]) for _ in months] for c in "abcdefgh"} | {"always": [20] * 9}
    sizes = [20, 25, 0, 20, 30, 20, 22, 0, 20]
    rows = []
    for k, month in enumerate(months):
        for i in range(sizes[k]):
            terms = [(c,) for c, r in named.items() if i < r[k]]
            rows.append(pub(f"{month}-{i}", "t", f"{month}-03", [], 0, None, concepts=[*terms, *terms, (None,)]))
    rows += [pub("year", "t", "2020", [], 0, None, concepts=[("a",)]), pub("none", "t", None, [], 0, None, concepts=None)]
    expected = set()
    for c, r in named.items():
        r = [min(a, b) for a, b in zip(r, sizes)]
        expected |= {(c, months[a], months[b], n, round(s, 6)) for a, b, n, s in _plain_bursts(r, sizes)}
    got = {(*r[:4], round(r.strength, 6)) for r in concept_bursts(_pubs(spark, rows)).collect()}
    assert got == expected and len(expected) > 3


# ---- influence -----------------------------------------------------------------------------------

def test_influence_solves_the_equations(spark):
    rng = random.Random(7)
    pairs = {(f"o{a:02d}", f"o{b:02d}"): rng.choice([1, 1, 3, 50]) for a, b in (sorted(rng.sample(range(40), 2)) for _ in range(70))}
    pairs |= {("o00", f"o{i:02d}"): 9 for i in range(1, 30)} | {("x", "y"): 1, ("s", "t"): 2, ("t", "u"): 7}  # parts of their own
    names = sorted({o for pair in pairs for o in pair})
    w = np.zeros((len(names),) * 2)
    for (a, b), n in pairs.items():
        w[names.index(a), names.index(b)] = w[names.index(b), names.index(a)] = n
    solution = np.linalg.solve(np.eye(len(names)) - 0.85 * w / w.sum(0), np.full(len(names), 0.15 / len(names)))
    joint = spark.createDataFrame([(*k, n) for k, n in pairs.items()], "org_a string, org_b string, publications long")
    orgs = spark.createDataFrame([org("x", "X", "Germany", "DE", 0.0, 0.0)], schemas.ORGANIZATIONS)
    got = {r.org_id: r for r in organization_influence(joint, orgs).collect()}
    assert sorted(got) == names and got["x"].name == "X" and got["y"].name is None
    assert max(abs(got[n].influence / s - 1) for n, s in zip(names, solution)) < 1e-5
    assert organization_influence(joint.limit(0), orgs).collect() == []


# ---- publications in a period --------------------------------------------------------------------

def test_period_counts_are_close_to_exact_ones(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = dict(run_sql(duck(folder), duckdb_sql.PUBLICATIONS_IN_PERIOD_SQL)[1])
    got = dict(map(tuple, jobs.publications_in_period(spark, folder).collect()))
    assert set(got) == set(exact) and max(exact.values()) > 10_000
    assert all(abs(got[c] - n) <= max(1, 0.03 * n) for c, n in exact.items())


def test_a_publication_counts_once_per_country_and_in_all(spark):
    pubs, orgs, iso = frames(spark)
    sketches = daily_country_sketches(pubs, orgs, iso)
    day = datetime.date
    got = dict(map(tuple, publications_in_period(sketches, day(2020, 1, 15), day(2020, 3, 2)).collect()))
    assert got == {"USA": 3, "GBR": 2, "NAM": 1, None: 4}
    assert dict(map(tuple, publications_in_period(sketches, day(2020, 1, 1), day(2021, 1, 1), ["GBR", "NAM"]).collect())) == {"GBR": 3, "NAM": 1, None: 4}
    assert dict(map(tuple, publications_in_period(sketches, day(1999, 1, 1), day(1999, 1, 2)).collect())) == {None: 0}


# ---- title search --------------------------------------------------------------------------------


# ---- repairs and estimates -----------------------------------------------------------------------

def test_repairs_find_hidden_ids(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.parsed_extract(spark, folder).where("org_id is not null").cache()
    hidden = {r.line_id: r.org_id for r in rows.select("line_id", "org_id").collect()}
    history = spark.read.parquet(f"{folder}/organization_history.parquet")
    found = {r.line_id: r.org_id for r in affiliation_repairs(rows.drop("org_id"), jobs.organizations(spark, folder), history).collect()}
    assert found.keys() == hidden.keys()
    named = {k: v for k, v in found.items() if v}
    assert all(hidden[k] == v for k, v in named.items()) and len(named) > 0.85 * len(hidden)


def test_repairs_leave_ties_open(spark):
    orgs = [org("a", "Same", "Germany", "DE", 1.0, 2.0), org("b", "Same", "Germany", "DE", 1.0, 2.0), org("c", None, None, None, None, None)]
    registry = spark.createDataFrame(orgs, schemas.ORGANIZATIONS)
    history = registry.selectExpr("id", "date'2020-01-01' as valid_from", "'Old' as name", "address").where("id = 'b'")
    same, old, nothing = ("Same", 1.0, 2.0, "DE", "Germany"), ("Old", 1.0, 2.0, "DE", "Germany"), (None,) * 5
    cases = [
        (same, ["a", "b"], None, 2), (old, ["a", "b"], "b", 1), (same, ["a", "a", "c"], "a", 1), (old, ["a"], "a", 1),
        (nothing, ["a", "gone"], "gone", 1), (nothing, ["a", None], None, 1), (nothing, ["c", "gone", None], None, 3),
        (nothing, ["a", "b"], None, 0), (same, ["gone", "c"], None, 0), (same, [], None, 0), (same, None, None, 0), (same, [None], None, 1),
    ]
    rows = [(i, f"p{i}", *site, ids) for i, (site, ids, *_) in enumerate(cases)]
    columns = "line_id long, pubid string, name string, latitude double, longitude double, country_code string, country string, research_orgs array<string>"
    got = affiliation_repairs(spark.createDataFrame(rows, columns), registry, history).collect()
    assert {r.line_id: (r.org_id, r.matches) for r in got} == {i: tuple(c[2:]) for i, c in enumerate(cases)}


def test_estimates_are_closer_than_the_known_numbers(spark, data_root):
    for cutoff in (datetime.datetime(2021, 7, 1), datetime.datetime(2022, 1, 1)):
        rows = jobs.expected_final_months(spark, f"{data_root}/sf0.1", cutoff.replace(tzinfo=datetime.timezone.utc)).collect()
        recent = sorted(rows)[-6:]
        miss = lambda column: sum(abs(r[column] - r.arrived) for r in recent)
        assert miss("expected") < 0.7 * miss("publications")
        assert all(r.publications <= r.expected and r.publications <= r.arrived for r in rows)


# ---- map cells -----------------------------------------------------------------------------------

@pytest.mark.parametrize("lat, lon, zoom, cell", [
    (0.0, 0.0, 1, (1, 1)), (1e-300, -1e-300, 1, (0, 0)), (-90.0, 180.0, 3, (7, 7)), (90.0, -180.0, 10, (0, 0)), (45.0, 45.0, 2, (2, 1)),
])
def test_sites_on_borders(spark, lat, lon, zoom, cell):
    columns = "latitude double, longitude double, publications long, altmetrics_score double, times_cited long"
    outside = [(91.0, 0.0, 9, 9.0, 9), (math.nan, 0.0, 9, 9.0, 9), (0.0, -180.5, 9, 9.0, 9)]
    got = map_tiles(spark.createDataFrame([(lat, lon, 2, None, 5), *outside], columns)).collect()
    assert len(got) == 11 and {(r.x, r.y) for r in got if r.zoom == zoom} == {cell}
    assert {(r.sites, r.publications, r.altmetrics_score, r.times_cited) for r in got} == {(1, 2, None, 5)}
