"""Stream jobs over feed files landing in waves, with a restart between waves."""

import datetime
import os

import pytest

from citescope import schemas
from citescope.operators import current, extract, rollups
from citescope.operators.prepare import prepare_extract
from citescope.plans import reports
from citescope.storage import complete_parts, read_parts, write_part
from citescope.streaming import corpus
from citescope.streaming import current as current_stream
from citescope.streaming import ingest
from tests.fixtures import ISO, ORGS, pub
from tests.helpers import bag

T = datetime.datetime

# Made-up deliveries for the test, landing in two waves.
WAVE1 = [
    pub("p1", "A vaccine trial", "2020-01-15", ["g1", "g2"], 10, 900.0, T(2021, 1, 1)),
    pub("p2", "Vaccine uptake", "2020-03-15", ["g1", "g3"], 4, 800.0, T(2021, 1, 2)),
    pub("p3", "Neutralizing antibody titres", "2020-04-20", ["g3", "g4"], 5, 700.0, T(2021, 1, 3)),
]
WAVE2 = [
    # Re-delivery of p1 with a shorter organization list and a lower score: its old pairs are taken back.
    pub("p1", "A vaccine trial", "2020-02-15", ["g2"], 12, 100.0, T(2021, 2, 1)),
    # Late copy of p2 with an older ingested_at: changes nothing.
    pub("p2", "Vaccine uptake", "2020-03-15", ["g5"], 4, 999.0, T(2020, 12, 1)),
    pub("p4", "Mass vaccination", "2020-06-02", ["g2", "g9"], 3, 600.0, T(2021, 2, 2)),
]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, schemas.PUBLICATIONS).write.parquet(folder)


def test_current_table_stream_with_restart(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, WAVE1, f"{landing}/w1")
    current_stream.run_current_publications(spark, f"{landing}/*", f"{scratch}/t", f"{scratch}/ck", 1)
    _land(spark, WAVE2, f"{landing}/w2")
    out = current_stream.run_current_publications(spark, f"{landing}/*", f"{scratch}/t", f"{scratch}/ck", 1)
    batch = current.current_publications(spark.createDataFrame(WAVE1 + WAVE2, schemas.PUBLICATIONS))
    assert bag(out.collect()) == bag(batch.collect())


def _corpus_rows(spark, rows):
    pubs = spark.createDataFrame(rows, schemas.PUBLICATIONS)
    orgs = spark.createDataFrame(ORGS, schemas.ORGANIZATIONS)
    iso = spark.createDataFrame(ISO, schemas.COUNTRY_CODES)
    return prepare_extract(extract.build_full_extract(current.current_publications(pubs), orgs), iso)


def test_monthly_and_country_streams_take_back_replaced_versions(spark, scratch):
    orgs = spark.createDataFrame(ORGS, schemas.ORGANIZATIONS)
    iso = spark.createDataFrame(ISO, schemas.COUNTRY_CODES)
    landing = f"{scratch}/landing"
    _land(spark, WAVE1, f"{landing}/w1")
    corpus.run_corpus_monthly_publications(spark, f"{landing}/*", f"{scratch}/m", f"{scratch}/mck", 1)
    corpus.run_corpus_country_metrics(spark, f"{landing}/*", orgs, iso, f"{scratch}/c", f"{scratch}/cck", 1)
    _land(spark, WAVE2, f"{landing}/w2")
    monthly = corpus.run_corpus_monthly_publications(spark, f"{landing}/*", f"{scratch}/m", f"{scratch}/mck", 1)
    countries = corpus.run_corpus_country_metrics(spark, f"{landing}/*", orgs, iso, f"{scratch}/c", f"{scratch}/cck", 1)
    rows = _corpus_rows(spark, WAVE1 + WAVE2)
    assert bag(monthly.collect()) == bag(reports.monthly_publications(rows).collect())
    assert bag(countries.collect()) == bag(rollups.country_metrics(rows).select(*countries.columns).collect())
    # p1's score of 900 was replaced by 100, so the United Kingdom's maximum falls to 600.
    assert {r.country_code: r.altmetrics_score for r in countries.collect()}["GBR"] == 600.0


def test_export_ingest_stream_is_exactly_once(spark, scratch):
    # Made-up extract lines for the test, one of them truncated.
    lines = [
        (1, "a.jsonl", '{"pubid": "p1", "date": "2020-01-02", "country_code": "GB", "times_cited": "3"}'),
        (2, "a.jsonl", '{"pubid": "p1", "date": "2020-01'),
        (3, "b.jsonl", ""),
        (4, "b.jsonl", '{"pubid": "p2", "date": "2020", "country_code": "gb"}'),
    ]
    iso = spark.createDataFrame(ISO, schemas.COUNTRY_CODES)
    landing = f"{scratch}/landing"
    spark.createDataFrame(lines[:2], schemas.EXTRACT_LINES).write.parquet(f"{landing}/a")
    ingest.run_export_ingest(spark, f"{landing}/*", iso, f"{scratch}/out", f"{scratch}/ck")
    spark.createDataFrame(lines[2:], schemas.EXTRACT_LINES).write.parquet(f"{landing}/b")
    ingest.run_export_ingest(spark, f"{landing}/*", iso, f"{scratch}/out", f"{scratch}/ck")
    ingest.run_export_ingest(spark, f"{landing}/*", iso, f"{scratch}/out", f"{scratch}/ck")
    got = {r.line_id: (r.date, r.country_code, r.times_cited) for r in ingest.prepared_table(spark, f"{scratch}/out").collect()}
    assert got == {1: (datetime.date(2020, 1, 2), "GBR", 3), 4: (datetime.date(2020, 1, 1), None, None)}
    assert [r.line_id for r in ingest.quarantine_table(spark, f"{scratch}/out").collect()] == [2]


class _FailOnce:
    """Wraps a function so that its first call raises, as a crash in the middle of a batch would."""

    def __init__(self, fn):
        self.fn, self.failed = fn, False

    def __call__(self, *args, **kwargs):
        if not self.failed:
            self.failed = True
            raise RuntimeError("simulated crash")
        return self.fn(*args, **kwargs)


def test_ingest_batch_that_crashed_midway_is_completed_once(spark, scratch, monkeypatch):
    # Made-up extract lines for the test.
    lines = [(i, "a.jsonl", '{"pubid": "p%d", "date": "2020-01-0%d"}' % (i, i)) for i in range(1, 6)]
    iso = spark.createDataFrame(ISO, schemas.COUNTRY_CODES)
    landing = f"{scratch}/landing"
    spark.createDataFrame(lines, schemas.EXTRACT_LINES).coalesce(1).write.parquet(f"{landing}/a")
    # The parse of the batch commits, then preparing it fails.
    monkeypatch.setattr(ingest, "prepare_extract", _FailOnce(ingest.prepare_extract))
    with pytest.raises(Exception):
        ingest.run_export_ingest(spark, f"{landing}/*", iso, f"{scratch}/out", f"{scratch}/ck")
    ingest.run_export_ingest(spark, f"{landing}/*", iso, f"{scratch}/out", f"{scratch}/ck")
    got = sorted(r.line_id for r in ingest.prepared_table(spark, f"{scratch}/out").collect())
    assert got == [1, 2, 3, 4, 5]


def test_corpus_batch_that_crashed_midway_counts_once(spark, scratch, monkeypatch):
    landing = f"{scratch}/landing"
    _land(spark, WAVE1, f"{landing}/w1")
    _land(spark, WAVE2, f"{landing}/w2")
    # The merge of the first batch commits, then summing its changes fails.
    monkeypatch.setattr(corpus, "changes_of", _FailOnce(corpus.changes_of))
    with pytest.raises(Exception):
        corpus.run_corpus_monthly_publications(spark, f"{landing}/*", f"{scratch}/m", f"{scratch}/ck")
    monthly = corpus.run_corpus_monthly_publications(spark, f"{landing}/*", f"{scratch}/m", f"{scratch}/ck")
    rows = _corpus_rows(spark, WAVE1 + WAVE2)
    assert bag(monthly.collect()) == bag(reports.monthly_publications(rows).collect())


def test_files_of_an_interrupted_write_are_not_read(spark, scratch):
    # A made-up write that stopped before committing: its data file is there, the marker is not.
    rows = spark.createDataFrame([(1,), (2,)], "n int").coalesce(1)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/t/part=0/broken")
    assert complete_parts(spark, f"{scratch}/t") == {}
    for _ in range(2):
        write_part(rows, f"{scratch}/t", "0")
    assert sorted(r.n for r in read_parts(spark, list(complete_parts(spark, f"{scratch}/t").values()), "n int").collect()) == [1, 2]


def test_reports_are_rewritten_after_each_run(spark, scratch):
    # Made-up extract lines for the test, arriving in two runs.
    iso = spark.createDataFrame(ISO, schemas.COUNTRY_CODES)
    line = '{"pubid": "p%d", "date": "2020-01-0%d", "country_code": "GB", "country": "United Kingdom"}'
    for run in (1, 2):
        spark.createDataFrame([(run, "a.jsonl", line % (run, run))], schemas.EXTRACT_LINES).write.parquet(f"{scratch}/in/{run}")
        ingest.refresh_reports_incrementally(spark, f"{scratch}/in/*", iso, f"{scratch}/out", f"{scratch}/ck")
        board = ingest.current_report(spark, f"{scratch}/out", "country_leaderboard").collect()
        assert [(r.country_code, r.publications) for r in board] == [("GBR", run)]
    with pytest.raises(ValueError):
        ingest.refresh_reports_incrementally(spark, f"{scratch}/in/*", iso, f"{scratch}/new", f"{scratch}/ck2", metric="unknown")
    assert not os.path.exists(f"{scratch}/new")


def test_stream_jobs_read_tables_of_several_files(spark, data_root, scratch):
    from citescope.plans import jobs
    from citescope.streaming import jobs as streams

    tables = ("publications", "extract_export", "organizations", "country_codes")
    for name in tables:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    pairs = [
        (streams.current_publications, jobs.current_publications),
        (streams.live_publications, jobs.current_publications),
        (streams.corpus_monthly_publications, jobs.corpus_monthly_publications),
        (streams.corpus_country_metrics, lambda *a: jobs.corpus_country_leaderboard(*a).drop("position")),
        (streams.export_ingest, jobs.prepare_extract),
    ]
    for stream, batch in pairs:
        got, expected = stream(spark, scratch), batch(spark, scratch)
        assert got.columns == expected.columns and bag(got.collect()) == bag(expected.collect()) and not got.isEmpty()
    assert streams.report_refresh(spark, scratch).where("report = 'prepared_extract' and rows > 0").count() == 1


def test_live_publications_after_stops_and_late_rows(spark, scratch):
    from citescope.streaming.live import run_live_publications

    day = datetime.datetime
    waves = [
        [pub("a", "first", None, ["g1"], 1, 1.0, day(2021, 1, 2)), pub("b", "only", None, None, 2, None, day(2021, 1, 2))],
        [pub("a", "second", None, [], 3, 2.0, day(2021, 3, 1)), pub("a", "second", None, [], 3, 2.0, day(2021, 3, 1))],
        [pub("a", "late", None, ["g2"], 2, 9.0, day(2021, 2, 1)), pub("c", "new", None, ["g1"], 0, 0.0, day(2021, 2, 1))],
    ]
    landed = []
    for wave in waves:  # each run is a restart
        landed += wave
        spark.createDataFrame(wave, schemas.PUBLICATIONS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        got = run_live_publications(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint")
        expected = current.current_publications(spark.createDataFrame(landed, schemas.PUBLICATIONS))
        assert bag(got.collect()) == bag(expected.collect())
    newest = complete_parts(spark, f"{scratch}/table")
    assert read_parts(spark, [newest[max(newest, key=int)]], schemas.PUBLICATIONS).count() == 2  # only the ids of the last wave
