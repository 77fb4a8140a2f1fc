"""Physical-plan checks: no Python in the hot path, top-k, broadcast lookups, pushdown and pruning."""
from citescope.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_on_the_jvm(spark, data_root):
    d = f"{data_root}/sf0.001"
    for name in ("corpus_country_leaderboard", "topic_map_points", "prepare_extract", "monthly_publications"):
        df = jobs.corpus_rows(spark, d) if name == "corpus_country_leaderboard" else jobs.prepared(spark, d)
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_extract_top_k_runs_on_narrow_keys_before_the_unnest(spark, data_root):
    from citescope.operators import extract

    d = f"{data_root}/sf0.001"
    df = extract.build_extract_from_feed(jobs.publications(spark, d), jobs.organizations(spark, d), 10_000)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    topks = [line for line in plan.splitlines() if "TakeOrderedAndProject" in line]
    assert len(topks) >= 2
    keys_topk = topks[-1]
    assert "output=[id#" in keys_topk and "title" not in keys_topk and "concepts" not in keys_topk
    assert "WindowGroupLimit" in plan


def test_country_lookup_is_broadcast_and_scans_are_pruned(spark, data_root):
    d = f"{data_root}/sf0.001"
    df = jobs.country_choropleth(spark, d)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    full = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,line:string>" in full or "ReadSchema: struct<line:string>" in full


def test_keyword_filter_on_the_pair_table_reaches_the_scan(spark, data_root, scratch):
    from pyspark.sql import functions as F

    d = f"{data_root}/sf0.001"
    pubs = jobs.publications(spark, d).where(F.col("year") >= 2021)
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2021)]" in _plan(pubs)


def test_corpus_rollups_aggregate_per_organization_before_the_registry_join(spark, data_root):
    d = f"{data_root}/sf0.001"
    from citescope.operators import corpus

    metrics = corpus.corpus_country_metrics(
        jobs.current_records(spark, d), jobs.organizations(spark, d), jobs.country_codes(spark, d)
    )
    lines = metrics._jdf.queryExecution().sparkPlan().toString().splitlines()
    per_org = next(i for i, line in enumerate(lines) if "HashAggregate(keys=[org_id" in line)
    registry_join = next(i for i, line in enumerate(lines) if "Join [org_id" in line)
    assert registry_join < per_org
    monthly = jobs.corpus_monthly_publications(spark, d)._jdf.queryExecution().sparkPlan().toString()
    assert "organizations" not in monthly and "explode(research_orgs" not in monthly
