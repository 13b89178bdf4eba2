"""Physical plan shape: pushdown, no nested loops or Cartesian products, no Python UDFs."""

from __future__ import annotations

import pytest
from edge_tables import AS_OF

from radarline import session
from radarline.plans import history, scoring, sites, weekly


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_weekly_plan_pushes_window_and_avoids_nested_loops(spark, sf_dir):
    plan = _plan(weekly.weekly_top_drivers_job(spark, sf_dir, AS_OF))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "GreaterThanOrEqual(dh_excesso_velocidade,2024-01-22T00:00)" in plan
    assert "LessThan(dh_ult_mov" not in plan and "GreaterThanOrEqual(dh_ult_mov,2024-01-22T00:00)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_site_and_history_plans_have_no_python_or_cartesian(spark, sf_dir):
    for df in (sites.site_top_drivers_job(spark, sf_dir, AS_OF), history.weekly_site_summary_job(spark, sf_dir)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "EvalPython" not in plan


def test_event_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(weekly.weekly_top_drivers_job(spark, sf_dir, AS_OF))
    lines = plan.splitlines()
    at = next(i for i, ln in enumerate(lines) if "speed_events.parquet" in ln)
    schema = next(ln for ln in lines[at:] if ln.startswith("ReadSchema"))
    assert "dh_carga" not in schema and "nm_gestor" not in schema


def test_curated_events_prune_date_partitions(spark, sf_dir, out_dir):
    from radarline.plans.violations import weekly_violations
    from radarline.sources import ingest
    from radarline.sources.tables import load_tables
    ingest.ingest_speed_events_job(spark, sf_dir, out_dir)
    t = load_tables(spark, sf_dir, curated_events=f"{out_dir}/speed_events")
    df = weekly_violations(t.events, t.sessions, t.history, AS_OF)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(dt_excesso" in plan and "2024-01-22" in plan
    raw = load_tables(spark, sf_dir)
    want = weekly_violations(raw.events, raw.sessions, raw.history, AS_OF)
    assert sorted(map(repr, df.collect())) == sorted(map(repr, want.collect()))


def test_outputs_stay_in_one_place_across_sessions(spark):
    parent = spark.sparkContext._jsc.sc().getCheckpointDir().get().rpartition("/")[0]
    assert session.output_root(spark) == f"{parent}/radarline-output"


@pytest.mark.parametrize("job", [history.exceedance_by_driver_job, history.cross_site_drivers_job,
                                 scoring.driver_risk_score_job, scoring.site_violation_forecast_job])
def test_reports_on_some_weeks_read_only_these(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "GreaterThanOrEqual(dh_excesso_velocidade,20" in plan
    # A report that needs no driver names does not read the sessions at all.
    assert "GreaterThanOrEqual(dh_ult_mov,20" in plan or "dh_ult_mov" not in plan
