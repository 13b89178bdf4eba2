"""Silent trackers, risk by hours at the wheel, the effect of rankings, and the refresh of the shared tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from comparison import assert_same, spark_rows

from radarline.config import ReportConfig
from radarline.plans import driving, effect, history, refresh, sites, vehicles, weekly
from radarline.plans import vehicle_sql as R
from radarline.plans.reference_sql import fill
from radarline.sources import ingest
from radarline.sources.published import published_run


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_driving_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(driving.shift_hour_risk_job(spark, folder), folder, R.SHIFT_HOUR_RISK)
    for as_of in ("2024-01-29", "2024-03-06"):
        assert_same(driving.silent_trackers_job(spark, folder, as_of), folder, fill(R.SILENT_TRACKERS, as_of=as_of))


def test_report_effect(spark, sf_dir):
    """Uncut rankings of single weeks, compared in Python; few places make many ties."""
    cfg = ReportConfig(top_k=3)
    day, week = dt.date(2024, 1, 29), dt.timedelta(days=7)
    rank = lambda k: (k[0], k[1] is None, k[1] or "")
    name = lambda s: None if s is None else s.rstrip(" ").upper()

    def rankings(as_of):
        found = {None: Counter((name(r["nm_colaborador"]), name(r["ds_obra"])) for r in weekly.weekly_violation_detail_job(spark, sf_dir, as_of).collect() if name(r["nm_colaborador"]))}
        for r in sites.site_weekly_detail_job(spark, sf_dir, as_of).collect():
            if name(r["nm_colaborador"]):
                found.setdefault(r["obra"], Counter())[(name(r["nm_colaborador"]), "")] += 1
        return found

    weeks = {d: rankings(d) for d in (day, day + week, day + 2 * week)}
    want = []
    for as_of in (day, day + week):
        for obra, counts in weeks[as_of].items():
            order = sorted(counts, key=lambda k: (-counts[k], rank(k)))
            if len(order) > 3 and counts[order[3]] == counts[order[2]]:
                later = weeks[as_of + week].get(obra, Counter())
                tied = [[later[k] for k in side if counts[k] == counts[order[2]]] for side in (order[:3], order[3:])]
                want.append((as_of, obra, counts[order[2]], *map(len, tied), *(float(f"{sum(t) / len(t):.9g}") for t in tied)))
    got = effect.report_effect_job(spark, sf_dir, day, day + week, cfg=cfg)
    assert want and spark_rows(got) == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_refresh_publishes_all_tables_or_none(spark, request, tables, out_dir, monkeypatch):
    folder = request.getfixturevalue(tables)
    jobs = {"eventos": ingest.ingest_speed_events_job, "sessoes": ingest.ingest_driver_sessions_job, "contatos": ingest.ingest_site_contacts_job,
            "implantacoes": vehicles.deployment_timeline_job, "excessos": history.all_violations_job, "semanas": history.driver_weekly_history_job}
    rejected = {"eventos": ingest.speed_events_quarantine_job, "sessoes": ingest.driver_sessions_quarantine_job}
    want = [(name, job(spark, folder).count(), rejected[name](spark, folder).count() if name in rejected else 0) for name, job in jobs.items()]
    assert published_run(spark, out_dir) is None
    assert spark_rows(refresh.table_refresh_run_job(spark, folder, out_dir)) == sorted(want, key=repr)
    first = published_run(spark, out_dir)
    for name, job in jobs.items():
        df = job(spark, folder)
        assert spark_rows(spark.read.schema(df.schema).parquet(f"{first}/{name}").select(*df.columns)) == spark_rows(df)
    with monkeypatch.context() as m:
        m.setattr(refresh, "driver_weekly_history", lambda av: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.table_refresh_run_job(spark, folder, out_dir)
    assert published_run(spark, out_dir) == first
    assert spark_rows(refresh.table_refresh_run_job(spark, folder, out_dir)) == sorted(want, key=repr) and published_run(spark, out_dir) != first
