"""Outbox rows, exports and reruns of the weekly report jobs."""

from __future__ import annotations

import csv
import dataclasses
import datetime as dt
import glob
import os

from edge_tables import AS_OF
from pyspark.sql import functions as F

from radarline.config import ReportConfig
from radarline.plans import reports, sites, weekly
from radarline.schemas import DETAIL_SCHEMA
from radarline.sources import sinks

CFG = ReportConfig(recipients=("x@example.com", " ", "y@example.com", "x@example.com"))


def test_global_row_is_always_written(spark, edge_dir, out_dir):
    empty_week = dt.date(2030, 1, 7)
    rows = reports.weekly_global_report_job(spark, edge_dir, empty_week, out_dir, CFG).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["scope"], r["obra"], r["n_detail_rows"], r["n_ranking_rows"]) == ("global", None, 0, 0)
    assert r["recipients"] == ["x@example.com", "y@example.com"]
    assert "<tbody></tbody>" in r["body_html"] and "<th>qtd_excesso_semana</th>" in r["body_html"]
    assert os.path.exists(f"{out_dir}/exports/global/as_of=2030-01-07/{r['attachment_name']}")


def test_global_message_counts_and_table(spark, edge_dir, out_dir):
    r = reports.weekly_global_report_job(spark, edge_dir, AS_OF, out_dir, CFG).first()
    assert (r["n_detail_rows"], r["n_ranking_rows"]) == (14, 5)
    body = r["body_html"]
    assert body.index("<td>Bia</td>") < body.index("<td>Caio</td>")
    assert "<td>D&#x27;OESTE</td>" not in body  # quotes are not escaped, only & < >


def test_site_messages_need_detail_rows(spark, edge_dir, out_dir):
    rows = {r["obra"]: r for r in reports.weekly_site_reports_job(spark, edge_dir, AS_OF, out_dir, CFG).collect()}
    assert set(rows) == {"A", "D'OESTE"}
    a = rows["A"]
    assert a["recipients"] == ["b@example.com", "a@example.com", "c@example.com"]
    assert (a["n_detail_rows"], a["n_ranking_rows"]) == (13, 3)
    assert a["subject"] == CFG.title + " - A"
    d = rows["D'OESTE"]
    assert d["n_ranking_rows"] == 0 and "<tbody></tbody>" in d["body_html"]
    assert "/" not in d["attachment_name"] and "'" not in d["attachment_name"]


def test_exports_round_trip_exactly(spark, tmp_path):
    # Made-up values chosen to stress the delimited format.
    rows = [("a,b", 'quote "x"', "line\nbreak", "", None, " trailing ", dt.datetime(2024, 1, 2, 3, 4, 5, 120001))]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, t timestamp_ntz")
    sinks.write_csv(df, str(tmp_path / "x"), newest_first="t")
    back = sinks.read_csv(spark, str(tmp_path / "x"), df.schema).collect()
    assert [tuple(r) for r in back] == rows


def test_export_equals_detail_and_is_newest_first(spark, edge_dir, out_dir):
    back = reports.export_weekly_detail_job(spark, edge_dir, AS_OF, out_dir)
    want = weekly.weekly_violation_detail_job(spark, edge_dir, AS_OF)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, want.collect()))
    files = [f for f in os.listdir(f"{out_dir}/exports/global/as_of={AS_OF}") if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(f"{out_dir}/exports/global/as_of={AS_OF}/{files[0]}", encoding="utf-8").read().splitlines()
    assert lines[0] == ",".join(DETAIL_SCHEMA.names)
    stamps = [ln.split(",")[5] for ln in lines[1:]]
    assert stamps == sorted(stamps, reverse=True)


def test_site_export_folders_round_trip(spark, edge_dir, out_dir):
    back = reports.export_site_detail_job(spark, edge_dir, AS_OF, out_dir)
    want = sites.site_weekly_detail_job(spark, edge_dir, AS_OF)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, want.collect()))
    folders = sorted(f for f in os.listdir(f"{out_dir}/exports/sites/as_of={AS_OF}") if f.startswith("obra="))
    assert folders == ["obra=A", "obra=D%27OESTE"]


def test_run_is_idempotent_and_keeps_other_dates(spark, edge_dir, out_dir):
    other = dt.date(2024, 1, 22)
    first = sorted(map(repr, reports.weekly_report_run_job(spark, edge_dir, other, out_dir, CFG).collect()))
    run1 = reports.weekly_report_run_job(spark, edge_dir, AS_OF, out_dir, CFG).collect()
    run2 = reports.weekly_report_run_job(spark, edge_dir, AS_OF, out_dir, CFG).collect()
    assert sorted(map(repr, run1)) == sorted(map(repr, run2))
    assert [(r["scope"], r["obra"]) for r in run2] == [("global", None), ("site", "A"), ("site", "D'OESTE")]
    still = sorted(map(repr, reports.read_outbox(spark, out_dir, [other]).collect()))
    assert still == first


def test_backfill_resumes_and_matches_single_runs(spark, edge_dir, out_dir):
    dates = [dt.date(2024, 1, 22), AS_OF]
    root = out_dir + "/bf"
    part = reports.report_backfill(spark, edge_dir, dates[:1], CFG, root)
    marker = f"{root}/_done/as_of=2024-01-22"
    stamp = os.path.getmtime(marker)
    full = reports.report_backfill(spark, edge_dir, dates, CFG, root)
    assert os.path.getmtime(marker) == stamp  # finished week not redone
    assert sorted(map(repr, full.where(F.col("as_of") == dates[0]).collect())) == sorted(map(repr, part.collect()))
    single = reports.weekly_report_run_job(spark, edge_dir, AS_OF, out_dir + "/single", CFG)
    assert sorted(map(repr, full.where(F.col("as_of") == AS_OF).collect())) == sorted(map(repr, single.collect()))


def test_site_export_replaces_earlier_folders(spark, edge_dir, out_dir):
    from radarline.sources.sinks import write_csv
    stale = spark.createDataFrame([("OLD SITE", "x")], "obra string, nm_colaborador string")
    write_csv(stale, f"{out_dir}/exports/sites/as_of={AS_OF}", partition_by=("obra",))
    reports.export_site_detail_job(spark, edge_dir, AS_OF, out_dir)
    folders = sorted(f for f in os.listdir(f"{out_dir}/exports/sites/as_of={AS_OF}") if f.startswith("obra="))
    assert folders == ["obra=A", "obra=D%27OESTE"]


def _attachment(root, row):
    day = row["as_of"].isoformat()
    folder = f"{root}/exports/global/as_of={day}" if row["scope"] == "global" else f"{root}/exports/sites/as_of={day}/*"
    return glob.glob(f"{folder.removeprefix('file:')}/{row['attachment_name']}")


def test_every_attachment_is_a_file_with_the_stated_rows(spark, sf_dir, out_dir):
    outbox = reports.report_backfill(spark, sf_dir, [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)], CFG, out_dir).collect()
    assert {r["scope"] for r in outbox} == {"global", "site"} and len({r["as_of"] for r in outbox}) == 3
    for row in outbox:
        files = _attachment(out_dir, row)
        assert len(files) == 1, row["attachment_name"]
        rows = list(csv.DictReader(open(files[0], encoding="utf-8", newline="")))
        times = [r["dh_excesso_velocidade"] for r in rows]
        assert len(rows) == row["n_detail_rows"] and times == sorted(times, reverse=True)


def test_backfill_rebuilds_only_weeks_that_changed(spark, sf_dir, out_dir, monkeypatch):
    dates, done = [dt.date(2024, 1, 15), dt.date(2024, 1, 22), dt.date(2024, 1, 29)], []
    real = reports.global_report
    monkeypatch.setattr(reports, "global_report", lambda s, t, d, *a: done.append(d) or real(s, t, d, *a))
    reports.report_backfill(spark, sf_dir, dates[1:2], CFG, out_dir)
    reports.report_backfill(spark, sf_dir, dates, CFG, out_dir)
    assert done == [dates[1], dates[0], dates[2]]
    other = dataclasses.replace(CFG, title="Outro assunto")
    again = reports.report_backfill(spark, sf_dir, dates, other, out_dir).where("scope = 'global'").collect()
    assert len(done) == 6 and {r["subject"] for r in again} == {"Outro assunto"}
