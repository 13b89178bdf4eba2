"""Schema checks, quarantine splits and the incremental merge load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from radarline.schemas import SchemaMismatch
from radarline.sources import incremental, ingest
from radarline.sources.tables import read_contacts_positional, read_table


def test_event_split_holds_every_row_once(spark, odd_dir, out_dir):
    clean = ingest.ingest_speed_events_job(spark, odd_dir, out_dir)
    bad = ingest.speed_events_quarantine_job(spark, odd_dir, out_dir)
    src = read_table(spark, odd_dir, "speed_events")
    assert clean.count() + bad.count() == src.count()
    assert set(clean.columns[-2:]) == {"dt_excesso", "duracao_s"}
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= {"missing_time", "missing_speed"}


def test_session_split_holds_every_row_once(spark, odd_dir, out_dir):
    good = ingest.ingest_driver_sessions_job(spark, odd_dir, out_dir)
    bad = ingest.driver_sessions_quarantine_job(spark, odd_dir, out_dir)
    assert good.count() + bad.count() == read_table(spark, odd_dir, "driver_sessions").count()
    assert good.where(F.col("dh_ini_mov") > F.col("dh_ult_mov")).count() == 0


def test_wrong_schema_fails_before_writing(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "id_excesso long, cd_placa string").write.parquet(
        str(tmp_path / "speed_events.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest.ingest_speed_events_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_contacts_need_seven_data_columns(spark, tmp_path):
    spark.createDataFrame([(1, "a", "b")], "contact_id long, x string, y string").write.parquet(
        str(tmp_path / "site_contacts.parquet"))
    with pytest.raises(SchemaMismatch):
        read_contacts_positional(spark, str(tmp_path))


def test_incremental_load_resumes_without_loss_or_copies(spark, odd_dir, out_dir, monkeypatch):
    src = read_table(spark, odd_dir, "speed_events")
    target = out_dir + "/target"
    merge, calls = incremental.merge_slice, []

    def stopping(*args):
        if len(calls) == 3:
            raise KeyboardInterrupt
        calls.append(args)
        merge(*args)

    monkeypatch.setattr(incremental, "merge_slice", stopping)
    with pytest.raises(KeyboardInterrupt):
        incremental.incremental_load(spark, src, target, dt.timedelta(days=7))
    monkeypatch.setattr(incremental, "merge_slice", merge)
    assert 0 < incremental.read_target(spark, target).count() < src.select("id_excesso").distinct().count()
    want = sorted(map(repr, src.distinct().collect()))
    for _ in range(2):
        assert sorted(map(repr, incremental.incremental_load(spark, src, target, dt.timedelta(days=7)).collect())) == want


def test_rows_added_to_a_loaded_week_are_merged(spark, odd_dir, out_dir):
    src = read_table(spark, odd_dir, "speed_events")
    middle = src.agg(F.expr("percentile(unix_micros(cast(dh_carga as timestamp)), 0.6)")).first()[0]
    part = src.where(F.expr(f"unix_micros(cast(dh_carga as timestamp)) <= {middle}"))
    target = out_dir + "/t2"
    incremental.incremental_load(spark, part, target)
    got = incremental.incremental_load(spark, src, target)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, src.distinct().collect()))
