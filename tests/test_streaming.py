"""Streaming feeds: stop and restart from the checkpoint, late and repeated rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from radarline.plans.history import all_violations, driver_weekly_history
from radarline.sources.tables import read_table
from radarline.streaming import feeds


def _write_slices(spark, sf_dir, folder, parts):
    events = read_table(spark, sf_dir, "speed_events")
    wk = F.date_trunc("week", "dh_carga")
    weeks = [r[0] for r in events.select(wk.alias("w")).distinct().orderBy("w").collect()]
    for i, w in enumerate(weeks[:parts] if parts else weeks):
        events.where(wk == F.lit(w)).coalesce(1).write.parquet(f"{folder}/{i:04d}")
    return len(weeks)


def test_feed_survives_restart(spark, sf_dir, out_dir):
    src = out_dir + "/src"
    sessions = read_table(spark, sf_dir, "driver_sessions")
    history = read_table(spark, sf_dir, "category_history")
    n = _write_slices(spark, sf_dir, src, 3)
    q = feeds.violation_feed(feeds.event_stream(spark, src + "/*", 2), lambda: sessions, lambda: history, out_dir + "/sink",
                             out_dir + "/chk")
    q.awaitTermination()
    # Write the remaining weeks (again including the first three: repeated rows must add nothing).
    events = read_table(spark, sf_dir, "speed_events")
    events.coalesce(1).write.parquet(f"{src}/{n:04d}")
    q = feeds.violation_feed(feeds.event_stream(spark, src + "/*", 2), lambda: sessions, lambda: history, out_dir + "/sink",
                             out_dir + "/chk")
    q.awaitTermination()
    got = feeds.read_feed(spark, out_dir + "/sink")
    want = all_violations(events, sessions, history)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_weekly_counts_take_late_rows(spark, sf_dir, out_dir):
    src = out_dir + "/src"
    sessions = read_table(spark, sf_dir, "driver_sessions")
    history = read_table(spark, sf_dir, "category_history")
    _write_slices(spark, sf_dir, src, 0)
    q = feeds.weekly_driver_counts(feeds.event_stream(spark, src + "/*", 3), lambda: sessions, lambda: history, out_dir + "/out",
                                   out_dir + "/chk")
    q.awaitTermination()
    got = feeds.read_counts(spark, out_dir + "/out", ["semana", "motorista", "obra", "n_eventos"])
    want = driver_weekly_history(all_violations(read_table(spark, sf_dir, "speed_events"), sessions, history))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert os.path.isdir(out_dir + "/chk/offsets")


def test_batches_see_new_sessions(spark, sf_dir, out_dir):
    """Sessions that appear while the stream runs are joined from the next batch on."""
    src = out_dir + "/src"
    _write_slices(spark, sf_dir, src, 2)
    sessions = read_table(spark, sf_dir, "driver_sessions")
    history = read_table(spark, sf_dir, "category_history")
    reads = []

    def growing():
        reads.append(1)
        return sessions.limit(0) if len(reads) == 1 else sessions

    feeds.violation_feed(feeds.event_stream(spark, src + "/*", 1), growing, lambda: history, out_dir + "/sink", out_dir + "/chk").awaitTermination()
    named = feeds.read_feed(spark, out_dir + "/sink").where("nm_colaborador IS NOT NULL")
    assert len(reads) > 1 and named.count() > 0


def test_no_events_give_empty_results(spark, sf_dir, out_dir):
    src = out_dir + "/src"
    read_table(spark, sf_dir, "speed_events").limit(0).write.parquet(src)
    history = read_table(spark, sf_dir, "category_history")
    feeds.site_daily_counts(feeds.event_stream(spark, src), lambda: history, out_dir + "/out", out_dir + "/chk").awaitTermination()
    got = feeds.read_counts(spark, out_dir + "/out", ["obra", "dt", "n_eventos"])
    assert got.columns == ["obra", "dt", "n_eventos"] and got.count() == 0
    assert feeds.read_feed(spark, out_dir + "/none").count() == 0
