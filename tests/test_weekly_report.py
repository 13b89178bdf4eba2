"""The weekly report's rules on hand-built boundary cases."""

from __future__ import annotations

from edge_tables import AS_OF
from pyspark.sql import functions as F

from radarline.plans import sites, weekly


def _ids_names(df):
    return sorted((r["dh_excesso_velocidade"].isoformat(), r["nm_colaborador"] or "") for r in df.collect())


def test_detail_keeps_window_limits_and_floor(spark, edge_dir):
    detail = weekly.weekly_violation_detail_job(spark, edge_dir, AS_OF)
    assert detail.count() == 14
    rows = detail.collect()
    times = [r["dh_excesso_velocidade"] for r in rows]
    assert times == sorted(times, reverse=True)
    assert {r["Dia_da_semana"] for r in rows if r["dh_excesso_velocidade"].day == 28} == {"Domingo"}
    assert detail.columns[-1] == "Dia_da_semana" and len(detail.columns) == 14


def test_violations_pair_each_covering_session(spark, edge_dir):
    rows = weekly.weekly_violations_job(spark, edge_dir, AS_OF).collect()
    by_id: dict[int, list] = {}
    for r in rows:
        by_id.setdefault(r["id_excesso"], []).append(r)
    assert sorted(r["nm_colaborador"] for r in by_id[15]) == ["Bia", "Caio"]
    assert [r["nm_colaborador"] for r in by_id[16]] == ["Ana", "Ana"]
    assert by_id[14][0]["nm_colaborador"] == "Bia" and by_id[14][0]["id_ibutton"] == "KB"
    assert by_id[17][0]["nm_colaborador"] is None  # open session covers nothing
    assert 12 not in by_id and 13 not in by_id and 7 not in by_id and 8 not in by_id
    assert 9 in by_id and 10 in by_id and 11 in by_id
    assert 5 in by_id and 6 in by_id  # no duration floor before the detail


def test_ranking_order_and_ties(spark, edge_dir):
    got = [tuple(r) for r in weekly.weekly_top_drivers_job(spark, edge_dir, AS_OF).collect()]
    assert got == [("Ana", "A", 7), ("Bia", "A", 2), ("Ana", "B", 1), ("Ana", None, 1), ("Caio", "A", 1)]


def test_directory_first_seen_without_splitting(spark, edge_dir):
    got = [tuple(r) for r in sites.site_recipient_directory_job(spark, edge_dir).collect()]
    assert got == [("A", "b@example.com;a@example.com;c@example.com, a@example.com;"), ("C", "d@example.com"),
                   ("D'OESTE", "f@example.com")]


def test_site_reports_have_no_duration_floor(spark, edge_dir):
    detail = sites.site_weekly_detail_job(spark, edge_dir, AS_OF)
    counts = {r["obra"]: r["count"] for r in detail.groupBy("obra").count().collect()}
    assert counts == {"A": 13, "D'OESTE": 1}
    ranking = [tuple(r) for r in sites.site_top_drivers_job(spark, edge_dir, AS_OF).collect()]
    assert ranking == [("A", "Ana", "A", 9), ("A", "Bia", "A", 2), ("A", "Caio", "A", 1)]


def test_site_detail_order(spark, edge_dir):
    rows = sites.site_weekly_detail_job(spark, edge_dir, AS_OF).collect()
    keys = [(r["obra"], -r["dh_excesso_velocidade"].timestamp()) for r in rows]
    assert keys == sorted(keys)


def test_names_merge_by_case_and_trailing_space(spark, tmp_path):
    from edge_tables import write_edge_tables
    folder = write_edge_tables(spark, str(tmp_path))
    ev = spark.read.parquet(f"{folder}/speed_events.parquet")
    extra = ev.where(F.col("id_excesso") == 1).withColumn("id_excesso", F.lit(100).cast("long")).withColumn(
        "nm_colaborador", F.lit("ana  ")).withColumn("ds_obra", F.lit("a "))
    ev.unionByName(extra).write.mode("overwrite").parquet(f"{folder}/speed_events2.parquet")
    spark.read.parquet(f"{folder}/speed_events2.parquet").write.mode("overwrite").parquet(
        f"{folder}/speed_events.parquet")
    top = weekly.weekly_top_drivers_job(spark, folder, AS_OF).collect()
    assert tuple(top[0]) == ("Ana", "A", 8)


def test_ranking_counts_are_the_named_detail_rows(spark, sf_dir):
    from radarline.operators.filters import filter_named_driver
    detail = weekly.weekly_violation_detail_job(spark, sf_dir, AS_OF)
    counts = weekly.count_by_driver_site(detail)
    assert counts.agg(F.sum("qtd_excesso_semana")).first()[0] == filter_named_driver(detail).count()
    top = weekly.weekly_top_drivers_job(spark, sf_dir, AS_OF).collect()
    best = counts.agg(F.max("qtd_excesso_semana")).first()[0]
    assert top[0]["qtd_excesso_semana"] == best


def test_one_site_report_equals_site_filter(spark, sf_dir):
    from radarline.operators.filters import filter_site
    from radarline.plans.violations import weekly_violations
    from radarline.sources.tables import load_tables
    site_rows = sites.site_weekly_detail_job(spark, sf_dir, AS_OF)
    some_site = site_rows.select("obra").first()["obra"]
    t = load_tables(spark, sf_dir)
    direct = weekly.detail_rows(filter_site(weekly_violations(t.events, t.sessions, t.history, AS_OF), some_site),
                                min_duration=False)
    routed = site_rows.where(F.col("obra") == some_site).drop("obra")
    assert sorted(map(repr, routed.collect())) == sorted(map(repr, direct.collect()))


def test_input_order_changes_nothing(spark, sf_dir, tmp_path):
    for name in ("speed_events", "driver_sessions", "category_history", "site_contacts"):
        df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        df.orderBy(F.rand(11)).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (weekly.weekly_top_drivers_job, sites.site_recipient_directory_job, sites.site_top_drivers_job):
        a = [tuple(r) for r in job(spark, sf_dir).collect()]
        b = [tuple(r) for r in job(spark, str(tmp_path)).collect()]
        assert a == b
