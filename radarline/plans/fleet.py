"""Fleet usage views: driving hours, exposure, speeding episodes, identity and usage graphs,
review samples and vehicles with an outsized share of violations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarline.config import ReportConfig, to_date
from radarline.functions.text import norm, not_blank
from radarline.operators.episodes import episodes
from radarline.operators.graph import connected_components
from radarline.operators.interval_join import valid_sessions
from radarline.operators.intervals import union_length_per_week
from radarline.operators.ranking import top_k_per_group
from radarline.plans import violations as V
from radarline.plans.history import all_violations
from radarline.sources.tables import load_tables, read_table

TS = V.TS


def driver_hours(sessions: DataFrame) -> DataFrame:
    s = sessions.where(valid_sessions(sessions) & F.col("nm_colaborador").isNotNull())
    s = s.withColumn("motorista", norm("nm_colaborador"))
    out = union_length_per_week(s, "motorista", "dh_ini_mov", "dh_ult_mov")
    return out.where(F.col("horas") > 0)


def exposure_rate(av: DataFrame, sessions: DataFrame) -> DataFrame:
    s = sessions.where(valid_sessions(sessions)).withColumn("placa", norm("cd_placa"))
    hours = union_length_per_week(s, "placa", "dh_ini_mov", "dh_ult_mov")
    counts = av.groupBy(norm("cd_placa").alias("placa"), "semana").agg(
        F.count_distinct("id_excesso").alias("n_eventos"))
    both = hours.join(counts, ["placa", "semana"], "full").select(
        "placa", "semana", F.coalesce("horas", F.lit(0.0)).alias("horas"),
        F.coalesce("n_eventos", F.lit(0)).alias("n_eventos"))
    both = both.where((F.col("horas") > 0) | (F.col("n_eventos") > 0))
    taxa = F.when(F.col("horas") > 0, F.lit(100.0) * F.col("n_eventos") / F.col("horas"))
    return both.withColumn("taxa", taxa)


def speeding_episodes(av: DataFrame, gap_minutes: float = 10.0) -> DataFrame:
    ev = av.select("id_excesso", "cd_placa", TS, "nu_velocidade").distinct()
    ev = ev.withColumn("placa", norm("cd_placa"))
    return episodes(ev, "placa", TS, "nu_velocidade", gap_minutes)


def identity_clusters(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Names, keys and employee ids that occur together, linked into components."""
    def nodes(name: str, key: str, ident: str | None) -> F.Column:
        items = [F.when(not_blank(name), F.concat(F.lit("nome:"), norm(name))),
                 F.when(not_blank(key), F.concat(F.lit("chave:"), F.col(key)))]
        if ident:
            items.append(F.when(F.col(ident).isNotNull(), F.concat(F.lit("id:"), F.col(ident).cast("string"))))
        return F.filter(F.array(*items), lambda x: x.isNotNull())

    rows = (events.select(nodes("nm_colaborador", "id_ibutton", "id_colaborador").alias("ns"))
            .unionByName(sessions.select(nodes("nm_colaborador", "cd_ibutton", None).alias("ns")))
            .where(F.size("ns") > 0).distinct())
    # Linking every node of a row to the row's smallest node keeps the same components.
    hub = F.array_min("ns")
    edges = rows.select(hub.alias("src"), F.explode("ns").alias("dst")).distinct()
    all_nodes = rows.select(F.explode("ns").alias("node")).distinct()
    comp = connected_components(edges, all_nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    return comp.join(sizes, "component").select(F.col("node").alias("no"), F.col("component").alias("componente"),
                                                 "tamanho")


def shared_vehicle_components(sessions: DataFrame) -> DataFrame:
    """Drivers and vehicles linked by shared use; component named by its smallest plate."""
    s = sessions.where(valid_sessions(sessions) & F.col("nm_colaborador").isNotNull())
    # Plate labels sort before driver labels, so a component's smallest label is its smallest plate.
    edges = s.select(F.concat(F.lit("a"), norm("cd_placa")).alias("src"),
                     F.concat(F.lit("b"), norm("nm_colaborador")).alias("dst")).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(
        F.count(F.when(F.col("node").startswith("a"), 1)).alias("n_placas"),
        F.count(F.when(F.col("node").startswith("b"), 1)).alias("n_motoristas"))
    drivers = comp.where(F.col("node").startswith("b")).join(sizes, "component")
    return drivers.select(F.expr("substring(node, 2)").alias("motorista"),
                          F.expr("substring(component, 2)").alias("componente"), "n_placas", "n_motoristas")


def review_sample(weekly: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """Up to ``k`` distinct events per site, drawn uniformly by a seeded hash of the event id."""
    ev = weekly.where(F.col("ds_obra").isNotNull()).select("id_excesso", "ds_obra", TS, "nu_velocidade").distinct()
    ev = ev.withColumn("obra", norm("ds_obra")).withColumn("_draw", F.xxhash64(F.lit(seed), "id_excesso"))
    picked = top_k_per_group(ev, ["obra"], [F.col("_draw"), F.col("id_excesso")], k)
    return picked.select("obra", "id_excesso", TS, "nu_velocidade")


def heavy_plates(weekly: DataFrame, share: float = 0.01) -> DataFrame:
    """Vehicles holding at least ``share`` of the week's violations.

    Counts come from a distributed aggregate (partial counts per task, so
    memory per task is bounded by the plates it sees, not by the rows); the
    threshold is a scalar subquery over the total.
    """
    ev = weekly.select("id_excesso", "cd_placa").distinct()
    counts = ev.groupBy(norm("cd_placa").alias("placa")).agg(F.count(F.lit(1)).alias("n_aprox"))
    total = ev.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n_aprox") >= F.lit(share) * total)


# ---------------------------------------------------------------- job entry points

def driver_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each driver drove per calendar week, overlapping sessions counted once."""
    return driver_hours(read_table(spark, tables_dir, "driver_sessions"))


def exposure_rate_job(spark: SparkSession, tables_dir: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Violations per 100 driving hours for each vehicle and week."""
    t = load_tables(spark, tables_dir, contacts=False)
    return exposure_rate(all_violations(t.events, t.sessions, t.history, cfg), t.sessions)


def speeding_episodes_job(spark: SparkSession, tables_dir: str, gap_minutes: float = 10.0,
                          cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Each vehicle's violations grouped into episodes split by more than ``gap_minutes`` quiet."""
    t = load_tables(spark, tables_dir, contacts=False)
    return speeding_episodes(all_violations(t.events, t.sessions, t.history, cfg), gap_minutes)


def driver_identity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver names, keys and employee ids linked into identity clusters."""
    return identity_clusters(read_table(spark, tables_dir, "speed_events"),
                             read_table(spark, tables_dir, "driver_sessions"))


def shared_vehicle_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of drivers and vehicles connected by shared use."""
    return shared_vehicle_components(read_table(spark, tables_dir, "driver_sessions"))


def review_sample_per_site_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                               k: int = 10, seed: int = 42, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """A seeded random sample of last week's violations per site, for manual review."""
    t = load_tables(spark, tables_dir, contacts=False)
    return review_sample(V.weekly_violations(t.events, t.sessions, t.history, to_date(as_of), cfg), k, seed)


def approx_heavy_plates_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                            share: float = 0.01, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Vehicles with at least 1% of last week's violations."""
    t = load_tables(spark, tables_dir, contacts=False)
    return heavy_plates(V.weekly_violations(t.events, t.sessions, t.history, to_date(as_of), cfg), share)
