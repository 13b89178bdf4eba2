"""Event-level views over all dates: session pairing, attribution, classification, calendar labels.

Event rows loaded more than once are identical copies sharing ``id_excesso``;
queries that report per event keep one copy (a distributed aggregate on the
id, never a collect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarline.config import ReportConfig
from radarline.functions.calendar import time_band, weekday_label
from radarline.functions.text import norm, not_blank
from radarline.operators.classify import heavy_categories, is_violation, with_vehicle_class
from radarline.operators.interval_join import interval_left_join
from radarline.sources.tables import read_table

TS = "dh_excesso_velocidade"


def one_copy_per_event(events: DataFrame) -> DataFrame:
    """Keep one row per ``id_excesso``.

    Copies of an id are identical rows, so a distinct over the columns in use
    keeps exactly one; it plans as a hash aggregate on those columns.
    """
    return events.distinct()


def session_pairs(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every event row with every covering session row; unmatched events keep one row."""
    payload = {"sessao_nm_colaborador": "nm_colaborador", "sessao_cd_ibutton": "cd_ibutton",
               "dh_ini_mov": "dh_ini_mov", "dh_ult_mov": "dh_ult_mov"}
    return interval_left_join(events.select("id_excesso", "cd_placa", TS, "nm_colaborador", "id_ibutton"),
                              sessions, payload)


def attribution(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Who drove each event: count of covering sessions, source of the name, names and keys."""
    pairs = session_pairs(one_copy_per_event(events.select("id_excesso", "cd_placa", TS, "nm_colaborador",
                                                           "id_ibutton")), sessions)
    ev_name, ev_key = not_blank("nm_colaborador"), not_blank("id_ibutton")
    g = pairs.groupBy("id_excesso", F.col("nm_colaborador").alias("_nm"), F.col("id_ibutton").alias("_key")).agg(
        F.count("dh_ini_mov").alias("n_sessoes"),
        F.max(ev_name).alias("_own_name"),
        F.max(ev_key).alias("_own_key"),
        F.sort_array(F.collect_set("sessao_nm_colaborador")).alias("_snames"),
        F.sort_array(F.collect_set("sessao_cd_ibutton")).alias("_skeys"),
    )
    fonte = (F.when(F.col("_own_name"), F.lit("event"))
             .when(F.size("_snames") > 0, F.lit("session")).otherwise(F.lit("none")))
    nomes = F.when(F.col("_own_name"), F.array(F.col("_nm"))).otherwise(F.col("_snames"))
    chaves = F.when(F.col("_own_key"), F.array(F.col("_key"))).otherwise(F.col("_skeys"))
    return g.select("id_excesso", "n_sessoes", fonte.alias("fonte"), nomes.alias("nomes"), chaves.alias("chaves"))


def classification(events: DataFrame, history: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Vehicle class, applicable limit and violation flag of every event."""
    ev = one_copy_per_event(events.select("id_excesso", "ds_categoria", "nu_velocidade"))
    return with_vehicle_class(ev, history, cfg).select(
        "id_excesso", "ds_categoria", "nu_velocidade", "classe", "limite",
        is_violation().alias("excesso"))


def calendar_labels(events: DataFrame) -> DataFrame:
    """Date, Portuguese weekday and report time band of every timed event."""
    ev = one_copy_per_event(events.select("id_excesso", TS).where(F.col(TS).isNotNull()))
    return ev.select("id_excesso", F.to_date(TS).alias("dt"), weekday_label(TS).alias("Dia_da_semana"),
                     time_band(TS).alias("faixa_hora"))


def attribution_conflicts(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events whose recorded driver differs from the name on a covering session."""
    named = one_copy_per_event(events.where(not_blank("nm_colaborador")).select(
        "id_excesso", "cd_placa", TS, "nm_colaborador", "id_ibutton"))
    pairs = session_pairs(named, sessions)
    differing = pairs.where(F.col("sessao_nm_colaborador").isNotNull()
                            & (norm("sessao_nm_colaborador") != norm("nm_colaborador")))
    return differing.groupBy("id_excesso", F.col("nm_colaborador").alias("nome_evento")).agg(
        F.sort_array(F.collect_set("sessao_nm_colaborador")).alias("nomes_sessao"))


def unmatched_events_by_plate(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events no session covers, counted per normalised plate and day."""
    timed = one_copy_per_event(events.where(F.col(TS).isNotNull()).select(
        "id_excesso", "cd_placa", TS, "nm_colaborador", "id_ibutton"))
    pairs = session_pairs(timed, sessions)
    unmatched = pairs.where(F.col("dh_ini_mov").isNull())
    return unmatched.groupBy(norm("cd_placa").alias("placa"), F.to_date(TS).alias("dt")).agg(
        F.count_distinct("id_excesso").alias("n_eventos"))


# ---------------------------------------------------------------- job entry points

def session_interval_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every speeding event paired with every covering session of its plate, unmatched kept."""
    ev = read_table(spark, tables_dir, "speed_events")
    s = read_table(spark, tables_dir, "driver_sessions")
    return session_pairs(ev, s).select("id_excesso", "cd_placa", TS, "sessao_nm_colaborador",
                                       "sessao_cd_ibutton", "dh_ini_mov", "dh_ult_mov")


def driver_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each event: covering sessions, where the driver name came from, names and keys."""
    return attribution(read_table(spark, tables_dir, "speed_events"), read_table(spark, tables_dir, "driver_sessions"))


def speeding_classification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, limit and violation flag of every event, all dates, no duration floor."""
    return classification(read_table(spark, tables_dir, "speed_events"),
                          read_table(spark, tables_dir, "category_history"))


def heavy_category_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History categories under the heavy limit, with their row counts."""
    return heavy_categories(read_table(spark, tables_dir, "category_history"), count_rows=True)


def event_calendar_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, weekday and time band of every timed event."""
    return calendar_labels(read_table(spark, tables_dir, "speed_events"))


def attribution_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose recorded driver differs from a covering session's driver."""
    return attribution_conflicts(read_table(spark, tables_dir, "speed_events"),
                                 read_table(spark, tables_dir, "driver_sessions"))


def unmatched_events_by_plate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events without a covering session per plate and day."""
    return unmatched_events_by_plate(read_table(spark, tables_dir, "speed_events"),
                                     read_table(spark, tables_dir, "driver_sessions"))
