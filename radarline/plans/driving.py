"""Driving time against speeding: trackers that went silent, and risk by hours at the wheel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarline.config import ReportConfig, to_date
from radarline.functions.text import norm
from radarline.operators.asof import MICROS_PER_HOUR, micros
from radarline.operators.filters import report_window
from radarline.operators.interval_join import interval_left_join, valid_sessions
from radarline.operators.intervals import union_length_per_week
from radarline.plans import violations as V
from radarline.plans.history import all_violations
from radarline.sources.tables import load_tables, read_table

TS = V.TS


def silent_trackers(events: DataFrame, sessions: DataFrame, as_of: dt.date) -> DataFrame:
    """Vehicles driven in the week before ``as_of`` without any event, with the number of events that their past suggests."""
    start, end = (F.lit(d).cast("timestamp_ntz") for d in (report_window(as_of)[0], as_of))
    driven = sessions.where(valid_sessions(sessions)).select(norm("cd_placa").alias("placa"), "dh_ini_mov", "dh_ult_mov")
    # Sessions are cut at the start of the week; a vehicle's time before and in the week are added up apart.
    before = driven.where(F.col("dh_ini_mov") < start).select(F.struct("placa", F.lit(False).alias("na_semana")).alias("k"), F.col("dh_ini_mov").alias("de"), F.least("dh_ult_mov", start).alias("ate"))
    during = driven.where((F.col("dh_ini_mov") < end) & (F.col("dh_ult_mov") > start)).select(
        F.struct("placa", F.lit(True).alias("na_semana")).alias("k"), F.greatest("dh_ini_mov", start).alias("de"), F.least("dh_ult_mov", end).alias("ate"))
    weeks = union_length_per_week(before.unionByName(during), "k", "de", "ate")
    hours = weeks.groupBy(F.col("k.placa").alias("placa")).agg(
        F.sum(F.when(F.col("k.na_semana"), F.col("horas"))).alias("horas"), F.sum(F.when(~F.col("k.na_semana"), F.col("horas"))).alias("horas_antes"))
    earlier = F.col(TS) < start
    seen = events.where(F.col(TS) < end).groupBy(norm("cd_placa").alias("placa")).agg(
        F.max(~earlier).alias("na_semana"), F.count_distinct(F.when(earlier, F.col("id_excesso"))).alias("n_antes"), F.max(F.when(earlier, F.col(TS))).alias("ultimo_evento"))
    silent = hours.where("horas > 0").join(seen, "placa", "left").where(~F.coalesce("na_semana", F.lit(False)))
    expected = F.when(F.col("horas_antes") > 0, F.col("horas") * F.coalesce("n_antes", F.lit(0)) / F.col("horas_antes"))
    return silent.select("placa", "horas", expected.alias("esperado"), "ultimo_evento")


def shift_hour_risk(av: DataFrame, sessions: DataFrame) -> DataFrame:
    """Violations per 100 driving hours by the hour since the session's start."""
    valid = sessions.where(valid_sessions(sessions)).distinct()
    events = av.select("id_excesso", "cd_placa", TS).distinct()
    pairs = interval_left_join(events, valid, {"ini": "dh_ini_mov"}, how="inner")
    hour = F.greatest(F.ceil((micros(TS) - micros("ini")) / MICROS_PER_HOUR) - 1, F.lit(0))
    counts = pairs.groupBy(hour.alias("hora")).agg(F.count(F.lit(1)).alias("n_eventos"))
    # Sessions by their whole hours: longer ones fill an hour, those that end in it add the rest. One row for each length.
    length = (micros("dh_ult_mov") - micros("dh_ini_mov")) / MICROS_PER_HOUR
    lengths = valid.groupBy(F.floor(length).alias("hora")).agg(F.count(F.lit(1)).alias("n"), F.sum(length - F.floor(length)).alias("resto"))
    every = counts.join(lengths, "hora", "full")
    longer = F.coalesce(F.sum("n").over(Window.orderBy(F.col("hora").desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = every.withColumn("horas", (longer + F.coalesce("resto", F.lit(0.0))).cast("double")).where(F.col("n_eventos").isNotNull())
    return hours.select("hora", "n_eventos", "horas", F.when(F.col("horas") > 0, 100 * F.col("n_eventos") / F.col("horas")).alias("taxa"))


# ---------------------------------------------------------------- job entry points

def silent_trackers_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Vehicles that were driven last week without a single speed event."""
    return silent_trackers(read_table(spark, tables_dir, "speed_events"), read_table(spark, tables_dir, "driver_sessions"), to_date(as_of))


def shift_hour_risk_job(spark: SparkSession, tables_dir: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Violations per 100 driving hours by how long the driver has been at the wheel."""
    t = load_tables(spark, tables_dir, contacts=False)
    return shift_hour_risk(all_violations(t.events, t.sessions, t.history, cfg), t.sessions)
