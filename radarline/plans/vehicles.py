"""Where vehicles were deployed, who is likely to have driven them, and how they were used together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarline.config import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF, ReportConfig, to_date
from radarline.functions.text import norm, not_blank
from radarline.operators.asof import micros, nearest_mark
from radarline.operators.interval_join import valid_sessions
from radarline.operators.timeline import overlay
from radarline.plans import violations as V
from radarline.plans.history import all_violations
from radarline.sources.scratch import written
from radarline.sources.tables import load_tables, read_table

TS = V.TS
MICROS_PER_MINUTE = 60_000_000


def deployment_timeline(history: DataFrame) -> DataFrame:
    """The category and site that apply to each vehicle on any day, as periods that don't overlap."""
    known = history.where(F.col("ds_categoria").isNotNull()).select(
        norm("cd_placa").alias("placa"), norm("ds_categoria").alias("categoria"), norm("ds_obra").alias("obra"), "dt_inicio", "dt_fim")
    return overlay(known, "placa", "dt_inicio", "dt_fim", "categoria", "obra").select("placa", "inicio", "fim", "categoria", "obra")


def likely_drivers(av: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each violation without a driver's name, with the vehicle's last driver before it and the first one after it."""
    unnamed = av.groupBy("id_excesso", norm("cd_placa").alias("placa"), TS).agg(F.max(not_blank("nm_colaborador")).alias("named"))
    events = written(unnamed.where(~F.col("named")).drop("named"), "unnamed-violations")
    driven = sessions.where(valid_sessions(sessions) & not_blank("nm_colaborador")).select(
        norm("cd_placa").alias("placa"), norm("nm_colaborador").alias("motorista"), "dh_ini_mov", "dh_ult_mov")
    found = nearest_mark(events, driven, "placa", TS, "dh_ult_mov", "motorista", ("motorista_antes", "horas_antes"))
    found = nearest_mark(found, driven, "placa", TS, "dh_ini_mov", "motorista", ("motorista_depois", "horas_depois"), later=True)
    return found.select("id_excesso", "placa", TS, "motorista_antes", "horas_antes", "motorista_depois", "horas_depois")


def _movements(sessions: DataFrame, window: tuple[dt.date, dt.date]) -> DataFrame:
    """When each vehicle was in motion on each day: ``placa, dt, inicio, fim`` in microseconds, without overlaps."""
    first, last = (F.lit(d) for d in window)
    s = sessions.where(valid_sessions(sessions)).select(norm("cd_placa").alias("placa"), "dh_ini_mov", "dh_ult_mov").where(
        (F.to_date("dh_ult_mov") >= first) & (F.to_date("dh_ini_mov") <= last))
    days = F.sequence(F.greatest(F.to_date("dh_ini_mov"), first), F.least(F.to_date("dh_ult_mov"), last))
    s = s.withColumn("dt", F.explode(days))
    midnight, next_midnight = F.col("dt").cast("timestamp_ntz"), F.date_add("dt", 1).cast("timestamp_ntz")
    pieces = s.groupBy("placa", "dt", F.greatest(micros("dh_ini_mov"), micros(midnight)).alias("inicio")).agg(
        F.max(F.least(micros("dh_ult_mov"), micros(next_midnight) - 1)).alias("fim"))
    in_day = Window.partitionBy("placa", "dt").orderBy("inicio")
    reached = F.max("fim").over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.col("inicio") > reached), F.col("inicio"))
    joined = pieces.withColumn("_start", starts).withColumn("_start", F.max("_start").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("placa", "dt", "_start").agg(F.max("fim").alias("fim")).withColumnRenamed("_start", "inicio")


def peak_vehicles_in_use(sessions: DataFrame, history: DataFrame, window: tuple[dt.date, dt.date]) -> DataFrame:
    """The most vehicles of a site in motion at one instant of a day, and the first such instant.

    Starts and ends are added up hour by hour; each hour goes on from the number
    that the hours before it leave in motion, so a site with many vehicles is spread over tasks.
    """
    periods = deployment_timeline(history).select(F.col("placa").alias("_placa"), F.col("inicio").alias("_de"), F.col("fim").alias("_ate"), "obra")
    deployed = (F.col("placa") == F.col("_placa")) & (F.col("dt") >= F.col("_de")) & (F.col("_ate").isNull() | (F.col("dt") <= F.col("_ate")))
    moving = _movements(sessions, window).join(periods, deployed, "left").select("obra", "dt", "inicio", "fim")
    # A vehicle is still in motion at the instant of its end, so it leaves one microsecond later.
    change = F.explode(F.array(F.struct(F.col("inicio").alias("t"), F.lit(1).alias("n")), F.struct((F.col("fim") + 1).alias("t"), F.lit(-1).alias("n"))))
    changes = moving.select("obra", "dt", change.alias("c")).groupBy("obra", "dt", F.col("c.t").alias("t")).agg(F.sum("c.n").alias("n"))
    changes = changes.withColumn("hour", F.floor(F.col("t") / (60 * MICROS_PER_MINUTE)))
    hours = changes.groupBy("obra", "dt", "hour").agg(F.sum("n").alias("left"))
    before = Window.partitionBy("obra", "dt").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(F.col("obra").alias("_obra"), F.col("dt").alias("_dt"), F.col("hour").alias("_hour"), F.coalesce(F.sum("left").over(before), F.lit(0)).alias("at_start"))
    running = F.sum("n").over(Window.partitionBy("obra", "dt", "hour").orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    same_hour = F.col("obra").eqNullSafe(F.col("_obra")) & (F.col("dt") == F.col("_dt")) & (F.col("hour") == F.col("_hour"))
    counted = changes.withColumn("running", running).join(hours, same_hour).withColumn("moving", F.col("running") + F.col("at_start"))
    peak = counted.groupBy("obra", "dt").agg(F.min(F.struct((-F.col("moving")).alias("n"), "t")).alias("p"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return peak.select("obra", "dt", (-F.col("p.n")).alias("pico"), F.timestamp_add("MICROSECOND", F.col("p.t"), epoch).alias("instante"))


def speeding_together(av: DataFrame, minutes: int = 10) -> DataFrame:
    """Pairs of vehicles that speed at the same address at most ``minutes`` apart.

    Times are cut into buckets of that length; an event meets those of its own
    bucket and the next one, so no event is compared with a whole address.
    """
    limit = minutes * MICROS_PER_MINUTE
    events = av.where(not_blank("ds_endereco")).select(
        "id_excesso", norm("cd_placa").alias("placa"), norm("nm_uf").alias("uf"), norm("nm_cidade").alias("cidade"), norm("ds_endereco").alias("endereco"), TS).distinct()
    events = written(events.withColumn("t", micros(TS)).withColumn("bucket", F.floor(F.col("t") / max(limit, 1))), "violations-by-address")
    a, b = events.alias("a"), events.withColumn("bucket", F.explode(F.array("bucket", F.col("bucket") - 1))).alias("b")
    same = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.endereco") == F.col("b.endereco"))
    for c in ("uf", "cidade"):
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    # The later event of a pair is on the right; of two at the same instant the one with the larger plate.
    in_time = (F.col("b.t") - F.col("a.t")).between(0, limit) & (F.col("a.placa") != F.col("b.placa"))
    in_order = (F.col("a.t") < F.col("b.t")) | (F.col("a.placa") < F.col("b.placa"))
    met = a.join(b, same & in_time & in_order)
    first_is_a = F.col("a.placa") < F.col("b.placa")
    pairs = met.select(F.least("a.placa", "b.placa").alias("placa_a"), F.greatest("a.placa", "b.placa").alias("placa_b"),
                       F.to_date(F.when(first_is_a, F.col(f"a.{TS}")).otherwise(F.col(f"b.{TS}"))).alias("dia"), F.col(f"a.{TS}").alias("de"), F.col(f"b.{TS}").alias("ate"))
    days = pairs.groupBy("placa_a", "placa_b", "dia").agg(F.count(F.lit(1)).alias("n"), F.min("de").alias("de"), F.max("ate").alias("ate"))
    return days.groupBy("placa_a", "placa_b").agg(F.sum("n").alias("n_encontros"), F.count(F.lit(1)).alias("n_dias"), F.min("de").alias("primeiro"), F.max("ate").alias("ultimo"))


# ---------------------------------------------------------------- job entry points

def deployment_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One timeline per vehicle that says which category and site apply on any day."""
    return deployment_timeline(read_table(spark, tables_dir, "category_history"))


def likely_drivers_job(spark: SparkSession, tables_dir: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """For every violation without a driver's name, who drove the vehicle last before and first after it."""
    t = load_tables(spark, tables_dir, contacts=False)
    return likely_drivers(all_violations(t.events, t.sessions, t.history, cfg), t.sessions)


def peak_vehicles_in_use_job(spark: SparkSession, tables_dir: str, first: dt.date | str | None = None, last: dt.date | str | None = None) -> DataFrame:
    """The most vehicles in motion at the same time, per site and day from ``first`` to ``last``."""
    window = to_date(first, DEFAULT_FIRST_AS_OF - dt.timedelta(days=7)), to_date(last, DEFAULT_LAST_AS_OF - dt.timedelta(days=1))
    return peak_vehicles_in_use(read_table(spark, tables_dir, "driver_sessions"), read_table(spark, tables_dir, "category_history"), window)


def speeding_together_job(spark: SparkSession, tables_dir: str, minutes: int = 10, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Pairs of vehicles that speed at the same address within minutes of each other."""
    t = load_tables(spark, tables_dir, contacts=False)
    return speeding_together(all_violations(t.events, t.sessions, t.history, cfg, extra=True), minutes)
