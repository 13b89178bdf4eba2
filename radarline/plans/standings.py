"""Long-run views of drivers and sites: places over the whole history, drivers in any range of weeks,
weeks in which a site's rate changed, and listed names for sites that are spelled wrongly."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarline.config import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF, ReportConfig, to_date
from radarline.functions.calendar import week_start
from radarline.functions.text import norm, not_blank
from radarline.operators.global_order import with_positions
from radarline.operators.recipients import recipient_directory
from radarline.operators.similar_names import nearest_names
from radarline.plans.history import TS, all_violations, driver_weekly_history, named, with_keys
from radarline.session import job_root
from radarline.sources.tables import FleetTables, load_tables, read_contacts_positional, read_table

#: Sketches are exact up to 2^15 drivers and off by half a percent beyond.
SKETCH_SIZE = 15
#: A stretch of weeks is split if its largest deviation is beyond this; 1.36 is exceeded by chance in one of twenty steady series.
DEVIATION_PERCENT = 136
SHORTEST_STRETCH = 8


def driver_rank_positions(weekly: DataFrame) -> DataFrame:
    """A place for every (driver, site) by number of violations, and the share of all violations up to it."""
    totals = weekly.groupBy("motorista", "obra").agg(F.sum("n_eventos").alias("n_eventos"))
    order = [F.col("n_eventos").desc(), F.col("motorista").asc_nulls_last(), F.col("obra").asc_nulls_last()]
    placed = with_positions(totals, order, "n_eventos", "posicao", "_ate_aqui")
    every = placed.select(F.max("_ate_aqui")).scalar()
    return placed.select("posicao", "motorista", "obra", "n_eventos", (F.col("_ate_aqui") / every).alias("parcela_acumulada"))


def driver_sketches(av: DataFrame) -> DataFrame:
    """One mergeable sketch of the named drivers for each site and week."""
    return with_keys(named(av)).groupBy("semana", "obra").agg(F.theta_sketch_agg("motorista", SKETCH_SIZE).alias("motoristas"))


def write_driver_sketches(t: FleetTables, path: str, loaded_since: dt.datetime | None = None, cfg: ReportConfig = ReportConfig()) -> None:
    """Write the sketches of all weeks, or replace those of the weeks with events loaded since then."""
    window, changed = None, None
    if loaded_since is not None:
        new = t.events.where((F.col("dh_carga") >= F.lit(loaded_since)) & F.col(TS).isNotNull())
        changed = sorted(r[0] for r in new.select(week_start(TS)).distinct().collect())  # as many as there are weeks
        if not changed:
            return
        window = changed[0], changed[-1] + dt.timedelta(days=6)
    sketches = driver_sketches(all_violations(t.events, t.sessions, t.history, cfg, window=window))
    if changed is not None:
        sketches = sketches.where(F.col("semana").isin(changed))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "static" if changed is None else "dynamic").partitionBy("semana").parquet(path)


def distinct_drivers(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Different drivers of each site from the week of ``first`` to that of ``last``, from the sketches alone."""
    merged = sketches.where(F.col("semana").between(F.lit(first), F.lit(last))).groupBy("obra").agg(F.theta_union_agg("motoristas", SKETCH_SIZE).alias("s"))
    return merged.select("obra", F.theta_sketch_estimate("s").alias("motoristas_aprox"))


def steady_stretches(counts: list[int]) -> list[tuple[int, int]]:
    """First and last index of the stretches in which a series of counts doesn't change its rate.

    A stretch is split where its running sum is farthest from a straight line, if
    that is farther than chance explains. All comparisons are in whole numbers.
    """
    n, total = len(counts), sum(counts)
    spread = n * sum(c * c for c in counts) - total * total
    if n < SHORTEST_STRETCH or not spread:
        return [(0, n - 1)]
    farthest, cut, so_far = -1, 0, 0
    for t, c in enumerate(counts[:-1], 1):
        so_far += c
        if abs(n * so_far - t * total) > farthest:
            farthest, cut = abs(n * so_far - t * total), t
    if 10_000 * farthest**2 <= DEVIATION_PERCENT**2 * n * spread:
        return [(0, n - 1)]
    return steady_stretches(counts[:cut]) + [(a + cut, b + cut) for a, b in steady_stretches(counts[cut:])]


def site_rate_changes(av: DataFrame, as_of: dt.date) -> DataFrame:
    """The stretches of weeks with a steady number of violations at each site, up to the last whole week before ``as_of``."""
    last = as_of - dt.timedelta(days=7)
    last -= dt.timedelta(days=last.weekday())
    weekly = with_keys(av).where(F.col("semana") <= F.lit(last)).groupBy("obra", "semana").agg(F.count_distinct("id_excesso").alias("n"))

    def stretches(weeks: pd.DataFrame) -> pd.DataFrame:
        first, found = min(weeks["semana"]), dict(zip(weeks["semana"], weeks["n"]))
        mondays = [first + dt.timedelta(days=7 * k) for k in range((last - first).days // 7 + 1)]
        counts = [int(found.get(d, 0)) for d in mondays]
        rows = [(weeks["obra"].iloc[0], mondays[a], mondays[b], b - a + 1, sum(counts[a:b + 1]) / (b - a + 1)) for a, b in steady_stretches(counts)]
        return pd.DataFrame(rows, columns=["obra", "inicio", "fim", "n_semanas", "media"])

    # A group has one row for each week.
    return weekly.groupBy("obra").applyInPandas(stretches, "obra string, inicio date, fim date, n_semanas long, media double")


def unlisted_site_suggestions(events: DataFrame, directory: DataFrame) -> DataFrame:
    """For each site of the events without recipients under its name, the listed site that it may be a misspelling of."""
    listed = directory.where(not_blank("obra")).select(F.col("obra").alias("shown"), norm("obra").alias("name"))
    sites = events.where(not_blank("ds_obra")).groupBy(norm("ds_obra").alias("name")).agg(F.count_distinct("id_excesso").alias("n_eventos"))
    unlisted = sites.join(listed, "name", "left_anti")
    digits = lambda c: F.regexp_replace(norm(c), "[^0-9]", "")
    return unlisted.join(nearest_names(unlisted.select("name"), listed), "name", "left").select(
        F.col("name").alias("obra"), "n_eventos", F.col("nearest").alias("sugestao"), F.col("distance").alias("distancia"), (digits("name") == digits("nearest")).alias("mesmo_numero"))


# ---------------------------------------------------------------- job entry points

def _violations(spark: SparkSession, tables_dir: str, cfg: ReportConfig) -> DataFrame:
    t = load_tables(spark, tables_dir, contacts=False)
    return all_violations(t.events, t.sessions, t.history, cfg)


def driver_rank_positions_job(spark: SparkSession, tables_dir: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Every named driver's place over the whole history."""
    return driver_rank_positions(driver_weekly_history(_violations(spark, tables_dir, cfg)))


def distinct_drivers_any_period_job(spark: SparkSession, tables_dir: str, first: dt.date | str | None = None, last: dt.date | str | None = None,
                                    loaded_since: dt.datetime | None = None, output_dir: str | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """How many different drivers had violations at each site in a range of weeks, from stored weekly sketches.

    ``first`` and ``last`` are Mondays. With ``loaded_since`` only the weeks of events loaded since then are computed anew.
    """
    root = output_dir.rstrip("/") if output_dir else job_root(spark, "distinct-drivers", tables_dir)
    write_driver_sketches(load_tables(spark, tables_dir, contacts=False), f"{root}/semanas", loaded_since, cfg)
    sketches = spark.read.schema("obra string, motoristas binary, semana date").parquet(f"{root}/semanas")
    return distinct_drivers(sketches, to_date(first, DEFAULT_FIRST_AS_OF - dt.timedelta(days=7)), to_date(last, DEFAULT_LAST_AS_OF - dt.timedelta(days=7)))


def site_rate_changes_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Weeks in which a site's violation rate really changed; each row is a steady stretch."""
    return site_rate_changes(_violations(spark, tables_dir, cfg), to_date(as_of, DEFAULT_LAST_AS_OF))


def unlisted_site_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed names proposed for the events' sites that have no recipients."""
    return unlisted_site_suggestions(read_table(spark, tables_dir, "speed_events"), recipient_directory(read_contacts_positional(spark, tables_dir)))
