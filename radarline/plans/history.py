"""Multi-week analysis over every confirmed violation of the whole history.

``all_violations`` applies the weekly report's pairing, name resolution and
classification to all dates and keeps one row per (event, resolved driver):
repeated event or session rows add nothing. The other plans aggregate it
per week, month, day, site, driver, manager, place or time band. Every count
of events is a distinct count of ``id_excesso``, computed by Spark's
two-level distinct aggregation, so no group is ever gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarline.config import ReportConfig, to_date
from radarline.functions.calendar import time_band, week_start, weekday_label
from radarline.functions.text import norm, not_blank
from radarline.operators.ranking import top_k_per_group
from radarline.plans import violations as V
from radarline.plans.events import classification
from radarline.sources.tables import load_tables, read_table

TS = V.TS
ALL_VIOLATION_COLUMNS = ("id_excesso", "nm_colaborador", "cd_placa", "ds_obra", TS, "nu_velocidade",
                         "ds_categoria", "dt", "semana", "limite")
# Event attributes carried along for the rollups.
EXTRA_COLUMNS = ("cd_ano_mes", "cd_filial", "centrodecusto", "id_superior", "nm_gestor", "nm_uf",
                 "nm_cidade", "ds_endereco", "hr_duracao", "dh_carga")


def all_violations(events: DataFrame, sessions: DataFrame, history: DataFrame | None,
                   cfg: ReportConfig = ReportConfig(), extra: bool = False,
                   window: tuple[dt.date, dt.date] | None = None, heavy: DataFrame | None = None) -> DataFrame:
    """One row per (event, resolved driver name) over all dates; NULL names count as one value.

    ``window`` (first, last day) restricts events and sessions to those days,
    e.g. to the span of one micro-batch.
    """
    rows = V.resolved_violations(events.where(F.col(TS).isNotNull()), sessions, history, cfg, window, heavy)
    carried = [c for c in ("cd_placa", "ds_obra", TS, "nu_velocidade", "ds_categoria", "limite")]
    if extra:
        carried += list(EXTRA_COLUMNS)
    # Event columns are equal on every row of an event, so grouping on them
    # keeps one row per (event, name) and plans as a hash aggregate.
    out = rows.select("id_excesso", "nm_colaborador", *carried).distinct()
    out = out.withColumn("dt", F.to_date(TS)).withColumn("semana", week_start(TS))
    cols = list(ALL_VIOLATION_COLUMNS) + (list(EXTRA_COLUMNS) if extra else [])
    return out.select(*cols)


def with_keys(df: DataFrame) -> DataFrame:
    """Add ``motorista`` and ``obra``, the normalised driver and site."""
    return df.withColumn("motorista", norm("nm_colaborador")).withColumn("obra", norm("ds_obra"))


def named(df: DataFrame) -> DataFrame:
    return df.where(not_blank("nm_colaborador"))


def in_report_window(df: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    lo, hi = V.report_window(as_of, days)
    return df.where(V.within_days((lo, hi)))


def weekly_site_summary(av: DataFrame) -> DataFrame:
    rows = with_keys(av)
    return rows.groupBy("semana", "obra").agg(
        F.count_distinct("id_excesso").alias("n_eventos"),
        F.count_distinct(F.when(not_blank("nm_colaborador"), F.col("motorista"))).alias("n_motoristas"),
        (F.count_distinct("id_excesso")
         - F.count_distinct(F.when(not_blank("nm_colaborador"), F.col("id_excesso")))).alias("n_sem_motorista"),
        F.max("nu_velocidade").alias("velocidade_max"),
    )


def driver_weekly_history(av: DataFrame) -> DataFrame:
    return with_keys(named(av)).groupBy("semana", "motorista", "obra").agg(
        F.count_distinct("id_excesso").alias("n_eventos"))


def daily_driver_counts(av: DataFrame) -> DataFrame:
    return with_keys(named(av)).groupBy("motorista", "obra", "dt").agg(
        F.count_distinct("id_excesso").alias("n_dia"))


def rolling_28_day_counts(av: DataFrame, days: int = 28) -> DataFrame:
    """Per named driver and site: events each active day and in the ``days`` days ending that day.

    An event has one date, so the distinct count over the range is the sum of
    the daily distinct counts; the window runs over one row per active day.
    """
    daily = daily_driver_counts(av).withColumn("_d", F.unix_date("dt"))
    w = Window.partitionBy("motorista", "obra").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.withColumn("n_28d", F.sum("n_dia").over(w)).drop("_d")


def reoffence_after_gap(av: DataFrame, gap: int = 14) -> DataFrame:
    days = named(av).select(norm("nm_colaborador").alias("motorista"), "dt").distinct()
    w = Window.partitionBy("motorista").orderBy("dt")
    prev = days.withColumn("data_anterior", F.lag("dt").over(w))
    out = prev.withColumn("dias", F.datediff("dt", "data_anterior")).where(F.col("dias") >= gap)
    return out.select("motorista", "dt", "data_anterior", F.col("dias").cast("int").alias("dias"))


def exceedance_by_driver(av: DataFrame, as_of: dt.date, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    rows = with_keys(named(in_report_window(av, as_of, cfg.window_days)))
    per_event = rows.select("motorista", "obra", "id_excesso",
                            (F.col("nu_velocidade") - F.col("limite")).alias("_excesso")).distinct()
    return per_event.groupBy("motorista", "obra").agg(
        F.count(F.lit(1)).alias("n_eventos"), F.max("_excesso").alias("excesso_max"),
        F.avg("_excesso").alias("excesso_medio"))


def distinct_events(av: DataFrame, *cols: str) -> DataFrame:
    """One row per event with the given event attributes (the same on every row of the event)."""
    return av.select("id_excesso", *cols).distinct()


def violation_time_band_counts(av: DataFrame, as_of: dt.date, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    ev = distinct_events(in_report_window(av, as_of, cfg.window_days), "ds_obra", TS)
    return ev.groupBy(norm("ds_obra").alias("obra"), weekday_label(TS).alias("Dia_da_semana"),
                      time_band(TS).alias("faixa_hora")).agg(F.count(F.lit(1)).alias("n_eventos"))


def state_city_rollup(av: DataFrame, as_of: dt.date, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    ev = distinct_events(in_report_window(av, as_of, cfg.window_days), "nm_uf", "nm_cidade")
    levels = ev.rollup("nm_uf", "nm_cidade").agg(F.count(F.lit(1)).alias("n_eventos"),
                                                  F.grouping_id().alias("_gid"))
    cities = levels.where(F.col("_gid") == 0).select(F.lit("cidade").alias("nivel"), "nm_uf", "nm_cidade", "n_eventos")
    states = levels.where(F.col("_gid") == 1).select(F.lit("uf").alias("nivel"), "nm_uf",
                                                     F.lit(None).cast("string").alias("nm_cidade"), "n_eventos")
    # Each event has one state, so the state counts add up to the total; a global
    # aggregate always yields its row, also without events.
    total = states.agg(F.coalesce(F.sum("n_eventos"), F.lit(0)).cast("long").alias("n_eventos")).select(
        F.lit("total").alias("nivel"), F.lit(None).cast("string").alias("nm_uf"),
        F.lit(None).cast("string").alias("nm_cidade"), "n_eventos")
    return cities.unionByName(states).unionByName(total)


def top_locations(av: DataFrame, as_of: dt.date, k: int = 10, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    ev = distinct_events(in_report_window(av, as_of, cfg.window_days), "ds_obra", "nm_cidade", "ds_endereco")
    counts = ev.groupBy(norm("ds_obra").alias("obra"), "nm_cidade", "ds_endereco").agg(
        F.count(F.lit(1)).alias("n_eventos"))
    order = [F.col("n_eventos").desc(), F.col("nm_cidade").asc_nulls_last(), F.col("ds_endereco").asc_nulls_last()]
    ranked = top_k_per_group(counts, ["obra"], order, k, position="posicao", keep_position=True)
    return ranked.select("obra", F.col("posicao").cast("int").alias("posicao"), "nm_cidade", "ds_endereco",
                         "n_eventos")


def manager_weekly_rollup(av: DataFrame) -> DataFrame:
    return av.groupBy("semana", "id_superior").agg(
        F.min("nm_gestor").alias("nm_gestor"),
        F.count_distinct("id_excesso").alias("n_eventos"),
        F.count_distinct(F.when(not_blank("nm_colaborador"), norm("nm_colaborador"))).alias("n_motoristas"),
    )


def cost_centre_monthly(av: DataFrame) -> DataFrame:
    ev = distinct_events(av, "cd_ano_mes", "cd_filial", "centrodecusto", "nu_velocidade")
    return ev.groupBy("cd_ano_mes", "cd_filial", "centrodecusto").agg(
        F.count(F.lit(1)).alias("n_eventos"), F.avg("nu_velocidade").alias("velocidade_media"))


def monthly_top_drivers(av: DataFrame, k: int = 20) -> DataFrame:
    counts = with_keys(named(av)).groupBy("cd_ano_mes", "motorista", "obra").agg(
        F.count_distinct("id_excesso").alias("n_eventos"))
    order = [F.col("n_eventos").desc(), F.col("motorista").asc(), F.col("obra").asc_nulls_last()]
    ranked = top_k_per_group(counts, ["cd_ano_mes"], order, k, position="posicao", keep_position=True)
    return ranked.select("cd_ano_mes", F.col("posicao").cast("int").alias("posicao"), "motorista", "obra",
                         "n_eventos")


def cross_site_drivers(av: DataFrame, as_of: dt.date, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    rows = with_keys(named(in_report_window(av, as_of, cfg.window_days)).where(F.col("ds_obra").isNotNull()))
    # A driver's distinct sites are bounded by the number of sites.
    pairs = rows.select("motorista", "obra").distinct()
    per_driver = pairs.groupBy("motorista").agg(
        F.sort_array(F.collect_list("obra")).alias("obras"))
    n_events = rows.groupBy("motorista").agg(F.count_distinct("id_excesso").alias("n_eventos"))
    return per_driver.where(F.size("obras") >= 2).join(n_events, "motorista").select("motorista", "obras", "n_eventos")


def speed_histogram_by_category(events: DataFrame, history: DataFrame, width: int = 5,
                                cfg: ReportConfig = ReportConfig()) -> DataFrame:
    cls = classification(events, history, cfg).where(F.col("nu_velocidade").isNotNull())
    faixa = (F.floor(F.col("nu_velocidade") / width) * width).cast("int")
    return cls.groupBy("classe", faixa.alias("faixa")).agg(F.count(F.lit(1)).alias("n_eventos"))


def approx_speed_quantiles(events: DataFrame, history: DataFrame, accuracy: int = 10_000,
                           cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Median, 90th and 99th percentile per class from a mergeable quantile sketch."""
    cls = classification(events, history, cfg).where(F.col("nu_velocidade").isNotNull())
    q = F.percentile_approx("nu_velocidade", [0.5, 0.9, 0.99], accuracy)
    g = cls.groupBy("classe").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("classe", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_distinct_drivers(av: DataFrame, size: int = 15) -> DataFrame:
    """Distinct named drivers per week and site from a theta sketch, which is exact up to 2^``size`` drivers."""
    sketch = F.theta_sketch_agg("motorista", size)
    return with_keys(named(av)).groupBy("semana", "obra").agg(F.theta_sketch_estimate(sketch).alias("motoristas_aprox"))


# ---------------------------------------------------------------- job entry points

def _av(spark: SparkSession, tables_dir: str, cfg: ReportConfig = ReportConfig(), extra: bool = False,
        as_of: dt.date | None = None) -> DataFrame:
    """All violations, or only those of the report window before ``as_of``."""
    t = load_tables(spark, tables_dir, contacts=False)
    window = None if as_of is None else V.report_window(as_of, cfg.window_days)
    return all_violations(t.events, t.sessions, t.history, cfg, extra=extra, window=window)


def all_violations_job(spark: SparkSession, tables_dir: str, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Every confirmed violation of the whole history, one row per event and resolved driver."""
    return _av(spark, tables_dir, cfg)


def weekly_site_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and calendar week: events, named drivers, unnamed events, top speed."""
    return weekly_site_summary(_av(spark, tables_dir))


def driver_weekly_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per named driver, site and calendar week."""
    return driver_weekly_history(_av(spark, tables_dir))


def rolling_28_day_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per named driver and site: events per active day and over the 28 days ending it."""
    return rolling_28_day_counts(_av(spark, tables_dir))


def reoffence_after_gap_job(spark: SparkSession, tables_dir: str, gap: int = 14) -> DataFrame:
    """Days a driver speeds again after at least ``gap`` days without a violation."""
    return reoffence_after_gap(_av(spark, tables_dir), gap)


def exceedance_by_driver_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Last week's count, worst and mean excess over the limit per named driver and site."""
    return exceedance_by_driver(_av(spark, tables_dir, as_of=to_date(as_of)), to_date(as_of))


def violation_time_band_counts_job(spark: SparkSession, tables_dir: str,
                                   as_of: dt.date | str | None = None) -> DataFrame:
    """Last week's violations per site, weekday and time band."""
    return violation_time_band_counts(_av(spark, tables_dir, as_of=to_date(as_of)), to_date(as_of))


def state_city_rollup_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Last week's violations per state and city, with state subtotals and a total."""
    return state_city_rollup(_av(spark, tables_dir, extra=True, as_of=to_date(as_of)), to_date(as_of))


def top_locations_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                      k: int = 10) -> DataFrame:
    """Each site's addresses with the most violations last week."""
    return top_locations(_av(spark, tables_dir, extra=True, as_of=to_date(as_of)), to_date(as_of), k)


def manager_weekly_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations and distinct drivers per site manager and calendar week."""
    return manager_weekly_rollup(_av(spark, tables_dir, extra=True))


def cost_centre_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly violations and mean speed per branch and cost centre."""
    return cost_centre_monthly(_av(spark, tables_dir, extra=True))


def monthly_top_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each month, the 20 named (driver, site) pairs with the most violations."""
    return monthly_top_drivers(_av(spark, tables_dir, extra=True))


def cross_site_drivers_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Named drivers with violations at two or more sites in one report week."""
    return cross_site_drivers(_av(spark, tables_dir, as_of=to_date(as_of)), to_date(as_of))


def speed_histogram_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded speeds per vehicle class in 5 km/h buckets."""
    return speed_histogram_by_category(read_table(spark, tables_dir, "speed_events"),
                                       read_table(spark, tables_dir, "category_history"))


def approx_speed_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate speed percentiles per vehicle class."""
    return approx_speed_quantiles(read_table(spark, tables_dir, "speed_events"),
                                  read_table(spark, tables_dir, "category_history"))


def approx_distinct_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct named drivers with violations per site and week."""
    return approx_distinct_drivers(_av(spark, tables_dir))
