"""Rankings across many report dates, computed in one pass.

Each violation row is tagged with the report dates whose seven-day window
holds its event day (one date for a weekly step), so the whole range is one
join and one aggregation instead of one query per week. Rankings per report
date are then a top-k per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarline.config import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF, ReportConfig, report_dates, to_date
from radarline.functions.calendar import duration_seconds
from radarline.functions.text import norm
from radarline.operators.ranking import top_k_per_group
from radarline.plans import violations as V
from radarline.plans.weekly import count_by_driver_site, ranking_order
from radarline.sources.tables import load_tables


def tagged_violations(events: DataFrame, sessions: DataFrame, history: DataFrame, dates: list[dt.date],
                      cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Violation rows of every report window in ``dates``, each with its ``as_of``."""
    rows = V.resolved_violations(events, sessions, history, cfg, V.span_window(dates, cfg.window_days))
    return V.tag_report_dates(rows, dates, cfg.window_days)


def rankings(tagged: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The weekly ranking of every report date, with 1-based ``posicao``."""
    detail = tagged.where(duration_seconds("hr_duracao") >= F.lit(cfg.min_duration_s))
    counts = count_by_driver_site(detail, "as_of")
    ranked = top_k_per_group(counts, ["as_of"], ranking_order(), cfg.top_k, position="posicao", keep_position=True)
    return ranked.select("as_of", F.col("posicao").cast("int").alias("posicao"), "nm_colaborador", "ds_obra",
                         "qtd_excesso_semana", "_kn", "_ks")


def rank_movement(ranked: DataFrame, as_of: dt.date) -> DataFrame:
    cur = ranked.where(F.col("as_of") == F.lit(as_of)).select(
        "_kn", "_ks", F.col("posicao").alias("posicao_atual"), F.col("qtd_excesso_semana").alias("qtd_atual"))
    prev = ranked.where(F.col("as_of") == F.lit(as_of - dt.timedelta(days=7))).select(
        F.col("_kn").alias("_pkn"), F.col("_ks").alias("_pks"), F.col("posicao").alias("posicao_anterior"),
        F.col("qtd_excesso_semana").alias("qtd_anterior"))
    cond = (F.col("_kn") == F.col("_pkn")) & F.col("_ks").eqNullSafe(F.col("_pks"))
    both = cur.join(prev, cond, "full")
    return both.select(F.coalesce("_kn", "_pkn").alias("motorista"),
                       F.when(F.col("_kn").isNotNull(), F.col("_ks")).otherwise(F.col("_pks")).alias("obra"),
                       "posicao_atual", "qtd_atual", "posicao_anterior", "qtd_anterior")


def repeat_offenders(ranked: DataFrame, first: dt.date, min_semanas: int = 3, step: int = 7) -> DataFrame:
    """Maximal runs of consecutive report dates a (driver, site) pair stays ranked."""
    idx = (F.datediff("as_of", F.lit(first)) / step).cast("long")
    rows = ranked.select(F.col("_kn").alias("motorista"), F.col("_ks").alias("obra"), "as_of",
                         "qtd_excesso_semana").withColumn("_i", idx)
    # Gaps and islands: consecutive indexes share index - row number.
    w = Window.partitionBy("motorista", "obra").orderBy("_i")
    rows = rows.withColumn("_island", F.col("_i") - F.row_number().over(w))
    runs = rows.groupBy("motorista", "obra", "_island").agg(
        F.min("as_of").alias("inicio"), F.max("as_of").alias("fim"), F.count(F.lit(1)).cast("int").alias("n_semanas"),
        F.sum("qtd_excesso_semana").alias("total"))
    return runs.where(F.col("n_semanas") >= min_semanas).drop("_island")


def late_arrival_audit(tagged: DataFrame, hora_relatorio: int = 0) -> DataFrame:
    report_time = F.col("as_of").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hora_relatorio))
    per_event = tagged.select("as_of", "id_excesso", "ds_obra", "dh_carga").distinct()
    return per_event.groupBy("as_of", norm("ds_obra").alias("obra")).agg(
        F.count(F.lit(1)).alias("n_eventos"),
        F.count(F.when(F.col("dh_carga") >= report_time, F.lit(1))).alias("n_atrasados"))


def report_restatement(events: DataFrame, sessions: DataFrame, history: DataFrame, as_of: dt.date,
                       corte: dt.datetime | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Ranking counts as they were at the cut-off against the counts with every row loaded."""
    cut = F.lit(corte if corte is not None else dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    weekly = V.resolved_violations(events, sessions, history, cfg, V.report_window(as_of, cfg.window_days))
    detail = weekly.where(duration_seconds("hr_duracao") >= F.lit(cfg.min_duration_s))
    counts = count_by_driver_site(detail.withColumn("_on_time", F.col("dh_carga") < cut), "_on_time")
    both = counts.groupBy(F.col("_kn").alias("motorista"), F.col("_ks").alias("obra")).agg(
        F.sum(F.when(F.col("_on_time"), F.col("qtd_excesso_semana")).otherwise(F.lit(0))).alias("qtd_relatorio"),
        F.sum("qtd_excesso_semana").alias("qtd_final"))
    return both.where(F.col("qtd_relatorio") != F.col("qtd_final"))


# ---------------------------------------------------------------- job entry points

def weekly_top_drivers_history_job(spark: SparkSession, tables_dir: str, first: dt.date | str | None = None,
                                   last: dt.date | str | None = None, step: int = 7,
                                   cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The weekly ranking of every report date from ``first`` to ``last``, with positions."""
    dates = report_dates(to_date(first, DEFAULT_FIRST_AS_OF), to_date(last, DEFAULT_LAST_AS_OF), step)
    t = load_tables(spark, tables_dir, contacts=False)
    return rankings(tagged_violations(t.events, t.sessions, t.history, dates, cfg), cfg).drop("_kn", "_ks")


def rank_movement_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                      cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """How each ranked pair moved between last week's ranking and the one before."""
    d = to_date(as_of)
    t = load_tables(spark, tables_dir, contacts=False)
    ranked = rankings(tagged_violations(t.events, t.sessions, t.history, [d - dt.timedelta(days=7), d], cfg), cfg)
    return rank_movement(ranked, d)


def repeat_offenders_job(spark: SparkSession, tables_dir: str, first: dt.date | str | None = None,
                         last: dt.date | str | None = None, min_semanas: int = 3,
                         cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """(Driver, site) pairs ranked in at least ``min_semanas`` consecutive weekly reports."""
    lo = to_date(first, DEFAULT_FIRST_AS_OF)
    dates = report_dates(lo, to_date(last, DEFAULT_LAST_AS_OF), 7)
    t = load_tables(spark, tables_dir, contacts=False)
    return repeat_offenders(rankings(tagged_violations(t.events, t.sessions, t.history, dates, cfg), cfg),
                            lo, min_semanas)


def late_arrival_audit_job(spark: SparkSession, tables_dir: str, first: dt.date | str | None = None,
                           last: dt.date | str | None = None, step: int = 7, hora_relatorio: int = 0,
                           cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per report week and site, violations loaded only after that week's report ran."""
    dates = report_dates(to_date(first, DEFAULT_FIRST_AS_OF), to_date(last, DEFAULT_LAST_AS_OF), step)
    t = load_tables(spark, tables_dir, contacts=False)
    return late_arrival_audit(tagged_violations(t.events, t.sessions, t.history, dates, cfg), hora_relatorio)


def report_restatement_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                           corte: dt.datetime | None = None, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Last week's ranking counts at report time against the counts now."""
    t = load_tables(spark, tables_dir, contacts=False)
    return report_restatement(t.events, t.sessions, t.history, to_date(as_of), corte, cfg)
