"""The weekly global report: violation rows, detail and driver ranking.

``weekly_violations`` pairs each confirmed violation of the seven days
before the report date with the driver sessions that cover it; the detail
keeps those lasting at least 30 seconds with a Portuguese weekday, newest
first; the ranking counts the detail's named rows per (driver, site) and
keeps the 20 largest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarline.config import ReportConfig, to_date
from radarline.functions.calendar import weekday_label
from radarline.functions.text import norm
from radarline.operators.filters import filter_min_duration, filter_named_driver, project_detail
from radarline.operators.ranking import top_k
from radarline.plans import violations as V
from radarline.sources.tables import load_tables


def detail_rows(weekly: DataFrame, cfg: ReportConfig = ReportConfig(), min_duration: bool = True) -> DataFrame:
    """Weekly violation rows as detail rows (14 columns), optionally with the duration floor."""
    rows = filter_min_duration(weekly, cfg.min_duration_s) if min_duration else weekly
    return project_detail(rows.withColumn("Dia_da_semana", weekday_label(V.TS)))


def sort_latest_first(df: DataFrame, *first: str) -> DataFrame:
    """Order by the given columns, then by event time descending."""
    return df.orderBy(*[F.col(c).asc() for c in first], F.col(V.TS).desc())


def ranking_order(count: str = "qtd_excesso_semana", keys: tuple[str, ...] = ("_kn", "_ks")):
    """Count descending, then the normalised keys ascending with NULL last."""
    return [F.col(count).desc(), *[F.col(k).asc_nulls_last() for k in keys]]


def count_by_driver_site(rows: DataFrame, *group: str) -> DataFrame:
    """Named rows counted per (normalised driver, normalised site), smallest raw spellings shown."""
    named = filter_named_driver(rows)
    return named.groupBy(*group, norm("nm_colaborador").alias("_kn"), norm("ds_obra").alias("_ks")).agg(
        F.min("nm_colaborador").alias("nm_colaborador"),
        F.min("ds_obra").alias("ds_obra"),
        F.count(F.lit(1)).alias("qtd_excesso_semana"),
    )


def top_drivers(detail: DataFrame, cfg: ReportConfig = ReportConfig(), position: str | None = None) -> DataFrame:
    """The ``top_k`` (driver, site) pairs of a detail, ties broken by normalised name then site."""
    counts = count_by_driver_site(detail)
    cols = ([position] if position else []) + ["nm_colaborador", "ds_obra", "qtd_excesso_semana"]
    return top_k(counts, ranking_order(), cfg.top_k, position=position).select(*cols)


# ---------------------------------------------------------------- job entry points

def weekly_violations_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                          cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Violations of the seven days before ``as_of``, each paired with its covering sessions."""
    t = load_tables(spark, tables_dir, contacts=False)
    return V.weekly_violations(t.events, t.sessions, t.history, to_date(as_of), cfg)


def weekly_violation_detail_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                                cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The weekly detail: violations of at least 30 seconds with a weekday, newest first."""
    weekly = weekly_violations_job(spark, tables_dir, as_of, cfg)
    return sort_latest_first(detail_rows(weekly, cfg))


def weekly_top_drivers_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                           cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The weekly ranking: the 20 (driver, site) pairs with the most violations of 30 s or more."""
    weekly = weekly_violations_job(spark, tables_dir, as_of, cfg)
    return top_drivers(detail_rows(weekly, cfg), cfg)
