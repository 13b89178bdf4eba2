"""Supplement of the weekly report: violations that were loaded after the report of their own week had run.

Each weekly run lists those loaded since the run before. So over unbroken runs
every violation is reported once, in its own week's report or in one supplement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarline.config import ReportConfig, to_date
from radarline.functions.calendar import weekday_label
from radarline.operators.filters import filter_min_duration
from radarline.plans import violations as V
from radarline.schemas import DETAIL_COLUMNS, DETAIL_SCHEMA
from radarline.session import job_root
from radarline.sources import sinks
from radarline.sources.tables import load_tables

SUPPLEMENT_SCHEMA = T.StructType([*DETAIL_SCHEMA.fields, T.StructField("dh_carga", T.TimestampNTZType()), T.StructField("relatorio", T.DateType())])


def late_violations(events: DataFrame, sessions: DataFrame, history: DataFrame, as_of: dt.date, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Detail rows of events from before the last report window that were loaded within it, with ``dh_carga`` and ``relatorio``.

    ``relatorio`` is the date of the report that should have listed the event.
    """
    last_run = as_of - dt.timedelta(days=cfg.window_days)
    start, end = (F.lit(d).cast("timestamp_ntz") for d in (last_run, as_of))
    late = events.where((F.col("dh_carga") >= start) & (F.col("dh_carga") < end) & (F.col(V.TS) < start))
    rows = filter_min_duration(V.resolved_violations(late, sessions, history, cfg), cfg.min_duration_s)
    runs_ago = F.floor((F.datediff(F.lit(as_of), F.to_date(V.TS)) - 1) / cfg.window_days).cast("int")
    report = F.date_sub(F.lit(as_of), runs_ago * cfg.window_days)
    return rows.withColumn("Dia_da_semana", weekday_label(V.TS)).select(*DETAIL_COLUMNS, "dh_carga", report.alias("relatorio"))


# ---------------------------------------------------------------- job entry points

def late_violation_supplement_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, output_dir: str | None = None,
                                  cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Write the late violations of a report date as one CSV file with a header, newest first; returns it read back."""
    day = to_date(as_of)
    root = output_dir.rstrip("/") if output_dir else job_root(spark, "late-violation-supplement", tables_dir)
    folder = f"{root}/as_of={day.isoformat()}"
    t = load_tables(spark, tables_dir, contacts=False)
    sinks.write_csv(late_violations(t.events, t.sessions, t.history, day, cfg), folder, newest_first=V.TS)
    sinks.name_single_part(spark, folder, f"{cfg.detail_file_stem}_atrasados_{day.isoformat()}.csv")
    return sinks.read_csv(spark, folder, SUPPLEMENT_SCHEMA)
