"""Confirmed speeding violations with their resolved drivers.

This is the base of every report: events at or above the minimum speed are
classified by category (a broadcast lookup, so no shuffle), only confirmed
violations go on to the interval join with the driver sessions, and each
matching session gives its own row. The driver name and the driver key each
fall back to the session's value when the event's own is blank, independently.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radarline.config import ReportConfig
from radarline.functions.text import fallback_if_blank
from radarline.operators.classify import is_violation, with_vehicle_class
from radarline.operators.filters import filter_min_speed, report_window
from radarline.operators.interval_join import interval_left_join

TS = "dh_excesso_velocidade"

# Columns of the weekly violation rows, in order.
WEEKLY_COLUMNS = (
    "id_excesso", "nm_colaborador", "cd_placa", "ds_obra", "id_rastreador", "id_ibutton", TS,
    "hr_duracao", "fl_distancia", "nu_velocidade", "ds_endereco", "nm_cidade", "nm_uf", "ds_categoria",
)

SESSION_PAYLOAD = {
    "sessao_nm_colaborador": "nm_colaborador",
    "sessao_cd_ibutton": "cd_ibutton",
    "sessao_ini": "dh_ini_mov",
    "sessao_fim": "dh_ult_mov",
}


def within_days(window: tuple[dt.date, dt.date], ts: str = TS):
    """Event time within the window's days, written as a timestamp range for Parquet pushdown."""
    lo, hi = window
    lo_ts = F.lit(lo).cast("timestamp_ntz")
    hi_ts = F.lit(hi + dt.timedelta(days=1)).cast("timestamp_ntz")
    return (F.col(ts) >= lo_ts) & (F.col(ts) < hi_ts)


def resolved_violations(events: DataFrame, sessions: DataFrame, history: DataFrame,
                        cfg: ReportConfig = ReportConfig(),
                        window: tuple[dt.date, dt.date] | None = None,
                        heavy: DataFrame | None = None) -> DataFrame:
    """Violation rows, one per (event row, covering session row), with resolved name and key.

    Keeps every event column; ``nm_colaborador`` and ``id_ibutton`` are the
    resolved values, ``classe``/``limite`` the applicable limit, and the
    ``sessao_*`` columns the matching session (NULL when none covers it).
    """
    ev = events
    if window is not None:
        ev = ev.where(within_days(window))
        if "dt_excesso" in ev.columns:
            # The curated event table is partitioned by event date: prune whole folders.
            ev = ev.where(F.col("dt_excesso").between(F.lit(window[0]), F.lit(window[1])))
    ev = filter_min_speed(ev, cfg.min_speed)
    ev = with_vehicle_class(ev, history, cfg, heavy=heavy).where(is_violation())
    joined = interval_left_join(ev, sessions, SESSION_PAYLOAD, window=window)
    return (joined
            .withColumn("nm_colaborador", fallback_if_blank("nm_colaborador", "sessao_nm_colaborador"))
            .withColumn("id_ibutton", fallback_if_blank("id_ibutton", "sessao_cd_ibutton")))


def weekly_violations(events: DataFrame, sessions: DataFrame, history: DataFrame, as_of: dt.date,
                      cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Violations of the report window before ``as_of``, paired with covering sessions."""
    window = report_window(as_of, cfg.window_days)
    return resolved_violations(events, sessions, history, cfg, window).select(*WEEKLY_COLUMNS)


def tag_report_dates(df: DataFrame, dates: Sequence[dt.date], days: int = 7, ts: str = TS) -> DataFrame:
    """Repeat each row once per report date whose window holds its event day (column ``as_of``).

    ``dates`` must be evenly spaced (first, first + step, ...). The report
    dates of an event day d are those with d + 1 <= as_of <= d + days, so
    their indexes are computed directly: at most ceil(days / step) per row,
    however long the range.
    """
    ordered = sorted(dates)
    first = ordered[0]
    step = (ordered[1] - ordered[0]).days if len(ordered) > 1 else days
    if any((b - a).days != step for a, b in zip(ordered, ordered[1:])):
        raise ValueError("report dates must be evenly spaced")
    offset = F.datediff(F.to_date(F.col(ts)), F.lit(first))
    lo = F.greatest(F.ceil((offset + 1) / step), F.lit(0)).cast("int")
    hi = F.least(F.floor((offset + days) / step), F.lit(len(ordered) - 1)).cast("int")
    idx = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return df.withColumn("_k", F.explode(idx)).withColumn(
        "as_of", F.date_add(F.lit(first), F.col("_k") * step)).drop("_k")


def span_window(dates: Sequence[dt.date], days: int = 7) -> tuple[dt.date, dt.date]:
    """The smallest window covering the report windows of all the dates."""
    return min(dates) - dt.timedelta(days=days), max(dates) - dt.timedelta(days=1)
