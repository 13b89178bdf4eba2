"""Interval join: pair point events with the sessions whose closed interval covers them.

A session matches an event when their keys are equal (after ``norm``) and
``start <= ts <= end``. Sessions with a NULL key or bound, or with
``start > end``, match nothing; unmatched events keep one row with NULL
session columns; every matching session gives its own row.

The join is planned as an equi-join on (key, day) with the range as a
residual predicate: each session is exploded into the calendar days it
touches, and each event has exactly one day, so no pair is produced twice.
This keeps every join key small even for a vehicle with many sessions, lets
the shuffle spread one vehicle over many tasks, and never degenerates into
a nested-loop or per-key cross product. The explosion is clipped to the days of
the report window, or else to those between the first and the last event, so a
session that ends in the year 9999 has no rows for days without events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarline.functions.text import norm


def valid_sessions(sessions: DataFrame, key: str = "cd_placa", start: str = "dh_ini_mov",
                   end: str = "dh_ult_mov") -> Column:
    """Predicate of a session that can cover an event."""
    return (F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
            & (F.col(start) <= F.col(end)))


def interval_left_join(
    events: DataFrame,
    sessions: DataFrame,
    payload: Mapping[str, str],
    *,
    event_key: str = "cd_placa",
    event_ts: str = "dh_excesso_velocidade",
    session_key: str = "cd_placa",
    start: str = "dh_ini_mov",
    end: str = "dh_ult_mov",
    window: tuple[dt.date, dt.date] | None = None,
    how: str = "left",
) -> DataFrame:
    """Left-join events to the covering sessions.

    ``payload`` maps output column names to session columns carried over.
    ``window`` = (first day, last day), both inclusive, restricts the
    sessions to those that can cover an event of the window; the caller
    must have restricted the events to that window too.
    """
    s = sessions.where(valid_sessions(sessions, session_key, start, end)).select(
        norm(session_key).alias("_iv_key"),
        F.col(start).alias("_iv_start"),
        F.col(end).alias("_iv_end"),
        *[F.col(src).alias(dst) for dst, src in payload.items()],
    )
    d0, d1 = F.to_date("_iv_start"), F.to_date("_iv_end")
    if window is not None:
        lo, hi = window
        lo_ts = F.lit(lo).cast("timestamp_ntz")
        hi_ts = F.lit(hi + dt.timedelta(days=1)).cast("timestamp_ntz")
        s = s.where((F.col("_iv_end") >= lo_ts) & (F.col("_iv_start") < hi_ts))
        d0 = F.greatest(d0, F.lit(lo))
        d1 = F.least(d1, F.lit(hi))
    elif not events.isStreaming:
        day = lambda ts: F.unix_date(F.to_date(ts))
        lo_day, hi_day = [F.date_from_unix_date(F.lit(n).cast("int")) for n in events.agg(day(F.min(event_ts)), day(F.max(event_ts))).first()]
        s = s.where((d1 >= lo_day) & (d0 <= hi_day))
        d0, d1 = F.greatest(d0, lo_day), F.least(d1, hi_day)
    s = s.withColumn("_iv_day", F.explode(F.sequence(d0, d1)))

    e = events.withColumn("_ev_key", norm(event_key)).withColumn("_ev_day", F.to_date(event_ts))
    cond = ((F.col("_ev_key") == F.col("_iv_key")) & (F.col("_ev_day") == F.col("_iv_day"))
            & (F.col(event_ts) >= F.col("_iv_start")) & (F.col(event_ts) <= F.col("_iv_end")))
    out = e.join(s, cond, how)
    return out.drop("_ev_key", "_ev_day", "_iv_key", "_iv_day")
