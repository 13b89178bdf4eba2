"""Calendar expressions: report dates, weekday names, time bands and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from radarline.functions.text import STRIP_PATTERN

# Weekday names, Sunday first, as dayofweek() numbers them (1 = Sunday).
WEEKDAY_LABELS = (
    "Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira", "Sábado",
)

# Time bands of the report: (label, first time, last time), both ends inclusive,
# first match wins; a time in none of them is labelled "0".
TIME_BANDS = (
    ("03:00 - 06:00", "03:01:00", "06:00:00"),
    ("06:00 - 09:00", "06:01:00", "09:00:00"),
    ("09:00 - 12:00", "09:01:00", "12:00:00"),
    ("12:00 - 15:00", "12:00:00", "15:00:00"),
    ("15:00 - 18:00", "15:01:00", "18:00:00"),
    ("18:00 - 21:00", "18:01:00", "21:00:00"),
    ("21:00 - 00:00", "21:01:00", "23:59:00"),
    ("00:00 - 03:00", "00:00:00", "03:00:00"),
)
NO_BAND = "0"

# A duration cell after stripping: hours (one or more digits), minutes, seconds.
DURATION_PATTERN = "^([0-9]+):([0-5][0-9]):([0-5][0-9])$"

MICROS_PER_SECOND = 1_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _micros(hms: str) -> int:
    h, m, s = (int(x) for x in hms.split(":"))
    return (h * 3600 + m * 60 + s) * MICROS_PER_SECOND



def weekday_label(ts: Column | str) -> Column:
    """Portuguese weekday name of a timestamp or date."""
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.dayofweek(_c(ts)))


def time_of_day_micros(ts: Column | str) -> Column:
    """Microseconds since midnight, fractions of a second included."""
    c = _c(ts)
    seconds = F.extract(F.lit("SECOND"), c)
    return (F.hour(c).cast("long") * 3600 * MICROS_PER_SECOND
            + F.minute(c).cast("long") * 60 * MICROS_PER_SECOND
            + (seconds * MICROS_PER_SECOND).cast("long"))


def time_band(ts: Column | str) -> Column:
    """The report's three-hour band of a timestamp, gaps labelled "0"."""
    t = time_of_day_micros(ts)
    expr = None
    for label, lo, hi in TIME_BANDS:
        cond = (t >= F.lit(_micros(lo))) & (t <= F.lit(_micros(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(_c(ts).isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(NO_BAND)))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date (or the date of a timestamp)."""
    return F.trunc(F.to_date(_c(d)), "week")


def duration_seconds(col: Column | str) -> Column:
    """Seconds of an H:MM:SS duration text after stripping white space; NULL when unreadable."""
    s = F.regexp_replace(_c(col), STRIP_PATTERN, "")
    h = F.regexp_extract(s, DURATION_PATTERN, 1).try_cast("long")
    m = F.regexp_extract(s, DURATION_PATTERN, 2).try_cast("long")
    sec = F.regexp_extract(s, DURATION_PATTERN, 3).try_cast("long")
    total = F.try_add(F.try_multiply(h, F.lit(3600)), m * 60 + sec)
    return F.when(s.rlike(DURATION_PATTERN), total)
