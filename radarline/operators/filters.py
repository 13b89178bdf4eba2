"""Named row filters, projections and small reshapes of the weekly report.

Each is a plain DataFrame-to-DataFrame function so a report reads as a chain
of named steps; all are built-in expressions that Spark pushes into scans or
fuses into whole-stage code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radarline.functions.calendar import duration_seconds
from radarline.functions.text import norm, not_blank
from radarline.schemas import DETAIL_COLUMNS

TS = "dh_excesso_velocidade"


def report_window(as_of: dt.date, days: int = 7) -> tuple[dt.date, dt.date]:
    """First and last day (both inclusive) of the ``days`` days before ``as_of``."""
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)



def filter_min_speed(df: DataFrame, minimum: float = 88.0) -> DataFrame:
    return df.where(F.col("nu_velocidade") >= F.lit(float(minimum)))


def filter_min_duration(df: DataFrame, seconds: int = 30) -> DataFrame:
    """Rows lasting at least ``seconds`` (unreadable or NULL durations are dropped)."""
    return df.where(duration_seconds("hr_duracao") >= F.lit(seconds))


def filter_named_driver(df: DataFrame) -> DataFrame:
    """Rows whose (resolved) driver name is neither NULL nor blank."""
    return df.where(not_blank("nm_colaborador"))


def filter_site(df: DataFrame, site: str) -> DataFrame:
    """One site's rows, matched on the normalised site name."""
    return df.where(norm("ds_obra") == norm(F.lit(site)))


def drop_null_recipients(pairs: DataFrame) -> DataFrame:
    """(site, address) pairs without a NULL site or address; an empty address stays."""
    return pairs.where(F.col("obra").isNotNull() & F.col("email").isNotNull())


def project_detail(df: DataFrame) -> DataFrame:
    """The 14 detail columns in report order (duplicates kept)."""
    return df.select(*DETAIL_COLUMNS)







def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; a different column count is an error."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)
