"""Report parameters.

Every threshold, pattern and label the reports depend on lives here, with
the values of the weekly speeding report as defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Report date used by the job entry points when the caller gives none.
DEFAULT_AS_OF = dt.date(2024, 1, 29)

# Range of report dates used by the multi-week entry points by default.
DEFAULT_FIRST_AS_OF = dt.date(2024, 1, 8)
DEFAULT_LAST_AS_OF = dt.date(2024, 4, 1)

# Category substrings that put a vehicle under the light-vehicle limit.
LIGHT_PATTERNS = ("LEVE", "PICKUP MEDIA")

# Column names given, by position, to the seven data columns of the contact table.
CONTACT_COLUMNS = ("CENTRO_DE_CUSTO", "REGIONAL", "EMAIL1", "GERENTE", "EMAIL2", "TRANSPORTE", "EMAIL3")

# Contact columns holding recipient addresses, in the order they are visited.
ADDRESS_COLUMNS = ("EMAIL1", "EMAIL2", "EMAIL3")


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the weekly speeding report."""

    light_limit: float = 121.0
    heavy_limit: float = 88.0
    min_speed: float = 88.0
    light_patterns: tuple[str, ...] = LIGHT_PATTERNS
    min_duration_s: int = 30
    window_days: int = 7
    top_k: int = 20
    title: str = "Excesso de Velocidade"
    sender: str = "relatorios@example.com"
    recipients: tuple[str, ...] = field(default_factory=tuple)
    detail_file_stem: str = "excesso_velocidade"


def to_date(value: dt.date | str | None, default: dt.date = DEFAULT_AS_OF) -> dt.date:
    """Accept a date, an ISO date string or None (the default)."""
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def report_dates(first: dt.date | str, last: dt.date | str, step: int = 7) -> list[dt.date]:
    """The report dates first, first+step, ... not after last."""
    if step <= 0:
        raise ValueError("step must be a positive number of days")
    lo, hi = to_date(first), to_date(last)
    out = []
    cur = lo
    while cur <= hi:
        out.append(cur)
        cur += dt.timedelta(days=step)
    return out
