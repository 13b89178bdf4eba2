"""Column expressions shared by the reports: text normalisation, calendar labels, durations."""

from radarline.functions.calendar import (
    duration_seconds,
    time_band,
    time_of_day_micros,
    week_start,
    weekday_label,
)
from radarline.functions.text import (
    contains_any,
    fallback_if_blank,
    html_escape,
    is_blank,
    norm,
    not_blank,
    split_recipients,
    strip_space,
)

__all__ = [
    "contains_any", "duration_seconds", "fallback_if_blank", "html_escape", "is_blank",
    "norm", "not_blank", "split_recipients", "strip_space", "time_band", "time_of_day_micros",
    "week_start", "weekday_label",
]
