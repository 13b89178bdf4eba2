"""Union of closed intervals per key, cut at calendar weeks.

Intervals are first cut at week boundaries ([Monday 00:00, next Monday
00:00)), so each (key, week) group is bounded by the time a week holds;
within a group the union is found by sorting on start and starting a new
island whenever a start lies after every earlier end (pieces with the same
start are merged first, so the sort order is total). Overlapping and
repeated intervals therefore count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def cut_at_weeks(df: DataFrame, start: str, end: str) -> DataFrame:
    """Split each interval into its pieces within calendar weeks (column ``semana`` = Monday)."""
    first, last = F.trunc(F.to_date(start), "week"), F.trunc(F.to_date(end), "week")
    weeks = df.withColumn("semana", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))))
    wk0 = F.col("semana").cast("timestamp_ntz")
    wk1 = F.date_add("semana", 7).cast("timestamp_ntz")
    return weeks.withColumn("_s", F.greatest(F.col(start), wk0)).withColumn("_e", F.least(F.col(end), wk1))


def union_length_per_week(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Hours covered by the union of each key's intervals in each calendar week (key, semana, horas)."""
    pieces = cut_at_weeks(df.select(key, start, end), start, end).where(F.col("_e") >= F.col("_s"))
    # Pieces sharing a start collapse to the longest one: the union is the same
    # and the order by start becomes total, so islands never depend on ties.
    pieces = pieces.groupBy(key, "semana", "_s").agg(F.max("_e").alias("_e"))
    w = Window.partitionBy(key, "semana").orderBy("_s")
    prev_end = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = pieces.withColumn("_new", F.when(prev_end.isNull() | (F.col("_s") > prev_end), 1).otherwise(0))
    islands = flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = islands.groupBy(key, "semana", "_island").agg(F.min("_s").alias("_a"), F.max("_e").alias("_b"))
    hours = F.timestamp_diff("MICROSECOND", F.col("_a"), F.col("_b")) / F.lit(MICROS_PER_HOUR)
    return spans.groupBy(key, "semana").agg(F.sum(hours).alias("horas"))
