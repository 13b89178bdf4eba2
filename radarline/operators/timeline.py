"""Overlay of dated records: which record applies to a key on any day.

The latest start wins, and an earlier record applies again once a later one on
top of it has ended. What applies can only change on a day on which a record
starts or the day after one ends, so only those days are looked up: an equi-join
on the key with the day as a range condition, which Spark can split for a key with many
records. The window over a key then has one row for each such day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Day number of records without an end.
NEVER = 2**31 - 1


def overlay(records: DataFrame, key: str, start: str, end: str, *labels: str) -> DataFrame:
    """Periods of each key that don't overlap: ``key, inicio, fim, *labels``.

    A record covers the days from ``start`` to ``end``, both inclusive, without end
    when ``end`` is NULL; one that ends before it starts covers none. Among records with the
    same start the smallest labels apply. Neighbouring days with equal labels are one period;
    ``fim`` is NULL for a period that never ends. Days without a record have no period.
    """
    spans = records.select(key, F.unix_date(start).alias("_from"), F.coalesce(F.unix_date(end) + 1, F.lit(NEVER)).alias("_to"), *labels)
    spans = spans.where("_from < _to").distinct()
    days = spans.select(key, F.col("_from").alias("_day")).unionByName(spans.where(F.col("_to") < NEVER).select(key, F.col("_to").alias("_day"))).distinct()
    covers = (F.col(f"d.{key}") == F.col(f"s.{key}")) & (F.col("_from") <= F.col("_day")) & (F.col("_day") < F.col("_to"))
    latest = F.min(F.when(F.col("_from").isNotNull(), F.struct((-F.col("_from")).alias("_recent"), *[F.col(f"s.{c}").alias(c) for c in labels])))
    applied = days.alias("d").join(spans.alias("s"), covers, "left").groupBy(F.col(f"d.{key}").alias(key), "_day").agg(latest.alias("_latest"))
    state = F.when(F.col("_latest").isNotNull(), F.struct(*[F.col("_latest")[c].alias(c) for c in labels]))
    in_order = Window.partitionBy(key).orderBy("_day")
    changes = applied.withColumn("_state", state).withColumn("_before", F.lag("_state").over(in_order)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    periods = changes.withColumn("_next", F.lead("_day").over(in_order)).where(F.col("_state").isNotNull())
    return periods.select(key, F.date_from_unix_date("_day").alias("inicio"), F.date_from_unix_date(F.col("_next") - 1).alias("fim"), "_state.*")
