"""Gap-based episodes: consecutive events of a key separated by at most ``gap``.

An event starts a new episode when it is the key's first or comes more than
``gap`` after the previous event. To keep one busy key from landing whole in
one task, events are bucketed by time: the previous event is looked up
within the (key, bucket) group, or else in the latest earlier bucket of the
key, found over one summary row per bucket; the start of each event's
episode is carried forward the same way. Episodes are then a plain grouped
aggregate on (key, episode start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def episodes(df: DataFrame, key: str, ts: str, value: str, gap_minutes: float = 10.0,
             bucket_minutes: int = 60) -> DataFrame:
    """One row per episode: key, inicio, fim, n_eventos, velocidade_max (max of ``value``)."""
    gap_us = int(gap_minutes * 60_000_000)
    bucket_us = int(bucket_minutes * 60_000_000)
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    ev = df.select(key, ts, value).withColumn("_us", us).withColumn("_b", F.floor(F.col("_us") / bucket_us))

    in_bucket = Window.partitionBy(key, "_b").orderBy("_us")
    ev = ev.withColumn("_prev", F.lag("_us").over(in_bucket))

    buckets = ev.groupBy(key, "_b").agg(F.max("_us").alias("_last"))
    over_buckets = Window.partitionBy(key).orderBy("_b")
    buckets = buckets.withColumn("_prev_bucket_last", F.lag("_last").over(over_buckets))
    ev = ev.join(buckets.select(key, "_b", "_prev_bucket_last"), [key, "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    ev = ev.withColumn("_start", prev.isNull() | ((F.col("_us") - prev) > gap_us))

    # A range frame includes every event at the same instant, so simultaneous
    # events always share an episode whatever their order among themselves.
    running = Window.partitionBy(key, "_b").orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("_ep", F.max(F.when(F.col("_start"), F.col("_us"))).over(running))
    starts = ev.groupBy(key, "_b").agg(F.max(F.when(F.col("_start"), F.col("_us"))).alias("_bucket_start"))
    carried = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carried", F.max("_bucket_start").over(carried))
    ev = ev.join(starts.select(key, "_b", "_carried"), [key, "_b"])
    ev = ev.withColumn("_episode", F.coalesce(F.col("_ep"), F.col("_carried")))

    return ev.groupBy(key, "_episode").agg(
        F.min(ts).alias("inicio"), F.max(ts).alias("fim"), F.count(F.lit(1)).alias("n_eventos"),
        F.max(value).alias("velocidade_max")).drop("_episode")
