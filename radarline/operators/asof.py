"""As-of join: for each point in time, the nearest mark of the same key before or after it.

Points and marks are sorted together within (key, day), so a key with many rows
is spread over as many tasks as it has days. A point whose day has no
earlier mark takes the last one of the days before, which is carried over a summary with
one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts) if isinstance(ts, str) else ts)


def nearest_mark(points: DataFrame, marks: DataFrame, key: str, at: str, mark_at: str, value: str, names: tuple[str, str], later: bool = False) -> DataFrame:
    """``points`` with the value of the nearest mark and the hours to it, in columns called ``names``.

    A mark counts if it lies before the point, or after it with ``later``; never
    at the same instant. Of marks at one instant the smallest value is taken. Points without
    a mark keep their row with NULLs.
    """
    sign = -1 if later else 1
    marked = marks.groupBy(F.col(key).alias("_key"), (sign * micros(mark_at)).alias("_t")).agg(F.min(value).alias("_value"))
    marked = marked.select("_key", "_t", F.struct("_t", "_value").alias("_mark"))
    pointed = points.select(F.col(key).alias("_key"), (sign * micros(at)).alias("_t"), F.struct(*points.columns).alias("_point"))
    both = pointed.unionByName(marked, allowMissingColumns=True).withColumn("_day", F.floor(F.col("_t") / MICROS_PER_DAY))
    earlier = Window.partitionBy("_key", "_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_near", F.max("_mark").over(earlier)).where(F.col("_point").isNotNull())
    days = both.groupBy("_key", "_day").agg(F.max("_mark").alias("_last"))
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_key", "_day", F.max("_last").over(before).alias("_carried"))
    near = F.coalesce("_near", "_carried")
    return found.join(days, ["_key", "_day"], "left").select(
        "_point.*", near["_value"].alias(names[0]), ((F.col("_t") - near["_t"]) / MICROS_PER_HOUR).alias(names[1]))
