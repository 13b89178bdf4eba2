"""Places and running totals over a whole table, without one task that sorts it all.

The rows are range-partitioned in order. A summary with one row for each part says how many
rows and what total lie before it; within a part the numbers go on from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radarline.sources.scratch import written


def with_positions(df: DataFrame, order: Sequence[Column], value: str, position: str, running: str) -> DataFrame:
    """``df`` with each row's place from 1 on in ``order``, which must be total, and the sum of ``value`` up to it."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Written once, so that parts and places are the same whenever they are read.
    ordered = written(ordered.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ordered-rows")
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_total")])
    in_part = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    placed = ordered.withColumns({"_place": F.count(F.lit(1)).over(in_part), "_sum": F.sum(value).over(in_part)}).join(starts, "_part")
    return placed.select(*df.columns, (F.col("_place") + F.col("_n_before")).alias(position), (F.col("_sum") + F.col("_total_before")).alias(running))
