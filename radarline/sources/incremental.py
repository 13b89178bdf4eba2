"""Incremental, restartable merge of newly loaded events into a deduplicated table.

A run continues at the largest load time (``dh_carga``) that an earlier run has
read, that value included, and cuts what follows into slices. Each slice keeps
one row per new ``id_excesso``. Copies of an id are identical rows, so only
stored rows of the same load times can hold one. A slice is written as its own
folder, named by the time it starts at, and then its largest load time is
committed. A slice that was not committed is written again from the same start,
so nothing is lost or doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarline.schemas import SPEED_EVENTS
from radarline.session import job_root
from radarline.sources import sinks
from radarline.sources.tables import read_table

LOAD_TS = "dh_carga"
MARK_FORMAT = "%Y%m%dT%H%M%S.%f"


def _mark(ts: dt.datetime) -> str:
    return ts.strftime(MARK_FORMAT)


def committed_marks(spark: SparkSession, target: str) -> list[str]:
    """The load-time marks of the committed slices, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{target}/_commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName().removeprefix("mark=") for s in fs.listStatus(path)
                  if s.getPath().getName().startswith("mark="))


def merge_slice(spark: SparkSession, source: DataFrame, target: str, lo: dt.datetime, hi: dt.datetime) -> None:
    """Write the new ids loaded in [lo, hi) to the slice's own folder, then commit the largest load time read."""
    mark, data = _mark(lo), f"{target}/data"
    since = F.col(LOAD_TS) >= F.lit(lo).cast("timestamp_ntz")
    rows = source.where(since & (F.col(LOAD_TS) < F.lit(hi).cast("timestamp_ntz")))
    last = rows.agg(F.max(LOAD_TS)).first()[0]
    if last is None:
        return
    new = rows.where(F.col(LOAD_TS) <= F.lit(last).cast("timestamp_ntz")).distinct()
    if sinks.path_exists(spark, data):
        known = (spark.read.schema(_target_schema()).option("basePath", data).parquet(data)
                 .where(since & (F.col("slice") != F.lit(mark))).select("id_excesso"))
        new = new.join(known, "id_excesso", "left_anti")
    new.write.mode("overwrite").parquet(f"{data}/slice={mark}")
    sinks.write_marker(spark, f"{target}/_commits/mark={_mark(last)}")


def _target_schema() -> T.StructType:
    return T.StructType([*SPEED_EVENTS.fields, T.StructField("slice", T.StringType(), True)])


def incremental_load(spark: SparkSession, source: DataFrame, target: str,
                     slice_width: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Merge everything in ``source`` that ``target`` does not hold yet; return the target table."""
    bounds = source.agg(F.min(LOAD_TS).alias("lo"), F.max(LOAD_TS).alias("hi")).first()
    if bounds["lo"] is not None:
        marks = committed_marks(spark, target)
        start = dt.datetime.strptime(marks[-1], MARK_FORMAT) if marks else bounds["lo"]
        while start <= bounds["hi"]:
            merge_slice(spark, source, target, start, start + slice_width)
            start += slice_width
    return read_target(spark, target)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    data = f"{target}/data"
    if not sinks.path_exists(spark, data):
        return spark.createDataFrame([], SPEED_EVENTS)
    return spark.read.schema(_target_schema()).option("basePath", data).parquet(data).select(*SPEED_EVENTS.names)


def incremental_event_load_job(spark: SparkSession, tables_dir: str, target: str | None = None,
                               slice_days: int = 7) -> DataFrame:
    """Keep a deduplicated copy of the events current, merging weekly load slices."""
    root = target or job_root(spark, "incremental-events", tables_dir)
    source = read_table(spark, tables_dir, "speed_events")
    return incremental_load(spark, source, root, dt.timedelta(days=slice_days))
