"""Continuous versions of the violation feed and its counts.

The event stream (new files of the event table, in load order) is processed
in micro-batches with ``foreachBatch``. Driver sessions and the category
history are given as functions that read these tables. Each batch calls them
anew, so rows added while a stream runs count from the next batch on. Results live in Parquet
tables, partitioned by event day, week or plate bucket and by micro-batch id
(``epoch``) for the append-only feeds; a batch only reads back the stored
partitions its own rows can repeat,
so that a batch replayed after a stop rewrites exactly its own partitions:
together with the checkpointed stream offsets this gives each row once,
however often the job stops and restarts. Late rows are never dropped: they
update the week, day or vehicle they belong to, by rewriting only the
result partitions they touch.

``watermarked_site_daily_counts`` is the bounded-state alternative: a
native windowed aggregation that drops rows later than an allowed delay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarline.config import ReportConfig
from radarline.functions.text import norm, not_blank
from radarline.operators.classify import heavy_lookup, is_violation, with_vehicle_class
from radarline.operators.episodes import episodes
from radarline.plans.history import ALL_VIOLATION_COLUMNS, all_violations
from radarline.schemas import SPEED_EVENTS
from radarline.sources import sinks

TS = "dh_excesso_velocidade"
EPISODE_BUCKETS = 64
TableReader = Callable[[], DataFrame]
RESULT_TYPES = {"semana": "date", "dt": "date", "obra": "string", "motorista": "string", "placa": "string", "n_eventos": "bigint",
                "inicio": "timestamp_ntz", "fim": "timestamp_ntz", "velocidade_max": "double"}


def event_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the event files of a folder (oldest first) with the declared schema."""
    return (spark.readStream.schema(SPEED_EVENTS).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


def _earlier(spark: SparkSession, path: str, schema: T.StructType, epoch: int, part: str | None = None,
             values: list | None = None) -> DataFrame | None:
    """Rows written by earlier micro-batches (None when there are none yet).

    With ``part`` and ``values`` only those partitions are read: a new row can
    only repeat a stored one with the same event day, week or bucket.
    """
    if not sinks.path_exists(spark, path):
        return None
    full = T.StructType([*[f for f in schema.fields if f.name != "epoch"], T.StructField("epoch", T.LongType(), True)])
    df = spark.read.schema(full).option("basePath", path).parquet(path).where(F.col("epoch") < epoch)
    if part is not None and values is not None:
        df = df.where(F.col(part).isin(values))
    return df


def _write_epoch(df: DataFrame, path: str, epoch: int, part: str) -> None:
    """Write a micro-batch's rows into (part, epoch) partitions; a replay replaces exactly them."""
    (df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(part, "epoch").parquet(path))


def _touched(df: DataFrame, part: str) -> list:
    """The distinct partition values of a micro-batch (bounded by the days, weeks or buckets it spans)."""
    return [r[0] for r in df.select(part).distinct().collect()]


def _new_rows(spark: SparkSession, rows: DataFrame, path: str, epoch: int, keys: list[str], part: str,
              values: list) -> DataFrame:
    """Rows whose key (NULL-safe) is not stored yet by an earlier micro-batch."""
    earlier = _earlier(spark, path, rows.schema, epoch, part, values)
    if earlier is None:
        return rows
    cond = None
    for k in keys:
        c = F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}"))
        cond = c if cond is None else cond & c
    return rows.alias("n").join(earlier.select(*keys).alias("o"), cond, "left_anti")


def _batch_violations(batch: DataFrame, sessions: DataFrame, heavy: DataFrame, cfg: ReportConfig) -> DataFrame:
    """all_violations of one micro-batch, with sessions pruned to the batch's event days."""
    span = batch.agg(F.min(F.to_date(TS)).alias("lo"), F.max(F.to_date(TS)).alias("hi")).first()
    if span["lo"] is None:
        return all_violations(batch.limit(0), sessions, None, cfg, heavy=heavy)
    return all_violations(batch, sessions, None, cfg, window=(span["lo"], span["hi"]), heavy=heavy)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def violation_feed(stream: DataFrame, sessions: TableReader, history: TableReader, sink: str, checkpoint: str,
                   cfg: ReportConfig = ReportConfig(), available_now: bool = True):
    """Append each batch's confirmed, attributed violations not already in ``sink``."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = _batch_violations(batch, sessions(), heavy_lookup(history(), cfg), cfg).cache()
        days = _touched(rows, "dt")
        fresh = _new_rows(spark, rows, sink, epoch, ["id_excesso", "nm_colaborador", "dt"], "dt", days)
        _write_epoch(fresh, sink, epoch, "dt")
        rows.unpersist()

    return _run(stream, handle, checkpoint, available_now)


def read_feed(spark: SparkSession, sink: str) -> DataFrame:
    """The feed's rows so far; none if no batch has been written."""
    if not sinks.path_exists(spark, sink):
        return spark.createDataFrame([], _feed_schema())
    full = T.StructType([*_feed_schema().fields, T.StructField("epoch", T.LongType(), True)])
    return spark.read.schema(full).option("basePath", sink).parquet(sink).select(*ALL_VIOLATION_COLUMNS)


def _feed_schema() -> T.StructType:
    s, d, ts = T.StringType(), T.DoubleType(), T.TimestampNTZType()
    types = {"id_excesso": T.LongType(), "nm_colaborador": s, "cd_placa": s, "ds_obra": s, TS: ts,
             "nu_velocidade": d, "ds_categoria": s, "dt": T.DateType(), "semana": T.DateType(), "limite": d}
    return T.StructType([T.StructField(c, types[c], True) for c in ALL_VIOLATION_COLUMNS])


def _counting_job(stream: DataFrame, keys_of: Callable[[DataFrame], DataFrame], group: list[str],
                  partition: str, root: str, checkpoint: str, available_now: bool):
    """Keep the distinct (group, id_excesso) keys and a count table rewritten per touched partition."""
    spark = stream.sparkSession
    keys_path, result_path = f"{root}/keys", f"{root}/result"

    def handle(batch: DataFrame, epoch: int) -> None:
        keys = keys_of(batch).select(*group, "id_excesso").distinct().cache()
        touched = _touched(keys, partition)
        fresh = _new_rows(spark, keys, keys_path, epoch, [*group, "id_excesso"], partition, touched)
        _write_epoch(fresh, keys_path, epoch, partition)
        every = _earlier(spark, keys_path, keys.schema, epoch + 1, partition, touched)
        counts = every.groupBy(*group).agg(F.count_distinct("id_excesso").alias("n_eventos"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(result_path))
        keys.unpersist()

    return _run(stream, handle, checkpoint, available_now)


def weekly_driver_counts(stream: DataFrame, sessions: TableReader, history: TableReader, root: str, checkpoint: str,
                         cfg: ReportConfig = ReportConfig(), available_now: bool = True):
    """Per-driver weekly violation counts; a late row updates its own week."""

    def keys(batch: DataFrame) -> DataFrame:
        av = _batch_violations(batch, sessions(), heavy_lookup(history(), cfg), cfg).where(not_blank("nm_colaborador"))
        return av.select("semana", norm("nm_colaborador").alias("motorista"), norm("ds_obra").alias("obra"),
                         "id_excesso")

    return _counting_job(stream, keys, ["semana", "motorista", "obra"], "semana", root, checkpoint, available_now)


def site_daily_counts(stream: DataFrame, history: TableReader, root: str, checkpoint: str,
                      cfg: ReportConfig = ReportConfig(), available_now: bool = True):
    """Daily violation counts per site for dashboards; late rows update their day."""

    def keys(batch: DataFrame) -> DataFrame:
        ev = with_vehicle_class(batch.where(F.col(TS).isNotNull()), None, cfg, heavy=heavy_lookup(history(), cfg)).where(is_violation())
        return ev.select(norm("ds_obra").alias("obra"), F.to_date(TS).alias("dt"), "id_excesso")

    return _counting_job(stream, keys, ["obra", "dt"], "dt", root, checkpoint, available_now)


def read_counts(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The named columns of a result table; no rows if no batch has been written."""
    schema = ", ".join(f"{c} {RESULT_TYPES[c]}" for c in columns)
    if not sinks.path_exists(spark, f"{root}/result"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/result").select(*columns)


def episode_feed(stream: DataFrame, sessions: TableReader, history: TableReader, root: str, checkpoint: str,
                 gap_minutes: float = 10.0, cfg: ReportConfig = ReportConfig(), available_now: bool = True):
    """Vehicle speeding episodes kept current: each batch recomputes the plate buckets it touches."""
    spark = stream.sparkSession
    events_path, result_path = f"{root}/events", f"{root}/result"
    bucket = F.pmod(F.xxhash64(norm("cd_placa")), F.lit(EPISODE_BUCKETS))

    def handle(batch: DataFrame, epoch: int) -> None:
        av = _batch_violations(batch, sessions(), heavy_lookup(history(), cfg), cfg)
        ev = av.select("id_excesso", "cd_placa", TS, "nu_velocidade").distinct()
        ev = ev.withColumn("bucket", bucket).cache()
        touched = _touched(ev, "bucket")
        _write_epoch(_new_rows(spark, ev, events_path, epoch, ["id_excesso"], "bucket", touched), events_path,
                     epoch, "bucket")
        every = _earlier(spark, events_path, ev.schema, epoch + 1, "bucket", touched)
        eps = episodes(every.withColumn("placa", norm("cd_placa")), "placa", TS, "nu_velocidade", gap_minutes)
        eps = eps.withColumn("bucket", F.pmod(F.xxhash64("placa"), F.lit(EPISODE_BUCKETS)))
        (eps.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(result_path))
        ev.unpersist()

    return _run(stream, handle, checkpoint, available_now)


def watermarked_site_daily_counts(stream: DataFrame, history: DataFrame, sink: str, checkpoint: str,
                                  delay: str = "2 days", cfg: ReportConfig = ReportConfig(),
                                  available_now: bool = True):
    """Daily site counts with bounded state: rows later than ``delay`` behind the stream are dropped.

    Event time is the episode time; the watermark trails the latest event
    time seen by ``delay``. Duplicate ids within the delay are dropped, and a
    day's count is emitted once the watermark passes the end of the day.
    """
    ev = with_vehicle_class(stream.where(F.col(TS).isNotNull()), history, cfg).where(is_violation())
    # Watermarks need a TIMESTAMP column; the wall-clock time is read in the session zone (UTC).
    ev = ev.withColumn("_event_time", F.col(TS).cast("timestamp"))
    ev = ev.withWatermark("_event_time", delay).dropDuplicatesWithinWatermark(["id_excesso"])
    daily = ev.groupBy(F.window("_event_time", "1 day").alias("w"), norm("ds_obra").alias("obra")).agg(
        F.count(F.lit(1)).alias("n_eventos"))
    out = daily.select("obra", F.to_date(F.col("w.start")).alias("dt"), "n_eventos")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
