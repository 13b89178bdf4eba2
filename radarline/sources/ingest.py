"""Ingestion of the raw tables into curated tables, with rejected rows set aside.

Each job validates the input schema first, then writes the clean rows and the
rejected rows (with a reason), each by a scan of its own; together they hold
every input row exactly once. The event table is written partitioned by
event date without a shuffle: rows arrive roughly in load order, so each
task writes only a few date folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarline.functions.calendar import duration_seconds
from radarline.functions.text import norm
from radarline.operators.interval_join import valid_sessions
from radarline.schemas import DRIVER_SESSIONS, SPEED_EVENTS
from radarline.session import job_root
from radarline.sources.tables import read_contacts_positional, read_table

TS = "dh_excesso_velocidade"


def clean_events(events: DataFrame) -> DataFrame:
    """Events usable by a report, with ``dt_excesso`` and ``duracao_s`` added."""
    ok = events.where(F.col(TS).isNotNull() & F.col("nu_velocidade").isNotNull())
    return ok.select(*SPEED_EVENTS.names, F.to_date(TS).alias("dt_excesso"),
                     duration_seconds("hr_duracao").try_cast("int").alias("duracao_s"))


def event_rejects(events: DataFrame) -> DataFrame:
    bad = events.where(F.col(TS).isNull() | F.col("nu_velocidade").isNull())
    reason = F.when(F.col(TS).isNull(), F.lit("missing_time")).otherwise(F.lit("missing_speed"))
    return bad.select("id_excesso", "cd_placa", TS, "nu_velocidade", "dh_carga", reason.alias("reason"))


def clean_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(valid_sessions(sessions)).select(*DRIVER_SESSIONS.names,
                                                           norm("cd_placa").alias("placa_norm"))


def session_rejects(sessions: DataFrame) -> DataFrame:
    reason = (F.when(F.col("cd_placa").isNull(), F.lit("missing_plate"))
              .when(F.col("dh_ini_mov").isNull(), F.lit("missing_start"))
              .when(F.col("dh_ult_mov").isNull(), F.lit("missing_end"))
              .when(F.col("dh_ini_mov") > F.col("dh_ult_mov"), F.lit("inverted")))
    return sessions.select(*DRIVER_SESSIONS.names, reason.alias("reason")).where(F.col("reason").isNotNull())


def ingest_events(spark: SparkSession, tables_dir: str, target: str, clean: bool = True) -> tuple[str, str]:
    """Write the quarantine of the events and, unless ``clean`` is off, the clean table by event date."""
    events = read_table(spark, tables_dir, "speed_events")
    clean_path, reject_path = f"{target}/speed_events", f"{target}/speed_events_quarantine"
    if clean:
        (clean_events(events).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("dt_excesso").parquet(clean_path))
    event_rejects(events).write.mode("overwrite").parquet(reject_path)
    return clean_path, reject_path


def ingest_sessions(spark: SparkSession, tables_dir: str, target: str, clean: bool = True) -> tuple[str, str]:
    """Write the rejected sessions with their reason and, unless ``clean`` is off, the valid ones."""
    sessions = read_table(spark, tables_dir, "driver_sessions")
    clean_path, reject_path = f"{target}/driver_sessions", f"{target}/driver_sessions_quarantine"
    if clean:
        clean_sessions(sessions).write.mode("overwrite").parquet(clean_path)
    session_rejects(sessions).write.mode("overwrite").parquet(reject_path)
    return clean_path, reject_path


# ---------------------------------------------------------------- job entry points

def ingest_speed_events_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the events into a date-partitioned table; rows without time or speed go to quarantine."""
    root = target or job_root(spark, "ingest", tables_dir)
    clean_path, _ = ingest_events(spark, tables_dir, root)
    # The declared schema also holds when no row was clean and no file was written.
    schema = clean_events(spark.createDataFrame([], SPEED_EVENTS)).schema
    return spark.read.schema(schema).parquet(clean_path).select(*schema.names)


def speed_events_quarantine_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The event rows set aside at load, with the reason."""
    root = target or job_root(spark, "ingest", tables_dir)
    _, reject_path = ingest_events(spark, tables_dir, root, clean=False)
    return spark.read.parquet(reject_path)


def ingest_driver_sessions_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the sessions that can cover an event; the rest go to quarantine."""
    root = target or job_root(spark, "ingest", tables_dir)
    clean_path, _ = ingest_sessions(spark, tables_dir, root)
    return spark.read.parquet(clean_path)


def driver_sessions_quarantine_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Sessions that can never cover an event, with the first failing reason."""
    root = target or job_root(spark, "ingest", tables_dir)
    _, reject_path = ingest_sessions(spark, tables_dir, root, clean=False)
    return spark.read.parquet(reject_path)


def ingest_site_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact table with its seven data columns bound by position to the report's names."""
    return read_contacts_positional(spark, tables_dir)
