"""Scans of the four input tables with their declared schemas.

Each reader checks the stored schema against the declared one before any
plan is built on it, so a file whose columns or types differ fails the job
up front. The reads stay lazy: filters and column selections of later steps
reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from radarline.config import CONTACT_COLUMNS
from radarline.operators.filters import rename_positional
from radarline.schemas import TABLE_SCHEMAS, SchemaMismatch, check_schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table, checking its stored schema against the declared one."""
    expected = schema if schema is not None else TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    check_schema(df.schema, expected, name)
    return df


def read_contacts_positional(spark: SparkSession, tables_dir: str, name: str = "site_contacts") -> DataFrame:
    """Read the contact table and bind its seven data columns by position.

    Apart from ``contact_id`` the table must have exactly seven columns,
    whatever their stored names; they are renamed to the report's names.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return rename_contacts(df)


def rename_contacts(df: DataFrame) -> DataFrame:
    """Rename the data columns of a contact table by position (``contact_id`` stays)."""
    data_cols = [c for c in df.columns if c != "contact_id"]
    if len(data_cols) != len(CONTACT_COLUMNS):
        raise SchemaMismatch(
            f"contact table: expected {len(CONTACT_COLUMNS)} data columns after contact_id, found {len(data_cols)}")
    for c in data_cols:
        if not isinstance(df.schema[c].dataType, T.StringType):
            raise SchemaMismatch(f"contact table: column {c} is not text")
    head = ["contact_id"] if "contact_id" in df.columns else []
    return rename_positional(df.select(*head, *data_cols), [*head, *CONTACT_COLUMNS])


@dataclass(frozen=True)
class FleetTables:
    """The four inputs of the weekly report."""

    events: DataFrame
    sessions: DataFrame
    history: DataFrame
    contacts: DataFrame | None = None


def read_curated_events(spark: SparkSession, path: str) -> DataFrame:
    """The ingested event table (partitioned by ``dt_excesso``), with the declared schema checked."""
    schema = T.StructType([*TABLE_SCHEMAS["speed_events"].fields, T.StructField("duracao_s", T.IntegerType(), True),
                           T.StructField("dt_excesso", T.DateType(), True)])
    df = spark.read.schema(schema).parquet(path)
    return df.select(*TABLE_SCHEMAS["speed_events"].names, "dt_excesso", "duracao_s")


def load_tables(spark: SparkSession, tables_dir: str, contacts: bool = True,
                curated_events: str | None = None) -> FleetTables:
    """Read and validate every input table from one folder of Parquet files.

    ``curated_events`` reads the events from an ingested, date-partitioned
    table instead, so report windows prune whole partitions.
    """
    return FleetTables(
        events=(read_curated_events(spark, curated_events) if curated_events
                else read_table(spark, tables_dir, "speed_events")),
        sessions=read_table(spark, tables_dir, "driver_sessions"),
        history=read_table(spark, tables_dir, "category_history"),
        contacts=read_contacts_positional(spark, tables_dir) if contacts else None,
    )
