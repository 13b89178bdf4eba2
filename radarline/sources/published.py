"""Sets of tables that are published together.

Each run writes its tables into a folder of its own, which nobody reads yet.
Publishing creates one empty folder whose name holds a number and the run's
name: a single step, after which readers find the new run. A run that fails before
that changes nothing for them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _publications(spark: SparkSession, root: str) -> list[str]:
    fs, folder = _folder(spark, f"{root}/published")
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def new_run(root: str) -> str:
    """Folder for the tables of a run that is not published yet."""
    return f"{root}/runs/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, run: str) -> None:
    """Make a finished run the one that readers find."""
    done = _publications(spark, root)
    number = int(done[-1].partition("-")[0]) + 1 if done else 1
    fs, folder = _folder(spark, f"{root}/published/{number:09d}-{run.rpartition('/')[2]}")
    if not fs.mkdirs(folder):
        raise RuntimeError(f"could not publish {run}")


def published_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the last published run; a job that reads several tables asks once and so reads one state."""
    done = _publications(spark, root)
    return f"{root}/runs/{done[-1].partition('-')[2]}" if done else None


def write_table(df: DataFrame, run: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a table of a run and read it back."""
    df.write.partitionBy(*partition_by).parquet(f"{run}/{name}") if partition_by else df.write.parquet(f"{run}/{name}")
    return read_run_table(df.sparkSession, run, name, df.schema)


def read_run_table(spark: SparkSession, run: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{run}/{name}").select(*schema.names)
