"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from radarline.session import shared_dir


def written(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back.

    This cuts the lineage: work behind the table is not repeated when a later
    stage fails or an executor is lost, and size estimates start from the files.
    The table lies in the session's folder below ``spark.checkpoint.dir``;
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.options(compression="zstd", **(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
