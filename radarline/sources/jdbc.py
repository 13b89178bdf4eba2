"""Parallel extract of a table or query result from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_source(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                properties: dict[str, str] | None = None, partition_column: str | None = None,
                lower_bound: int | None = None, upper_bound: int | None = None,
                num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table or query through JDBC, optionally split into parallel range reads.

    With a numeric ``partition_column``, Spark issues ``num_partitions`` range
    queries between the bounds; the first range also takes values below the
    lower bound and NULLs, the last values above the upper bound, so every row
    is read exactly once whatever the bounds. A query is wrapped as a derived
    table so that it can be partitioned too.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) radarline_extract"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()
