"""Report sinks: delimited detail exports, per-site export folders, the outbox table, run markers.

Exports keep every value exactly: no white-space trimming, NULL as an empty
field, the empty string as a quoted empty field, microsecond timestamps, and
quoting of values holding the separator, a quote or a line break. Reading an
export back restores the same multiset of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Stand-in for a quoted empty field while reading, so it is not confused with NULL.
EMPTY_MARK = "\u0001"

CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}
CSV_READ = {**CSV_WRITE, "multiLine": "true", "emptyValue": EMPTY_MARK, "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), newest_first: str | None = None) -> None:
    """Write ``df`` as CSV with a header, replacing ``path``.

    ``newest_first`` names a time column and makes one file for a message
    attachment, which one task sorts and writes. Otherwise each task writes
    files of its own, with its rows in the order that they have.
    """
    # Rows are sorted after they have come together: merging sorted partitions wouldn't keep an order.
    out = df if newest_first is None else df.repartition(1).sortWithinPartitions(F.col(newest_first).desc())
    # The whole folder is replaced, whatever the session's partition overwrite mode.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None) -> DataFrame:
    """Read an export back with its declared schema, restoring empty strings."""
    reader = spark.read.schema(schema).options(**CSV_READ)
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.csv(path)
    fixed = [F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
             if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    return df.select(*fixed)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def name_single_part(spark: SparkSession, folder: str, file_name: str) -> str:
    """Give the one data file of a single-file export its attachment name; returns the new path."""
    fs, base = _fs(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(base) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one data file in {folder}, found {len(parts)}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base, file_name)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not name the export {target.toString()}")
    return target.toString()


def name_partition_files(spark: SparkSession, folder: str, column: str, file_names: DataFrame) -> None:
    """Give the one data file in each partition folder of ``column`` its name.

    ``file_names`` has the columns ``column`` and ``file_name``, a row for each partition at least.
    """
    fs, base = _fs(spark, folder)
    unescape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    wanted = {r[column]: r["file_name"] for r in file_names.select(column, "file_name").collect()}
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(f"{column}=") and (value := unescape(name.removeprefix(f"{column}="))) in wanted:
            name_single_part(spark, status.getPath().toString(), wanted[value])


def name_files_by_partition(spark: SparkSession, folder: str, column: str) -> None:
    """Move the one data file of each partition of ``column`` into ``folder`` under the partition's value, and drop the emptied partition folders."""
    fs, base = _fs(spark, folder)
    unescape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(f"{column}="):
            written = name_single_part(spark, status.getPath().toString(), unescape(name.removeprefix(f"{column}=")))
            part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written)
            if not fs.rename(part, base):
                raise RuntimeError(f"could not move {written} to {folder}")
            fs.delete(status.getPath(), False)


def write_marker(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a marker file (overwriting one that exists)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(content, "utf-8"))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The content of a marker file; None if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def marker_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    return marker_exists(spark, path)
