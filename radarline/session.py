"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for: adaptive execution (partition
# coalescing, skew-join splitting and runtime broadcast of small sides),
# NTZ-safe time zone and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "radarline",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the library's defaults, for local runs and tests (in local mode the
    driver's memory is the executors' memory)."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the session's checkpoint directory.

    On a cluster it must be set (``spark.checkpoint.dir``). Only a local-mode
    session without one gets a fresh folder of its own, which is then also
    registered as its checkpoint directory.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return jsc.sc().getCheckpointDir().get()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="radarline-")
    spark.sparkContext.setCheckpointDir(folder)
    return jsc.sc().getCheckpointDir().get()


def output_root(spark: SparkSession) -> str:
    """Root folder for report outputs: ``radarline.output.dir``, or a folder in the checkpoint directory.

    Spark adds a folder of the session's own to the checkpoint directory; outputs
    lie beside it, so a job resumes in a later session with the same setting.
    """
    configured = spark.conf.get("radarline.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark).rstrip("/").rpartition("/")[0] + "/radarline-output"


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def job_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Output folder of a job over one set of input tables (stable across runs, distinct per source)."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{key}"
