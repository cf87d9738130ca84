"""Spark session settings the operators rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC times, adaptive execution (runtime broadcast
# decisions, skew-join splitting, partition coalescing) and JSON objects whose
# repeated keys keep the last value, as the event decoder expects.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Payloads shrink to about half of what the default codec makes of them.
    "spark.sql.parquet.compression.codec": "zstd",
    # Fall back from whole-stage code generation when a fused method would be
    # too large for the JVM to JIT-compile (the documented HotSpot setting).
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators depend on to a session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "adlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", "8g")
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables, shared by the driver and all executors.

    It comes from the cluster's ``spark.checkpoint.dir`` setting, so lost
    executors never lose a finished step.  Only a session that runs in one
    process may do without the setting; it gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="adlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a new, not yet written folder under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/adlake-{label}-{uuid.uuid4().hex}"


def materialize(df, label: str = "step"):
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage the way a reliable checkpoint does (the files live
    in the cluster's shared checkpoint folder, so lost executors lose
    nothing), in one job, and the result reads back with column pruning and
    filter pushdown.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df, keys=()):
    """Spread an input with fewer partitions than the cluster has cores.

    A small table stored as one or two files scans as one or two tasks; the
    per-message decode is CPU-bound, so such an input is repartitioned to the
    default parallelism first (by ``keys`` when given, so a later grouping on
    them needs no second shuffle).  Large inputs already have many splits and
    pass through unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, *keys) if keys else df.repartition(target)
    return df
