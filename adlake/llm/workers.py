"""What every text operator needs around its tasks: its code on the workers, shared intermediate tables, stable groups."""

from __future__ import annotations

import gc
import os
import shutil
import tempfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adlake.session import configure, materialize, spread


_stored: dict[str, str] = {}  # folder of each intermediate table, and what it holds


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings and ship this package to the Python workers.

    The package travels as a zip through Spark's own file distribution, as
    ``spark-submit --py-files`` would send it, so workers import it normally
    and keep module state (tokenizer caches, power tables) between tasks.
    """
    configure(spark)
    sc = spark.sparkContext
    if "adlake-llm.zip" not in sc._python_includes:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="adlake-"), "adlake-llm"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        sc.addPyFile(archive)
    return spark


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A corpus table with at least one partition for each core."""
    prepare(spark)
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a step to the shared checkpoint folder and read it back.

    Spark deletes the shuffle files of a finished step once the driver has
    collected the plan that made them, so collect it now instead of letting
    several steps' files pile up on the executors.
    """
    spark = df.sparkSession
    out = materialize(df, label)
    _stored.update({os.path.dirname(f): label for f in out.inputFiles()})
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return out


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``store`` wrote in this process and that no later result reads."""
    for table in tables:
        session = table.sparkSession
        for folder in {os.path.dirname(f) for f in table.inputFiles()} & _stored.keys():
            path = session._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(session._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            del _stored[folder]


def complete_groups(batches, key: str):
    """Split sorted record batches into runs of equal ``key`` that never end inside a group.

    Yields tables that hold whole groups only, so a caller can work on many
    small groups at once; memory is bounded by one batch plus one group.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = table[key]
        last, lo, hi = keys[-1], 0, table.num_rows - 1
        if keys[0] == last:
            rest = table
            continue
        while lo < hi:  # first row of the last group
            mid = (lo + hi) // 2
            if keys[mid] == last:
                hi = mid
            else:
                lo = mid + 1
        yield table.slice(0, lo).combine_chunks()
        rest = table.slice(lo)
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks()
