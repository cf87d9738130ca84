"""Landing folders of JSONL log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.session import configure


def read_landing_files(spark: SparkSession, folder: str, pattern: str = "*.jsonl") -> DataFrame:
    """``(source_file, line_number, raw_line)`` of every file in the folder, in name order.

    Files are read whole so each line keeps its 1-based number, blank lines
    included (one file per task, which suits rotated log files); lines are
    split on LF and keep any CR for the strip step.
    """
    configure(spark)
    files = (spark.read.format("text").option("wholetext", "true").option("pathGlobFilter", pattern).load(folder)
             .select(F.col("_metadata.file_name").alias("source_file"), "value"))
    exploded = files.select("source_file", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "raw_line"))
    return exploded.select("source_file", (F.col("pos") + F.lit(1)).cast("int").alias("line_number"), "raw_line")
