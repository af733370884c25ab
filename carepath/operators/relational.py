"""Small relational steps shared by the loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def tagged_union(frames: Mapping[str, DataFrame], tag_column: str = "record_source") -> DataFrame:
    """Bag union by column name, each frame's rows tagged with its name.

    Columns missing from a frame are NULL in its rows.
    """
    out = None
    for tag, df in frames.items():
        part = df.withColumn(tag_column, F.lit(tag))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def surrogate_key(df: DataFrame, preferred: str = "id", name: str = "source_id") -> DataFrame:
    """``preferred`` as the key when the frame has it, else the 0-based row
    position within each input file.

    The position must be taken straight after a scan that keeps each file in
    one partition (a multi-line CSV read does), before any shuffle; the window
    is partitioned by file, so no task holds more than one file.
    """
    if preferred in df.columns:
        return df.withColumnRenamed(preferred, name)
    marked = df.withColumn("__file", F.input_file_name()).withColumn("__seq", F.monotonically_increasing_id())
    w = Window.partitionBy("__file").orderBy("__seq")
    return marked.withColumn(name, (F.row_number().over(w) - 1).cast("bigint")).drop("__file", "__seq")


#: Rows that one task sorts or counts in its memory.
ROWS_PER_TASK = 1_000_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks to deal so many rows to: all cores when they are worth it, and more when the rows are many."""
    return max(-(-rows // ROWS_PER_TASK), min(spark.sparkContext.defaultParallelism, -(-rows // 20_000)), 1)
