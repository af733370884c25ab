"""Keyed loads run as streams: each finished daily report is merged once.

A report is a folder of Parquet files.  Once all of them are there, its sender
writes a small text file with the folder's name; the stream reads only these
notes, one at a time, and merges the whole folder into the feed's versioned
state with the same one-pass merge as the batch load.  Two records make restarts
safe: the stream's checkpoint names the notes already consumed, and the state's
commit log names the reports already applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carepath.plans.feeds import FeedSpec, load_feed
from carepath.sources.state import VersionedTable


def run_report_stream(
    spark: SparkSession,
    spec: FeedSpec,
    reports_dir: str,
    notes_dir: str,
    schema: T.StructType,
    state_root: str,
    checkpoint_dir: str,
) -> DataFrame | None:
    """Merge every report under ``reports_dir`` that a new note in ``notes_dir`` names, then stop.

    Returns the feed's state after the run (None if nothing was ever applied).
    """
    store = VersionedTable(spark, state_root)

    def merge(notes: DataFrame, epoch_id: int) -> None:
        for note in notes.filter("value <> ''").orderBy("value").collect():  # one small file
            load_feed(spark, spec, spark.read.schema(schema).parquet(f"{reports_dir}/{note.value}"), store)

    stream = spark.readStream.option("maxFilesPerTrigger", 1).text(notes_dir)
    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read()
