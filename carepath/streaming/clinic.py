"""Clinic exports consumed as a file stream and appended to the clinic history.

Each micro-batch is one arriving file.  Its rows are cleaned as in the batch
load and written as one batch folder of the append-only history; the batch
is recorded under the stream's epoch id, so a replayed epoch rewrites its own
folder instead of appending twice.  Consumed files are moved to an archive
folder by the file source once a later batch begins, so each run ends with an
empty file of its own, which is the only one left in the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carepath.plans.feeds import clean_clinic_rows
from carepath.sources.state import AppendOnlyTable


def run_clinic_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    history_root: str,
    checkpoint_dir: str,
    archive_dir: str,
    suffix: str = ".xlsx",
) -> DataFrame | None:
    """Append every clinic file in ``landing_dir`` not yet consumed, then stop."""
    table = AppendOnlyTable(spark, history_root)

    def append(batch: DataFrame, epoch_id: int) -> None:
        tag = f"epoch-{epoch_id:012d}"
        if table.has_batch(tag):
            return
        if not batch.isEmpty():
            table.append(clean_clinic_rows(batch, suffix, tag_source=True), tag, batch)

    def consume() -> None:
        stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .option("cleanSource", "archive")
            .option("sourceArchiveDir", archive_dir)
            .parquet(landing_dir)
        )
        query = (
            stream.writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    consume()
    spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(landing_dir)
    consume()
    return table.read()
