"""Versioned state tables: immutable snapshots plus an append-only commit log.

A load never overwrites the snapshot it reads, nor any other folder.  It
writes the new state, and side tables such as its audit, to fresh folders
and then appends one row to ``_log`` naming the last report applied.  A run
that stops before the log row is written leaves the previous version
current; its unfinished folders are never read, and the restart applies the
same reports again into new folders.  A report recorded in the log is never
applied twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "report_date date, path string, token string, reports map<date, bigint>, committed_at timestamp"


def _of_committed(spark: SparkSession, folder: str, log: DataFrame | None, token: str) -> DataFrame | None:
    """Rows below ``folder``, one subfolder per write, of writes that the log names."""
    try:
        rows = spark.read.parquet(folder)
    except AnalysisException:
        return None
    if log is None:
        return None
    named = log.select(F.col(token).alias("write")).distinct()
    return rows.withColumn("write", F.col("write").cast("string")).join(named, "write", "left_semi").drop("write")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


#: Raise this when a load writes other states than before; the next run then starts from empty ones.
STATE_VERSION = 2


def warehouse_root(spark: SparkSession, tables_dir: str) -> str:
    """Default folder for the states and facts built from one set of extract tables.

    Every run over the same tables finds it, so a load goes on after the last
    report that any run applied.  One run at a time may write to it.
    """
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/carepath/v{STATE_VERSION}-{digest}"


class VersionedTable:
    """A table whose versions are named by the last report applied."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read_log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException:
            return None

    def head(self) -> tuple[dt.date | None, str | None]:
        """Last applied report and the folder of its snapshot."""
        log = self._read_log()
        if log is None:
            return None, None
        rows = log.orderBy(F.desc("report_date"), F.desc("committed_at")).limit(1).collect()
        if not rows:
            return None, None
        return rows[0]["report_date"], rows[0]["path"]

    def applied(self) -> dict[dt.date, int]:
        """Every report applied and the number of its rows."""
        log = self._read_log()
        if log is None:
            return {}
        return {r["key"]: r["value"] for r in log.select(F.explode("reports")).collect()}  # one row per report

    def read(self) -> DataFrame | None:
        _, path = self.head()
        return None if path is None else self.spark.read.parquet(path)

    def commit(
        self, df: DataFrame, report_date: dt.date, side: dict | None = None, reports: dict[dt.date, int] | None = None
    ) -> DataFrame:
        """Write ``df`` as the version of ``report_date``, with side tables such
        as its audit, and record it and the rows of each report in it.  Every
        write goes to a new folder."""
        token = f"{report_date.isoformat()}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/v={token}"
        for name, part in (side or {}).items():
            part.write.mode("errorifexists").parquet(f"{self.root}/{name}/write={token}")
        df.write.mode("errorifexists").parquet(path)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(report_date, path, token, reports or {}, now)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        return self.spark.read.parquet(path)

    def read_side_table(self, name: str) -> DataFrame | None:
        """Rows of a side table written with committed versions only."""
        return _of_committed(self.spark, f"{self.root}/{name}", self._read_log(), "token")


_BATCH_LOG_SCHEMA = "batch string, token string, committed_at timestamp"


class AppendOnlyTable:
    """An append-only table written as one folder per batch plus a commit log.

    Readers see only committed batches, so a batch that stopped half-way is
    invisible and is written anew by the retry.  The rows of the files that a
    batch consumed are archived beside it as they were received; they also tell
    which files are consumed, so file names never pass through the driver.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_BATCH_LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException:
            return None

    def consumed_files(self) -> DataFrame | None:
        """One row per source file already appended."""
        archive = self.archive()
        return None if archive is None else archive.select("source_file").distinct()

    def archive(self) -> DataFrame | None:
        """The rows of all consumed files as they were received."""
        return _of_committed(self.spark, f"{self.root}/archive", self._log(), "token")

    def has_batch(self, batch: str) -> bool:
        log = self._log()
        return log is not None and not log.filter(F.col("batch") == batch).isEmpty()

    def append(self, df: DataFrame, batch: str, received: DataFrame) -> None:
        """Append ``df`` and archive what it was made of, the ``received`` rows with their ``source_file``."""
        token = f"{batch}-{uuid.uuid4().hex[:12]}"
        received.write.mode("errorifexists").parquet(f"{self.root}/archive/write={token}")
        df.write.mode("errorifexists").parquet(f"{self.root}/rows/write={token}")
        entry = self.spark.createDataFrame([(batch, token, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], _BATCH_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def read(self) -> DataFrame | None:
        return _of_committed(self.spark, f"{self.root}/rows", self._log(), "token")
