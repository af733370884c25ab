"""Keyed merges of daily reports into a staging state, in one distributed pass.

A load applies reports in ascending date: each report inserts new keys,
overwrites the update columns of stored keys and may then delete stored keys
that it no longer lists inside a date window.  Applied one report at a time
this is a chain of full outer joins; here the whole chain is computed at once.

Each key's history is its list of *appearances* (one per report that lists
it, after dedup, plus one at position 0 for a row of the prior state).  After
appearance ``k`` the stored event date is the one of that report, so whether a
later report deletes the key before it reappears depends only on that date
and on the dates of the reports in between.  Because report dates increase,
the earliest qualifying report is found with two lookups into the (small)
calendar of report dates.  A deletion splits the history: the next appearance
inserts the key afresh.  The final row takes its insert-only columns from the
last insertion and its update columns from the last appearance.

Window functions here are partitioned by key and ordered by report position,
so a partition holds at most one row per report, whatever the data's skew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.dates import midnight
from carepath.operators.dedup import asc, order_fields

IDX = "__idx"

# Calendars longer than this are joined without a broadcast hint.
MAX_BROADCAST_CALENDAR = 200_000


@dataclass(frozen=True)
class DeleteWindow:
    """Stored rows absent from a report are deleted when ``column`` lies in
    ``[as_of - days_back, as_of + days_ahead]`` (no upper end when
    ``days_ahead`` is None).  NULL values are never deleted."""

    column: str
    days_back: int
    days_ahead: int | None = None


@dataclass
class Replay:
    """Outputs of a replay; all are lazy DataFrames."""

    state: DataFrame
    appearances: DataFrame
    calendar: DataFrame
    report_dates: list
    delete: DeleteWindow | None
    key: str
    columns: list
    update_columns: Sequence[str]

    def deletions(self) -> DataFrame:
        """One row per stored key removed by a report's reconciliation."""
        a = self.appearances.filter("__deleted")
        cal = self.calendar.select(F.col(IDX).alias("__jstar"), F.col("__asof").alias("extract_date"))
        return a.join(_maybe_broadcast(cal, len(self.report_dates)), "__jstar").select(
            "extract_date",
            F.col(self.key).alias("activity_instance_id"),
            F.col(self.delete.column if self.delete else self.key).alias("event_date"),
        )

    def history(self) -> DataFrame:
        """Every version of every stored row, with the reports from which and
        before which it was in the state: ``valid_from`` and ``valid_to`` (NULL for
        the last version).

        Insert-only columns come from the insertion before, update columns from the
        report itself.
        """
        kept = [c for c in self.columns if c != self.key and c not in self.update_columns]
        so_far = Window.partitionBy(self.key).orderBy(IDX).rowsBetween(Window.unboundedPreceding, 0)
        inserted = F.last(F.when(F.col("__ins"), F.struct(*kept)), ignorenulls=True).over(so_far)
        rows = self.appearances.withColumn("__kept", inserted).withColumn("__until", F.when(F.col("__deleted"), F.col("__jstar")).otherwise(F.col("__next")))
        for name, place in (("valid_from", IDX), ("valid_to", "__until")):
            cal = self.calendar.select(F.col(IDX).alias("__place"), F.col("__asof").alias(name))
            rows = rows.join(_maybe_broadcast(cal, len(self.report_dates)), F.col(place) == F.col("__place"), "left").drop("__place")
        return rows.select(*[F.col(f"__kept.{c}").alias(c) if c in kept else F.col(c) for c in self.columns], "valid_from", "valid_to")

    def audit(self, prior_rows: int = 0) -> DataFrame:
        """Per report: kept, inserted, updated and deleted rows, and the state size."""
        a = self.appearances.filter(F.col(IDX) > 0)
        changes = a.groupBy(IDX).agg(
            F.count(F.lit(1)).alias("rows_kept"),
            F.count_if(F.col("__ins")).alias("rows_inserted"),
            F.count_if(~F.col("__ins")).alias("rows_updated"),
        )
        dels = (
            self.appearances.filter("__deleted")
            .groupBy(F.col("__jstar").alias(IDX))
            .agg(F.count(F.lit(1)).alias("rows_deleted"))
        )
        cal = self.calendar.select(IDX, F.col("__asof").alias("extract_date"))
        out = (
            cal.join(changes, IDX, "left")
            .join(dels, IDX, "left")
            .fillna(0, ["rows_kept", "rows_inserted", "rows_updated", "rows_deleted"])
        )
        running = Window.orderBy(IDX).rowsBetween(Window.unboundedPreceding, 0)
        return out.select(
            "extract_date",
            F.col("rows_kept").cast("bigint").alias("rows_kept"),
            F.col("rows_inserted").cast("bigint").alias("rows_inserted"),
            F.col("rows_updated").cast("bigint").alias("rows_updated"),
            F.col("rows_deleted").cast("bigint").alias("rows_deleted"),
            (F.lit(prior_rows) + F.sum(F.col("rows_inserted") - F.col("rows_deleted")).over(running))
            .cast("bigint")
            .alias("state_rows"),
        )


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_CALENDAR else df


def report_calendar(spark: SparkSession, report_dates: Sequence[dt.date]) -> DataFrame:
    """Position (1-based) and date of every report to apply."""
    rows = [(i + 1, d) for i, d in enumerate(report_dates)]
    return spark.createDataFrame(rows, f"{IDX} int, __asof date")


def _first_report_on_or_after(spark: SparkSession, report_dates: Sequence[dt.date]) -> DataFrame:
    """For every day from the first report to the day after the last, the
    position of the first report dated on or after it (``n + 1`` when none)."""
    first, last = report_dates[0], report_dates[-1]
    rows, j = [], 0
    day = first
    while day <= last + dt.timedelta(days=1):
        while j < len(report_dates) and report_dates[j] < day:
            j += 1
        rows.append((day, j + 1))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "__day date, __first int")


def _ceil_date(ts):
    d = ts.cast("date")
    return F.when(ts == midnight(d), d).otherwise(F.date_add(d, 1))


def _with_index(spark, batches: DataFrame, report_dates) -> DataFrame:
    cal = report_calendar(spark, report_dates).withColumnRenamed("__asof", "extract_date")
    return batches.join(_maybe_broadcast(cal, len(report_dates)), "extract_date")


def replay_upsert(
    spark: SparkSession,
    batches: DataFrame,
    key: str,
    columns: Sequence[str],
    update_columns: Sequence[str],
    report_dates: Sequence[dt.date],
    prior: DataFrame | None = None,
    delete: DeleteWindow | None = None,
) -> Replay:
    """Apply reports, one row per key each, to ``prior`` in date order.

    ``batches`` has ``key``, ``columns`` and ``extract_date``; only reports in
    ``report_dates`` (ascending) are applied.  Returns the new state with
    ``columns`` plus the appearance table behind the audit and deletions.
    """
    columns = list(columns)
    insert_only = [c for c in columns if c != key and c not in update_columns]
    n = len(report_dates)
    rows = _with_index(spark, batches.select(key, *[c for c in columns if c != key], "extract_date"), report_dates)
    if prior is not None:
        stored = {"extract_date": F.lit(None).cast("date"), IDX: F.lit(0)}
        rows = prior.select(*columns).withColumns(stored).unionByName(rows)

    # In the order of IDX, by the column that deduplicated reports are sorted by already.
    w = Window.partitionBy(key).orderBy(F.asc_nulls_first("extract_date"))
    nxt = F.coalesce(F.lead(IDX).over(w), F.lit(n + 1))
    rows = rows.withColumn("__next", nxt)
    if delete is None:
        rows = rows.withColumn("__deleted", F.lit(False)).withColumn("__jstar", F.lit(None).cast("int"))
    else:
        d = F.col(delete.column)
        rows = rows.withColumn("__jstar", F.col(IDX) + 1)
        if delete.days_ahead is not None:
            lower = d - F.make_dt_interval(F.lit(delete.days_ahead))
            first, last = report_dates[0], report_dates[-1]
            day = F.least(
                F.greatest(_ceil_date(lower), F.lit(first)), F.lit(last + dt.timedelta(days=1))
            )
            lookup = _first_report_on_or_after(spark, report_dates)
            rows = (
                rows.withColumn("__day", day)
                .join(_maybe_broadcast(lookup, lookup_size(report_dates)), "__day", "left")
                .withColumn("__jstar", F.greatest(F.col("__jstar"), F.col("__first")))
                .drop("__day", "__first")
            )
        cal = report_calendar(spark, report_dates).select(
            F.col(IDX).alias("__jstar"), F.col("__asof").alias("__asof_j")
        )
        upper = d + F.make_dt_interval(F.lit(delete.days_back))
        rows = rows.join(_maybe_broadcast(cal, n), "__jstar", "left").withColumn(
            "__deleted",
            d.isNotNull()
            & (F.col("__jstar") <= F.lit(n))
            & (F.col("__jstar") < F.col("__next"))
            & F.coalesce(midnight(F.col("__asof_j")) <= upper, F.lit(False)),
        ).drop("__asof_j")
    rows = rows.withColumn("__ins", F.coalesce(F.lag("__deleted").over(w), F.lit(True))).drop("extract_date")

    last = F.max(F.struct(F.col(IDX), F.col("__deleted"), *[F.col(c) for c in update_columns]))
    inserted = F.max(F.when(F.col("__ins"), F.struct(F.col(IDX), *[F.col(c) for c in insert_only])))
    state = (
        rows.groupBy(key)
        .agg(last.alias("__last"), inserted.alias("__first"))
        .filter(~F.col("__last.__deleted"))
        .select(
            *[
                F.col(key)
                if c == key
                else (F.col(f"__last.{c}") if c in update_columns else F.col(f"__first.{c}")).alias(c)
                for c in columns
            ]
        )
    )
    cal = report_calendar(spark, report_dates)
    return Replay(state, rows, cal, list(report_dates), delete, key, columns, update_columns)


def lookup_size(report_dates: Sequence[dt.date]) -> int:
    return (report_dates[-1] - report_dates[0]).days + 2


def replay_insert_if_absent(
    spark: SparkSession,
    batches: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
    report_dates: Sequence[dt.date],
    prior: DataFrame | None = None,
) -> DataFrame:
    """First write wins: a key is stored from the earliest report that lists
    it, and within that report from the row first in ascending ``order``
    (NULLs last).  A key with a NULL part never matches, so such rows are
    stored every time they appear.  Stored rows never change.
    """
    columns = list(columns)
    rows = _with_index(spark, batches.select(*columns, "extract_date"), report_dates).drop("extract_date")
    if prior is not None:
        rows = prior.select(*columns).withColumn(IDX, F.lit(0)).unionByName(rows)
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    loose = rows.filter(has_null).select(*columns)
    keyed = rows.filter(~has_null)
    rest = [c for c in columns if c not in key]
    fields = order_fields(keyed, [asc(IDX)] + [asc(c) for c in order])
    payload = [F.col(c).alias(f"__p{i}") for i, c in enumerate(rest)]
    first = keyed.groupBy(*key).agg(F.min(F.struct(*fields, *payload)).alias("__w"))
    names = {c: i for i, c in enumerate(rest)}
    first = first.select(
        *[F.col(c) if c in key else F.col("__w").getField(f"__p{names[c]}").alias(c) for c in columns]
    )
    return first.unionByName(loose)
