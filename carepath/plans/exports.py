"""The way of raw export files into the staging states.

Exports land as files with their original headers.  All files of a feed that land
on one day are one report, dated by that day.  A report is whole once the day is
over; only then are its records read into staging columns, written and merged by
the feed's own load.  What was read is kept beside the state, so a later run reads
new reports only.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.dates import day_first_timestamp, strict_ymd_timestamp
from carepath.functions.text import clean_key, is_bad_key, null_tokens_to_null
from carepath.plans.feeds import BOOKING, CT, ECAD, INTAKE, MACHINE, TREATMENT, FeedSpec, load_feed, load_referrals
from carepath.plans.warehouse import Warehouse
from carepath.sources.extracts import CLINIC_CSV, CLINIC_WORKBOOK, EXPORTS, ExportSpec, as_type, parse_export_timestamp, stored_records
from carepath.sources.state import AppendOnlyTable, VersionedTable

#: Feeds that are merged by key, by their name in the exports.
MERGED = {"booking": BOOKING, "ecad": ECAD, "ct": CT, "treatment": TREATMENT, "machine": MACHINE, "intake": INTAKE}
REFERRAL = "referral"
#: Feeds that are appended to the clinic history.
APPENDED = {"clinic_workbook": CLINIC_WORKBOOK, "clinic_csv": CLINIC_CSV}
#: What the rows of a workbook's sheets are.
SHEETS = {"New Bookings": "Booking", "Appointments": "Appointment"}

#: Side table of each state: what was read for every report.
READ = "_records"
SUMMARY = "feed string, reports bigint, records bigint, unreadable_dates bigint, rejected_keys bigint, state_rows bigint"

Rule = Callable[[Column], Column]


def unreadable_dates(rules: Mapping[str, Rule]) -> Column:
    """Number of a record's date cells that hold something, but nothing their rule reads."""
    present = {name: null_tokens_to_null(F.col(name)) for name in rules}
    return reduce(Column.__add__, [(present[name].isNotNull() & rule(present[name]).isNull()).cast("long") for name, rule in rules.items()])


def report_counts(records: DataFrame, key: str | None) -> DataFrame:
    """Records, unreadable dates and, given their ``key``, records without a usable one, per report."""
    rejected = F.count_if(is_bad_key(clean_key(null_tokens_to_null(F.col(key))))) if key else F.lit(0).cast("long")
    return records.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("records"), F.sum("unreadable_dates").alias("unreadable_dates"), rejected.alias("rejected_keys")
    )


class ExportLoad:
    """Loads the exports of a warehouse up to a day that isn't over yet.

    ``exports`` holds the files line by line: ``file_id``, ``feed``, ``file_name``,
    ``sheet``, ``file_time`` when it landed, ``line_no`` and ``line``.
    """

    def __init__(self, warehouse: Warehouse, exports: DataFrame, today: dt.date):
        self.warehouse, self.spark, self.root = warehouse, warehouse.spark, f"{warehouse.root}/exports"
        self.exports = exports.withColumn("extract_date", F.to_date("file_time")).filter(F.col("extract_date") < F.lit(today))

    def store(self, feed: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{feed}")

    def new_records(self, feed: str, spec: ExportSpec, own_rules: Mapping[str, Rule]) -> DataFrame | None:
        """Staging rows of the feed's reports that aren't applied yet, read once and written."""
        applied = list(self.store(feed).applied())
        lines = self.exports.filter((F.col("feed") == feed) & ~F.col("extract_date").isin(applied))
        if lines.isEmpty():
            return None
        cells = stored_records(lines, spec)
        rules = {name: parse_export_timestamp for name, kind in spec.columns if kind == "timestamp_ntz"} | own_rules
        records = cells.select(
            "extract_date", "file_name", "file_time", "sheet", unreadable_dates(rules).alias("unreadable_dates"),
            *[as_type(F.col(name), kind).alias(name) for name, kind in spec.columns],
        )
        folder = f"{self.root}/records/{feed}-{uuid.uuid4().hex}"
        records.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def merge(self, feed: str, spec: FeedSpec) -> DataFrame:
        """The state of a keyed feed with all its whole reports."""
        records = self.new_records(feed, EXPORTS[spec.table], {c: strict_ymd_timestamp for c in spec.strict_dates})
        if records is not None:
            counts = report_counts(records, spec.key if spec.clean_keys else None)
            load_feed(self.spark, spec, records, self.store(feed), {READ: counts})
        return self.store(feed).read()

    def insert_referrals(self) -> DataFrame:
        """The state of the referrals with all their whole reports."""
        records = self.new_records(REFERRAL, EXPORTS["referral_extract"], {})
        if records is not None:
            load_referrals(self.spark, records, self.store(REFERRAL), {READ: report_counts(records, None)})
        return self.store(REFERRAL).read()

    def append(self, feed: str, spec: ExportSpec) -> DataFrame:
        """All rows that the files of a clinic feed added to its history.

        A file that was appended before a run stopped isn't appended again.
        """
        records = self.new_records(feed, spec, {c: day_first_timestamp for c in ("booking_date", "appointment_date")})
        history = AppendOnlyTable(self.spark, f"{self.root}/history/{feed}")
        if records is not None:
            kind = F.create_map(*[F.lit(x) for pair in SHEETS.items() for x in pair])
            rows = records.withColumn("record_source", F.try_element_at(kind, "sheet")).withColumnRenamed("file_name", "source_file")
            self.warehouse.append_clinic_files(rows, spec.suffix, history)
            counts = report_counts(records, None)
            reports = {r["extract_date"]: r["records"] for r in counts.collect()}  # one row per report
            self.store(feed).commit(counts, max(reports), {READ: counts}, reports)
        return history.read()

    def run(self, parallel: int = 4) -> DataFrame:
        """Load every feed; returns what was read, rejected and stored, one row per feed that has reports."""
        loads = {feed: partial(self.merge, feed, spec) for feed, spec in MERGED.items()}
        loads |= {feed: partial(self.append, feed, spec) for feed, spec in APPENDED.items()}
        loads[REFERRAL] = self.insert_referrals

        def summary(feed: str) -> DataFrame | None:
            state = loads[feed]()
            if state is None:
                return None
            sums = [F.sum(c).alias(c) for c in ("records", "unreadable_dates", "rejected_keys")]
            counts = self.store(feed).read_side_table(READ).agg(F.count(F.lit(1)).alias("reports"), *sums)
            return counts.select(F.lit(feed).alias("feed"), "*", F.lit(state.count()).cast("long").alias("state_rows"))

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            found = [s for s in pool.map(summary, loads) if s is not None]
        if not found:
            return self.spark.createDataFrame([], SUMMARY)
        return reduce(DataFrame.unionByName, found)
