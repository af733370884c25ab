"""The eight feed loads: clean each daily report and merge it into its state.

Each keyed feed is described by a :class:`FeedSpec`; :func:`prepare_reports`
applies the per-report cleaning (missing-value tokens, key cleaning, keep the
latest row per key) to any number of stacked reports at once, and
:func:`load_feed` merges the reports not yet applied into the feed's
versioned state, writing the new snapshot, the load audit and the list of
reconciliation deletions.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.functions.dates import day_first_timestamp, strict_ymd_timestamp
from carepath.functions.text import clean_key, is_bad_key, null_tokens_to_null
from carepath.operators.dedup import keep_latest
from carepath.operators.merge import DeleteWindow, Replay, replay_insert_if_absent, replay_upsert
from carepath.operators.relational import tasks_for
from carepath.sources.state import VersionedTable

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """A report broke a load rule; earlier reports stay applied."""


@dataclass(frozen=True)
class FeedSpec:
    """How one keyed feed is cleaned and merged."""

    name: str
    table: str
    key: str
    columns: tuple
    update_columns: tuple
    latest_by: str | None = None
    clean_keys: bool = True
    delete: DeleteWindow | None = None
    upper_status: bool = False
    strict_dates: tuple = field(default=())

    @property
    def tie_columns(self) -> tuple:
        return tuple(c for c in self.columns if c not in (self.key, self.latest_by))


BOOKING = FeedSpec(
    name="booking",
    table="booking_extract",
    key="activity_instance_id",
    columns=(
        "activity_instance_id", "r_number", "nhs_number", "booking_due_date", "oncologist",
        "booking_status", "pas_number", "booked_by", "activity_name", "diagnosis_icd10",
        "booking_completed_date",
    ),
    update_columns=("booking_due_date", "booking_status", "oncologist"),
    latest_by="booking_due_date",
)

ECAD = FeedSpec(
    name="ecad",
    table="ecad_extract",
    key="activity_instance_id",
    columns=(
        "activity_instance_id", "r_number", "ecad", "oncologist", "nhs_number", "pas_number",
        "diagnosis_icd10", "appointment_status",
    ),
    update_columns=("ecad", "oncologist", "appointment_status"),
    latest_by="ecad",
    delete=DeleteWindow("ecad", days_back=90),
    upper_status=True,
)

CT = FeedSpec(
    name="ct",
    table="ct_extract",
    key="activity_instance_id",
    columns=(
        "activity_instance_id", "r_number", "ct_date", "appointment_status", "oncologist",
        "activity_name", "resource_name", "nhs_number", "pas_number",
    ),
    update_columns=("ct_date", "appointment_status", "resource_name", "oncologist"),
    clean_keys=False,
)

TREATMENT = FeedSpec(
    name="treatment",
    table="treatment_extract",
    key="activity_instance_id",
    columns=(
        "activity_instance_id", "r_number", "first_treat_date", "appointment_status", "oncologist",
        "treat_activity_name", "resource_name", "nhs_number", "pas_number", "activity_note",
    ),
    update_columns=(
        "first_treat_date", "appointment_status", "resource_name", "oncologist", "activity_note",
    ),
    latest_by="first_treat_date",
    delete=DeleteWindow("first_treat_date", days_back=1, days_ahead=90),
)

MACHINE = FeedSpec(
    name="machine_appointment",
    table="machine_extract",
    key="activity_instance_id",
    columns=(
        "activity_instance_id", "machine", "appt_start", "appt_end", "activity_name", "r_number",
        "appointment_status",
    ),
    update_columns=("appt_start", "appt_end", "activity_name", "machine", "appointment_status"),
    latest_by="appt_start",
)

_INTAKE_COLUMNS = (
    "source_id", "nhs_number", "r_number", "patient_name", "speciality_referred", "oncologist",
    "referral_source", "date_referred", "date_received", "date_triaged", "clinic_date",
    "delay_reason", "created", "modified", "clinic_type", "no_opa",
)

INTAKE = FeedSpec(
    name="oncology_intake",
    table="intake_extract",
    key="source_id",
    columns=_INTAKE_COLUMNS,
    update_columns=_INTAKE_COLUMNS[1:],
    clean_keys=False,
    strict_dates=("date_referred", "date_received", "date_triaged", "clinic_date"),
)

KEYED_FEEDS = {s.name: s for s in (BOOKING, ECAD, CT, TREATMENT, MACHINE, INTAKE)}

REFERRAL_COLUMNS = (
    "r_number", "nhs_number", "rt_referral_date", "oncologist", "activity_name", "diagnosis_icd10",
)
REFERRAL_KEY = ("nhs_number", "rt_referral_date")
REFERRAL_ORDER = ("r_number", "oncologist", "activity_name", "diagnosis_icd10")

CLINIC_COLUMNS = (
    "pas_number", "nhs_number", "surname", "booking_date", "appointment_date", "ref_consultant",
    "ref_to_national_code", "ref_to_local_code", "consultant", "clinic_code",
    "appointment_attended", "appointment_attendance_status", "record_source", "load_timestamp",
)


def null_tokens(df: DataFrame) -> DataFrame:
    """Every text column with the missing-value tokens turned into NULL."""
    return df.select(
        *[
            null_tokens_to_null(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def clean_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per-row cleaning of a report; keeps only rows with a usable key."""
    df = null_tokens(raw.select(*spec.columns, "extract_date"))
    if spec.upper_status:
        df = df.withColumn(
            "appointment_status", F.upper(clean_key(F.coalesce("appointment_status", F.lit(""))))
        )
    for c in spec.strict_dates:
        df = df.withColumn(c, strict_ymd_timestamp(F.col(c)))
    if spec.clean_keys:
        df = df.withColumn(spec.key, clean_key(F.col(spec.key))).filter(~is_bad_key(F.col(spec.key)))
    return df


def prepare_reports(raw: DataFrame, spec: FeedSpec, tasks: int | None = None) -> DataFrame:
    """Cleaned reports, one row per key and report when the feed dedups.

    The rows are dealt by key once, over ``tasks`` if given, so neither the dedup nor
    the merge after it moves them again.
    """
    df = clean_rows(raw, spec)
    df = df.repartition(tasks, spec.key) if tasks else df.repartition(spec.key)
    if spec.latest_by:
        df = keep_latest(df, [spec.key, "extract_date"], spec.latest_by, spec.tie_columns)
    return df


def report_dates(df: DataFrame) -> list[dt.date]:
    """Dates of the reports present, ascending (one small row per report)."""
    return [r[0] for r in df.select("extract_date").distinct().orderBy("extract_date").collect()]


def failing_reports(reports: DataFrame, key: str) -> list[dt.date]:
    """Reports holding a NULL key or one key twice, ascending."""
    per_key = reports.groupBy("extract_date", key).agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.filter(F.col(key).isNull() | (F.col("n") > 1)).select("extract_date").distinct()
    return [r[0] for r in bad.orderBy("extract_date").collect()]


def guard_unique(reports: DataFrame, key: str) -> DataFrame:
    """Fail the job if a key still repeats inside one report after dedup."""
    w = Window.partitionBy(key, "extract_date")
    return reports.withColumn(
        "__dups", F.count(F.lit(1)).over(w)
    ).filter(
        F.when(F.col("__dups") > 1, F.raise_error(F.lit("a key repeats in one report after dedup")))
        .isNull()
    ).drop("__dups")


@dataclass
class LoadResult:
    state: DataFrame
    applied: list


def new_reports(raw: DataFrame, store: VersionedTable) -> dict[dt.date, int]:
    """Rows of each report that ``store`` hasn't applied, in ascending order of date.

    Reports are applied in the order of their dates and once.  Rows that arrive
    for a report after it was applied, or reports older than an applied one, can't
    be merged any more, so they stop the load.
    """
    counts = raw.filter(F.col("extract_date").isNotNull()).groupBy("extract_date").count()
    found = {r[0]: r[1] for r in counts.orderBy("extract_date").collect()}  # one row per report
    applied = store.applied()
    late = [d for d, n in found.items() if (n > applied[d] if d in applied else d < max(applied, default=d))]
    if late:
        raise LoadError(f"{store.root}: rows of the reports {', '.join(map(str, late))} arrived after later or other rows were applied")
    return {d: n for d, n in found.items() if d not in applied}


def _audit_frame(spark: SparkSession, spec: FeedSpec, rows_read: dict[dt.date, int], replay: Replay | None, prior_rows: int) -> DataFrame:
    """Counts of every new report; one that has bad keys only changes nothing."""
    out = spark.createDataFrame(list(rows_read.items()), "extract_date date, rows_read bigint")
    counts = ["rows_kept", "rows_inserted", "rows_updated", "rows_deleted"]
    if replay is None:
        out = out.select("*", *[F.lit(0).alias(c) for c in counts], F.lit(None).cast("bigint").alias("state_rows"))
    else:
        out = out.join(replay.audit(prior_rows), "extract_date", "left")
    w = Window.orderBy("extract_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per report
    return out.select(
        F.lit(spec.table).alias("feed"),
        "extract_date",
        "rows_read",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce(
            F.last("state_rows", ignorenulls=True).over(w), F.lit(prior_rows)
        ).cast("bigint").alias("state_rows"),
    )


def load_feed(
    spark: SparkSession, spec: FeedSpec, raw: DataFrame, store: VersionedTable, side: dict[str, DataFrame] | None = None
) -> LoadResult:
    """Merge every report of ``raw`` that isn't applied yet.

    Writes the new state version, its audit rows and its deletions, and the
    tables of ``side``, then records the reports in the commit log.  A report that
    breaks the one-row-per-key rule stops the load after the reports before it.
    """
    rows_read = new_reports(raw, store)
    prior = store.read()
    if not rows_read:
        return LoadResult(prior if prior is not None else _empty_state(spark, raw, spec), [])
    new_raw = raw.filter(F.col("extract_date") >= F.lit(min(rows_read)))
    prior_rows = 0 if prior is None else prior.count()
    reports = prepare_reports(new_raw, spec, tasks_for(spark, sum(rows_read.values()) + prior_rows))
    failed = None
    if spec.latest_by is None:
        bad = failing_reports(reports, spec.key)
        if bad:
            failed = bad[0]
            reports = reports.filter(F.col("extract_date") < F.lit(failed))
            rows_read = {d: n for d, n in rows_read.items() if d < failed}
        dates = list(rows_read)
    else:
        reports = guard_unique(reports, spec.key)
        # Dedup keeps at least one row of every report with a usable key; one without any deletes nothing.
        dates = report_dates(clean_rows(new_raw, spec).select("extract_date"))
    if rows_read:
        replay = None
        if dates:
            replay = replay_upsert(
                spark, reports, spec.key, spec.columns, spec.update_columns, dates, prior, spec.delete
            )
            replay.appearances.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            written = {"_audit": _audit_frame(spark, spec, rows_read, replay, prior_rows), **(side or {})}
            if replay and spec.delete is not None:
                written["_deletions"] = replay.deletions().withColumn("feed", F.lit(spec.table))
            state = replay.state if replay else prior if prior is not None else _empty_state(spark, raw, spec)
            prior = store.commit(state, max(rows_read), written, rows_read)
        finally:
            if replay:
                replay.appearances.unpersist()
        log.info("%s: applied %d reports up to %s", spec.table, len(rows_read), max(rows_read))
    if failed is not None:
        raise LoadError(f"{spec.table}: report {failed} holds a NULL or repeated key")
    return LoadResult(prior, dates)


def _empty_state(spark: SparkSession, raw: DataFrame, spec: FeedSpec) -> DataFrame:
    return clean_rows(raw, spec).select(*spec.columns).limit(0)


def load_referrals(
    spark: SparkSession, raw: DataFrame, store: VersionedTable, side: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Insert-if-absent load of the RT referral reports that aren't applied yet."""
    rows_read = new_reports(raw, store)
    prior = store.read()
    reports = null_tokens(raw.select(*REFERRAL_COLUMNS, "extract_date"))
    if not rows_read:
        return prior if prior is not None else reports.select(*REFERRAL_COLUMNS).limit(0)
    dates = list(rows_read)
    state = replay_insert_if_absent(
        spark, reports, REFERRAL_KEY, REFERRAL_COLUMNS, REFERRAL_ORDER, dates, prior
    )
    return store.commit(state, dates[-1], side, rows_read)


def clean_clinic_rows(raw: DataFrame, suffix: str, tag_source: bool) -> DataFrame:
    """Clinic history rows from the files ending in ``suffix``.

    Identifiers lose surrounding white space (inner spaces stay), dates are
    read day first and ``load_timestamp`` is the time the file landed.
    """
    df = null_tokens(raw.filter(F.col("source_file").endswith(suffix)))
    cols = {
        "pas_number": clean_key(F.col("pas_number")),
        "nhs_number": clean_key(F.col("nhs_number")),
        "booking_date": day_first_timestamp(F.col("booking_date")),
        "appointment_date": day_first_timestamp(F.col("appointment_date")),
        "record_source": F.col("record_source") if tag_source else F.lit(None).cast("string"),
        "load_timestamp": F.col("file_time"),
    }
    return df.select(*[(cols[c] if c in cols else F.col(c)).alias(c) for c in CLINIC_COLUMNS])
