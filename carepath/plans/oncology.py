"""Oncology models: survivorship referrals, clinic events, the first clinic
of each referral and the oncology pathway fact with its waits and groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.config import DEFAULT_RULES, Rules
from carepath.functions.dates import calendar_days, elapsed_days, midnight, month_start, week_start
from carepath.functions.rules import bucketize, classify, flag
from carepath.functions.text import blank_to_null, is_blank, strip_spaces
from carepath.operators.dedup import asc, desc, first_per_key
from carepath.operators.temporal import asof_match


def _days(n: int):
    return F.make_dt_interval(F.lit(n))


def _true(test):
    """The test with NULL read as false, so that it can be negated safely."""
    return F.coalesce(test, F.lit(False))


def oncology_referrals(intake_state: DataFrame) -> DataFrame:
    """One survivorship record per r_number; each column aggregated alone."""
    highest = ("source_id", "nhs_number", "patient_name", "speciality_referred", "oncologist", "referral_source",
               "date_triaged", "clinic_date", "clinic_type", "no_opa")
    kept = [F.max(c).alias(c) for c in highest] + [F.min(c).alias(c) for c in ("date_referred", "date_received")]
    items = intake_state.withColumn("no_opa", blank_to_null(F.col("no_opa")))
    # Rows without an r_number are one group.  Per reason first, so that only its distinct reasons meet in one task.
    per_reason = items.groupBy("r_number", "delay_reason").agg(*kept)
    out = per_reason.groupBy("r_number").agg(*kept, F.array_sort(F.collect_list("delay_reason")).alias("__reasons"))
    return out.select(
        "r_number", "source_id", "nhs_number", "patient_name", "speciality_referred", "oncologist", "referral_source",
        "date_referred", "date_received", "date_triaged", "clinic_date", "clinic_type", "no_opa",
        F.when(F.size("__reasons") > 0, F.array_join("__reasons", ";")).alias("delay_reason"),
    )


def oncology_clinic_events(clinic: DataFrame) -> DataFrame:
    """Per (pas_number, nhs_number) booking group: first booking and clinic,
    with attendance from the latest-loaded appointment row at that clinic."""
    groups = (
        clinic.filter(F.col("record_source") == "Booking")
        .groupBy("pas_number", "nhs_number")
        .agg(
            F.min("booking_date").alias("first_booking_date"),
            F.min("appointment_date").alias("first_clinic_date"),
            F.max("ref_to_local_code").alias("clinic_speciality"),
        )
    )
    appts = clinic.filter(F.col("record_source") == "Appointment").select(
        F.col("pas_number").alias("__pas"),
        F.col("nhs_number").alias("__nhs"),
        F.col("appointment_date").alias("__appt"),
        "load_timestamp",
        "appointment_attended",
        "appointment_attendance_status",
    )
    matched = groups.join(
        appts,
        (groups["pas_number"] == appts["__pas"])
        & (groups["nhs_number"] == appts["__nhs"])
        & (groups["first_clinic_date"] == appts["__appt"]),
        "inner",
    )
    best = first_per_key(
        matched,
        ["pas_number", "nhs_number"],
        [desc("load_timestamp"), asc("appointment_attended"), asc("appointment_attendance_status")],
        ["appointment_attended", "appointment_attendance_status"],
    ).withColumnsRenamed({"pas_number": "__bpas", "nhs_number": "__bnhs"})
    on = groups["pas_number"].eqNullSafe(best["__bpas"]) & groups["nhs_number"].eqNullSafe(best["__bnhs"])
    return groups.join(best, on, "left").select(
        "pas_number", "nhs_number", "first_booking_date", "first_clinic_date",
        "clinic_speciality", "appointment_attended", "appointment_attendance_status",
    )


FIRST_CLINIC_COLUMNS = [
    "r_number", "nhs_number", "oncologist", "speciality_referred", "no_opa", "referral_source",
    "clinic_type", "referral_date", "date_received", "first_booking_date", "first_clinic_date",
    "appointment_attendance_status", "clinic_speciality",
]

_CLINIC_TIE_COLUMNS = [
    "pas_number", "nhs_number", "surname", "appointment_date", "ref_consultant",
    "ref_to_national_code", "ref_to_local_code", "consultant", "clinic_code",
    "appointment_attended", "appointment_attendance_status",
]


def oncology_first_clinic(referrals: DataFrame, clinic: DataFrame) -> DataFrame:
    """For each dated referral, the earliest clinic booking on or after it.

    Matches on the NHS number with all spaces removed; ties go to the latest
    load, then appointment rows before booking rows, then the other columns.
    """
    refs = referrals.filter(F.col("date_referred").isNotNull()).select(
        "r_number", "nhs_number", "oncologist", "speciality_referred", "no_opa", "referral_source",
        "clinic_type", F.col("date_referred").alias("referral_date"), "date_received",
        strip_spaces(F.col("nhs_number")).alias("__nhs"),
    )
    rows = clinic.filter(F.col("nhs_number").isNotNull() & F.col("booking_date").isNotNull())
    rows = rows.select(
        strip_spaces(F.col("nhs_number")).alias("__nhs"),
        *[F.col(c).alias(f"c_{c}") for c in _CLINIC_TIE_COLUMNS],
        F.col("booking_date").alias("c_booking_date"),
        F.col("load_timestamp").alias("c_load_timestamp"),
        classify(
            [(F.col("record_source") == "Appointment", 0), (F.col("record_source") == "Booking", 1)], 2
        ).alias("c_source_rank"),
    )
    order = [asc("c_booking_date"), desc("c_load_timestamp"), asc("c_source_rank")] + [
        asc(f"c_{c}") for c in _CLINIC_TIE_COLUMNS
    ]
    out = asof_match(
        refs, "referral_date", rows, "c_booking_date", "__nhs", order,
        ["c_booking_date", "c_appointment_date", "c_appointment_attendance_status", "c_ref_to_local_code"], forward=True,
    )
    return out.withColumnsRenamed({
        "c_booking_date": "first_booking_date",
        "c_appointment_date": "first_clinic_date",
        "c_appointment_attendance_status": "appointment_attendance_status",
        "c_ref_to_local_code": "clinic_speciality",
    }).select(*FIRST_CLINIC_COLUMNS)


def oncology_pathway_columns(first: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Waits, flags, groups, bands and recent-activity flags of each referral."""
    today = midnight(as_of)
    ref, book, clinic = F.col("referral_date"), F.col("first_booking_date"), F.col("first_clinic_date")
    recv = F.coalesce(F.col("date_received"), ref)
    triage_to_clinic = calendar_days(book, clinic)
    to_clinic = calendar_days(ref, clinic)
    current = F.when(clinic.isNotNull(), to_clinic).otherwise(calendar_days(ref, today))
    included = is_blank(F.col("no_opa"))
    external = _true(F.col("referral_source").isin(*rules.external_sources))
    deferred = _true(triage_to_clinic > rules.deferred_followup_days)
    operational = _true(triage_to_clinic < rules.deferred_followup_days) & included
    active = clinic.isNull() & included & ~external
    completed = _true(clinic <= today) & operational
    future = _true(clinic > today) & operational
    wait = F.when(active, current).when(future | completed, to_clinic)
    week = 7
    edges = [week * (i + 1) for i in range(rules.wait_bucket_weeks)]
    labels = [f"{i}-{i + 1} Weeks" for i in range(rules.wait_bucket_weeks)] + [
        f"{rules.wait_bucket_weeks}+ Weeks"
    ]
    bucket, bucket_sort = bucketize(F.col("operational_wait_days"), edges, labels)
    recent = today - _days(rules.recent_activity_days)
    flags = {
        "include_in_operational_reporting_flag": flag(included),
        "external_provider_flag": flag(external),
        "deferred_followup_flag": flag(deferred),
        "operational_clinic_wait_flag": flag(operational),
        "active_referral_flag": flag(active),
        "completed_operational_clinic_flag": flag(completed),
        "future_operational_clinic_flag": flag(future),
    }
    out = first.withColumns(
        {
            "days_referral_to_received": calendar_days(ref, recv),
            "days_received_to_triage": F.greatest(calendar_days(recv, book), F.lit(0)),
            "days_triage_to_clinic": triage_to_clinic,
            "days_to_clinic": to_clinic,
            "current_wait_days": current,
            "referral_month": month_start(ref),
            "referral_week": week_start(ref),
            "booking_week_commencing": week_start(book),
            "clinic_week_commencing": week_start(clinic),
            **flags,
            "operational_wait_days": wait,
            "future_booked_wait_days": F.when(future, to_clinic),
            "patient_group": classify(
                [
                    (external, "External Provider"),
                    (deferred, "Deferred Follow-up"),
                    (future, "Future Booked"),
                    (completed, "Historic"),
                ],
                "Waiting",
            ),
            "patient_group_sort": classify(
                [(active, 1), (future, 2), (deferred, 3), (completed, 4), (external, 5)], 99
            ),
            "clinic_rag": classify(
                [(current <= rules.rag_green_days, "GREEN"), (current <= rules.rag_amber_days, "AMBER")],
                "RED",
            ),
            "last_30_day_booking_flag": flag((book >= recent) & included),
            "last_30_day_clinic_flag": flag((clinic >= recent) & completed),
        }
    )
    return out.withColumns({"wait_week_bucket": bucket, "wait_week_bucket_sort": bucket_sort})


ONCOLOGY_PATHWAY_COLUMNS = [
    "nhs_number", "r_number", "oncologist", "speciality_referred", "no_opa", "referral_source",
    "clinic_type", "clinic_speciality", "referral_date", "date_received", "first_booking_date",
    "first_clinic_date", "appointment_attendance_status", "referral_month", "referral_week",
    "days_referral_to_received", "days_received_to_triage", "days_triage_to_clinic", "days_to_clinic",
    "current_wait_days", "load_timestamp", "include_in_operational_reporting_flag",
    "external_provider_flag", "deferred_followup_flag", "operational_clinic_wait_flag",
    "active_referral_flag", "completed_operational_clinic_flag", "future_operational_clinic_flag",
    "operational_wait_days", "future_booked_wait_days", "patient_group", "patient_group_sort",
    "clinic_rag", "last_30_day_booking_flag", "last_30_day_clinic_flag", "booking_week_commencing",
    "clinic_week_commencing", "wait_week_bucket", "wait_week_bucket_sort",
]


def oncology_pathway(first: DataFrame, as_of: dt.date, run_ts: dt.datetime,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The oncology fact: one row per dated referral."""
    out = oncology_pathway_columns(first, as_of, rules)
    return out.withColumn("load_timestamp", F.lit(run_ts).cast("timestamp")).select(
        *ONCOLOGY_PATHWAY_COLUMNS
    )


def oncology_events(first: DataFrame) -> DataFrame:
    """One event per (nhs_number, referral_date) from the first-clinic rows."""
    best = first_per_key(
        first,
        ["nhs_number", "referral_date"],
        [asc("first_booking_date"), asc("first_clinic_date"), asc("appointment_attendance_status"),
         asc("speciality_referred"), asc("r_number")],
        ["first_booking_date", "first_clinic_date", "appointment_attendance_status", "speciality_referred"],
    )
    return best.select(
        "nhs_number", "referral_date", "first_booking_date", "first_clinic_date",
        "appointment_attendance_status", "speciality_referred",
    )


def predicted_rt_demand(first: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clinical clinics from ``as_of`` 00:00 to ``as_of`` + horizon 00:00."""
    today = midnight(as_of)
    clinic = F.col("first_clinic_date")
    return first.filter(
        F.col("clinic_type").ilike("clin%")
        & (clinic >= today)
        & (clinic <= today + _days(rules.demand_horizon_days))
    ).select("nhs_number", "first_clinic_date", "oncologist", "speciality_referred")


def oncology_pathway_legacy(first: DataFrame, as_of: dt.date, run_ts: dt.datetime,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The superseded oncology fact, kept for comparison with the current one.

    Differences from :func:`oncology_pathway`: referrals marked 'Duplicate' are
    dropped; a clinic is operational at up to 84 days from its booking,
    whatever ``no_opa`` says; triage days are not floored; a referral with no
    source is not active; the weekly buckets run on a chart wait that counts
    elapsed days to a future clinic; groups look at dates only, not at
    ``no_opa``; and the 30-day flags test nothing but their own date.
    """
    today = midnight(as_of)
    df = first.filter(F.coalesce(F.col("no_opa"), F.lit("")) != "Duplicate")
    ref, book, clinic = F.col("referral_date"), F.col("first_booking_date"), F.col("first_clinic_date")
    recv = F.coalesce(F.col("date_received"), ref)
    triage_to_clinic = calendar_days(book, clinic)
    to_clinic = calendar_days(ref, clinic)
    current = F.coalesce(to_clinic, calendar_days(ref, today))
    included = is_blank(F.col("no_opa"))
    external = F.col("referral_source").isin(*rules.external_sources)
    deferred = triage_to_clinic > rules.deferred_followup_days
    operational = triage_to_clinic <= rules.deferred_followup_days
    future = clinic > today
    recent = today - _days(rules.recent_activity_days)
    edges = [7 * (i + 1) for i in range(rules.wait_bucket_weeks)]
    labels = [f"{i}-{i + 1} Weeks" for i in range(rules.wait_bucket_weeks)] + [
        f"{rules.wait_bucket_weeks}+ Weeks"
    ]
    bucket, bucket_sort = bucketize(F.col("wait_days_for_chart"), edges, labels)
    out = df.withColumns(
        {
            "referral_month": month_start(ref),
            "referral_week": week_start(ref),
            "booking_week_commencing": week_start(book),
            "clinic_week_commencing": week_start(clinic),
            "days_referral_to_received": calendar_days(ref, recv),
            "days_received_to_triage": calendar_days(recv, book),
            "days_triage_to_clinic": triage_to_clinic,
            "days_to_clinic": to_clinic,
            "current_wait_days": current,
            "wait_days_for_chart": F.when(future, elapsed_days(ref, clinic)).otherwise(current),
            "future_booked_wait_days": F.when(future & operational & included, to_clinic),
            "has_clinic": flag(clinic.isNotNull()),
            "non_standard_pathway_flag": flag(F.col("no_opa").isNotNull()),
            "include_in_operational_reporting_flag": flag(included),
            "external_provider_flag": flag(external),
            "active_referral_flag": flag(clinic.isNull() & included & ~external),
            "operational_clinic_wait_flag": flag(operational),
            "completed_operational_clinic_flag": flag((clinic <= today) & operational & included),
            "last_30_day_booking_flag": flag(book > recent),
            "last_30_day_clinic_flag": flag(clinic >= recent),
            "patient_group": classify(
                [
                    (deferred, "Deferred Follow-up"),
                    (future, "Future Booked"),
                    (clinic.isNotNull(), "Historic"),
                    (external, "External Provider"),
                ],
                "Waiting",
            ),
            "patient_group_sort": classify(
                [(clinic.isNull(), 1), (future & operational, 2), (deferred, 3)], 4
            ),
            "clinic_rag": classify(
                [(current <= rules.rag_green_days, "GREEN"), (current <= rules.rag_amber_days, "AMBER")],
                "RED",
            ),
            "load_timestamp": F.lit(run_ts).cast("timestamp"),
        }
    )
    return out.withColumns({"wait_week_bucket": bucket, "wait_week_bucket_sort": bucket_sort})
