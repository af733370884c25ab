"""Radiotherapy models: referrals, episodes, milestone events and the RT
pathway fact with its waiting-time, breach and risk columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.config import DEFAULT_RULES, Rules
from carepath.functions.dates import elapsed_days, guarded_days, midnight, month_start, week_start
from carepath.functions.rules import classify, flag
from carepath.functions.text import code_prefix, pathway_id
from carepath.operators.dedup import asc, first_per_key
from carepath.operators.temporal import aggregate_in_spans, asof_match, episodes, in_span, range_value

EPISODE_KEY = ["r_number", "rt_referral_date"]


def _days(n: int):
    return F.make_dt_interval(F.lit(n))


# ----------------------------------------------------------------- referrals


def rt_referrals(referral_state: DataFrame) -> DataFrame:
    """Dated referrals, one per (r_number, rt_referral_date)."""
    dated = referral_state.filter(F.col("rt_referral_date").isNotNull())
    out = first_per_key(
        dated,
        EPISODE_KEY,
        [asc("nhs_number"), asc("oncologist"), asc("diagnosis_icd10")],
        ["nhs_number", "oncologist", "diagnosis_icd10"],
    )
    return out.select("r_number", "nhs_number", "rt_referral_date", "oncologist", "diagnosis_icd10")


def rt_episodes(referrals: DataFrame) -> DataFrame:
    """Episodes per NHS number, each open until the patient's next referral."""
    ep = episodes(referrals, "nhs_number", "rt_referral_date", "r_number", "next_rt_referral_date")
    return ep.select(
        pathway_id(F.col("nhs_number"), F.col("rt_referral_date")).alias("rt_pathway_id"),
        "r_number",
        "nhs_number",
        "rt_referral_date",
        "next_rt_referral_date",
        "oncologist",
        "diagnosis_icd10",
        code_prefix(F.col("diagnosis_icd10")).alias("icd_prefix"),
    )


# -------------------------------------------------------------------- events


def rt_booking_events(booking_state: DataFrame, rcr_category: DataFrame) -> DataFrame:
    """Per (r_number, nhs_number): earliest completed booking and category."""
    cats = F.broadcast(rcr_category.withColumnRenamed("raw_activity_name", "activity_name"))
    b = booking_state.join(cats, "activity_name", "left")
    completed = F.col("booking_status") == "Completed"
    out = b.groupBy("r_number", "nhs_number").agg(
        F.min(F.when(completed, F.col("booking_completed_date"))).alias("booking_completed_date"),
        F.max(flag(completed)).alias("booking_completed_flag"),
        F.min("rcr_category").alias("rcr_category"),
    )
    return out.select(
        "r_number",
        "nhs_number",
        "booking_completed_date",
        flag(F.col("booking_completed_date").isNotNull()).alias("has_valid_booking_timestamp"),
        F.col("booking_completed_flag").cast("int").alias("booking_completed_flag"),
        "rcr_category",
    )


ECAD_EVENT_COLUMNS = [
    "activity_instance_id", "r_number", "ecad_date", "oncologist", "nhs_number", "pas_number",
    "diagnosis_icd10", "appointment_status",
]


def rt_ecad_events(ecad_state: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Dated ECADs that are not cancelled.

    The stored statuses are upper-case, so the default case-sensitive test
    against 'Cancelled' keeps every row; ``ignore_case`` drops them.
    """
    status = F.coalesce(F.col("appointment_status"), F.lit("Completed"))
    live = (F.lower(status) != "cancelled") if ignore_case else (status != "Cancelled")
    return (
        ecad_state.filter(F.col("ecad").isNotNull() & live)
        .withColumnRenamed("ecad", "ecad_date")
        .select(*ECAD_EVENT_COLUMNS)
    )


def rt_ct_events(ct_state: DataFrame) -> DataFrame:
    """Dated CT scans whose status mentions completion (state is one per key)."""
    return ct_state.filter(
        F.col("ct_date").isNotNull() & F.col("appointment_status").ilike("%completed%")
    ).select(
        "activity_instance_id", "nhs_number", "r_number", "ct_date", "appointment_status",
        "resource_name", "oncologist",
    )


def treatment_status_group(status) -> F.Column:
    """Cancelled, Completed, In Progress, Open or Other; first match wins."""
    return classify(
        [
            (status.ilike("%cancel%"), "Cancelled"),
            (status.ilike("completed%") | status.ilike("manually completed%"), "Completed"),
            (status.ilike("partially completed%"), "In Progress"),
            (status.ilike("%open%"), "Open"),
        ],
        "Other",
    )


def rt_treatment_events(treatment_state: DataFrame) -> DataFrame:
    """Dated treatment activities with their status group."""
    return treatment_state.filter(F.col("first_treat_date").isNotNull()).select(
        "activity_instance_id", "nhs_number", "r_number", "first_treat_date", "appointment_status",
        "resource_name", "treat_activity_name", "oncologist", "activity_note",
        treatment_status_group(F.col("appointment_status")).alias("appointment_status_group"),
    )


def rt_treatment_summary(treatment_events: DataFrame, as_of: dt.date) -> DataFrame:
    """Per r_number: completed, booked from ``as_of`` on, cancelled."""
    g = F.col("appointment_status_group")
    active = g.isin("Open", "In Progress") & (F.col("first_treat_date") >= midnight(as_of))
    return treatment_events.groupBy("r_number").agg(
        F.max(flag(g == "Completed")).alias("has_completed"),
        F.max(flag(active)).alias("has_active_booking"),
        F.max(flag(g == "Cancelled")).alias("has_cancelled"),
        F.min(F.when(g == "Completed", F.col("first_treat_date"))).alias("first_completed_treat_date"),
    )


# ---------------------------------------------------------------- milestones


def episode_milestones(
    episodes_df: DataFrame,
    ecad_events: DataFrame,
    ct_events: DataFrame,
    treatment_events: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """ECAD, CT and treatment milestones of every episode in one pass.

    The three event tables are stacked into one (kind, time, group, note)
    table, so the episodes are shuffled and joined once.  ECADs count from
    ``ecad_lookback_days`` before the referral; CT and treatments from the
    referral itself; all stop before the next referral.
    """
    events = (
        ecad_events.select("r_number", F.lit("ecad").alias("kind"), F.col("ecad_date").alias("ts"),
                           F.lit(None).cast("string").alias("grp"), F.lit(None).cast("string").alias("note"))
        .unionByName(ct_events.select("r_number", F.lit("ct").alias("kind"), F.col("ct_date").alias("ts"),
                                      F.lit(None).cast("string").alias("grp"), F.lit(None).cast("string").alias("note")))
        .unionByName(treatment_events.select("r_number", F.lit("treat").alias("kind"),
                                             F.col("first_treat_date").alias("ts"),
                                             F.col("appointment_status_group").alias("grp"),
                                             F.col("activity_note").alias("note")))
    )
    spans = episodes_df.select(*EPISODE_KEY, F.col("next_rt_referral_date").alias("__next"))
    kind, ts, grp = F.col("kind"), F.col("ts"), F.col("grp")
    start, end = F.col("rt_referral_date"), F.col("__next")
    in_episode = F.when(
        kind == "ecad", in_span(ts, start, end, _days(rules.ecad_lookback_days))
    ).otherwise(in_span(ts, start, end))
    treat = kind == "treat"
    done = treat & (grp == "Completed")
    live = treat & grp.isin("Open", "In Progress")
    cancelled = treat & grp.ilike("Cancelled%")
    out = aggregate_in_spans(
        spans,
        EPISODE_KEY,
        events,
        ["r_number"],
        in_episode,
        [
            F.max(F.when(kind == "ecad", ts)).alias("ecad_referral_date"),
            F.min(F.when(kind == "ct", ts)).alias("ct_date"),
            F.max(flag(done)).alias("has_completed"),
            F.max(flag(live)).alias("has_active_booking"),
            F.max(flag(cancelled)).alias("has_cancelled"),
            F.min(F.when(done, ts)).alias("first_completed_treat_date"),
            F.min(F.when(live, ts)).alias("next_treatment_date"),
            F.max(F.when(live, F.col("note"))).alias("activity_note"),
        ],
    )
    return out.select(
        *EPISODE_KEY,
        "ecad_referral_date",
        "ct_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
          for c in ("has_completed", "has_active_booking", "has_cancelled")],
        "first_completed_treat_date",
        "next_treatment_date",
        "activity_note",
    )


def rt_oncology_asof(episodes_df: DataFrame, oncology_events: DataFrame) -> DataFrame:
    """Latest oncology event of the same NHS number on or before each referral."""
    spans = episodes_df.select(*EPISODE_KEY, "nhs_number")
    onc = oncology_events.filter(F.col("nhs_number").isNotNull()).select(
        "nhs_number",
        F.col("referral_date").alias("oncology_referral_date"),
        F.col("first_booking_date").alias("oncology_booking_date"),
        F.col("first_clinic_date").alias("oncology_clinic_date"),
        F.col("appointment_attendance_status").alias("oncology_appointment_attendance_status"),
        "speciality_referred",
    )
    payload = [
        "oncology_referral_date", "oncology_booking_date", "oncology_clinic_date",
        "oncology_appointment_attendance_status", "speciality_referred",
    ]
    out = asof_match(spans, "rt_referral_date", onc, "oncology_referral_date", "nhs_number", [], payload)
    return out.select(*EPISODE_KEY, *payload)


def with_tumour_group(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Adds the tumour group of each row's diagnosis, by its ``icd_prefix``."""
    found = range_value(rows, "icd_prefix", ranges, "tumour_group", "priority")
    group = classify(
        [(F.col("diagnosis_icd10").isNull(), "Missing ICD"), (F.col("tumour_group").isNull(), "Unmapped")],
        F.col("tumour_group"),
    )
    return found.withColumn("tumour_group", group)


def tumour_group_lookup(episodes_df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Tumour group of every distinct diagnosis code of the episodes."""
    return with_tumour_group(episodes_df.select("diagnosis_icd10", "icd_prefix").distinct(), ranges)


def booking_fanout_episodes(episodes_df: DataFrame, booking_events: DataFrame) -> DataFrame:
    """Episodes whose patient's bookings carry two or more NHS numbers."""
    groups = booking_events.groupBy("r_number").agg(F.count(F.lit(1)).alias("booking_groups"))
    return (
        episodes_df.join(groups, "r_number", "inner")
        .filter(F.col("booking_groups") >= 2)
        .select("r_number", "rt_referral_date", "nhs_number", F.col("booking_groups").cast("bigint"))
    )


# ------------------------------------------------------------------- the fact


def episode_base(episodes_df: DataFrame, milestones: DataFrame, oncology: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per episode with every milestone and lookup attached."""
    return with_tumour_group(episodes_df.join(milestones, EPISODE_KEY, "left").join(oncology, EPISODE_KEY, "left"), ranges)


def episode_measures(base: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per-episode measures that do not depend on the booking group."""
    rt, treat = F.col("rt_referral_date"), F.col("first_completed_treat_date")
    onc, ct = F.col("oncology_referral_date"), F.col("ct_date")
    done = F.col("has_completed") == 1
    active = F.col("has_active_booking") == 1
    today = midnight(as_of)
    d62 = F.lit(rules.cwt_long_days) - elapsed_days(onc, today)
    return base.withColumns(
        {
            "days_rt_to_treatment": elapsed_days(rt, treat),
            "days_oncology_to_treatment": elapsed_days(onc, treat),
            "cwt_31_day_flag": flag(elapsed_days(rt, treat) <= rules.cwt_short_days),
            "cwt_62_day_flag": flag(elapsed_days(onc, treat) <= rules.cwt_long_days),
            "days_to_62_breach": F.when(~done, d62),
            "currently_breaching_62_flag": flag(~done & (d62 < 0)),
            "overdue_62_day": flag(~done & active & (rt < today - _days(rules.cwt_long_days))),
            "has_ct_flag": flag(ct.isNotNull()),
            "rt_week_commencing": week_start(rt),
            "ct_week_commencing": week_start(ct),
            "treat_week_commencing": week_start(treat),
        }
    )


def treatment_performance(measures: DataFrame) -> DataFrame:
    """Treated episodes per month and tumour group, and how many met the waiting-time standards.

    The 62-day share is taken of the episodes that have an oncology referral.
    The median is exact.
    """
    treated = measures.filter(F.col("first_completed_treat_date").isNotNull())
    counts = treated.groupBy(month_start(F.col("first_completed_treat_date")).alias("treatment_month"), "tumour_group").agg(
        F.count(F.lit(1)).alias("treated"),
        F.sum("cwt_31_day_flag").alias("met_31_day"),
        F.count("days_oncology_to_treatment").alias("linked"),
        F.sum("cwt_62_day_flag").alias("met_62_day"),
        F.median("days_rt_to_treatment").alias("median_days_rt_to_treatment"),
    )
    return counts.select(
        "treatment_month", "tumour_group", "treated", "met_31_day", "linked", "met_62_day",
        (F.lit(100.0) * F.col("met_31_day") / F.col("treated")).alias("met_31_day_pct"),
        F.try_divide(F.lit(100.0) * F.col("met_62_day"), F.col("linked")).alias("met_62_day_pct"),
        "median_days_rt_to_treatment",
    )


def pair_bookings(measures: DataFrame, booking_events: DataFrame, targets: DataFrame) -> DataFrame:
    """Pairs each episode with every booking group of its r_number, or none."""
    b = booking_events.select(
        "r_number",
        F.col("nhs_number").alias("booking_nhs_number"),
        "booking_completed_date",
        "rcr_category",
    ).join(F.broadcast(targets.select("rcr_category", "target_days")), "rcr_category", "left")
    return measures.join(b, "r_number", "left")


def risk_measures(today, rules: Rules = DEFAULT_RULES) -> dict[str, F.Column]:
    """Live tracking of an episode and booking-group pair against the urgency target on the day ``today``."""
    start = F.coalesce("ecad_referral_date", "rt_referral_date")
    target = F.col("target_days")
    done = F.col("has_completed") == 1
    since_start = elapsed_days(start, midnight(today))
    return {
        "operational_start_date": start,
        "active_days_since_ecad": F.when(~done, since_start),
        "days_to_rcr_breach": F.when(~done, target - since_start),
        "active_rcr_breach_flag": flag(~done & (since_start > target)),
        "operational_risk_group": classify(
            [
                (done, "Completed"),
                (since_start > target, "Breaching"),
                (since_start > target - rules.at_risk_days, "At Risk"),
            ],
            "Within Target",
        ),
    }


def booking_measures(paired: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Measures of an episode and booking-group pair."""
    rt, treat, nxt = F.col("rt_referral_date"), F.col("first_completed_treat_date"), F.col("next_treatment_date")
    ecad, book = F.col("ecad_referral_date"), F.col("booking_completed_date")
    ct, onc = F.col("ct_date"), F.col("oncology_referral_date")
    obook, clinic = F.col("oncology_booking_date"), F.col("oncology_clinic_date")
    T = F.col("target_days")
    done = F.col("has_completed") == 1
    active = F.col("has_active_booking") == 1
    cancelled = F.col("has_cancelled") == 1
    start = F.coalesce(ecad, rt)
    ecad_to_treat = elapsed_days(ecad, treat)
    breach_days = F.when(done, ecad_to_treat - T)
    predicted = elapsed_days(ecad, book) - T
    start_to_next = elapsed_days(start, nxt)
    cols = {
        "rt_pathway_status": classify(
            [
                (done, "Treated"),
                (cancelled & ~active, "Closed - Cancelled"),
                (active, "Active"),
                (book.isNotNull(), "Closed - No Treatment"),
            ],
            "Awaiting Booking",
        ),
        "is_active_pathway": flag(active & ~done),
        "performance_group": classify([(done, "Historic"), (active, "Active")], "Exclude"),
        "include_in_analysis_flag": flag(done | active),
        "treated_flag": flag(done),
        "booking_open_flag": flag(book.isNull()),
        "rcr_breach_days": breach_days,
        "rcr_within_target_flag": F.when(~done, F.lit(None).cast("int")).otherwise(
            flag(ecad_to_treat <= T)
        ),
        "rcr_performance_band": F.when(~done, F.lit(None).cast("string")).otherwise(
            classify(
                [
                    (ecad.isNull(), "No ECAD"),
                    (breach_days <= 0, "Within Target"),
                    (breach_days <= rules.minor_breach_days, "Minor Breach"),
                ],
                "Major Breach",
            )
        ),
        "valid_clinical_delay_flag": flag(
            (elapsed_days(rt, treat) > rules.cwt_short_days) & (ecad_to_treat <= T)
        ),
        "predicted_breach_days": F.when(~done & active, predicted),
        "predicted_breach_flag": flag(~done & active & (predicted > 0)),
        "days_ecad_to_treatment": start_to_next,
        "booking_rag_status": classify(
            [
                (nxt.isNull(), "Unbooked"),
                (start_to_next <= T, "GREEN"),
                (start_to_next <= rules.amber_booking_days, "AMBER"),
            ],
            "RED",
        ),
        **risk_measures(as_of, rules),
        "days_onc_to_clinic": guarded_days(onc, clinic),
        "days_clinic_to_rt": guarded_days(clinic, rt),
        "days_rt_to_booking": guarded_days(rt, book),
        "days_rt_to_ct": guarded_days(rt, ct),
        "days_booking_to_ct": guarded_days(book, ct),
        "days_rt_to_treat": guarded_days(rt, treat),
        "days_ecad_to_treat": guarded_days(ecad, treat),
        "days_ct_to_treat": guarded_days(ct, treat),
        "days_oncology_to_booking": guarded_days(onc, obook),
        "days_oncology_booking_to_oncology_clinic": guarded_days(obook, clinic),
        "days_oncology_to_rt": F.greatest(elapsed_days(onc, rt), F.lit(0)),
    }
    return paired.withColumns(cols)


RT_PATHWAY_COLUMNS = [
    "rt_pathway_id", "r_number", "nhs_number", "booking_nhs_number", "rt_referral_date",
    "oncology_referral_date", "oncology_booking_date", "oncology_clinic_date",
    "oncology_appointment_attendance_status", "speciality_referred", "ecad_referral_date", "ct_date",
    "first_completed_treat_date", "next_treatment_date", "diagnosis_icd10", "icd_prefix", "oncologist",
    "rcr_category", "target_days", "booking_completed_date", "activity_note", "tumour_group",
    "has_completed", "has_active_booking", "has_cancelled", "has_ct_flag", "rt_pathway_status",
    "is_active_pathway", "cwt_62_day_flag", "cwt_31_day_flag", "days_ecad_to_treatment",
    "days_onc_to_clinic", "days_clinic_to_rt", "days_oncology_to_rt", "days_rt_to_booking",
    "days_rt_to_ct", "days_booking_to_ct", "days_rt_to_treat", "days_ecad_to_treat", "days_ct_to_treat",
    "days_oncology_to_booking", "days_oncology_booking_to_oncology_clinic", "rcr_within_target_flag",
    "rcr_breach_days", "rcr_performance_band", "predicted_breach_flag", "predicted_breach_days",
    "active_rcr_breach_flag", "active_days_since_ecad", "booking_rag_status", "overdue_62_day",
    "performance_group", "include_in_analysis_flag", "treated_flag", "booking_open_flag",
    "currently_breaching_62_flag", "days_oncology_to_treatment", "days_rt_to_treatment",
    "valid_clinical_delay_flag", "days_to_62_breach", "days_to_rcr_breach", "operational_start_date",
    "operational_risk_group", "rt_week_commencing", "ct_week_commencing", "treat_week_commencing",
    "load_timestamp",
]

FULL_PATHWAY_COLUMNS = [
    ("pathway_id", "rt_pathway_id"), "nhs_number", "r_number", ("treatment_modality", None),
    "oncology_referral_date", "oncology_booking_date", "oncology_clinic_date",
    "oncology_appointment_attendance_status", "rt_referral_date", "booking_completed_date", "ct_date",
    ("treatment_date", "first_completed_treat_date"), "ecad_referral_date", "rt_week_commencing",
    "ct_week_commencing", "treat_week_commencing", "has_active_booking", "has_completed", "has_ct_flag",
    "valid_clinical_delay_flag", "rcr_category", "days_oncology_booking_to_oncology_clinic",
    "days_oncology_to_booking", "days_onc_to_clinic", "days_clinic_to_rt", "days_oncology_to_rt",
    "days_rt_to_booking", "days_booking_to_ct", "days_ct_to_treat", "days_oncology_to_treatment",
    "days_rt_to_treatment", "days_ecad_to_treatment", "cwt_31_day_flag", "cwt_62_day_flag",
    "target_days", "performance_group", "days_to_62_breach", "predicted_breach_flag", "overdue_62_day",
    "operational_risk_group", "active_rcr_breach_flag", "days_to_rcr_breach", "booking_rag_status",
    "next_treatment_date", "oncologist", "tumour_group", "speciality_referred", "activity_note",
    "load_timestamp",
]


def rt_pathway(paired_measures: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The RT pathway fact: one row per episode and booking group."""
    return paired_measures.withColumn("load_timestamp", F.lit(run_ts).cast("timestamp")).select(
        *RT_PATHWAY_COLUMNS
    )


def full_pathway(rt_pathway_df: DataFrame) -> DataFrame:
    """Published view of the pathways included in analysis."""
    cols = []
    for c in FULL_PATHWAY_COLUMNS:
        if isinstance(c, tuple):
            name, src = c
            cols.append((F.lit("RT") if src is None else F.col(src)).alias(name))
        else:
            cols.append(F.col(c))
    return rt_pathway_df.filter(F.col("include_in_analysis_flag") == 1).select(*cols)
