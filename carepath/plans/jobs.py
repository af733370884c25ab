"""Runnable jobs: each takes a session and the folder of extract tables and
returns the DataFrame it builds.  They are what a scheduler or notebook calls.

Each call merges the reports that arrived since the last one into the feed
states; reports that are applied already are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.plans import capacity, oncology, outlook, patients, radiotherapy
from carepath.plans.exports import ExportLoad
from carepath.plans.feeds import report_dates
from carepath.plans.radiotherapy import EPISODE_KEY
from carepath.plans.risk_history import risk_history, risk_rows
from carepath.plans.warehouse import Warehouse
from carepath.session import configure
from carepath.sources.tables import CLINIC_TABLE, FEED_TABLES, RAW_EXPORTS_TABLE

_runs: dict = {}


def _arrived(spark: SparkSession, tables_dir: str) -> tuple:
    """Number, size and latest change of the extract files; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = files.load([f"{tables_dir}/{t}.parquet" for t in (*FEED_TABLES, CLINIC_TABLE)])
    return tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime")).first())


def warehouse(spark: SparkSession, tables_dir: str, **options) -> Warehouse:
    """The run over ``tables_dir`` that has all extracts which are there now.

    Jobs of one session share it until an extract changes.  With ``options``,
    those of the warehouse such as ``as_of`` or ``root``, it is always a new run.
    """
    configure(spark)
    if options:
        return Warehouse(spark, tables_dir, **options)
    key = (spark.sparkContext.applicationId, tables_dir)
    arrived = _arrived(spark, tables_dir)
    if key not in _runs or _runs[key][0] != arrived:
        _runs[key] = arrived, Warehouse(spark, tables_dir)
    return _runs[key][1]


# ------------------------------------------------------------------- refresh


def daily_refresh(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Load all feeds, rebuild every model and publish the facts.

    ``as_of`` sets the reporting date and ``root`` the folder of states and facts.
    """
    _runs.pop((spark.sparkContext.applicationId, tables_dir), None)
    return warehouse(spark, tables_dir, **options).refresh()


# --------------------------------------------------------------------- loads


def load_rt_referral(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).referral_state


def load_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).booking_state


def load_ecad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).ecad_state


def load_ct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).ct_state


def load_treatment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).treatment_state


def load_machine_appointment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).machine_state


def load_oncology_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).intake_state


def load_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take every raw export file into the state of its feed, and count what was read, rejected and stored."""
    wh = warehouse(spark, tables_dir)
    return ExportLoad(wh, wh.table(RAW_EXPORTS_TABLE), wh.as_of).run()


# ------------------------------------------------------------------ oncology


def oncology_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).oncology_referrals


def oncology_first_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).oncology_first_clinic


def _onc_cols(spark, tables_dir, cols) -> DataFrame:
    return warehouse(spark, tables_dir).oncology_pathway_columns.select("r_number", *cols)


def oncology_wait_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _onc_cols(spark, tables_dir, [
        "days_referral_to_received", "days_received_to_triage", "days_triage_to_clinic",
        "days_to_clinic", "current_wait_days", "referral_month", "referral_week",
        "booking_week_commencing", "clinic_week_commencing",
    ])


def oncology_patient_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _onc_cols(spark, tables_dir, [
        "include_in_operational_reporting_flag", "external_provider_flag", "deferred_followup_flag",
        "operational_clinic_wait_flag", "active_referral_flag", "completed_operational_clinic_flag",
        "future_operational_clinic_flag", "operational_wait_days", "future_booked_wait_days",
        "patient_group", "patient_group_sort",
    ])


def oncology_wait_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _onc_cols(spark, tables_dir, ["clinic_rag", "wait_week_bucket", "wait_week_bucket_sort"])


def oncology_recent_activity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _onc_cols(spark, tables_dir, ["last_30_day_booking_flag", "last_30_day_clinic_flag"])


def oncology_pathway(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return wh.publish("fact_oncology_pathway", wh.oncology_pathway)


def oncology_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).oncology_events


def predicted_rt_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming clinical clinics, as the view ``fact_predicted_rt_demand`` over the oncology fact."""
    wh = warehouse(spark, tables_dir)
    fact = wh.publish("fact_oncology_pathway", wh.oncology_pathway).select(*oncology.FIRST_CLINIC_COLUMNS)
    return wh.view("fact_predicted_rt_demand", oncology.predicted_rt_demand(fact, wh.as_of, wh.rules))


def oncology_pathway_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return oncology.oncology_pathway_legacy(wh.oncology_first_clinic, wh.as_of, wh.run_ts, wh.rules)


def oncology_clinic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oncology.oncology_clinic_events(warehouse(spark, tables_dir).clinic_history)


def oncology_waiting_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oncology referrals waiting for a clinic at the start of every month."""
    wh = warehouse(spark, tables_dir)
    return outlook.oncology_waiting_list(wh.oncology_pathway_columns, wh.as_of, wh.rules)


def rt_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radiotherapy referrals that the clinics of the next 30 days will bring, per week."""
    wh = warehouse(spark, tables_dir)
    return outlook.rt_demand_forecast(wh.oncology_pathway_columns, wh.rt_referrals, wh.as_of, rules=wh.rules)


# -------------------------------------------------------------- radiotherapy


def rt_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).rt_referrals


def rt_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).rt_episodes


def rt_booking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).rt_booking_events


def rt_ecad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).rt_ecad_events


def rt_ecad_events_ignore_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    return radiotherapy.rt_ecad_events(warehouse(spark, tables_dir).ecad_state, ignore_case=True)


def rt_ct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).rt_ct_events


def rt_treatment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).rt_treatment_events


def rt_treatment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return radiotherapy.rt_treatment_summary(wh.rt_treatment_events, wh.as_of)


def episode_last_ecad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).episode_milestones.select(*EPISODE_KEY, "ecad_referral_date")


def episode_first_ct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).episode_milestones.select(*EPISODE_KEY, "ct_date")


def episode_treatment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).episode_milestones.select(
        *EPISODE_KEY, "has_completed", "has_active_booking", "has_cancelled",
        "first_completed_treat_date", "next_treatment_date", "activity_note",
    )


def rt_oncology_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).rt_oncology_asof


def tumour_group_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).tumour_groups


def booking_fanout_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return radiotherapy.booking_fanout_episodes(wh.rt_episodes, wh.rt_booking_events)


def _episode_cols(spark, tables_dir, cols) -> DataFrame:
    return warehouse(spark, tables_dir).episode_measures.select(*EPISODE_KEY, *cols)


def _pair_cols(spark, tables_dir, cols) -> DataFrame:
    return warehouse(spark, tables_dir).pathway_pairs.select(*EPISODE_KEY, "booking_nhs_number", *cols)


def cwt_standards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _episode_cols(spark, tables_dir, [
        "cwt_31_day_flag", "cwt_62_day_flag", "days_rt_to_treatment", "days_oncology_to_treatment",
    ])


def treatment_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report of treated episodes against the waiting-time standards."""
    return radiotherapy.treatment_performance(warehouse(spark, tables_dir).episode_measures)


def rt_62_day_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _episode_cols(spark, tables_dir, [
        "days_to_62_breach", "currently_breaching_62_flag", "overdue_62_day",
    ])


def rt_week_commencing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _episode_cols(spark, tables_dir, [
        "rt_week_commencing", "ct_week_commencing", "treat_week_commencing",
    ])


def rt_pathway_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pair_cols(spark, tables_dir, [
        "booking_completed_date", "rt_pathway_status", "is_active_pathway", "has_ct_flag",
        "performance_group", "include_in_analysis_flag", "treated_flag", "booking_open_flag",
    ])


def rcr_breach_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pair_cols(spark, tables_dir, [
        "rcr_category", "target_days", "rcr_breach_days", "rcr_within_target_flag",
        "rcr_performance_band", "valid_clinical_delay_flag",
    ])


def rt_predicted_breach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pair_cols(spark, tables_dir, [
        "target_days", "predicted_breach_days", "predicted_breach_flag", "days_ecad_to_treatment",
        "booking_rag_status",
    ])


def rt_operational_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pair_cols(spark, tables_dir, [
        "operational_start_date", "active_days_since_ecad", "days_to_rcr_breach",
        "active_rcr_breach_flag", "operational_risk_group",
    ])


def rt_risk_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pathways and movements per risk group on the date of every referral report."""
    wh = warehouse(spark, tables_dir)
    tables = [wh.table(t) for t in ("referral_extract", "booking_extract", "ecad_extract", "treatment_extract")]
    dates = report_dates(tables[0])
    if not dates:
        raise ValueError("no referral report gives a reporting date")
    return risk_history(risk_rows(*tables, dates, wh.rules), dates)


def rt_milestone_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pair_cols(spark, tables_dir, [
        "days_onc_to_clinic", "days_clinic_to_rt", "days_rt_to_booking", "days_rt_to_ct",
        "days_booking_to_ct", "days_rt_to_treat", "days_ecad_to_treat", "days_ct_to_treat",
        "days_oncology_to_booking", "days_oncology_booking_to_oncology_clinic", "days_oncology_to_rt",
    ])


def rt_pathway(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return wh.publish("fact_rt_pathway", wh.rt_pathway)


def full_pathway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The RT pathways in analysis, as the view ``fact_full_pathway`` over the RT fact."""
    wh = warehouse(spark, tables_dir)
    return wh.view("fact_full_pathway", radiotherapy.full_pathway(wh.publish("fact_rt_pathway", wh.rt_pathway)))


# ------------------------------------------------------------------ capacity


def machine_appointments_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).machine_appointments_typed


def machine_capacity_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).machine_capacity_window


def machine_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return wh.publish("fact_rt_machine_capacity", wh.machine_capacity)


def machine_free_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unoccupied time of each machine, to offer to waiting patients."""
    wh = warehouse(spark, tables_dir)
    return capacity.machine_free_time(wh.machine_appointments_typed, wh.machine_capacity_window)


# ------------------------------------------------------------------ patients


def patient_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patient that each identifier of the patient feeds belongs to."""
    wh = warehouse(spark, tables_dir)
    names = [t for t in FEED_TABLES if t != "machine_extract"]
    return patients.patient_index(wh.table(t) for t in (*names, CLINIC_TABLE))


def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dated events of each patient, from every feed."""
    wh = warehouse(spark, tables_dir)
    return patients.patient_timeline([
        ("oncology referral", wh.intake_state, "date_referred"),
        ("clinic booking", wh.clinic_history, "booking_date"),
        ("clinic", wh.clinic_history, "appointment_date"),
        ("rt referral", wh.rt_referrals, "rt_referral_date"),
        ("booking completed", wh.booking_state, "booking_completed_date"),
        ("ecad", wh.rt_ecad_events, "ecad_date"),
        ("scan", wh.rt_ct_events, "ct_date"),
        ("treatment", wh.rt_treatment_events.filter("appointment_status_group = 'Completed'"), "first_treat_date"),
    ], patient_index(spark, tables_dir))


# ------------------------------------------------------------------- quality

_KEYED_FEEDS = ("booking_extract", "ecad_extract", "treatment_extract", "machine_extract")


def _tables(spark, tables_dir, names):
    wh = warehouse(spark, tables_dir)
    return {n: wh.table(n) for n in names}


def latest_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest report of every feed and its row count."""
    from carepath.operators.quality import newest_report
    from carepath.sources.tables import FEED_TABLES

    return newest_report(_tables(spark, tables_dir, FEED_TABLES))


def duplicate_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carepath.operators.quality import duplicate_keys, keyed_rows

    names = ("booking_extract", "ecad_extract", "ct_extract", "treatment_extract", "machine_extract")
    return duplicate_keys(keyed_rows(_tables(spark, tables_dir, names)))


def top_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carepath.operators.quality import keyed_rows, top_keys

    return top_keys(keyed_rows(_tables(spark, tables_dir, _KEYED_FEEDS)))


def rejected_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carepath.operators.quality import keyed_rows, rejected_keys

    wh = warehouse(spark, tables_dir)
    return wh.quarantine("rejected_key_rows", rejected_keys(keyed_rows(_tables(spark, tables_dir, _KEYED_FEEDS))))


def intake_date_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carepath.functions.dates import strict_ymd_timestamp
    from carepath.operators.quality import quarantine

    wh = warehouse(spark, tables_dir)
    bad = quarantine(
        wh.table("intake_extract"),
        ["source_id", "extract_date"],
        ["date_referred", "date_received", "date_triaged", "clinic_date"],
        strict_ymd_timestamp,
    )
    return wh.quarantine("intake_date_quarantine", bad)


def clinic_date_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carepath.functions.dates import day_first_timestamp
    from carepath.operators.quality import quarantine

    wh = warehouse(spark, tables_dir)
    bad = quarantine(
        wh.table("clinic_extract"),
        ["source_file", "pas_number"],
        ["booking_date", "appointment_date"],
        day_first_timestamp,
    )
    return wh.quarantine("clinic_date_quarantine", bad)


def reconcile_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities each ECAD or treatment report removed from its state."""
    wh = warehouse(spark, tables_dir)
    return wh.deletions()


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every keyed load, per feed and report."""
    return warehouse(spark, tables_dir).audit()


# --------------------------------------------------------------- clinic loads


def load_clinic_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the workbook rows of the clinic exports to the clinic history."""
    return warehouse(spark, tables_dir).clinic_history_table(".xlsx")


def load_clinic_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the CSV rows of the clinic exports to the clinic history."""
    return warehouse(spark, tables_dir).clinic_history_table(".csv")
