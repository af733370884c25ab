"""Service reports on a few hand-worked rows, made up for the tests."""

import datetime as dt

from carepath.plans.capacity import machine_free_time
from carepath.plans.outlook import oncology_waiting_list, rt_demand_forecast
from carepath.plans.patients import patient_timeline

PATHWAY = """speciality_referred string, referral_date timestamp_ntz, first_clinic_date timestamp_ntz, clinic_type string, nhs_number string,
    include_in_operational_reporting_flag int, external_provider_flag int"""


def at(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def pathway(spark, rows):
    return spark.createDataFrame([(s, at(r), at(c), "Clinical", n, i, e) for s, r, c, n, i, e in rows], PATHWAY)


def test_waiting_at_the_start_of_each_month(spark):
    rows = [
        ("lung", "2024-10-01T00:00", "2024-12-01T00:00", "1", 1, 0),  # made and seen at the very midnight of a census
        ("lung", "2024-10-31T09:00", None, "2", 1, 0),
        ("lung", "2024-11-20T09:00", "2024-11-30T09:00", "3", 1, 0),  # seen before the next census
        (None, "2024-12-31T23:00", "2025-06-01T09:00", "4", 1, 0),
        ("lung", "2024-10-05T09:00", None, "5", 0, 0),
        ("lung", "2024-10-05T09:00", None, "6", 1, 1),
    ]
    found = oncology_waiting_list(pathway(spark, rows), dt.date(2025, 1, 1)).collect()
    assert {(str(r.census_date), r.speciality_referred): tuple(r[2:]) for r in found} == {
        ("2024-11-01", "lung"): (2, 1, 16.0, 31), ("2024-12-01", "lung"): (2, 2, 46.0, 61),
        ("2025-01-01", "lung"): (1, 1, 62.0, 62), ("2025-01-01", None): (1, 0, 1.0, 1),
    }


def test_forecast_takes_shares_from_earlier_clinics(spark):
    old = "2024-09-02T10:00"
    rows = [("lung", old, old, "1 1", 1, 0), ("lung", old, old, "2", 1, 0), ("lung", old, "2025-01-06T10:00", "3", 1, 0), ("skin", old, "2025-01-31T00:00", None, 1, 0), ("skin", old, "2025-01-31T00:01", None, 1, 0)]
    referrals = spark.createDataFrame([("11", at("2024-09-09T10:00")), ("11", at("2024-10-01T10:00")), ("2", at("2024-09-01T10:00"))], "nhs_number string, rt_referral_date timestamp_ntz")
    found = {(str(r.week_commencing), r.speciality_referred): tuple(r[2:]) for r in rt_demand_forecast(pathway(spark, rows), referrals, dt.date(2025, 1, 1)).collect()}
    assert len(found) == 24 and {k: v for k, v in found.items() if v[1]} == {("2025-01-13", "lung"): (1, 0.5), ("2025-02-03", "skin"): (1, 0.5)}


def test_free_time_between_overlapping_slots(spark):
    day = dt.date(2024, 5, 6)
    clock = lambda text: at(f"2024-05-{text}")
    slots = [("05T23:00", "06T08:30", "PATIENT"), ("06T09:00", "06T10:00", "PATIENT"), ("06T09:10", "06T09:20", "CATCHUP"), ("06T10:00", "06T11:00", "PATIENT"),
             ("06T12:00", "06T13:00", "CANCELLED"), ("06T15:30", "06T17:00", "PATIENT"), ("06T14:00", "06T14:00", "PATIENT"), ("06T14:00", None, "PATIENT")]
    typed = spark.createDataFrame([("M", clock(a), b and clock(b), t) for a, b, t in slots], "machine string, appt_start timestamp_ntz, appt_end timestamp_ntz, appt_type string")
    windows = spark.createDataFrame([(m, day, clock("06T08:00"), clock("06T16:00")) for m in ("M", "N", None)], "machine string, appt_date date, capacity_start timestamp_ntz, capacity_end timestamp_ntz")
    found = {(r.machine, r.free_from.strftime("%H:%M"), r.free_to.strftime("%H:%M"), r.free_minutes) for r in machine_free_time(typed, windows).collect()}
    assert found == {("M", "08:30", "09:00", 30.0), ("M", "11:00", "15:30", 270.0), ("N", "08:00", "16:00", 480.0)}


def test_timeline_joins_identifiers_and_counts_repeats_once(spark):
    index = spark.createDataFrame([("nhs_number", "1", "p"), ("r_number", "R", "p")], "id_type string, id_value string, patient_id string")
    scans = spark.createDataFrame([("R", at("2024-05-03T09:00")), ("R ", at("2024-05-03T09:00")), ("R", None), (None, at("2024-05-03T09:00"))], "r_number string, t timestamp_ntz")
    clinics = spark.createDataFrame([("1", at("2024-05-01T23:00")), ("1", at("2024-05-03T09:00"))], "nhs_number string, t timestamp_ntz")
    found = patient_timeline([("scan", scans, "t"), ("clinic", clinics, "t")], index).collect()
    assert sorted((r.event_time.day, r.event_type, r.days_since_previous) for r in found) == [(1, "clinic", None), (3, "clinic", 2), (3, "scan", 2)]
