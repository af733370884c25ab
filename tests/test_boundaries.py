"""Hand-worked boundary cases of the load and reporting rules.

All identifiers, names and dates below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from carepath.operators.dedup import keep_latest
from carepath.operators.merge import replay_upsert
from carepath.plans import capacity, feeds, oncology, radiotherapy
from carepath.plans.feeds import BOOKING, TREATMENT

AS_OF = dt.date(2024, 6, 1)
T = dt.datetime


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_undated_duplicate_wins(spark):
    df = spark.createDataFrame(
        [("7", ts("2024-01-02 00:00"), "a"), ("7", None, "b")], "k string, t timestamp_ntz, v string"
    )
    out = keep_latest(df, ["k"], "t", ["v"]).collect()
    assert [(r.k, r.t, r.v) for r in out] == [("7", None, "b")]


def _booking_rows(spark, rows):
    cols = ", ".join(f"{c} string" if c not in ("booking_due_date", "booking_completed_date")
                     else f"{c} timestamp_ntz" for c in BOOKING.columns)
    return spark.createDataFrame(rows, cols + ", extract_date date")


def _booking(key, status, completed=None, due="2024-05-01 09:00", day=dt.date(2024, 5, 1)):
    return (key, "R1", "900", ts(due), "Dr A", status, "P1", "x", "Bookings CAT1", "C50",
            ts(completed) if completed else None, day)


def test_bad_keys_are_dropped(spark):
    raw = _booking_rows(spark, [_booking(k, "Open") for k in [" 7 ", "", "None", None, "\t8"]])
    keys = sorted(r.activity_instance_id for r in feeds.clean_rows(raw, BOOKING).collect())
    assert keys == ["7", "8"]


def test_partial_update_keeps_insert_only_columns(spark):
    d1, d2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    rows = [_booking("1", "Open", None, day=d1), _booking("1", "Completed", "2024-05-02 10:00", day=d2)]
    rep = feeds.prepare_reports(_booking_rows(spark, rows), BOOKING)
    state = replay_upsert(spark, rep, BOOKING.key, BOOKING.columns, BOOKING.update_columns, [d1, d2]).state
    r = state.collect()[0]
    assert r.booking_status == "Completed" and r.booking_completed_date is None


def _treatment_rows(spark, rows):
    cols = ", ".join(f"{c} timestamp_ntz" if c == "first_treat_date" else f"{c} string"
                     for c in TREATMENT.columns)
    return spark.createDataFrame(rows, cols + ", extract_date date")


def _treat(key, when, day):
    return (key, "R1", ts(when), "Open", "Dr A", "RT", "LA1", "900", "P1", None, day)


def test_delete_window_is_inclusive_midnights(spark):
    d0, d1 = dt.date(2024, 5, 20), AS_OF
    first = [_treat(k, w, d0) for k, w in [("a", "2024-05-30 23:59"), ("b", "2024-05-31 00:00"),
                                           ("c", "2024-08-30 00:00"), ("d", "2024-08-30 00:01")]]
    second = [_treat("z", "2024-06-05 10:00", d1)]
    rep = feeds.prepare_reports(_treatment_rows(spark, first + second), TREATMENT)
    r = replay_upsert(spark, rep, TREATMENT.key, TREATMENT.columns, TREATMENT.update_columns,
                      [d0, d1], delete=TREATMENT.delete)
    assert sorted(x.activity_instance_id for x in r.state.collect()) == ["a", "d", "z"]
    assert sorted(x.activity_instance_id for x in r.deletions().collect()) == ["b", "c"]


def test_empty_report_deletes_nothing(spark, tmp_path):
    from carepath.sources.state import VersionedTable

    d0, d1 = dt.date(2024, 5, 20), AS_OF
    store = VersionedTable(spark, str(tmp_path / "treatment"))
    raw = _treatment_rows(spark, [_treat("a", "2024-06-02 10:00", d0)])
    feeds.load_feed(spark, TREATMENT, raw, store)
    bad_only = _treatment_rows(spark, [_treat("None", "2024-06-02 10:00", d1)])
    out = feeds.load_feed(spark, TREATMENT, raw.unionByName(bad_only), store).state
    assert [r.activity_instance_id for r in out.collect()] == ["a"]


def _episodes(spark):
    refs = spark.createDataFrame(
        [("R1", "900", ts("2024-01-01 00:00"), "Dr A", "C50.9"),
         ("R1", "900", ts("2024-03-01 00:00"), "Dr A", "C50.9")],
        "r_number string, nhs_number string, rt_referral_date timestamp_ntz, oncologist string, "
        "diagnosis_icd10 string",
    )
    return radiotherapy.rt_episodes(refs)


def _milestones(spark, ecad=(), ct=(), treat=()):
    e = spark.createDataFrame([("R1", ts(x)) for x in ecad], "r_number string, ecad_date timestamp_ntz")
    c = spark.createDataFrame([("R1", ts(x)) for x in ct], "r_number string, ct_date timestamp_ntz")
    t = spark.createDataFrame(
        [("R1", ts(x), g, None) for x, g in treat],
        "r_number string, first_treat_date timestamp_ntz, appointment_status_group string, activity_note string",
    )
    return radiotherapy.episode_milestones(_episodes(spark), e, c, t)


def test_scan_at_next_referral_belongs_to_next_episode(spark):
    out = {r.rt_referral_date: r.ct_date for r in _milestones(spark, ct=["2024-03-01 00:00"]).collect()}
    assert out == {ts("2024-01-01 00:00"): None, ts("2024-03-01 00:00"): ts("2024-03-01 00:00")}


def test_one_ecad_serves_two_episodes(spark):
    out = {r.rt_referral_date: r.ecad_referral_date for r in _milestones(spark, ecad=["2024-02-25 00:00"]).collect()}
    assert set(out.values()) == {ts("2024-02-25 00:00")}


def test_status_groups(spark):
    df = spark.createDataFrame(
        [(s,) for s in ["Cancelled - Completed", "Partially Completed", "In Progress", None, "Open - Awaiting Plan",
                        "Manually Completed"]], "s string")
    got = [r.g for r in df.select(radiotherapy.treatment_status_group(F.col("s")).alias("g")).collect()]
    assert got == ["Cancelled", "In Progress", "Other", "Other", "Open", "Completed"]


def _measures(spark, rows, target=17, as_of=AS_OF):
    schema = ("r_number string, rt_referral_date timestamp_ntz, ecad_referral_date timestamp_ntz, "
              "first_completed_treat_date timestamp_ntz, next_treatment_date timestamp_ntz, "
              "has_completed int, has_active_booking int, has_cancelled int, ct_date timestamp_ntz, "
              "oncology_referral_date timestamp_ntz, oncology_booking_date timestamp_ntz, "
              "oncology_clinic_date timestamp_ntz, booking_completed_date timestamp_ntz, target_days int")
    df = spark.createDataFrame([r + (None, None, None, None, target) for r in rows], schema)
    return radiotherapy.booking_measures(radiotherapy.episode_measures(df, as_of), as_of)


def test_breach_bands(spark):
    start = ts("2024-01-01 09:00")
    rows = [(f"R{d}", start, start, start + dt.timedelta(days=d), None, 1, 0, 0, None) for d in (17, 18, 24, 25)]
    got = [r.rcr_performance_band for r in _measures(spark, rows).orderBy("r_number").collect()]
    assert got == ["Within Target", "Minor Breach", "Minor Breach", "Major Breach"]


def test_risk_bands(spark):
    today = T(2024, 6, 1)
    rows = [(f"R{d:02d}", today - dt.timedelta(days=d), None, None, None, 0, 1, 0, None) for d in (10, 11, 17, 18)]
    got = [r.operational_risk_group for r in _measures(spark, rows).orderBy("r_number").collect()]
    assert got == ["Within Target", "At Risk", "At Risk", "Breaching"]


def test_no_target_treated_with_ecad_is_major_breach(spark):
    start = ts("2024-01-01 09:00")
    rows = [("R1", start, start, start + dt.timedelta(days=3), None, 1, 0, 0, None)]
    r = _measures(spark, rows, target=None).collect()[0]
    assert (r.rcr_performance_band, r.rcr_within_target_flag, r.rcr_breach_days) == ("Major Breach", 0, None)


def test_31_day_edge(spark):
    ref = ts("2024-01-01 10:00")
    rows = [("R1", ref, None, ts("2024-02-02 09:59"), None, 1, 0, 0, None),
            ("R2", ref, None, ts("2024-02-02 10:00"), None, 1, 0, 0, None)]
    got = [(r.days_rt_to_treatment, r.cwt_31_day_flag) for r in _measures(spark, rows).orderBy("r_number").collect()]
    assert got == [(31, 1), (32, 0)]


def test_missing_oncology_link_reads_zero_days(spark):
    rows = [("R1", ts("2024-01-01 10:00"), None, None, None, 0, 0, 0, None)]
    assert _measures(spark, rows).collect()[0].days_oncology_to_rt == 0


def _first_clinic_rows(spark, rows):
    schema = ("r_number string, nhs_number string, oncologist string, speciality_referred string, no_opa string, "
              "referral_source string, clinic_type string, referral_date timestamp_ntz, date_received timestamp_ntz, "
              "first_booking_date timestamp_ntz, first_clinic_date timestamp_ntz, "
              "appointment_attendance_status string, clinic_speciality string")
    return spark.createDataFrame(rows, schema)


def test_84_day_gap_and_clinic_today(spark):
    book = T(2024, 1, 10, 9)
    rows = [(f"R{g}", "900", "Dr A", "Breast", None, "GP", "Clinical", T(2024, 1, 1), None, book,
             book + dt.timedelta(days=g), None, None) for g in (83, 84, 85)]
    rows.append(("R9", "900", "Dr A", "Breast", None, "GP", "Clinical", T(2024, 5, 1), None, T(2024, 5, 20),
                 T(2024, 6, 1, 10), None, None))
    out = oncology.oncology_pathway_columns(_first_clinic_rows(spark, rows), AS_OF)
    got = {r.r_number: (r.patient_group, r.patient_group_sort) for r in out.collect()}
    assert got == {"R83": ("Historic", 4), "R84": ("Waiting", 99), "R85": ("Deferred Follow-up", 3),
                   "R9": ("Future Booked", 2)}


def test_demand_window_edge(spark):
    rows = [(f"R{i}", "900", "Dr A", "Breast", None, "GP", "Clinical", T(2024, 5, 1), None, T(2024, 5, 2),
             c, None, None) for i, c in enumerate([T(2024, 7, 1), T(2024, 7, 1, 9)])]
    out = oncology.predicted_rt_demand(_first_clinic_rows(spark, rows), AS_OF).collect()
    assert [r.first_clinic_date for r in out] == [T(2024, 7, 1)]


def test_spaced_nhs_number_matches(spark):
    refs = spark.createDataFrame(
        [("R1", "9000000001", "Dr A", "Breast", None, "GP", "Clinical", T(2024, 5, 1), None)],
        "r_number string, nhs_number string, oncologist string, speciality_referred string, no_opa string, "
        "referral_source string, clinic_type string, date_referred timestamp_ntz, date_received timestamp_ntz")
    clinic = spark.createDataFrame(
        [("P1", "900 000 0001", "Doe", T(2024, 5, 3, 9), T(2024, 5, 20, 10), "c", "n", "l", "c", "k", None, None,
          "Booking", T(2024, 5, 3, 5))],
        "pas_number string, nhs_number string, surname string, booking_date timestamp_ntz, "
        "appointment_date timestamp_ntz, ref_consultant string, ref_to_national_code string, "
        "ref_to_local_code string, consultant string, clinic_code string, appointment_attended string, "
        "appointment_attendance_status string, record_source string, load_timestamp timestamp_ntz")
    r = oncology.oncology_first_clinic(refs, clinic).collect()[0]
    assert r.first_clinic_date == T(2024, 5, 20, 10)


def _typed(spark, rows):
    schema = ("activity_instance_id string, machine string, appt_start timestamp_ntz, appt_end timestamp_ntz, "
              "activity_name string, r_number string, appointment_status string")
    return capacity.machine_appointments_typed(spark.createDataFrame(rows, schema))


def _day(start_close, extra=()):
    d = "2024-06-03 "
    rows = [("w", "M1", ts(d + "07:30"), ts(d + "08:00"), "Warm up", "ZZZZQA01", "Open"),
            ("c", "M1", ts(d + start_close), ts(d + "18:00"), "Machine Closed", None, "Open")]
    return rows + list(extra)


def test_short_day_dropped(spark):
    for close, kept in [("09:00", 0), ("09:01", 1)]:
        w = capacity.machine_capacity_window(_typed(spark, _day(close)))
        assert w.count() == kept


def test_utilisation_bands_and_idle_day(spark):
    got = []
    for demand in (300, 360, 400, 401):
        d = "2024-06-03 "
        extra = [("p", "M1", ts(d + "08:00"), ts(d + "08:00") + dt.timedelta(minutes=demand), "Treat", "R1", "Open"),
                 ("l", "M1", ts(d + "09:00"), ts(d + "10:20"), "Catch up", None, "Open")]
        typed = _typed(spark, _day("16:00", extra))
        r = capacity.machine_capacity(typed, capacity.machine_capacity_window(typed)).collect()[0]
        got.append((r.utilisation_pct, r.capacity_status))
    assert got == [(75.0, "OK"), (90.0, "Moderate"), (100.0, "High Pressure"), (100.3, "Over Capacity")]
    typed = _typed(spark, _day("16:00"))
    r = capacity.machine_capacity(typed, capacity.machine_capacity_window(typed)).collect()[0]
    assert (r.demand_minutes, r.utilisation_pct, r.capacity_status) == (None, None, "OK")


def test_diagnosis_groups(spark):
    ranges = spark.createDataFrame(
        [("Breast", "C50", "C50", 2), ("Pancreas", "C25", "C25", 1), ("Other malignant", "C00", "C97", 9),
         ("Breast (DCIS)", "D05", "D05", 1)],
        "tumour_group string, code_start string, code_end string, priority int")
    refs = spark.createDataFrame(
        [(f"R{i}", "900", T(2024, 1, i + 1), "Dr A", c) for i, c in
         enumerate(["c50.9", "C25.0", "D05.1", "C63.2", "Z51", None])],
        "r_number string, nhs_number string, rt_referral_date timestamp_ntz, oncologist string, diagnosis_icd10 string")
    out = radiotherapy.tumour_group_lookup(radiotherapy.rt_episodes(refs), ranges)
    got = {r.diagnosis_icd10: r.tumour_group for r in out.collect()}
    assert got == {"c50.9": "Breast", "C25.0": "Pancreas", "D05.1": "Breast (DCIS)", "C63.2": "Other malignant",
                   "Z51": "Unmapped", None: "Missing ICD"}


def test_superseded_oncology_fact(spark):
    """One made-up referral per rule in which the superseded fact differs; the day is 2024-06-01."""
    rows = [
        # r_number, source, no_opa, booking, clinic
        ("duplicate", "GP", "Duplicate", None, None),
        ("waiting", "GP", " ", None, None),
        ("no source", None, None, None, None),
        ("external", "SRH", None, None, None),
        ("marked", "GP", "Inpatient", "2024-05-02 09:00", "2024-05-02 08:00"),
        ("external seen", "SRH", None, "2024-05-01 09:00", "2024-05-20 09:00"),
        ("marked future", "GP", "Inpatient", "2024-05-02 00:00", "2024-06-10 08:00"),
        ("future", "GP", None, "2024-05-03 09:00", "2024-06-10 08:00"),
        ("late future", "GP", None, "2024-05-03 09:00", "2024-09-10 08:00"),
    ]
    cols = {"r_number": 0, "referral_source": 1, "no_opa": 2}
    first = spark.createDataFrame(
        [(*(r[i] for i in cols.values()), ts("2024-05-01 09:00"), None, *(ts(t) if t else None for t in r[3:])) for r in rows],
        ", ".join(f"{c} string" for c in cols)
        + ", referral_date timestamp_ntz, date_received timestamp_ntz, first_booking_date timestamp_ntz, first_clinic_date timestamp_ntz",
    )
    names = ["patient_group", "patient_group_sort", "active_referral_flag", "completed_operational_clinic_flag",
             "last_30_day_booking_flag", "last_30_day_clinic_flag", "wait_days_for_chart", "future_booked_wait_days"]
    out = oncology.oncology_pathway_legacy(first, AS_OF, T(2024, 6, 1))
    assert {r.r_number: tuple(r[n] for n in names) for r in out.collect()} == {
        "waiting": ("Waiting", 1, 1, 0, 0, 0, 31, None),
        "no source": ("Waiting", 1, 0, 0, 0, 0, 31, None),
        "external": ("External Provider", 1, 0, 0, 0, 0, 31, None),
        "marked": ("Historic", 4, 0, 0, 1, 1, 1, None),
        "external seen": ("Historic", 4, 0, 1, 0, 1, 19, None),
        "marked future": ("Future Booked", 2, 0, 0, 0, 1, 39, None),
        "future": ("Future Booked", 2, 0, 0, 1, 1, 39, 40),
        "late future": ("Deferred Follow-up", 3, 0, 0, 1, 1, 131, None),
    }
