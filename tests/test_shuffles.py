"""Large tables are dealt to tasks once, in shares of a bounded size."""

import datetime as dt
import re

from pyspark.sql import functions as F

from carepath.functions.text import clean_key
from carepath.operators import quality, relational
from carepath.operators.merge import replay_upsert
from carepath.plans import capacity, feeds

DAY = dt.date(2025, 1, 1)


def _shuffles(df) -> int:
    return len(re.findall(r"Exchange hashpartitioning", df._jdf.queryExecution().executedPlan().toString()))


def _machine_reports(spark):
    rows = [(str(i % 7), "LA1", dt.datetime(2025, 1, 1, 8 + i % 9), dt.datetime(2025, 1, 1, 9 + i % 9), "Treatment", "R1", "Open", DAY) for i in range(20)]
    names = "activity_instance_id string, machine string, appt_start timestamp_ntz, appt_end timestamp_ntz, activity_name string, r_number string, appointment_status string, extract_date date"
    return spark.createDataFrame(rows, names)


def test_a_load_moves_its_rows_once(spark):
    spec = feeds.MACHINE
    reports = feeds.guard_unique(feeds.prepare_reports(_machine_reports(spark), spec, 3), spec.key)
    replay = replay_upsert(spark, reports, spec.key, spec.columns, spec.update_columns, [DAY])
    assert _shuffles(replay.state) == 1
    assert replay.state.count() == 7


def test_white_space_around_a_key(spark):
    keys = ["\t a b　\n", " \x85", "\x1fc\xa0", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r[0] for r in df.select(clean_key(F.col("k"))).collect()] == ["a b", "", "\x1fc", None]


def test_machine_days_move_once(spark):
    typed = capacity.machine_appointments_typed(_machine_reports(spark).drop("extract_date"))
    windows = capacity.machine_capacity_window(typed).localCheckpoint()
    # Windows and slots meet by machine and day; free time also needs the end of each window.
    assert _shuffles(capacity.machine_capacity(typed, windows)) == 2
    assert _shuffles(capacity.machine_free_time(typed, windows)) == 3


def test_counts_of_many_keys_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 2)
    rows = quality.keyed_rows({"machine_extract": _machine_reports(spark)})
    counts = quality.key_counts(rows)
    assert counts.rdd.getNumPartitions() == 10
    assert [r.row_count for r in quality.top_keys(rows).orderBy("rank").collect()] == [3, 3, 3, 3, 3]
