"""Loads and facts across runs, and values worked out by hand."""

import uuid

import pytest
from pyspark.sql import functions as F

from carepath.functions.rules import safe_percent
from carepath.operators.quality import newest_report
from carepath.plans import jobs
from carepath.plans.feeds import BOOKING, TREATMENT, LoadError, load_feed
from carepath.sources.extracts import newest_file, read_csv_export
from carepath.sources.state import AppendOnlyTable, VersionedTable, checkpoint_root
from carepath.sources.tables import read_table
from carepath.streaming.clinic import run_clinic_stream
from tests.conftest import data_dir


def test_percent_is_rounded_once(spark):
    cases = [(501.0, 1001.0, 50.0), (1.0, 2000.0, 0.1), (30.0, 0.0, 3000.0), (-1.0, 2000.0, -0.1), (None, 5.0, None)]
    df = spark.createDataFrame(cases, "n double, d double, want double")
    assert [r[0] for r in df.select(safe_percent(F.col("n"), F.col("d"))).collect()] == [c[2] for c in cases]


def test_a_feed_without_reports_fails_even_when_only_counted(spark):
    with pytest.raises(Exception, match="has no report"):
        newest_report({"x": spark.createDataFrame([], "extract_date date")}).count()


def test_a_later_run_applies_new_reports_only(spark):
    raw = read_table(spark, data_dir("sf0.001"), "treatment_extract")
    last = raw.agg(F.max("extract_date")).first()[0]
    root = f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"
    before = load_feed(spark, TREATMENT, raw.filter(F.col("extract_date") < F.lit(last)), VersionedTable(spark, f"{root}/a"))
    after = load_feed(spark, TREATMENT, raw, VersionedTable(spark, f"{root}/a"))
    whole = load_feed(spark, TREATMENT, raw, VersionedTable(spark, f"{root}/b"))
    assert len(before.applied) == len(whole.applied) - 1 and after.applied == [last]
    assert after.state.exceptAll(whole.state).isEmpty() and whole.state.exceptAll(after.state).isEmpty()
    assert load_feed(spark, TREATMENT, raw, VersionedTable(spark, f"{root}/a")).applied == []


def test_a_published_fact_replaces_the_one_before(spark):
    root = f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"
    for rows in (3, 5):
        jobs.warehouse(spark, data_dir("sf0.001"), root=root).publish("fact_test", spark.range(rows))
    assert jobs.warehouse(spark, data_dir("sf0.001"), root=root).fact("fact_test").count() == 5


def test_an_export_in_parts_is_read_whole(spark):
    folder = f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"
    spark.range(100).repartition(2).write.option("header", "true").csv(f"{folder}/Things_1.csv")
    assert read_csv_export(spark, newest_file(spark, folder, "Things", ".csv")).count() == 100


def test_late_rows_stop_a_load(spark):
    raw = read_table(spark, data_dir("sf0.001"), "treatment_extract")
    days = [r[0] for r in raw.select("extract_date").distinct().orderBy("extract_date").collect()]
    store = VersionedTable(spark, f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}")
    load_feed(spark, TREATMENT, raw.filter(F.col("extract_date").isin(days[1:3])), store)
    with pytest.raises(LoadError, match=str(days[0])):  # a report older than an applied one
        load_feed(spark, TREATMENT, raw, store)
    more = raw.filter(F.col("extract_date") == F.lit(days[2]))
    with pytest.raises(LoadError, match=str(days[2])):  # more rows of an applied report
        load_feed(spark, TREATMENT, more.unionByName(more), store)
    assert list(store.applied()) == days[1:3]


def test_a_report_with_bad_keys_only_is_audited(spark):
    raw = read_table(spark, data_dir("sf0.001"), "booking_extract")
    last = raw.agg(F.max("extract_date")).first()[0]
    store = VersionedTable(spark, f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}")
    load_feed(spark, BOOKING, raw.filter(F.col("extract_date") < F.lit(last)), store)
    before = store.read().count()
    unusable = raw.filter(F.col("extract_date") == F.lit(last)).limit(3).withColumn("activity_instance_id", F.lit("None"))
    assert load_feed(spark, BOOKING, unusable, store).applied == []
    row = store.read_side_table("_audit").filter(F.col("extract_date") == F.lit(last)).first()
    assert (row.rows_read, row.rows_kept, row.rows_deleted, row.state_rows) == (3, 0, 0, before) and store.read().count() == before


def three_workbooks(spark):
    """Clinic rows dealt to three made-up workbooks."""
    number = F.pmod(F.hash("surname"), F.lit(3)).cast("string")
    return read_table(spark, data_dir("sf0.001"), "clinic_extract").withColumn("source_file", F.concat(F.lit("clinic_"), number, F.lit(".xlsx")))


def test_consumed_workbooks_are_archived(spark):
    root = f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"
    received = three_workbooks(spark)
    first = received.agg(F.min("source_file")).first()[0]
    history = AppendOnlyTable(spark, f"{root}/history")
    wh = jobs.warehouse(spark, data_dir("sf0.001"), root=root)
    wh.append_clinic_files(received.filter(F.col("source_file") == first), ".xlsx", history)
    assert wh.append_clinic_files(received, ".xlsx", history).count() == received.count()
    assert sorted(history.archive().select(*received.columns).collect(), key=str) == sorted(received.collect(), key=str)


def test_a_stream_leaves_no_workbook_behind(spark):
    root = f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"
    raw = three_workbooks(spark)
    names = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]

    def run(*arrived):
        for name in arrived:
            raw.filter(F.col("source_file") == name).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        return run_clinic_stream(spark, f"{root}/landing", raw.schema, f"{root}/history", f"{root}/checkpoint", f"{root}/archive")

    assert run(*names[:-1]).count() == raw.filter(F.col("source_file") != names[-1]).count()
    assert spark.read.schema(raw.schema).parquet(f"{root}/landing").isEmpty()
    assert run(names[-1]).count() == run().count() == raw.count()
    assert spark.read.schema(raw.schema).parquet(f"{root}/landing").isEmpty()
