"""The one-pass replay equals applying reports one at a time, and loads resume."""

import pytest
from pyspark.sql import functions as F

from carepath.plans import feeds
from carepath.sources.state import VersionedTable
from carepath.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("spec", [feeds.ECAD, feeds.TREATMENT],
                         ids=lambda s: s.name)
def test_one_pass_equals_report_by_report(spark, tmp_path, spec):
    raw = read_table(spark, data_dir("odd"), spec.table)
    dates = [r[0] for r in raw.select("extract_date").distinct().orderBy("extract_date").collect()]
    whole = feeds.load_feed(spark, spec, raw, VersionedTable(spark, str(tmp_path / "whole"))).state
    step_store = VersionedTable(spark, str(tmp_path / "steps"))
    for d in dates:
        state = feeds.load_feed(spark, spec, raw.filter(F.col("extract_date") <= F.lit(d)), step_store).state
    assert rows_of_spark(whole) == rows_of_spark(state)
    audit = [r.state_rows for r in step_store.read_side_table("_audit").orderBy("extract_date").collect()]
    assert audit[-1] == state.count()


def test_rerun_applies_nothing_twice(spark, tmp_path):
    spec = feeds.TREATMENT
    raw = read_table(spark, data_dir("sf0.001"), spec.table)
    store = VersionedTable(spark, str(tmp_path / "t"))
    first = feeds.load_feed(spark, spec, raw, store)
    again = feeds.load_feed(spark, spec, raw, store)
    assert again.applied == [] and rows_of_spark(first.state) == rows_of_spark(again.state)


def test_repeated_key_stops_the_load(spark, tmp_path):
    spec = feeds.CT
    raw = read_table(spark, data_dir("sf0.001"), spec.table)
    last = raw.agg(F.max("extract_date")).collect()[0][0]
    dup = raw.filter(F.col("extract_date") == F.lit(last)).limit(1)
    store = VersionedTable(spark, str(tmp_path / "ct"))
    with pytest.raises(feeds.LoadError):
        feeds.load_feed(spark, spec, raw.unionByName(dup), store)
    assert store.head()[0] < last
