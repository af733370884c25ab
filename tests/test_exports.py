"""Raw export files taken into states, compared with plain CSV reading and reference SQL."""

import csv
import datetime as dt
import re
import uuid

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carepath.config import NULL_TOKENS
from carepath.plans import jobs
from carepath.plans.exports import MERGED, ExportLoad
from carepath.plans.feeds import LoadError
from carepath.sources.extracts import EXPORTS, normalize_header
from carepath.sources.state import checkpoint_root
from carepath.sources.tables import read_table
from tests.compare import diff
from tests.conftest import data_dir

TABLES = {"referral": "referral_extract", **{feed: spec.table for feed, spec in MERGED.items()}}
LOADS = {
    "referral": "load_rt_referral", "booking": "load_booking", "ecad": "load_ecad", "ct": "load_ct",
    "treatment": "load_treatment", "machine": "load_machine_appointment", "intake": "load_oncology_intake",
}


def plain_time(text):
    for form in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%d/%m/%Y %H:%M", "%d/%m/%Y"):
        try:
            return dt.datetime.strptime(text or "", form)
        except ValueError:
            continue
    return None


def plain_records(tables):
    """Per feed, the records of all files as dictionaries by staging name."""
    lines = duckdb.sql(f"SELECT feed, file_id, file_time, line_no, line FROM '{tables}/raw_exports.parquet' ORDER BY file_id, line_no").fetchall()
    headers, found = {}, {}
    for feed, file_id, landed, number, line in lines:
        cells = next(csv.reader([line]))
        if number == 1:
            spec = EXPORTS[TABLES[feed]] if feed in TABLES else None
            names = [normalize_header(c, spec.map_dash if spec else False) for c in cells]
            headers[file_id] = [spec.renames.get(n, n) if spec else n for n in names]
        else:
            found.setdefault(feed, []).append({"extract_date": landed.date(), **dict(zip(headers[file_id], cells))})
    return found


def unread(row, feed):
    """Date cells of a record that hold something else than a date of the feed's kind."""
    count = 0
    for name, value in row.items():
        if feed.startswith("clinic"):
            rule = (lambda v: re.fullmatch(r"\d\d/\d\d/\d{4}( \d\d:\d\d)?", v) and plain_time(v)) if name in ("booking_date", "appointment_date") else None
        elif feed == "intake" and name in MERGED["intake"].strict_dates:
            rule = lambda v: re.fullmatch(r"\d{4}-\d\d?-\d\d?", v) and plain_time(v)
        else:
            rule = plain_time if dict(EXPORTS[TABLES[feed]].columns).get(name) == "timestamp_ntz" else None
        count += bool(rule and value not in NULL_TOKENS and not rule(value))
    return count


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(spark, request):
    tables = data_dir(request.param)
    root = f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"
    load = ExportLoad(jobs.warehouse(spark, tables, root=root), read_table(spark, tables, "raw_exports"), dt.date(2025, 1, 1))
    return load, load.run().collect(), plain_records(tables)


def test_counts_of_every_feed(loaded):
    load, summary, plain = loaded
    assert {r["feed"] for r in summary} == set(plain)
    for r in summary:
        rows = plain[r["feed"]]
        keyed = r["feed"] in MERGED and MERGED[r["feed"]].clean_keys
        rejected = sum(row["activity_instance_id"].strip() in NULL_TOKENS for row in rows) if keyed else 0
        want = (len({row["extract_date"] for row in rows}), len(rows), sum(unread(row, r["feed"]) for row in rows))
        assert (r["reports"], r["records"], r["unreadable_dates"]) == want, r["feed"]
        assert r["rejected_keys"] == rejected, r["feed"]
        if r["feed"] in ("clinic_workbook", "clinic_csv"):
            assert r["state_rows"] == len(rows)


def test_a_second_run_changes_nothing(loaded):
    load, summary, _ = loaded
    heads = {feed: load.store(feed).head() for feed in LOADS}
    assert sorted(load.run().collect()) == sorted(summary)
    assert {feed: load.store(feed).head() for feed in LOADS} == heads


def test_a_report_waits_until_its_day_is_over(spark):
    tables = data_dir("sf0.001")
    lines = read_table(spark, tables, "raw_exports").filter(F.col("feed").isin("ct", "clinic_csv"))
    root = f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"
    wh = jobs.warehouse(spark, tables, root=root)
    last = lines.agg(F.max(F.to_date("file_time"))).first()[0]
    early = {r["feed"]: r["reports"] for r in ExportLoad(wh, lines, last).run().collect()}
    later = {r["feed"]: r["reports"] for r in ExportLoad(wh, lines, last + dt.timedelta(days=1)).run().collect()}
    assert early == {"ct": 2, "clinic_csv": 2} and later == {"ct": 3, "clinic_csv": 3}


def test_a_repeated_key_stops_the_load(spark):
    # A made-up export with one activity twice on its second day.
    rows = [(day, "ct", f"RT_CT_{day}.csv", "", dt.datetime(2024, 12, day, 5), number, line)
            for day, keys in ((1, "ab"), (2, "cc")) for number, line in enumerate(["CTRActivityInstanceSer,R Number", *(f"{k},R1" for k in keys)], 1)]
    lines = spark.createDataFrame(rows, "file_id long, feed string, file_name string, sheet string, file_time timestamp_ntz, line_no long, line string")
    root = f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"
    load = ExportLoad(jobs.warehouse(spark, data_dir("sf0.001"), root=root), lines, dt.date(2025, 1, 1))
    with pytest.raises(LoadError, match="2024-12-02"):
        load.run()
    assert load.store("ct").read().count() == 2 and list(load.store("ct").applied()) == [dt.date(2024, 12, 1)]
