"""Tagged union and surrogate keys."""

import csv

from carepath.operators.relational import surrogate_key, tagged_union
from carepath.sources.extracts import read_csv_export


def test_tagged_union_fills_missing_columns(spark):
    a = spark.createDataFrame([("P1", "x")], "pas_number string, booking_date string")
    b = spark.createDataFrame([("P2", "y")], "pas_number string, appointment_date string")
    out = tagged_union({"Booking": a, "Appointment": b}).orderBy("pas_number").collect()
    assert [(r.pas_number, r.record_source, r.booking_date, r.appointment_date) for r in out] == [
        ("P1", "Booking", "x", None), ("P2", "Appointment", None, "y")]


def test_surrogate_key_prefers_id_then_row_position(spark, tmp_path):
    # Made-up list items for the test.
    for name, rows in {"a.csv": [["n"], ["first"], ["second"]], "b.csv": [["n"], ["only"]]}.items():
        with open(tmp_path / name, "w", newline="") as fh:
            csv.writer(fh).writerows(rows)
    df = surrogate_key(read_csv_export(spark, str(tmp_path)))
    assert sorted((r.n, r.source_id) for r in df.collect()) == [("first", 0), ("only", 0), ("second", 1)]
    with_id = spark.createDataFrame([("7", "x")], "id string, n string")
    assert surrogate_key(with_id).columns == ["source_id", "n"]
