"""Temporal operators against plain versions, with keys that hold most of the rows."""

import random

import pytest

from carepath.operators import temporal
from carepath.operators.dedup import asc
from carepath.operators.temporal import asof_match, episodes, range_value


def hot_rows(seed, count):
    """Made-up rows: most have one key, some have none, and times repeat or are missing."""
    draw = random.Random(seed)
    return [(i, draw.choice(["hot"] * 6 + ["a", "b", None]), draw.choice([None, *range(60)])) for i in range(count)]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_match_equals_all_pairs(spark, forward):
    left, right = hot_rows(1, 300), hot_rows(2, 300)
    found = asof_match(
        spark.createDataFrame(left, "id int, key string, at int").repartition(3), "at",
        spark.createDataFrame(right, "other int, key string, seen int").repartition(3), "seen", "key", [asc("other")], ["other", "seen"], forward,
    )

    def nearest(key, at):
        fits = [(abs(s - at), o, s) for o, k, s in right if None not in (key, at, s) and k == key and (s >= at if forward else s <= at)]
        return min(fits)[1:] if fits else (None, None)

    assert {tuple(r) for r in found.collect()} == {(*row, *nearest(*row[1:])) for row in left} and found.count() == len(left)


def test_episodes_when_most_rows_have_no_key(spark):
    rows = [(i, None if key == "hot" else key, at) for i, key, at in hot_rows(3, 400)]
    # An hour's step, so that days hold many rows and some none.
    table = spark.createDataFrame(rows, "id int, key string, hours int").selectExpr("id", "key", "timestamp_ntz'2024-01-01' + make_dt_interval(0, hours * 3) AS at")
    found = {r.id: r.next for r in episodes(table.repartition(4), "key", "at", "id", "next").collect()}
    plain = {r.id: (r.key, r["at"]) for r in table.collect()}
    want = {}
    for key in {k for k, _ in plain.values()}:
        own = sorted((at is None, at, i) if at else (True, 0, i) for i, (k, at) in plain.items() if k == key)
        want |= {i: (after[1] if not after[0] else None) for (*_, i), after in zip(own, [*own[1:], (True, None, None)])}
    assert found == want


@pytest.mark.parametrize("most", [1000, 2])
def test_range_value_prefers_the_lower_rank(spark, monkeypatch, most):
    monkeypatch.setattr(temporal, "MAX_RANGES", most)
    ranges = spark.createDataFrame([("A00", "C99", 2, "wide"), ("C10", "C20", 1, "narrow"), ("C15", "C15", 1, "first")], "code_start string, code_end string, rank int, name string")
    codes = spark.createDataFrame([("C15",), ("C11",), ("B00",), ("D00",), (None,)], "code string")
    assert {tuple(r) for r in range_value(codes, "code", ranges, "name", "rank").collect()} == {("C15", "first"), ("C11", "narrow"), ("B00", "wide"), ("D00", None), (None, None)}
