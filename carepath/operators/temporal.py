"""Temporal joins between keyed spans and keyed events.

Aggregates over spans are an inner equi-join on the entity key with a range
residual, followed by a grouped aggregate per span; the result is joined back to
the spans so that every span keeps exactly one row.  The inner join lets
adaptive execution split a hot key's partition across tasks (skew join), and
the aggregate runs partially on the map side before its shuffle.  Nothing is
collected per key, and no span is paired with events of another key.

As-of matches pair nothing: both sides are sorted once, and the last match is
carried along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.operators.dedup import Order, first_per_key


def episodes(df: DataFrame, partition: str, ts: str, tie: str, next_col: str) -> DataFrame:
    """Adds ``next_col``: the ``ts`` of the following row of the same partition.

    Rows are ordered by ``ts`` then ``tie``, NULLs last; the last row of a
    partition gets NULL, so its span is open.

    Rows without a value in ``partition`` form one partition, which may hold a
    large share of all rows.  It is cut by day: the last row of a day is followed
    by the first one of the next day that has any.
    """
    order = F.col(ts).asc_nulls_last(), F.col(tie).asc_nulls_last()
    following = F.lead(ts).over(Window.partitionBy(partition).orderBy(*order))
    known = df.filter(F.col(partition).isNotNull()).withColumn(next_col, following)
    missing = df.filter(F.col(partition).isNull()).withColumn("__day", F.col(ts).cast("date"))
    # One row per day; rows without a time are the last ones and lead to nothing.
    days = missing.groupBy("__day").agg(F.min(ts).alias("__first"))
    next_day = F.lead("__first").over(Window.orderBy(F.col("__day").asc_nulls_last()))
    days = days.select(F.col("__day").alias("__of"), next_day.alias("__next"))
    within = F.lead(ts).over(Window.partitionBy("__day").orderBy(*order))
    missing = missing.withColumn(next_col, within).join(days, F.col("__day") == F.col("__of"), "left")
    missing = missing.withColumn(next_col, F.coalesce(next_col, "__next"))
    return known.unionByName(missing.select(*known.columns))


def in_span(ts: Column, start: Column, end: Column, lookback=None) -> Column:
    """``start - lookback <= ts < end``; a NULL end leaves the span open."""
    lo = start if lookback is None else start - lookback
    return (ts >= lo) & (end.isNull() | (ts < end))


def aggregate_in_spans(
    spans: DataFrame,
    span_key: Sequence[str],
    events: DataFrame,
    on: Sequence[str],
    condition: Column,
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregates of the events matching each span; one row per span.

    ``condition`` may refer to span and event columns by name; span columns
    other than the key should not clash with event columns.  Spans without a
    match get NULL aggregates.
    """
    matched = spans.select(*span_key, *[c for c in spans.columns if c not in span_key]).join(
        events, list(on), "inner"
    ).filter(condition)
    agg = matched.groupBy(*span_key).agg(*aggs)
    return spans.join(agg, list(span_key), "left")


def asof_match(
    left: DataFrame,
    left_time: str,
    right: DataFrame,
    right_time: str,
    on: str,
    order: Sequence[Order],
    payload: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Adds to every left row the ``payload`` of the nearest right row of its key.

    That is the latest right row at or before the left time, or, with ``forward``,
    the earliest at or after it.  Right rows of one time are reduced to the first
    one under ``order`` beforehand.  Then both sides are sorted together and each
    left row takes the right row seen last, so a key with many rows on both sides
    costs a sort, not their product.  Rows without a key or time match nothing.
    """
    usable = right.filter(F.col(on).isNotNull() & F.col(right_time).isNotNull())
    best = first_per_key(usable, [on, right_time], order, payload)
    match = F.struct(*[F.col(c) for c in payload]).alias("__match")
    rights = best.select(on, F.col(right_time).alias("__time"), F.lit(0).alias("__side"), match)
    keyed = F.col(on).isNotNull() & F.col(left_time).isNotNull()
    lefts = left.filter(keyed).withColumns({"__time": F.col(left_time), "__side": F.lit(1)})
    time = F.desc("__time") if forward else F.asc("__time")
    so_far = Window.partitionBy(on).orderBy(time, "__side").rowsBetween(Window.unboundedPreceding, 0)
    stacked = lefts.unionByName(rights, allowMissingColumns=True)
    matched = stacked.withColumn("__match", F.last("__match", ignorenulls=True).over(so_far)).filter("__side = 1")
    unmatched = left.filter(~keyed).withColumn("__match", F.lit(None).cast(rights.schema["__match"].dataType))
    rows = matched.select(*left.columns, "__match").unionByName(unmatched)
    return rows.select(*left.columns, *[F.col(f"__match.{c}").alias(c) for c in payload])


#: Ranges that are compared within a row; more are joined.
MAX_RANGES = 1000


def range_value(df: DataFrame, code: str, ranges: DataFrame, value: str, rank: str) -> DataFrame:
    """Adds ``value``, that of the range containing ``code`` which is first by ``rank``, then by the value.

    ``ranges`` has ``code_start`` and ``code_end``, both inclusive.  A table of up to
    :data:`MAX_RANGES` rows becomes part of the expression, so no row is shuffled.
    """
    rows = ranges.select("code_start", "code_end", rank, value).limit(MAX_RANGES + 1).collect()
    if len(rows) > MAX_RANGES:
        best = range_lookup(df, code, ranges, value, [Order(rank), Order(value)])
        return df.join(best, code, "left")
    if not rows:
        return df.withColumn(value, F.lit(None).cast(ranges.schema[value].dataType))
    fields = ("code_start", "code_end", rank, value)
    known = F.array(*[F.struct(*[F.lit(r[c]).alias(c) for c in fields]) for r in rows])
    inside = F.filter(known, lambda r: (F.col(code) >= r["code_start"]) & (F.col(code) <= r["code_end"]))
    best = F.array_min(F.transform(inside, lambda r: F.struct(r[rank].alias(rank), r[value].alias(value))))
    return df.withColumn(value, best[value])


def range_lookup(
    codes: DataFrame, code: str, ranges: DataFrame, value: str, order: Sequence[Order]
) -> DataFrame:
    """Per distinct code, the ``value`` of the best range containing it.

    The ranges are compared only with the distinct codes, so the non-equi join
    costs distinct codes times ranges.
    """
    distinct = codes.select(code).filter(F.col(code).isNotNull()).distinct()
    hits = distinct.join(
        ranges,
        (F.col(code) >= F.col("code_start")) & (F.col(code) <= F.col("code_end")),
        "inner",
    )
    return first_per_key(hits, [code], order, [value])
