"""Keyed deduplication: one row per key chosen by a total order.

:func:`first_per_key` is a grouped ``min`` over a struct whose leading fields
encode the order.  Spark runs it as a partial aggregation on the map side followed
by a final one after the shuffle, so a key that holds a large share of all rows
is reduced to one row per input partition before it moves.  :func:`first_row` and
:func:`keep_latest` find whole wide rows by a sort, without a struct copy of each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T



@dataclass(frozen=True)
class Order:
    """One sort term: a column, its direction and where its NULLs go."""

    column: str
    descending: bool = False
    nulls_first: bool = False


def asc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, False, nulls_first)


def desc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, True, nulls_first)


def _reversed(c: Column, dtype: T.DataType) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return F.datediff(F.lit("1970-01-01").cast("date"), c)
    if isinstance(dtype, T.BooleanType):
        return ~c
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"cannot order {dtype.simpleString()} descending in a struct")


def order_fields(df: DataFrame, order: Sequence[Order]) -> list[Column]:
    """Struct fields whose ascending struct order is ``order``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, term in enumerate(order):
        c = F.col(term.column)
        null_rank = c.isNotNull() if term.nulls_first else c.isNull()
        value = _reversed(c, types[term.column]) if term.descending else c
        fields += [null_rank.alias(f"__o{i}n"), value.alias(f"__o{i}v")]
    return fields


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The first row of each key group under ``order``.

    Remaining ties are broken by the payload columns in their given order, so
    the choice does not depend on partitioning.  NULL keys form a group of
    their own.  ``columns`` defaults to every column of ``df``.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = [F.col(c).alias(f"__p{i}") for i, c in enumerate(columns)]
    winner = F.min(F.struct(*order_fields(df, order), *payload)).alias("__w")
    out = df.groupBy(*keys).agg(winner)
    return out.select(
        *keys, *[F.col("__w").getField(f"__p{i}").alias(c) for i, c in enumerate(columns)]
    )


def first_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Each key group's first row in the given order, with all its columns.

    Rows that are dealt by some of ``keys`` already are only sorted; others are
    reduced to one row per key and input partition before they move.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__place", place).filter("__place = 1").drop("__place")


def keep_latest(
    df: DataFrame, keys: Sequence[str], ts: str, tie_columns: Sequence[str]
) -> DataFrame:
    """Per key, the row with the latest ``ts``, a NULL ``ts`` beating any value.

    Further ties go to the row first in ascending order of ``tie_columns``,
    NULLs last.
    """
    return first_row(df, keys, [F.desc_nulls_first(ts)] + [F.asc_nulls_last(c) for c in tie_columns])
