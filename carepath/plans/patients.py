"""Patients across feeds: which identifiers belong to one person, and what happened to them when."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.dates import calendar_days
from carepath.functions.text import blank_to_null, null_tokens_to_null
from carepath.operators.components import connected_components

ID_TYPES = ("nhs_number", "pas_number", "r_number")


def _identifiers(table: DataFrame) -> list[Column]:
    """Each identifier of a row as 'type:value', NULL where it has none."""

    def identifier(name: str) -> Column:
        if name not in table.columns:
            return F.lit(None).cast("string").alias(name)
        value = blank_to_null(F.regexp_replace(null_tokens_to_null(F.col(name)), r"(?U)\s", ""))
        return F.concat(F.lit(f"{name}:"), value).alias(name)

    return [identifier(n) for n in ID_TYPES]


def patient_index(tables: Iterable[DataFrame]) -> DataFrame:
    """One row per identifier found in ``tables``, with the patient it belongs to.

    Identifiers of one row belong to one patient, and so do all that a chain of
    rows connects.  Missing-value tokens are no identifiers; white space in them
    doesn't count.  ``patient_id`` is the patient's smallest 'type:value', and
    ``same_type_ids`` counts the patient's identifiers of the row's type: two or
    more point to a mistyped number or to two people merged into one.
    """

    # Most rows repeat the identifiers of a patient seen before.
    rows = reduce(DataFrame.union, (t.select(*_identifiers(t)) for t in tables)).distinct()
    links = rows.select(F.coalesce(*ID_TYPES).alias("a"), F.explode(F.array_compact(F.array(*ID_TYPES))).alias("b")).distinct().checkpoint()
    patients = connected_components(links)
    found = links.select(F.col("b").alias("node")).distinct().join(patients, "node", "left")
    found = found.select(
        F.substring_index("node", ":", 1).alias("id_type"),
        F.expr("substring(node, locate(':', node) + 1)").alias("id_value"),
        F.coalesce("component", "node").alias("patient_id"),
    )
    sizes = found.groupBy("patient_id", "id_type").agg(F.count(F.lit(1)).alias("same_type_ids"))
    return found.join(sizes, ["patient_id", "id_type"]).select("id_type", "id_value", "patient_id", "same_type_ids")


def patient_timeline(events: Iterable[tuple[str, DataFrame, str]], index: DataFrame) -> DataFrame:
    """The dated events of each patient in order, with the days since the time before.

    ``events`` gives an event type, rows that have identifiers, and the column with their time;
    ``index`` is that of :func:`patient_index`.  Events of one type and time count once per
    patient.  Rows without a time or any identifier are left out.
    """
    rows = reduce(DataFrame.union, (
        t.select(F.coalesce(*_identifiers(t)).alias("node"), F.col(time).alias("event_time"), F.lit(kind).alias("event_type")) for kind, t, time in events
    ))
    known = index.select(F.concat("id_type", F.lit(":"), "id_value").alias("node"), "patient_id")
    found = rows.dropna().distinct().join(known, "node")
    times = found.groupBy("patient_id", "event_time").agg(F.collect_set("event_type").alias("types"))
    before = F.lag("event_time").over(Window.partitionBy("patient_id").orderBy("event_time"))
    times = times.withColumn("days_since_previous", calendar_days(before, F.col("event_time")))
    return times.select("patient_id", "event_time", F.explode("types").alias("event_type"), "days_since_previous")
