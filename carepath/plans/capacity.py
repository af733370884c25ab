"""Treatment machine capacity: typed slots, daily working windows and the
capacity fact with demand, lost time, utilisation and pressure status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.config import DEFAULT_RULES, Rules
from carepath.functions.dates import duration_minutes
from carepath.functions.rules import classify, safe_percent
from carepath.operators.dedup import first_row

SLOT = ["machine", "appt_date", "appt_start", "appt_end"]


def machine_appointments_typed(machine_state: DataFrame) -> DataFrame:
    """Adds the slot date, its length in minutes and its appointment type."""
    return machine_state.select(
        "activity_instance_id",
        "machine",
        F.col("appt_start").cast("date").alias("appt_date"),
        "appt_start",
        "appt_end",
        "r_number",
        "activity_name",
        duration_minutes(F.col("appt_start"), F.col("appt_end")).alias("duration_minutes"),
        classify(
            [
                (F.col("activity_name").ilike("%closed%"), "CLOSE"),
                (F.col("appointment_status").ilike("%cancelled%"), "CANCELLED"),
                (F.col("r_number").isNull(), "CATCHUP"),
            ],
            "PATIENT",
        ).alias("appt_type"),
    )


def machine_capacity_window(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per machine-day: from the end of the first warm-up block to the start
    of the first closing block, kept when longer than the minimum."""
    days = typed.filter(F.col("appt_date").isNotNull()).groupBy("machine", "appt_date").agg(
        F.min(F.when(F.col("r_number").startswith(rules.capacity_marker_prefix), F.col("appt_end")))
        .alias("capacity_start"),
        F.min(F.when(F.col("activity_name").ilike("%closed%"), F.col("appt_start"))).alias("capacity_end"),
    )
    minutes = duration_minutes(F.col("capacity_start"), F.col("capacity_end"))
    return days.filter(
        F.col("capacity_start").isNotNull()
        & F.col("capacity_end").isNotNull()
        & (minutes > F.lit(rules.min_window_minutes))
    ).select("machine", "appt_date", "capacity_start", "capacity_end", minutes.alias("capacity_minutes"))


def machine_capacity(typed: DataFrame, windows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Demand and lost minutes of the slots starting inside each window."""
    # A machine's day stays together from here on, so its slots move once.
    slots = typed.filter(F.col("appt_date").isNotNull()).select(*SLOT, "activity_instance_id", "appt_type", "duration_minutes")
    t = F.col("appt_type")
    order = [t != "PATIENT", F.asc_nulls_last("activity_instance_id"), t, F.col("duration_minutes")]
    kept = first_row(slots.repartition("machine", "appt_date"), SLOT, order).select(
        F.col("machine").alias("__machine"), F.col("appt_date").alias("__date"), "appt_start", "appt_type", "duration_minutes"
    )
    inside = (F.col("capacity_start") <= F.col("appt_start")) & (F.col("appt_start") < F.col("capacity_end"))
    matched = windows.join(kept, (F.col("machine") == F.col("__machine")) & (F.col("appt_date") == F.col("__date")) & inside, "left")
    out = matched.groupBy("machine", "appt_date", "capacity_start", "capacity_end", "capacity_minutes").agg(
        F.sum(F.when(t == "PATIENT", F.col("duration_minutes"))).alias("demand_minutes"),
        F.sum(F.when(t.isin("CATCHUP", "CANCELLED"), F.col("duration_minutes"))).alias("lost_minutes"),
    )
    demand = F.col("demand_minutes")
    lost = F.coalesce(F.col("lost_minutes"), F.lit(0.0))
    net = F.col("capacity_minutes") - lost
    return out.select(
        "machine",
        "appt_date",
        "capacity_start",
        "capacity_end",
        "capacity_minutes",
        lost.alias("lost_minutes"),
        net.alias("net_capacity_minutes"),
        demand.alias("demand_minutes"),
        safe_percent(demand, net).alias("utilisation_pct"),
        (demand - net).alias("variance_minutes"),
        classify(
            [
                (demand > net, "Over Capacity"),
                (demand > net * rules.high_pressure_ratio, "High Pressure"),
                (demand > net * rules.moderate_ratio, "Moderate"),
            ],
            "OK",
        ).alias("capacity_status"),
    )


def machine_free_time(typed: DataFrame, windows: DataFrame) -> DataFrame:
    """Every stretch inside a machine's working window in which it has no patient or catch-up slot.

    A slot takes its machine from start to end, also past midnight; slots may overlap or repeat.
    Cancelled and closed slots, and those that don't end after their start, take nothing.
    Windows that begin on another day than their own are left out.
    """
    key = ["machine", "appt_date"]
    windows = windows.filter(F.col("machine").isNotNull() & (F.col("capacity_start").cast("date") == F.col("appt_date")))
    taken = typed.filter(F.col("appt_type").isin("PATIENT", "CATCHUP") & (F.col("appt_end") > F.col("appt_start")))
    days = F.sequence(F.col("appt_start").cast("date"), F.col("appt_end").cast("date"))
    taken = taken.select("machine", "appt_start", "appt_end", F.explode(days).alias("appt_date"))
    taken = taken.repartition(*key).groupBy(*key, "appt_start").agg(F.max("appt_end").alias("appt_end"))
    # The window's end closes its last stretch.
    closing = windows.select("*", F.col("capacity_end").alias("appt_start"), F.col("capacity_end").alias("appt_end"))
    slots = windows.join(taken, key).unionByName(closing)
    before = Window.partitionBy(*key).orderBy("appt_start", "appt_end").rowsBetween(Window.unboundedPreceding, -1)
    free = slots.select(
        *key,
        F.greatest("capacity_start", F.max("appt_end").over(before)).alias("free_from"),
        F.least("capacity_end", "appt_start").alias("free_to"),
    ).filter("free_from < free_to")
    return free.withColumn("free_minutes", duration_minutes(F.col("free_from"), F.col("free_to")))
