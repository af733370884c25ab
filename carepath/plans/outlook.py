"""How the oncology waiting list developed, and the radiotherapy referrals to expect from booked clinics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.config import DEFAULT_RULES, Rules
from carepath.functions.dates import calendar_days, midnight, month_start, week_start
from carepath.functions.text import strip_spaces
from carepath.operators.dedup import asc
from carepath.operators.temporal import asof_match


def oncology_waiting_list(pathway: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Referrals without a clinic yet at the start of each month up to ``as_of``, by speciality.

    Only referrals in operational reporting that stay with this provider count.  One waits
    from the month after it was made up to the month of its clinic, or for good without one.
    Referrals with the same dates are counted together before they are spread over the months.
    """
    first = F.add_months(month_start(F.col("referral_date")), 1)
    last = F.least(month_start(F.coalesce("first_clinic_date", midnight(as_of))), month_start(midnight(as_of)))
    own = pathway.filter("include_in_operational_reporting_flag = 1 and external_provider_flag = 0")
    alike = own.groupBy("speciality_referred", F.to_date("referral_date").alias("referred"), first.alias("first"), last.alias("last"))
    waits = alike.agg(F.count(F.lit(1)).alias("n")).filter("first <= last")
    waits = waits.withColumn("census_date", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
    days = calendar_days(F.col("referred"), F.col("census_date"))
    lengths = waits.groupBy("census_date", "speciality_referred", days.alias("days")).agg(F.sum("n").alias("n"))
    return lengths.groupBy("census_date", "speciality_referred").agg(
        F.sum("n").alias("waiting"),
        F.sum(F.when(F.col("days") > rules.rag_amber_days, F.col("n")).otherwise(0)).alias("waiting_over_21_days"),
        F.percentile("days", 0.5, F.col("n")).alias("median_days_waited"),
        F.max("days").alias("longest_days_waited"),
    )


def rt_demand_forecast(pathway: DataFrame, rt_referrals: DataFrame, as_of: dt.date, weeks: int = 12,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Radiotherapy referrals to expect per week and speciality from the clinics of the next days.

    A clinic leads to the patient's next radiotherapy referral, some whole weeks later.  How
    often that was so after 0, 1, ... weeks is taken from the speciality's clinics that are more
    than ``weeks`` weeks old, or from those of all specialities if it has none.  Every clinic
    within the demand horizon adds these shares to its own week and the ones after it.
    """
    today = midnight(as_of)
    clinics = pathway.filter(F.col("first_clinic_date").isNotNull() & F.col("clinic_type").ilike("clin%"))
    clinics = clinics.select("speciality_referred", "first_clinic_date", strip_spaces(F.col("nhs_number")).alias("patient"))
    referrals = rt_referrals.select(strip_spaces(F.col("nhs_number")).alias("patient"), "rt_referral_date")
    old = clinics.filter(F.col("first_clinic_date") < today - F.make_dt_interval(F.lit(7 * weeks)))
    led = asof_match(old, "first_clinic_date", referrals, "rt_referral_date", "patient", [asc("rt_referral_date")], ["rt_referral_date"], forward=True)
    lag = F.floor(F.timestamp_diff("DAY", F.col("first_clinic_date"), F.col("rt_referral_date")) / 7)
    seen = led.groupBy("speciality_referred").agg(
        F.count(F.lit(1)).alias("clinics"), F.array(*[F.count_if(lag == k) for k in range(weeks)]).alias("led")
    )

    horizon = today + F.make_dt_interval(F.lit(rules.demand_horizon_days))
    booked = clinics.filter(F.col("first_clinic_date").between(today, horizon))
    booked = booked.groupBy("speciality_referred", week_start(F.col("first_clinic_date")).alias("week")).agg(F.count(F.lit(1)).alias("booked"))

    # From here on there is a row for each speciality and week.  Zero rows keep specialities without old clinics.
    none = booked.select("speciality_referred", F.lit(0).cast("long").alias("clinics"), F.array_repeat(F.lit(0).cast("long"), weeks).alias("led"))
    by_speciality = seen.union(none.distinct()).select("speciality_referred", "clinics", F.posexplode("led").alias("later", "led"))
    by_speciality = by_speciality.groupBy("speciality_referred", "later").agg(F.sum("clinics").alias("clinics"), F.sum("led").alias("led"))
    every = Window.partitionBy("later")
    own, overall = F.col("led") / F.col("clinics"), F.sum("led").over(every) / F.sum("clinics").over(every)
    shares = by_speciality.select(
        F.col("speciality_referred").alias("speciality"), "later",
        F.when(F.col("clinics") > 0, own).when(F.sum("clinics").over(every) > 0, overall).otherwise(0.0).alias("share"),
    )
    adds = booked.join(shares, F.col("speciality_referred").eqNullSafe(F.col("speciality")))
    return adds.groupBy(F.expr("date_add(week, 7 * later)").alias("week_commencing"), "speciality_referred").agg(
        F.sum("booked").alias("contributing_clinics"), F.sum(F.col("booked") * F.col("share")).alias("expected_referrals")
    )
