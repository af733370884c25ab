"""How the live target tracking of RT pathways developed from one reporting date to the next.

The states of past dates aren't rebuilt one by one.  One merge of all reports gives
every version of every stored row with the dates between which it was stored.  Each
version is then dealt to the reporting dates that saw it, under identifiers that
carry the date, so that one run of the pathway models covers all dates and never
mixes two of them.  A date only sees reports up to its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.config import DEFAULT_RULES, Rules
from carepath.operators.merge import replay_insert_if_absent, replay_upsert
from carepath.plans import dimensions, radiotherapy
from carepath.plans.feeds import (
    BOOKING, ECAD, REFERRAL_COLUMNS, REFERRAL_KEY, REFERRAL_ORDER, TREATMENT, FeedSpec, clean_rows, null_tokens,
    prepare_reports, report_dates,
)
from carepath.plans.radiotherapy import EPISODE_KEY

DATE_LENGTH = len("2024-12-31")


def dated(identifier: str) -> Column:
    """An identifier that differs for each ``as_of``; a missing one has its own, which sorts after all others."""
    return F.concat(F.col("as_of").cast("string"), F.coalesce(F.concat(F.lit(" "), identifier), F.lit("~"))).alias(identifier)


def undated(identifier: str) -> Column:
    present = F.substring(identifier, DATE_LENGTH + 1, 1) == " "
    return F.when(present, F.substring(identifier, DATE_LENGTH + 2, 1 << 30)).alias(identifier)


def on_each_date(versions: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """The rows that were stored on each of ``dates``, with identifiers of their date."""
    seen = lambda day: (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    rows = versions.withColumn("as_of", F.explode(F.filter(F.array(*map(F.lit, dates)), seen)))
    others = [c for c in versions.columns if c not in ("r_number", "nhs_number", "valid_from", "valid_to")]
    return rows.select(dated("r_number"), dated("nhs_number"), *others)


def feed_history(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every version of the rows of a keyed feed."""
    dates = report_dates(clean_rows(raw, spec).select("extract_date"))
    if not dates:
        return clean_rows(raw, spec).select(*spec.columns, *[F.lit(None).cast("date").alias(c) for c in ("valid_from", "valid_to")])
    replay = replay_upsert(raw.sparkSession, prepare_reports(raw, spec), spec.key, spec.columns, spec.update_columns, dates, None, spec.delete)
    return replay.history()


def referral_history(raw: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """The stored referrals, each from the report that first had it; they never change."""
    reports = null_tokens(raw.select(*REFERRAL_COLUMNS, "extract_date")).withColumn("valid_from", F.col("extract_date"))
    stored = replay_insert_if_absent(raw.sparkSession, reports, REFERRAL_KEY, [*REFERRAL_COLUMNS, "valid_from"], REFERRAL_ORDER, dates)
    return stored.withColumn("valid_to", F.lit(None).cast("date"))


def risk_rows(
    referrals: DataFrame, bookings: DataFrame, ecads: DataFrame, treatments: DataFrame, dates: Sequence[dt.date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The target tracking of every pathway on each of ``dates``, from the reports known by then."""
    spark = referrals.sparkSession
    episodes = radiotherapy.rt_episodes(radiotherapy.rt_referrals(on_each_date(referral_history(referrals, dates), dates)))
    # Events of no patient belong to no pathway, not to those of a referral without a number.
    feeds = ((BOOKING, bookings), (ECAD, ecads), (TREATMENT, treatments))
    history = {spec.name: on_each_date(feed_history(raw, spec).filter(F.col("r_number").isNotNull()), dates) for spec, raw in feeds}
    milestones = radiotherapy.episode_milestones(
        episodes,
        radiotherapy.rt_ecad_events(history[ECAD.name]),
        spark.createDataFrame([], "r_number string, ct_date timestamp_ntz"),  # scans don't count here
        radiotherapy.rt_treatment_events(history[TREATMENT.name]),
        rules,
    )
    groups = radiotherapy.rt_booking_events(history[BOOKING.name], dimensions.dim_rcr_category(spark))
    paired = radiotherapy.pair_bookings(episodes.select(*EPISODE_KEY).join(milestones, EPISODE_KEY, "left"), groups, dimensions.dim_rcr_targets(spark))
    as_of = F.left("r_number", F.lit(DATE_LENGTH)).cast("date")
    tracked = paired.withColumns({"as_of": as_of, **radiotherapy.risk_measures(as_of, rules)})
    return tracked.select("as_of", undated("r_number"), "rt_referral_date", undated("booking_nhs_number"), "rcr_category", "operational_risk_group")


def risk_history(rows: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Pathways per date, urgency category and risk group, and how many came from another group or are new.

    A pathway is compared with the reporting date just before; one that was
    missing there is new.
    """
    place = F.array_position(F.array(*map(F.lit, dates)), F.col("as_of"))
    pathway = Window.partitionBy(*EPISODE_KEY, "booking_nhs_number").orderBy("as_of")  # one row per date at most
    known = F.coalesce(F.lag("place").over(pathway) == F.col("place") - 1, F.lit(False))
    compared = rows.withColumn("place", place).withColumns({"known": known, "before": F.lag("operational_risk_group").over(pathway)})
    return compared.groupBy("as_of", "rcr_category", "operational_risk_group").agg(
        F.count(F.lit(1)).alias("pathways"),
        F.count_if(F.col("known") & (F.col("before") != F.col("operational_risk_group"))).alias("moved_in"),
        F.count_if(~F.col("known")).alias("new_pathways"),
    )
