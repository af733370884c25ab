"""The history of risk groups against reference SQL that is run once for each reporting date."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from carepath.plans.risk_history import risk_history

FEEDS = ("referral_extract", "booking_extract", "ecad_extract", "treatment_extract")


def test_movements_by_hand(spark):
    # Made-up pathways: one changes its group, one is missing on the second day, one has no booking.
    days = ["2024-12-01", "2024-12-02", "2024-12-03"]
    rows = [(days[0], "a", "x", "At Risk"), (days[1], "a", "x", "Breaching"), (days[2], "a", "x", "Breaching"),
            (days[0], "b", "x", "At Risk"), (days[2], "b", "x", "Breaching"), (days[1], "c", None, "At Risk"), (days[2], "c", None, "Breaching")]
    table = spark.createDataFrame([(d, r, "2024-11-01", b, "CAT1", g) for d, r, b, g in rows],
                                  "as_of string, r_number string, rt_referral_date string, booking_nhs_number string, rcr_category string, operational_risk_group string")
    dates = [r[0] for r in table.select(F.to_date("as_of")).distinct().orderBy(F.to_date("as_of")).collect()]
    found = risk_history(table.withColumn("as_of", F.to_date("as_of")), dates)
    assert {(str(r.as_of), r.operational_risk_group): tuple(r[3:]) for r in found.collect()} == {
        (days[0], "At Risk"): (2, 0, 2), (days[1], "Breaching"): (1, 1, 0), (days[1], "At Risk"): (1, 0, 1), (days[2], "Breaching"): (3, 1, 1),
    }
