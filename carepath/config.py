"""Reporting rules shared by the models: targets, thresholds and labels."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Text values that the loads read as missing.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "nan", "None")

# Key values that the keyed loads drop after trimming.
BAD_KEYS = ("", "None")

# Booking activity names and the RCR urgency category each one carries.
RCR_CATEGORY_BY_ACTIVITY = (
    ("Bookings CAT1", "CAT1"),
    ("Bookings CAT2", "CAT2"),
    ("Bookings CAT3", "CAT3"),
    ("Bookings CAT3+", "CAT3+"),
    ("Bookings CAT4", "CAT4"),
)

# RCR category, target in days from ECAD to first treatment, target in hours.
RCR_TARGETS = (
    ("CAT1", 17, None),
    ("CAT2", 31, None),
    ("CAT3", 14, None),
    ("CAT3+", 5, None),
    ("CAT4", 2, 48),
)

# Referral sources that are other providers.
EXTERNAL_SOURCES = ("SRH", "IOW")


@dataclass(frozen=True)
class Rules:
    """Thresholds of the reporting rules, in days unless named otherwise."""

    ecad_lookback_days: int = 7
    ecad_delete_days_back: int = 90
    treatment_delete_days_back: int = 1
    treatment_delete_days_ahead: int = 90
    demand_horizon_days: int = 30
    recent_activity_days: int = 30
    cwt_short_days: int = 31
    cwt_long_days: int = 62
    at_risk_days: int = 7
    minor_breach_days: int = 7
    deferred_followup_days: int = 84
    rag_green_days: int = 14
    rag_amber_days: int = 21
    amber_booking_days: int = 31
    wait_bucket_weeks: int = 8
    min_window_minutes: float = 60.0
    high_pressure_ratio: float = 0.9
    moderate_ratio: float = 0.75
    capacity_marker_prefix: str = "ZZZZ"
    external_sources: tuple = field(default=EXTERNAL_SOURCES)


DEFAULT_RULES = Rules()

# Reporting date of the daily run over the given extracts.
REPORTING_DATE = dt.date(2025, 1, 1)
