"""Column expressions: each takes and returns a ``Column`` and stays JVM-side."""

from carepath.functions.dates import (
    calendar_days,
    day_first_timestamp,
    duration_minutes,
    elapsed_days,
    guarded_days,
    midnight,
    month_start,
    strict_ymd_timestamp,
    week_start,
)
from carepath.functions.text import (
    blank_to_null,
    clean_key,
    code_prefix,
    is_bad_key,
    is_blank,
    null_tokens_to_null,
    pathway_id,
    strip_spaces,
)
from carepath.functions.rules import bucketize, classify, flag, safe_percent

__all__ = [
    "blank_to_null",
    "bucketize",
    "calendar_days",
    "classify",
    "clean_key",
    "code_prefix",
    "day_first_timestamp",
    "duration_minutes",
    "elapsed_days",
    "flag",
    "guarded_days",
    "is_bad_key",
    "is_blank",
    "midnight",
    "month_start",
    "null_tokens_to_null",
    "pathway_id",
    "safe_percent",
    "strict_ymd_timestamp",
    "strip_spaces",
    "week_start",
]
