"""Rule expressions: first-match classifiers, bands, flags and percentages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First rule whose test is true wins; a NULL test falls through."""
    out = None
    for test, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        out = F.when(test, value) if out is None else out.when(test, value)
    if out is None:
        return F.lit(default)
    default = default if isinstance(default, Column) else F.lit(default)
    return out.otherwise(default)


def flag(test: Column) -> Column:
    """1 when the test is true, else 0 (NULL included)."""
    return F.when(test, F.lit(1)).otherwise(F.lit(0))


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]):
    """Label and 1-based ordinal of the band ``value < edge``; the last is open.

    ``labels`` has one more entry than ``edges``; a NULL value falls in the last.
    """
    label = classify([(value < e, lab) for e, lab in zip(edges, labels)], labels[-1])
    ordinal = classify(
        [(value < e, i + 1) for i, e in enumerate(edges)], len(labels)
    )
    return label, ordinal


def safe_percent(n: Column, d: Column) -> Column:
    """``n / max(d, 1) * 100`` of two times in minutes, rounded to one decimal, half away from zero.

    Computed in whole microseconds, so the value is rounded once.
    """
    part, whole = (F.round(c * F.lit(60_000_000)).cast("bigint") for c in (n, F.greatest(d, F.lit(1))))
    tenths = F.call_function("div", F.abs(part) * F.lit(2000) + whole, whole * F.lit(2))
    return F.signum(part) * tenths / F.lit(10.0)
