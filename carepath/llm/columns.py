"""Tables whose columns may have any names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_apart(table: DataFrame, *used: str) -> DataFrame:
    """``table`` with neutral names for all columns but those ``used``, so that new ones can't clash with them.

    The order stays, so ``toDF(*table.columns)`` gives the names back.
    """
    return table.toDF(*(c if c in used else f"column {i}" for i, c in enumerate(table.columns)))
