"""Small literal dimensions and the code-range table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import RCR_CATEGORY_BY_ACTIVITY, RCR_TARGETS


def dim_rcr_category(spark: SparkSession) -> DataFrame:
    """Booking activity name to RCR category."""
    return spark.createDataFrame(
        list(RCR_CATEGORY_BY_ACTIVITY), "raw_activity_name string, rcr_category string"
    )


def dim_rcr_targets(spark: SparkSession) -> DataFrame:
    """RCR category to its target in days (and hours, never read)."""
    return spark.createDataFrame(
        list(RCR_TARGETS), "rcr_category string, target_days int, target_hours int"
    )


def included_ranges(icd_ranges: DataFrame) -> DataFrame:
    """Code ranges that map to a tumour group; exclusion rows are never used."""
    return icd_ranges.filter(F.col("include_flag") == 1).select(
        "tumour_group", "code_start", "code_end", "priority"
    )
