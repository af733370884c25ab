"""Readers for the extract tables that the daily reports are stacked into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw report tables of the feeds; each stacks daily reports by extract_date.
FEED_TABLES = (
    "referral_extract",
    "booking_extract",
    "ecad_extract",
    "ct_extract",
    "treatment_extract",
    "machine_extract",
    "intake_extract",
)

CLINIC_TABLE = "clinic_extract"
ICD_RANGES_TABLE = "icd_ranges"
RAW_EXPORTS_TABLE = "raw_exports"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One extract table as stored; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
