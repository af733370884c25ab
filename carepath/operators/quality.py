"""Load diagnostics: newest reports, key quality, repeated keys, quarantines.

All are grouped aggregations over the stacked reports; the top-k uses a
``row_number`` limit, which Spark runs as a partial per-partition limit
before the shuffle, so a report with very many keys is never gathered whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.text import clean_key, is_bad_key, null_tokens_to_null
from carepath.operators.relational import tasks_for


def newest_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed: the newest ``extract_date`` and its row count; fails on an empty feed."""
    parts = []
    for name, df in feeds.items():
        per_day = df.groupBy("extract_date").agg(F.count(F.lit(1)).alias("rows"))
        best = per_day.agg(F.max(F.struct("extract_date", "rows")).alias("b"))
        # A filter runs whichever columns are read.
        best = best.filter(F.when(F.col("b").isNull(), F.raise_error(F.lit(f"feed {name} has no report"))).isNull())
        parts.append(
            best.select(
                F.lit(name).alias("feed"),
                F.col("b.extract_date").alias("extract_date"),
                F.col("b.rows").cast("bigint").alias("rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keyed_rows(feeds: Mapping[str, DataFrame], key: str = "activity_instance_id") -> DataFrame:
    """All report rows of the feeds with the raw key, the cleaned key and a bad flag."""
    parts = []
    for name, df in feeds.items():
        cleaned = clean_key(null_tokens_to_null(F.col(key)))
        parts.append(
            df.select(
                F.lit(name).alias("feed"),
                "extract_date",
                F.col(key).alias("raw_key"),
                cleaned.alias("key"),
                "r_number",
            ).withColumn("bad", is_bad_key(F.col("key")))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_counts(rows: DataFrame) -> DataFrame:
    """Rows per key of each report.

    Most keys are rare, so counts take as much memory as rows.  The number of tasks
    follows that of the rows, which keeps each task's share the same.
    """
    dealt = rows.filter(~F.col("bad")).repartition(tasks_for(rows.sparkSession, rows.count()), "extract_date", "key")
    return dealt.groupBy("feed", "extract_date", "key").agg(F.count(F.lit(1)).alias("n"))


def duplicate_keys(rows: DataFrame) -> DataFrame:
    """Per feed and report: keys on more than one row, and surplus rows."""
    per_report = key_counts(rows).groupBy("feed", "extract_date").agg(
        F.count_if(F.col("n") > 1).alias("duplicated_keys"),
        (F.sum("n") - F.count(F.lit(1))).alias("surplus_rows"),
    )
    reports = rows.select("feed", "extract_date").distinct()
    out = reports.join(per_report, ["feed", "extract_date"], "left")
    return out.select(
        "feed",
        "extract_date",
        F.coalesce("duplicated_keys", F.lit(0)).cast("bigint").alias("duplicated_keys"),
        F.coalesce("surplus_rows", F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def top_keys(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent cleaned keys of every report, ties to the smaller key."""
    counts = key_counts(rows)
    w = Window.partitionBy("feed", "extract_date").orderBy(F.desc("n"), F.asc("key"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "feed",
        "extract_date",
        F.col("rank").cast("int").alias("rank"),
        F.col("key").alias("activity_instance_id"),
        F.col("n").cast("bigint").alias("row_count"),
    )


def rejected_keys(rows: DataFrame) -> DataFrame:
    """Every report row whose key is missing or a placeholder."""
    return rows.filter("bad").select("feed", "extract_date", "raw_key", "r_number")


def quarantine(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str], parse
) -> DataFrame:
    """Values that are present but that ``parse`` turns into NULL.

    One row per input row and column, with ``column_name`` and the
    ``raw_value`` as received.
    """
    long = df.unpivot(list(id_columns), list(value_columns), "column_name", "raw_value")
    present = null_tokens_to_null(F.col("raw_value"))
    bad: Column = present.isNotNull() & parse(present).isNull()
    return long.filter(bad).select(*id_columns, "column_name", "raw_value")
