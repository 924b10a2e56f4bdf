"""Data-quality checks on the raw extracts, run before the fact build.

`null_profile` reports rows, NULLs and distinct values of every column. It
turns each table into (column, value) pairs and aggregates those once, so all
columns are profiled in a single shuffle with partial aggregation, instead of
one distinct-count pass per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialsense.sources.tables import ATTEMPT_COLUMNS


def null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column of df: row count, NULL count and distinct non-null values."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns])
    cells = df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("null_count"),
        F.count(F.col("value")).cast("bigint").alias("distinct_count"),
    )
    # An empty table has no cells, but its columns are reported all the same.
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return columns.join(found, "column_name", "left").na.fill(0).select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count",
        "null_count", "distinct_count")


def null_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """null_profile of several tables, stacked."""
    return reduce(DataFrame.unionByName,
                  [null_profile(name, df) for name, df in tables.items()])


def attempt_duplicates(attempts: DataFrame) -> DataFrame:
    """Attempt ids delivered more than once, and whether all copies are identical."""
    row = F.struct(*ATTEMPT_COLUMNS)
    per_id = attempts.groupBy("id_attempts_raw_data").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).eqNullSafe(F.max(row)).alias("all_identical"))
    return per_id.where(F.col("copies") > 1)


def quarantine_reasons(attempts: DataFrame) -> DataFrame:
    """Every attempt row with its first failing reason (NULL when valid).

    Reasons, in order: missing_start, missing_lead, repeat (a further copy of
    a row equal in all columns; one copy of each group stays valid).
    """
    cols = list(ATTEMPT_COLUMNS)
    copy_no = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    return attempts.select(*cols, copy_no.alias("__copy")).select(
        *cols,
        F.when(F.col("ts_started").isNull(), F.lit("missing_start"))
        .when(F.col("id_lead").isNull(), F.lit("missing_lead"))
        .when(F.col("__copy") > 1, F.lit("repeat"))
        .alias("reason"))


QUARANTINE_COLUMNS = ("id_attempts_raw_data", "id_agent", "id_call", "id_campaign", "id_lead",
                      "id_disposition", "route", "table_name", "ts_started", "ts_call_ended",
                      "ts_wrap_ended", "reason")


def write_quarantine(attempts: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows and quarantined rows (with reason) to two tables.

    The reasons are computed once and written to the quarantine table; the
    clean table is written from the same stored result. Returns the
    quarantined rows read back from storage.
    """
    reasons = quarantine_reasons(attempts)
    staged = quarantine_path + "__all"
    reasons.write.mode("overwrite").parquet(staged)
    spark = attempts.sparkSession
    stored = spark.read.parquet(staged)
    stored.where(F.col("reason").isNull()).drop("reason") \
        .write.mode("overwrite").parquet(clean_path)
    stored.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS) \
        .write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)
