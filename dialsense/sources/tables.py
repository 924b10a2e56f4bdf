"""Declared schemas of the raw extracts and a checked reader for them.

Each source is read with its declared schema, so a column that changed type
fails early instead of surfacing as wrong numbers downstream, and a missing
column raises a clear error naming the table and the column.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialsense.functions.storage import new_work_dir, work_dir

SCHEMAS: dict[str, T.StructType] = {
    "dial_attempts": T.StructType([
        T.StructField("id_attempts_raw_data", T.LongType()),
        T.StructField("id_agent", T.LongType()),
        T.StructField("id_call", T.LongType()),
        T.StructField("id_campaign", T.IntegerType()),
        T.StructField("id_lead", T.LongType()),
        T.StructField("id_disposition", T.IntegerType()),
        T.StructField("route", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("ts_started", T.TimestampNTZType()),
        T.StructField("ts_call_ended", T.TimestampNTZType()),
        T.StructField("ts_wrap_ended", T.TimestampNTZType()),
    ]),
    "dialer_users": T.StructType([
        T.StructField("id_agent", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("login", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
    "dim_user": T.StructType([
        T.StructField("sk_user", T.LongType()),
        T.StructField("email", T.StringType()),
    ]),
    "mailing": T.StructType([
        T.StructField("id_lead", T.LongType()),
        T.StructField("id_campaign", T.IntegerType()),
        T.StructField("joker_14", T.StringType()),
        T.StructField("ts_imported", T.TimestampNTZType()),
    ]),
    "obt_supply": T.StructType([
        T.StructField("sk_lead", T.LongType()),
        T.StructField("nm_business_context", T.StringType()),
        T.StructField("company_report_origin", T.StringType()),
        T.StructField("planning_cluster", T.StringType()),
        T.StructField("planning_operation", T.StringType()),
        T.StructField("planning_conversion_cluster", T.StringType()),
        T.StructField("cd_funnel_step", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("sk_user_conversion", T.LongType()),
    ]),
    "campaign_map": T.StructType([
        T.StructField("id_campaign", T.IntegerType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("macro_product", T.StringType()),
        T.StructField("campaign_group", T.StringType()),
        T.StructField("attempt_cap", T.IntegerType()),
    ]),
    "agent_shifts": T.StructType([
        T.StructField("id_agent", T.LongType()),
        T.StructField("shift", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("valid_from", T.DateType()),
    ]),
}

# Attempt columns in the order the fact table exposes them.
ATTEMPT_COLUMNS = (
    "id_agent", "id_attempts_raw_data", "id_call", "id_campaign", "id_lead",
    "id_disposition", "route", "table_name", "ts_started", "ts_call_ended",
    "ts_wrap_ended",
)


class MissingColumnError(ValueError):
    """A source or an operator input lacks a column it must have."""


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Raise MissingColumnError unless every column is present in df."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnError(f"{what} is missing required columns: {missing}")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract stored as `<source_dir>/<name>.parquet`.

    The file's own schema is checked against the declared one first (a
    metadata-only read), then the data is read with the declared schema so
    every column has the declared type.
    """
    schema = SCHEMAS[name]
    path = os.path.join(source_dir, f"{name}.parquet")
    found = spark.read.parquet(path)
    require_columns(found, schema.fieldNames(), f"source table {name!r}")
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The raw extracts one analysis reads."""

    attempts: DataFrame
    users: DataFrame
    dim_user: DataFrame
    mailing: DataFrame
    funnel: DataFrame
    campaigns: DataFrame
    shifts: DataFrame | None = None
    folder: str | None = None


_SOURCE_FIELDS = {
    "attempts": "dial_attempts",
    "users": "dialer_users",
    "dim_user": "dim_user",
    "mailing": "mailing",
    "funnel": "obt_supply",
    "campaigns": "campaign_map",
    "shifts": "agent_shifts",
}


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Lazily read all seven extracts of one source folder."""
    return Sources(folder=source_dir, **{
        field: read_table(spark, source_dir, table)
        for field, table in _SOURCE_FIELDS.items()
    })


def extracts_state(spark: SparkSession, source_dir: str, leave_out: str | None = None) -> str:
    """A name for what the extracts (but the one left out) hold now: it changes with any of their files."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([os.path.join(source_dir, f"{table}.parquet") for table in _SOURCE_FIELDS.values() if table != leave_out]))
    file = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return str(files.agg(F.sum(file)).first()[0])


def tasks_for(spark: SparkSession, source_dir: str, task_bytes: int = 4 << 20) -> int:
    """Into how many parts to deal a folder's attempts, so that a part stays small however many there are.

    At least the session's number of shuffle partitions.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(os.path.join(source_dir, "dial_attempts.parquet")))
    size = files.agg(F.sum("length")).first()[0] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // task_bytes))


def register_extracts(spark: SparkSession, source_dir: str, database: str) -> None:
    """Make a folder's extracts known to the session's catalog, as external tables of a database.

    The database is made if need be; a table that already exists there is kept
    and its files are looked up anew.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{work_dir(spark, f'catalog/{database}')}'")
    for table in _SOURCE_FIELDS.values():
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, os.path.join(source_dir, f"{table}.parquet"), "parquet", SCHEMAS[table])


def catalog_sources(spark: SparkSession, database: str) -> Sources:
    """The seven extracts read as named tables of a database."""
    def read(table: str) -> DataFrame:
        found = spark.table(f"{database}.{table}")
        require_columns(found, SCHEMAS[table].fieldNames(), f"table {database}.{table}")
        return found.select(*[F.col(c.name).cast(c.dataType) for c in SCHEMAS[table]])

    return Sources(**{field: read(table) for field, table in _SOURCE_FIELDS.items()})


def publish(df: DataFrame, name: str) -> DataFrame:
    """Replace the catalog table of that name, as a whole, by the rows of `df`.

    The rows are written to a folder of their own first; then the table points
    there. Readers see the old list or the new one, never part of either.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, f"published/{name}")
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, "parquet", df.schema)
    return spark.table(name)
