"""Reading inputs and publishing model outputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.operators.columns import require_columns
from cohortwise.sources.schemas import SCHEMAS

EVENT_COLUMNS = ("id", "user_id", "event_type", "created_at", "received_at")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def validate_schema(df: DataFrame, schema: T.StructType, what: str) -> None:
    """Every declared column must be present with its declared type (checked on
    the schema alone, before any row is read)."""
    require_columns(df, {f.name: f.dataType for f in schema.fields}, what)


def read_table(spark: SparkSession, tables_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw table stored as <tables_dir>/<name>.parquet.

    Known tables are checked against their declared schema and returned with
    the declared column order.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        if validate:
            validate_schema(df, schema, name)
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_events(spark: SparkSession, source: str, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Treat any table with user, type and time columns as an event log.

    source is a parquet path or a catalog table name; columns maps our names
    (id, user_id, event_type, created_at, received_at) to the source's.
    """
    df = spark.read.parquet(source) if ("/" in source or source.endswith(".parquet")) else spark.table(source)
    mapping = {c: c for c in EVENT_COLUMNS if c in df.columns}
    mapping.update(columns or {})
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def read_billing(spark: SparkSession, kind: str, source: str) -> DataFrame:
    """Read a billing export (subscription, amendment, charge or tier) with its declared types."""
    names = {"subscription": "billing_subscription", "amendment": "billing_amendment",
             "charge": "rate_plan_charge", "tier": "rate_plan_charge_tier"}
    schema = SCHEMAS[names.get(kind, kind)]
    df = spark.read.parquet(source) if ("/" in source or source.endswith(".parquet")) else spark.table(source)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def publish_model(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Make one model's output the named input of the next.

    Without a path the model is registered as a temporary view.  With a path it
    is written as parquet (replacing any earlier copy) and the view reads the
    written files, so downstream models do not recompute it.
    """
    spark = df.sparkSession
    if path is not None:
        df.write.mode("overwrite").parquet(path)
        df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return spark.table(name)
