"""Ingestion jobs: raw exports in, typed and deduplicated tables out.

Both jobs check the declared schema before reading any row, write unusable rows
with a reason to a quarantine table, and can be rerun safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.dates import utc_date, utc_timestamp
from cohortwise.operators.events import dedupe_events
from cohortwise.sources.schemas import BILLING_KEYS, SCHEMAS, USER_EVENTS
from cohortwise.sources.tables import table_path, validate_schema

CLOCK_FLOOR = "2000-01-01 00:00:00"
CLEAN_EVENT_COLUMNS = ["id", "user_id", "event_type", "created_at", "received_at", "event_date"]


def event_rejection_reason() -> Column:
    """Why an event row is unusable, or NULL when it is usable."""
    return (F.when(F.col("event_type").isNull(), F.lit("null_event_type"))
            .when(F.col("created_at") < utc_timestamp(CLOCK_FLOOR), F.lit("clock_before_2000"))
            .when(F.col("created_at") > F.col("received_at"), F.lit("created_after_received")))


def clean_events(raw: DataFrame) -> DataFrame:
    """Usable events, one row per id (earliest received copy among usable rows),
    with the UTC event_date."""
    usable = raw.where(event_rejection_reason().isNull()).select(*USER_EVENTS.fieldNames())
    return dedupe_events(usable).withColumn("event_date", utc_date("created_at")).select(*CLEAN_EVENT_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def merge_events_by_id(spark: SparkSession, new_rows: DataFrame, table: str) -> None:
    """Merge clean events into a table partitioned by event_date, one row per id.

    Copies of an id share created_at, hence event_date, so only the partitions
    the new rows touch are read, merged and rewritten (dynamic partition
    overwrite).  The merged rows are checkpointed first, so the rewrite does
    not read the files it replaces.
    """
    merged = new_rows
    if _exists(spark, table):
        touched = new_rows.select("event_date").distinct()
        existing = spark.read.parquet(table).join(touched, "event_date", "left_semi")
        merged = dedupe_events(existing.select(*CLEAN_EVENT_COLUMNS).unionByName(new_rows))
    merged = merged.select(*CLEAN_EVENT_COLUMNS).checkpoint(eager=True)
    (merged.hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table))


def ingest_user_events(spark: SparkSession, raw: DataFrame, output_dir: str) -> DataFrame:
    """Validate, deduplicate and store the event log.

    Writes <output_dir>/events (partitioned by event_date, merged by id) and
    <output_dir>/quarantine (unusable rows of all deliveries with their reason); returns the
    clean table as stored.
    """
    validate_schema(raw, USER_EVENTS, "user_events")
    raw = raw.select(*USER_EVENTS.fieldNames())
    rejected = raw.withColumn("reason", event_rejection_reason()).where(F.col("reason").isNotNull())
    quarantine = f"{output_dir}/quarantine"
    if _exists(spark, quarantine):  # a repeated delivery adds nothing
        rejected = rejected.exceptAll(spark.read.parquet(quarantine))
    rejected.write.mode("append").parquet(quarantine)
    merge_events_by_id(spark, clean_events(raw), f"{output_dir}/events")
    return spark.read.parquet(f"{output_dir}/events").select(*CLEAN_EVENT_COLUMNS)


def billing_rejection_reason(df: DataFrame, key: str, parent: str | None) -> DataFrame:
    """Adds `reason`: null_id, duplicate_id (every copy), null_parent, or NULL.

    Duplicate ids are found by a count per non-NULL id, so NULL ids never meet
    in one join partition.
    """
    dup_ids = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_dup")).count()
               .where(F.col("count") > 1).select("_dup"))
    keyed = df.where(F.col(key).isNotNull()).join(dup_ids, F.col(key) == F.col("_dup"), "left")
    reason = F.when(F.col("_dup").isNotNull(), F.lit("duplicate_id"))
    if parent:
        reason = reason.when(F.col(parent).isNull(), F.lit("null_parent"))
    keyed = keyed.withColumn("reason", reason).drop("_dup")
    nulls = df.where(F.col(key).isNull()).withColumn("reason", F.lit("null_id"))
    return keyed.unionByName(nulls)


def ingest_billing_exports(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Read the four billing exports with their declared types, reject rows
    without usable keys, and write <output_dir>/<table> and
    <output_dir>/quarantine/<table> (each rerun replaces them whole).

    Returns one row per table: rows read, written and rejected (counted from
    the checkpointed, flagged rows that both tables were written from).
    """
    summaries = []
    for name, (key, parent) in BILLING_KEYS.items():
        schema = SCHEMAS[name]
        raw = spark.read.parquet(table_path(tables_dir, name))
        validate_schema(raw, schema, name)
        typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        flagged = billing_rejection_reason(typed, key, parent).checkpoint(eager=True)
        kept_path, bad_path = f"{output_dir}/{name}", f"{output_dir}/quarantine/{name}"
        flagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(kept_path)
        flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(bad_path)
        summaries.append(flagged.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("reason").isNull()).alias("rows_written"),
            F.count_if(F.col("reason").isNotNull()).alias("rows_rejected")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def union_event_sources(events: DataFrame, users: DataFrame) -> DataFrame:
    """One event set: the log (one row per id, known user and type) plus signup
    (20) and workspace (60) events reshaped from the user table's timestamps."""
    known = events.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    log = dedupe_events(known.select(*USER_EVENTS.fieldNames())).select(
        "user_id", "event_type", "created_at", F.lit("log").alias("source"))
    table = users.select("user_id", F.explode(F.array(
        F.struct(F.lit(20).alias("event_type"), F.col("created_at").alias("created_at")),
        F.struct(F.lit(60).alias("event_type"), F.col("workspace_created_at").alias("created_at")))).alias("_e"))
    table = table.where(F.col("_e.created_at").isNotNull()).select(
        "user_id", F.col("_e.event_type").alias("event_type"), F.col("_e.created_at").alias("created_at"),
        F.lit("users").alias("source"))
    return log.unionByName(table)
