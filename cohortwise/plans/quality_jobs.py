"""Data-quality, ingestion and approximate-count jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import quality as qa
from cohortwise.operators import sketches as sk
from cohortwise.operators.retention import user_sessions
from cohortwise.plans.funnel_jobs import event_funnel_job
from cohortwise.session import new_work_dir
from cohortwise.sources.ingest import ingest_billing_exports, ingest_user_events
from cohortwise.sources.tables import read_table

HALF_YEAR = ("2025-01-01", "2025-06-30")


def event_integrity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.event_integrity_report(read_table(spark, tables_dir, "user_events"),
                                     read_table(spark, tables_dir, "event_type_enum"))


def unknown_event_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.unknown_event_codes(read_table(spark, tables_dir, "user_events"),
                                  read_table(spark, tables_dir, "event_type_enum"))


def daily_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.daily_event_counts(read_table(spark, tables_dir, "user_events"),
                                 read_table(spark, tables_dir, "event_type_enum"), *HALF_YEAR)


def late_arrival_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.late_arrival_by_day(read_table(spark, tables_dir, "user_events"))


def signup_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.signup_reconciliation(read_table(spark, tables_dir, "user_events"),
                                    read_table(spark, tables_dir, "app_users"))


def ingest_user_events_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or new_work_dir(spark, "ingest_user_events")
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/user_events.parquet")
    return ingest_user_events(spark, raw, out)


def ingest_billing_exports_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or new_work_dir(spark, "ingest_billing_exports")
    return ingest_billing_exports(spark, tables_dir, out)


def approx_daily_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_daily_users(read_table(spark, tables_dir, "user_events"), *HALF_YEAR)


def approx_funnel_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_funnel_report(event_funnel_job(spark, tables_dir), "week")


def conversion_time_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.conversion_time_quantiles(event_funnel_job(spark, tables_dir))


def user_sessions_job(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user, from the clean event log: how often they come back, how long they stay and how much they do."""
    return user_sessions(ingest_user_events_job(spark, tables_dir), gap_minutes)
