"""Jobs that take the log in parts: half-received days, repeated deliveries,
batches without usable rows.  All rows are made up for the test."""

import datetime as dt
from collections import Counter

import pytest

from cohortwise.operators.funnel import event_funnel
from cohortwise.sources.ingest import ingest_user_events

SCHEMA = "id long, user_id long, event_type int, created_at timestamp, received_at timestamp"


def event(i, user, kind, day, hour):
    at = dt.datetime(2025, 3, day, hour)
    return (i, user, kind, at, at)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_rejected_rows_of_all_deliveries_stay(spark, tmp_path):
    first = spark.createDataFrame([event(1, 7, None, 4, 9), event(4, 1, 20, 4, 9)], SCHEMA)
    second = spark.createDataFrame([event(2, 5, None, 5, 9), event(3, 1, 20, 5, 9)], SCHEMA)
    counts = []
    for delivery in (first, second, second):
        ingest_user_events(spark, delivery, str(tmp_path))
        counts.append(spark.read.parquet(f"{tmp_path}/quarantine").count())
    assert counts == [1, 2, 2]
