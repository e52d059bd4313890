import datetime as dt
import decimal
import math
import os
import time
from pathlib import Path

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

from cohortwise.session import build_session

TABLES = ["user_events", "event_type_enum", "app_users", "billing_subscription", "billing_amendment",
          "rate_plan_charge", "rate_plan_charge_tier"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[8]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def nts(s: str) -> dt.datetime:
    """A UTC instant as collected from Spark in a UTC process (naive)."""
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return ("n", "nan" if math.isnan(f) else round(f, 6))
    if v is None:
        return ("z", "")
    return ("s", str(v))


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)


def assert_same(a, b):
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if p[0] == "n" and q[0] == "n" and isinstance(p[1], float):
                assert abs(p[1] - q[1]) <= 1e-6 * max(1.0, abs(p[1]), abs(q[1])), (x, y)
            else:
                assert p == q, (x, y)
