"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require_columns(df: DataFrame, required: Mapping[str, T.DataType] | Iterable[str], what: str) -> None:
    """Check the schema (no job is started); raise ValueError naming what is missing."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if isinstance(required, Mapping):
        missing = [n for n in required if n not in fields]
        wrong = [f"{n} is {fields[n].simpleString()}, expected {t.simpleString()}"
                 for n, t in required.items() if n in fields and fields[n] != t]
    else:
        missing = [n for n in required if n not in fields]
        wrong = []
    if missing or wrong:
        raise ValueError(f"{what}: missing columns {missing}; {'; '.join(wrong)}".rstrip("; "))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast df only if it holds at most max_rows rows.

    The check reads at most max_rows + 1 rows, so it stays cheap even when the
    table turns out to be large; beyond the bound the join is left to Spark
    (sort-merge, or an adaptive broadcast if runtime statistics allow).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
