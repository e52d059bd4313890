"""Ranks within groups that may be very large.

A plain window puts every row of one group into one task.  rank_within sorts
the distinct (group, order) keys into ranges instead, so a hot group spreads
over many range partitions; each partition ranks its own keys, and a small
table of per-partition totals gives every partition its offset within the
group.  Ties share a rank.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_cols: list[str], order_cols: list[str], dense: bool,
                rank_col: str = "rank", num_ranges: int | None = None) -> DataFrame:
    """Add rank_col: 1 + the number of rows (dense: distinct order keys) of the
    same group that sort strictly before the row (ascending, NULLs first)."""
    spark = df.sparkSession
    keys_cols = [*partition_cols, *order_cols]
    keys = df.groupBy(*keys_cols).agg(F.count(F.lit(1)).alias("_n"))
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (keys.repartitionByRange(n, *keys_cols)
              .withColumn("_pid", F.spark_partition_id()))
    # Partition ids must not change if a task is retried: materialise them.
    ranged = ranged.checkpoint(eager=True)
    weight = F.lit(1).cast("long") if dense else F.col("_n")
    earlier = Window.partitionBy("_pid", *partition_cols).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(earlier), F.lit(0)))
    totals = ranged.groupBy("_pid", *partition_cols).agg(F.sum(weight).alias("_total"))
    before = Window.partitionBy(*partition_cols).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    ranks = (local.join(offsets, ["_pid", *partition_cols])
             .select(*[F.col(c).alias(f"_r_{c}") for c in keys_cols],
                     (F.lit(1) + F.col("_local") + F.col("_offset")).cast("int").alias(rank_col)))
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(ranks[f"_r_{c}"]) for c in keys_cols])
    return df.join(ranks, cond, "left").select(*[df[c] for c in df.columns], ranks[rank_col])
