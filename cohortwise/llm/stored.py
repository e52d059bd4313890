"""Tables and links kept in the shared folder between the steps of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.session import new_work_dir


#: Ids and places differ little from row to row, so they are written as differences.
_COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}
#: For columns that are compressed already: trying again takes time for nothing.
_AS_IS = {"compression": "none", "parquet.enable.dictionary": "false"}
#: Spark removes the shuffle files of a finished write if this is on.
_FREES_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Spark otherwise sends Python 10,000 rows at a time, however long their texts are, and both sides hold them all.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4MB"}


@contextmanager
def _settings(spark: SparkSession, new: dict[str, str]) -> Iterator[None]:
    """The session's settings changed for a while."""
    before = {key: spark.conf.get(key, None) for key in new}
    try:
        for key, value in new.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class StepTable:
    """df written as Parquet below spark.checkpoint.dir and read again as `rows`, for jobs whose later steps replace earlier tables.

    The shuffle files behind it go once it is written, so a job of many steps needs
    no more of the executors' disks than its largest step. With `by`, the values of
    that column have folders of their own and can be removed one by one. Further
    parts of the table are written one after another, each freeing its shuffle files.
    With compact=False the columns are written as they are.
    """

    def __init__(self, df: DataFrame, job: str, *parts: DataFrame, by: str | None = None, compact: bool = True):
        spark = df.sparkSession
        self._at, self._by = new_work_dir(spark, job), by
        with _settings(spark, _FREES_SHUFFLES):
            for part in (df, *parts):
                part.write.options(**(_COMPACT if compact else _AS_IS)).parquet(self._at, mode="append", partitionBy=by)
        self.rows = spark.read.schema(df.schema).parquet(self._at)

    def remove(self, value: int | None = None) -> None:
        """Delete the folder that this table made, or that of one value, once nothing reads it any more."""
        context = self.rows.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(self._at if value is None else f"{self._at}/{self._by}={value}")
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """df written as Parquet below spark.checkpoint.dir and read again: it survives lost executors and isn't worked out twice.

    Python functions in df get its rows in small batches.
    """
    with _settings(df.sparkSession, _SMALL_BATCHES):
        return StepTable(df, job).rows


def possibly_in(df: DataFrame, ids: DataFrame, id_col: str = "id", n_ids: int | None = None) -> DataFrame:
    """df with a column `possible`, which is false only where the id isn't among ids.

    A bitmap of the ids' hashes is broadcast. It takes 8 MB however many ids there
    are, so it lets more rows through as they grow, but a join after it moves only
    those. If their number is given as n_ids, few ids take less: 32 to 64 bits each,
    and 4 KB at least.
    """
    places = 1 << 26 if n_ids is None else min(1 << 26, max(1 << 15, 1 << (32 * n_ids).bit_length()))
    place = F.pmod(F.xxhash64(id_col), F.lit(places)) + 1
    marks = (ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    asked = df.withColumns({"place": place}).withColumn("bucket", F.bitmap_bucket_number("place"))
    bit = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return asked.join(F.broadcast(marks), "bucket", "left").withColumn("possible", F.coalesce(is_set, F.lit(False))).drop("place", "bucket", "bits")


def components(links: DataFrame, job: str) -> DataFrame:
    """The smallest node that each linked node reaches.

    links: columns a and b. Returns node and label for every node of a link. Each
    round a node takes its neighbours' smallest label, and then that label's own
    label, so the rounds grow with the logarithm of a chain's length.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), job)
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")), job)
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        new = stored(lower.join(above, "label").select("node", "old", F.least("label", "above").alias("label")), job)
        labels = new.drop("old")
        if new.where("old <> label").isEmpty():
            return labels
