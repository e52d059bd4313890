"""Tables kept between the steps of a job."""

import pyarrow as pa
from pyspark.sql import functions as F

from cohortwise.llm.stored import stored


def test_python_gets_long_texts_in_small_batches(spark):
    """Made-up texts of 21,000 letters, 42 MB in one partition."""
    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("ab "), 7000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.record_batch({"n": pa.array([b.nbytes])}) for b in batches), "n long")
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    held = [r.n for r in stored(sizes, "test").collect()]
    assert sum(held) > 42_000_000 and max(held) < 5_000_000
    assert spark.conf.get(setting) == before
