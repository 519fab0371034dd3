"""Test DataFrame staging and the size of the Arrow batches passed to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rpad

from tillstone.llm.frames import ARROW_BATCH_BYTES, map_batches, stage


def test_staging_limits_batch_size_and_restores_session_config(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    original_conf = spark.conf.getAll
    texts_df = spark.range(2000, numPartitions=1).select(
        rpad(col("id").cast("string"), 10_000, "x").alias("text")
    )
    batch_sizes_df = stage(
        map_batches(texts_df, measure_batches, "rows long, bytes long")
    )
    total_rows, max_batch_bytes = batch_sizes_df.agg(
        F.sum("rows"), F.max("bytes")
    ).first()
    assert total_rows == 2000
    assert max_batch_bytes < 1.1 * ARROW_BATCH_BYTES
    assert spark.conf.getAll == original_conf


def test_staging_is_idempotent(spark):
    staged_df = stage(spark.range(3))
    assert stage(staged_df) is staged_df
    assert stage(staged_df.filter("id > 0")).count() == 2
