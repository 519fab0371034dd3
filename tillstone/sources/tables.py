"""Read Parquet input tables with their declared schemas. A table may be a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.schema import INPUT_TABLES
from tillstone.sources.files import escape_glob

BYTES_PER_BATCH = 8 * 2**30

# By default, a file stream ignores new files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the schema of the input table ``table_name``."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(escape_glob(path))


def stream_path(
    spark: SparkSession,
    path: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read ``path`` as a file stream, in micro-batches of about ``bytes_per_batch``."""
    parent, separator, basename = escape_glob(path.rstrip("/")).rpartition("/")
    # The braces turn the path into a glob; otherwise the file source accepts only directories.
    pattern = f"{parent}{separator}{{{basename}}}"
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(INPUT_TABLES[table_name]).parquet(pattern)
