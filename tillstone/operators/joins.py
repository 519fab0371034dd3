"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillstone.operators.frequent import frequent_values
from tillstone.session import shuffle_partitions
from tillstone.workspace import materialize

BROADCAST_SETTING = "spark.tillstone.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

SALTS_PER_PARTITION = 12
_BYTES_PER_ROW = 48
_SEQUENCE_PAGE = 4096


def _variable_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, StringType | BinaryType):
        return octet_length(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return octet_length(to_json(field.name)) * 4
    return None


def fits_broadcast(df: DataFrame, limit_factor: float = 1) -> bool:
    """Scan ``df`` and check its estimated size against ``limit_factor * spark.tillstone.broadcastLimitBytes``."""
    limit = limit_factor * int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    size_aggs = [
        F.sum(size) for size in map(_variable_bytes, df.schema) if size is not None
    ]
    row_count, *sizes = df.agg(F.count("*"), *size_aggs).first()
    return (
        row_count * (_BYTES_PER_ROW + 8 * len(df.columns))
        + sum(size or 0 for size in sizes)
        <= limit
    )


def prefilter_by_keys(keys: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Semi-join each table to ``keys`` if the distinct keys are small enough to broadcast.

    This avoids shuffling irrelevant rows. With more keys the filter would itself need a shuffle, so
    the tables are returned unfiltered; callers must not rely on the filter for correctness.
    """
    distinct_keys = materialize(keys.distinct())
    if not fits_broadcast(distinct_keys):
        return list(tables)
    return [
        table.join(broadcast(distinct_keys), keys.columns, "left_semi")
        for table in tables
    ]


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    fits: bool | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``lookup_df`` with at most a few rows per key.

    ``lookup_df`` is scanned to estimate its size, so it should be stored or materialized. If it is small it is
    broadcast and ``rows`` is not shuffled. Otherwise both sides are shuffled, with hot keys salted;
    detecting them takes an extra scan of the keys of ``rows``, so materialize it if it is expensive to compute.
    When joining the same table repeatedly, pass the result of :func:`fits_broadcast` as ``fits``.
    """
    if fits is None:
        fits = fits_broadcast(lookup_df)
    if fits:
        joined = rows.join(broadcast(lookup_df), list(on), how)
    else:
        joined = _salted_join(rows, lookup_df, on, how)
    return joined.select(*dict.fromkeys(rows.columns + joined.columns))


def _hashable_columns(column: Column, kind: DataType) -> list[Column]:
    """Flatten a column into the fields that Spark can hash, excluding maps and variants."""
    if isinstance(kind, StructType):
        return [
            leaf
            for field in kind
            for leaf in _hashable_columns(column[field.name], field.dataType)
        ]
    return [] if re.search(r"map<|\bvariant\b", kind.simpleString()) else [column]


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys (those exceeding half a partition) salted, replicating their lookup rows for each salt.

    There are fewer hot keys than twice the partition count, and each gets salts in proportion to its row count.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    # Cast the join keys, because equal values only hash the same on both sides if their types match.
    key_hash = xxhash64(
        *[col(name).try_cast(rows.schema[name].dataType) for name in on]
    )
    keys_by_salt_count = defaultdict(list)
    for row in frequent_values(rows, key_hash, 4 * num_partitions).collect():
        if (load := num_partitions * row.occurrences / row.total) > 0.5:
            keys_by_salt_count[
                2 ** math.ceil(math.log2(SALTS_PER_PARTITION * load))
            ].append(str(row.value))
    if not keys_by_salt_count:
        return rows.join(lookup_df.hint("merge"), list(on), how)

    cases = " ".join(
        f"WHEN _key IN ({', '.join(keys)}) THEN {count}"
        for count, keys in keys_by_salt_count.items()
    )
    salt_count = expr(f"CASE {cases} ELSE 1 END")
    # Derive the salt from a row hash, not a random number, so a retried task sends each row to the same partition.
    row_hash = F.hash(
        *[
            leaf
            for field in rows.schema
            for leaf in _hashable_columns(col(field.name), field.dataType)
        ]
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn("_key", key_hash).withColumn("_salt", salt).drop("_key")

    replicated = add_salt(lookup_df, explode(sequence(lit(0), salt_count - 1))).hint(
        "merge"
    )
    return (
        add_salt(rows, pmod(row_hash, salt_count))
        .join(replicated, [*on, "_salt"], how)
        .drop("_salt")
    )


def count_up_to(rows: DataFrame, end_col: str, name: str) -> DataFrame:
    """Explode each row with ``name`` running from 1 to ``end_col``. Long ranges are split into pages across tasks."""
    page_start = explode(
        sequence(lit(1).cast("long"), col(end_col), lit(_SEQUENCE_PAGE))
    )
    page = sequence(
        "_page_start", least(col("_page_start") + (_SEQUENCE_PAGE - 1), col(end_col))
    )
    paged = rows.filter(col(end_col) >= 1).withColumn("_page_start", page_start)
    # Set the partition count explicitly: unexploded pages are tiny, so AQE would coalesce them into one task.
    repartitioned = paged.repartition(shuffle_partitions(rows.sparkSession))
    return repartitioned.withColumn(name, explode(page)).drop("_page_start")
