"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tillstone.workspace import create_literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "doc key_id key_hash score kept spans words count hash rank similarity component_id block lang_key".split()


def generate_text(seed: int, num_words: int, alphabet: str = "aeioubdglmnprst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, suffix: str = "x") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] += suffix
    return " ".join(words)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


# Nulls in every column, empty and very long texts, duplicate rows, and an ID shared by two different rows.
EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", None, "web"),
    (9003, " \t\n\x0b\x0c\r ", "en", None),
    (None, generate_text(901, 70), "en", "web"),
    (None, None, None, None),
    (9004, generate_text(902, 70), "en", "web"),
    (9004, generate_text(902, 70), "en", "web"),
    (9005, generate_text(903, 70), "en", "web"),
    (9005, generate_text(904, 70), None, None),
    (-1, "ÉTÉ Straße ΟΔΟΣ 日本語 😀 x\x1cy\x00z", "en", "web"),
    (9006, generate_text(905, 30_000), "en", "web"),
    (9007, "ab" * 10_000, "en", "web"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    extra_columns["tags"] = create_map(lit("a"), lit(1))
    return (
        create_literal_table(spark, rows, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumns(extra_columns)
    )


def write_corpus(
    spark: SparkSession,
    data_dir: Path,
    rows: Iterable[tuple],
    items: Iterable[tuple] = (),
) -> str:
    """Write the ``documents`` and ``benchmark`` tables to ``data_dir`` and return its path."""
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_literal_table(spark, items, "item_id long, text string")
    benchmark_df.coalesce(1).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in the given columns (all by default)."""
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())
