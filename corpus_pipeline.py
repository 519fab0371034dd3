"""Convert raw documents to training tokens in five stages, materializing each stage's output to Parquet.

Every stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. The first stage drops
documents whose text is null or contains no letters, and the second removes duplicate rows; later stages pass such rows
through if they receive them. Text is never truncated, extra columns and nulls in other columns are preserved until
tokenization, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from tillstone.llm.bpe import encode_texts
from tillstone.llm.contamination import drop_contaminated
from tillstone.llm.frames import delete_staged, stage
from tillstone.llm.language import fit_language_model, filter_by_language
from tillstone.llm.near_duplicates import drop_near_duplicates
from tillstone.llm.personal_data import redact_personal_data
from tillstone.llm.queries import default_tokenizer, read_corpus
from tillstone.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labelled languages."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table in ``data_dir``."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, packed BPE ``token_ids`` and token count."""
    encoded_df = encode_texts(docs, default_tokenizer())
    return stage(
        encoded_df.withColumn("n_tokens", expr("octet_length(token_ids) div 4"))
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    docs = read_corpus(spark, data_dir)
    for stage_index, (_, transform) in enumerate(STAGES):
        previous_docs = docs
        docs = stage(transform(spark, docs, data_dir))
        if stage_index and previous_docs is not docs:
            delete_staged(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn the documents of a folder into a table of training tokens."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args(argv)
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
