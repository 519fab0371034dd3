"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams, of every
length up to a limit, that two texts share, divided by the geometric mean of their distinct n-gram counts
(Ionescu et al., "Can characters reveal your native language?", 2014). A one-vs-rest regression per language
is solved in the span of a few landmark texts (Williams and Seeger's Nystrom method, 2001).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    rank,
    when,
    xxhash64,
)

from tillstone.llm.frames import (
    ROW_KEY_COLUMNS,
    Batches,
    map_batches,
    row_key,
    slice_batches,
    stage,
    flag_run_starts,
    join_findings,
)
from tillstone.operators.joins import skew_safe_join

UNDETERMINED = "und"
LONGEST_GRAM = 4

# Softmax inverse temperature. Regression outputs lie near 0 or 1, and a margin of 0.25 gives odds of about 20 to 1.
SHARPNESS = 12.0

_LETTER = r"\p{L}"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LONG_TEXT_BYTES = 2**17
_PAGE_CHARS = 2**20
_SLICE_BYTES = 2**20
_MATRIX_CELLS = 2**21


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[flag_run_starts(values)]


def spectrum(text: str) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct n-grams in the lowercased, space-padded text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = np.empty(0, np.uint64)
    for start in range(0, len(code_points), _PAGE_CHARS):
        ngrams = [
            code_points[start : start + _PAGE_CHARS + LONGEST_GRAM - 1] + np.uint64(1)
        ]
        for length in range(1, LONGEST_GRAM):
            ngrams.append(ngrams[-1][:-1] * _MIX + ngrams[0][length:])
        hashes = _distinct(np.concatenate([hashes, *ngrams]))
    return hashes


def _presence_matrix(spectra: Sequence[np.ndarray], ngrams: np.ndarray) -> np.ndarray:
    """Build one row per spectrum, scaled so that the dot product of two rows is their kernel value over ``ngrams``."""
    matrix = np.zeros((len(spectra), len(ngrams)), np.float32)
    for row, hashes in zip(matrix, spectra, strict=True):
        in_range = hashes[
            np.searchsorted(hashes, ngrams[0]) : np.searchsorted(
                hashes, ngrams[-1], "right"
            )
        ]
        indices = np.searchsorted(ngrams, in_range)
        row[indices[ngrams[indices] == in_range]] = len(hashes) ** -0.5
    return matrix


def _chunk_ngrams(ngrams: np.ndarray, rows: int) -> list[np.ndarray]:
    chunk_size = max(1, _MATRIX_CELLS // rows)
    return [
        ngrams[start : start + chunk_size]
        for start in range(0, len(ngrams), chunk_size)
    ]


def kernel(
    spectra: Sequence[np.ndarray], landmarks: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the kernel matrix between ``spectra`` and ``landmarks``."""
    chunks = _chunk_ngrams(
        _distinct(np.concatenate(landmarks)), max(len(spectra), len(landmarks))
    )
    return sum(
        (
            _presence_matrix(spectra, chunk) @ _presence_matrix(landmarks, chunk).T
        ).astype(np.float64)
        for chunk in chunks
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier that stores a per-language weight for each landmark n-gram.

    The output is ``presence(text) @ presence(landmarks).T @ coefficients``; ``weights`` is the product of the last two.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and softmax score of each text, or ``und`` and 0 for None."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if text is not None and self.languages
        ]
        batch_size = max(1, _MATRIX_CELLS // max(1, len(self.grams)))
        for indices in (
            valid_indices[start : start + batch_size]
            for start in range(0, len(valid_indices), batch_size)
        ):
            outputs = (
                _presence_matrix([spectrum(texts[i]) for i in indices], self.grams)
                @ self.weights
            )
            odds = np.exp(SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True)))
            predictions[indices], scores[indices] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ], 1 / odds.sum(axis=1)
        return predictions, scores


def _text_if_has_letters() -> Column:
    return when(col("text").rlike(_LETTER), make_valid_utf8("text")).alias("text")


def _sample_per_language(labelled_df: DataFrame, per_language: int) -> DataFrame:
    """Sample the ``per_language`` distinct texts with the smallest hashes for each language.

    Hashes are uniformly distributed, so only the low end of the range needs to be ranked.
    """
    valid_df = labelled_df.select(
        col("lang").cast("string"), _text_if_has_letters()
    ).dropna()
    hashed_df = valid_df.withColumn("hash", xxhash64("text"))
    join_keys = ["lang", "hash"]
    hashes = stage(hashed_df.select(join_keys).distinct())
    expected_rank = (col("hash") / 2.0**64 + 0.5) * col("count")
    with_counts_df = skew_safe_join(
        hashes, stage(hashes.groupBy("lang").count()), ["lang"]
    )
    candidates = with_counts_df.filter(expected_rank <= 2 * per_language + 50)
    ranked_df = candidates.withColumn(
        "rank", rank().over(Window.partitionBy("lang").orderBy("hash"))
    )
    sampled_hashes = stage(ranked_df.filter(col("rank") <= per_language))
    return stage(
        skew_safe_join(hashed_df, sampled_hashes, join_keys, "inner").dropDuplicates(
            join_keys
        )
    )


def fit_language_model(
    labelled_df: DataFrame,
    per_language: int = 1000,
    landmarks: int = 400,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, using at most ``per_language`` distinct texts per language.

    Rows with a null language or no letters are ignored; if no rows remain, the model always predicts ``und``.
    The ``landmarks`` are spread evenly over the languages, with very long texts chosen last. Only the landmarks and
    the summed normal equations, whose size is set by the landmark count, are collected to the driver.
    """
    sample_df = _sample_per_language(labelled_df, per_language)
    languages = tuple(
        sorted(row.lang for row in sample_df.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.empty(0, np.uint64), np.empty((0, 0)))
    round_robin_df = sample_df.orderBy(
        octet_length("text") > _LONG_TEXT_BYTES, "rank", "lang"
    )
    landmark_spectra = [
        spectrum(row.text)
        for row in round_robin_df.take(max(landmarks, len(languages)))
    ]

    def compute_normal_equations(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", 4 * _SLICE_BYTES):
            kernel_values = kernel(
                [spectrum(text) for text in batch["text"].to_pylist()], landmark_spectra
            )
            targets = np.array(batch["lang"].to_pylist(), object)[:, None] == np.array(
                languages, object
            )
            sums = kernel_values.T @ np.hstack([kernel_values, targets])
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = map_batches(
        sample_df.select("lang", "text"),
        compute_normal_equations,
        "cell long, value double",
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    gram_matrix, moments = np.hsplit(
        totals["value"].to_numpy().reshape(len(landmark_spectra), -1),
        [len(landmark_spectra)],
    )

    # Whitening by the landmark kernel matrix reduces kernel ridge to ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel(landmark_spectra, landmark_spectra)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    regularized_gram = whitening.T @ gram_matrix @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(regularized_gram, whitening.T @ moments)

    ngrams = _distinct(np.concatenate(landmark_spectra))
    weights = [
        _presence_matrix(landmark_spectra, chunk).T @ coefficients
        for chunk in _chunk_ngrams(ngrams, len(landmark_spectra))
    ]
    return LanguageModel(languages, ngrams, np.vstack(weights))


def _predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            predictions, scores = broadcast_model.value.predict(
                batch["text"].to_pylist()
            )
            labelled_batch = batch.drop_columns("text").append_column(
                "lang_pred", pa.array(predictions, pa.string())
            )
            yield labelled_batch.append_column("score", pa.array(scores))

    texts = docs.select(col("doc_id").cast("long"), *row_key(), _text_if_has_letters())
    return map_batches(
        texts,
        predict,
        "doc_id long, key_id long, key_hash long, lang_pred string, score double",
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    A text that is null or has no letters gets ``und`` and 0. Ties go to the language that sorts first.
    Duplicate rows and null ids are scored normally, other columns are ignored, and empty input returns
    an empty result.
    """
    return _predictions(docs, model).drop(*ROW_KEY_COLUMNS)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the rows predicted to be in one of ``languages`` with at least ``min_score``, preserving all columns.

    ``languages`` defaults to all of the model's languages. Texts with no letters are always dropped. If the model
    has no languages, they are the only rows dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    is_accepted = is_target_language & (col("score") >= min_score) & (col("score") > 0)
    rejected_df = (
        _predictions(docs, model)
        .filter(~is_accepted)
        .select(*ROW_KEY_COLUMNS, lit(True).alias("rejected"))
        .distinct()
    )
    return (
        join_findings(docs, stage(rejected_df))
        .filter(col("rejected").isNull())
        .select("doc.*")
    )
