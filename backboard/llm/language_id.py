"""Language identification with a recurrent network that classifies every byte of a text.

The network is trained on a bounded sample and shipped to the executors. It processes full texts in
consecutive windows of ``WINDOW`` bytes; a document's probabilities are the mean over all its bytes.

Memory use is bounded for texts of any length. Duplicate rows and null ids get no special handling, empty
input gives empty output, and other columns pass through unless an output column has the same name.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard.llm import gru
from backboard.llm.batches import lengths_to_offsets, flatten_bytes, with_arrow_columns
from backboard.llm.frames import sanitized_text
from backboard.operators.ordering import top_n_per_group

UNDETERMINED = "und"
WINDOW = 128
WINDOWS_PER_BATCH = 1024
EXCERPT_BYTES = 384
MAX_LANGUAGES = 512


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in class order and the trained network, which is None if there was no training data."""

    languages: tuple[str, ...]
    network: gru.ByteGru | None


def train_language_model(
    documents: DataFrame, max_examples: int = 8192, hidden: int = 8, steps: int = 240
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with no label or no letters. Return an empty model if none remain.

    Samples at most ``max_examples`` rows, with an equal quota per language, and takes an excerpt of
    ``EXCERPT_BYTES`` from each at a pseudorandom offset. Sampling is based on the text hash, so duplicates
    count once and row order does not matter. Increase ``hidden`` and ``steps`` for many languages.
    """
    labelled = documents.filter(F.col("lang").isNotNull() & _has_letter())
    labelled = labelled.select(
        F.col("lang").cast("string"), sanitized_text().cast("binary").alias("bytes")
    )
    labelled = labelled.withColumn("draw", F.xxhash64("bytes"))
    counts = dict(
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"Expected at most {min(MAX_LANGUAGES, max_examples)} different values of lang."
        )
    if not counts:
        return LanguageModel((), None)

    quota = max_examples // len(counts)
    fractions = F.create_map(
        *(
            F.lit(part)
            for lang, count in counts.items()
            for part in (lang, (2 * quota + 32) / count)
        )
    )
    start = F.pmod(
        "draw", F.greatest(F.length("bytes") - EXCERPT_BYTES + 1, F.lit(1))
    ).cast("int")
    candidates = labelled.filter(
        F.shiftrightunsigned("draw", 1) < fractions[F.col("lang")] * 2.0**63
    )
    excerpts = candidates.select(
        "lang", "draw", F.substring("bytes", start + 1, EXCERPT_BYTES).alias("excerpt")
    ).distinct()
    sample = sorted(top_n_per_group(excerpts, ["lang"], ["draw"], quota).collect())
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    return LanguageModel(
        tuple(languages.tolist()),
        gru.train([row.excerpt for row in sample], labels, hidden, steps),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and the ``probabilities`` of all ``model.languages``.

    Reads only ``text``, row by row and without a shuffle. Ties resolve to the first language. A text that
    is null or has no letters gets ``und`` with zero probabilities, as does every text if the model is empty.
    """
    languages = np.array([UNDETERMINED, *model.languages], object)

    def predict_batch(texts: pa.Array) -> list:
        data, offsets = flatten_bytes(texts)
        sums = np.zeros((len(texts), len(languages)))
        for text_indices, _, probabilities in _read(model, data, offsets):
            np.add.at(sums[:, 1:], text_indices, probabilities.sum(axis=0).T)
        means = np.minimum(sums / np.maximum(np.diff(offsets), 1)[:, None], 1.0)
        return [
            languages[means.argmax(axis=1)],
            means.max(axis=1),
            means[:, 1:].tolist(),
        ]

    schema = "lang_pred string, score double, probabilities array<double>"
    return with_arrow_columns(
        documents, _classifiable_text(model), schema, predict_batch
    )


def language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``: end-exclusive character spans with the same predicted language; empty for ``und``."""

    def labels_to_spans(labels: np.ndarray) -> list[tuple[str, int, int]]:
        starts = np.flatnonzero(np.diff(labels, prepend=-1)).tolist()
        return [
            (model.languages[labels[start]], start, end)
            for start, end in zip(starts, [*starts[1:], len(labels)])
        ]

    def predict_spans(texts: pa.Array) -> list:
        data, offsets = flatten_bytes(texts)
        batch_labels = [
            probabilities.argmax(axis=1).T[mask.T]
            for _, mask, probabilities in _read(model, data, offsets)
        ]
        labels = np.concatenate([np.zeros(0, int), *batch_labels])
        is_char_start = (data & 0xC0) != 0x80
        return [
            [
                labels_to_spans(labels[start:end][is_char_start[start:end]])
                for start, end in zip(offsets, offsets[1:])
            ]
        ]

    schema = "lang_spans array<struct<lang: string, start: int, end: int>>"
    return with_arrow_columns(
        documents, _classifiable_text(model), schema, predict_spans
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows, unchanged, whose text scores at least ``min_score`` for one of the model's languages.

    Texts that are null or have no letters are always dropped. An empty model keeps all other rows.
    """
    if model.network is None:
        return documents.filter(_has_letter())
    predictions = identify_languages(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def _classifiable_text(model: LanguageModel) -> Column:
    return F.when(
        _has_letter() & F.lit(model.network is not None), sanitized_text()
    ).otherwise("")


def _read(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run inference on batches of windows in order, yielding text indices, valid-byte masks and probabilities."""
    window_counts = -(-np.diff(offsets) // WINDOW)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = offsets[text_indices] + WINDOW * (
        np.arange(len(text_indices)) - lengths_to_offsets(window_counts)[text_indices]
    )
    for batch_start in range(0, len(text_indices), WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
        byte_ids, mask = gru.extract_windows(
            data, starts[batch], offsets[text_indices[batch] + 1], WINDOW
        )
        yield text_indices[batch], mask, model.network.probabilities(byte_ids, mask)
