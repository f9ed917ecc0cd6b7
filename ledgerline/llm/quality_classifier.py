"""Text quality by regularised quadratic discriminant analysis.

Twelve statistics of each whole text are transformed to roughly symmetric
scales. Each class of the labelled documents gets a mean and a covariance, shrunk
towards its diagonal; a text's score comes from the difference of the two log
densities, computed with Cholesky factors that are found once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved

STATISTICS = (
    "words", "word_length", "distinct_words", "repeated_neighbours", "distinct_lines", "upper_case",
    "digits", "symbols", "sentence_marks", "other_punctuation", "non_ascii", "word_length_spread",
)

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122))
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>@^~=+\\_{}[]"))
_SENTENCE = np.isin(_BYTES, list(b".,;:"))
_OTHER = np.isin(_BYTES, list(b"!?'\"()/-`"))
_WIDE = _BYTES >= 128
_GROUPS = np.stack([_UPPER, _DIGIT, _SYMBOL, _SENTENCE, _OTHER, _WIDE]).astype(np.float64)


def text_statistics(text: bytes | None) -> list[float]:
    """The transformed statistics of one whole text; a text without words gives zeros."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.float64, n)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = sum(map(bytes.__eq__, words[1:], words))
    upper, digits, symbols, marks, other, wide = np.sqrt(_GROUPS @ counts / lengths.sum())
    return [
        np.log1p(n), np.log(lengths.mean()), np.log(len(set(words)) / n) / np.log1p(n), np.sqrt(repeats / n),
        np.sqrt(1 - len(set(lines)) / len(lines)), upper, digits, symbols, marks, other, wide,
        np.log1p(lengths.std()),
    ]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(text) for text in batch.column("text").to_pylist()]
        columns = np.array(rows, np.float64).reshape(-1, len(STATISTICS)).T
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *STATISTICS])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the transformed statistics of every whole text."""
    schema = "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS)
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_measure, schema)


@dataclass(frozen=True)
class QualityModel:
    """Per class: log prior, mean, inverse Cholesky factor and log determinant."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]
    temperature: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        logs = []
        for prior, mean, inverse, log_det in self.classes:
            logs.append(prior - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) - log_det)
        return 1 / (1 + np.exp(np.clip((logs[0] - logs[1]) / self.temperature, -700, 700)))


def fit_quality(
    statistics: DataFrame, labels: DataFrame, shrinkage: float = 0.1, temperature: float = 4.0
) -> QualityModel | None:
    """Fit on ``labels(doc_id, quality)``; Spark sums the moments of all labelled rows.

    Returns ``None`` unless both classes occur. ``shrinkage`` is the weight of the
    covariance's diagonal, ``temperature`` softens scores, as statistics of one
    text are less independent than the densities assume.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    labelled = statistics.join(labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct(), "doc_id")
    sums = [F.sum(name) for name in STATISTICS]
    products = [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]
    found = {row[0]: row[1:] for row in labelled.groupBy("quality").agg(F.count("*"), *sums, *products).collect()}
    if set(found) != {0, 1}:
        return None
    total, classes = sum(row[0] for row in found.values()), []
    for label in (0, 1):
        n, first, second = found[label][0], np.array(found[label][1 : d + 1]), found[label][d + 1 :]
        mean, covariance = first / n, np.zeros((d, d))
        for (i, j), value in zip(pairs, second):
            covariance[i, j] = covariance[j, i] = value / n - mean[i] * mean[j]
        diagonal = np.diag(np.maximum(np.diag(covariance), 0) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + 1e-4 * np.eye(d))
        classes.append((np.log(n / total), mean, np.linalg.inv(factor), np.log(np.diag(factor)).sum()))
    return QualityModel(tuple(classes), temperature)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every document after learning from ``labels(doc_id, quality)``.

    Returns ``doc_id``, ``score`` (0 to 1, higher: label 1 is likelier) and
    ``predicted`` (1 from ``threshold``), one row per input row. NULL and empty
    texts are scored like texts without words. Labels that are NULL or name no
    document are ignored; without labels of both classes every score is 1. Other
    columns are ignored.
    """
    statistics = saved(document_statistics(docs), "statistics")
    model = fit_quality(statistics, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in STATISTICS])
            score = np.ones(len(x)) if model is None else model.scores(x)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    scored = statistics.mapInArrow(judge, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
