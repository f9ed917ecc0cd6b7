"""Language of a text by a small convolutional network over its bytes.

Filters of two, three and four bytes slide over fixed-length windows; each
window keeps every filter's highest response, and a softmax layer turns those
into languages. The network is trained in numpy on labelled windows. To score a
text, all its windows go through the network in batches and their scores add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12

# Bytes as 96 symbols: a blank for white space and control bytes, one each for digits and
# punctuation, letters without case, and the bytes of other characters, the first ones by value modulo 4.
SYMBOLS = 96


def _symbol(byte: int) -> int:
    if byte >= 192:
        return 92 + byte % 4
    if byte >= 128:
        return 28 + byte - 128
    char = chr(byte).lower()
    return 2 + ord(char) - 97 if char.isalpha() else 1 if byte > 32 else 0


_LOOKUP = np.array([_symbol(b) for b in range(256)], np.uint8)


def windows(text: bytes) -> np.ndarray:
    """The text's symbols in rows of ``WINDOW``; blanks fill the last row."""
    symbols = _LOOKUP[np.frombuffer(text, np.uint8)]
    return np.concatenate([symbols, np.zeros(-len(symbols) % WINDOW or 0, np.uint8)]).reshape(-1, WINDOW)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``filters`` holds, per width, weights by (place in the filter, symbol, filter)."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """Highest response of every filter in every window.

        Weights of two neighbouring symbols are added up once per call, so each
        position costs one or two lookups per width.
        """
        pairs = rows[:, :-1].astype(np.int32) * SYMBOLS + rows[:, 1:]
        best = []
        for width, weights in zip(WIDTHS, self.filters):
            head = (weights[0][:, None] + weights[1][None]).reshape(-1, FILTERS)
            response = head[pairs[:, : WINDOW - width + 1]]
            if width == 3:
                response += weights[2][rows[:, 2:]]
            elif width == 4:
                response += (weights[2][:, None] + weights[3][None]).reshape(-1, FILTERS)[pairs[:, 2:]]
            best.append(response.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0)

    def window_scores(self, rows: np.ndarray) -> np.ndarray:
        """Log probability of each language in each window."""
        return _log_softmax(self.pooled(rows) @ self.dense + self.dense_bias)


def _log_softmax(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=1, keepdims=True))


def _spread_windows(parts: int):
    """Rows of ``lang`` and up to ``parts`` windows spread over each text; none for texts without a letter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, lang in zip(*(column.to_pylist() for column in batch.columns)):
                if has_letter(text):
                    found = windows(text.encode())
                    chosen = np.unique(np.linspace(0, len(found) - 1, parts).astype(int))
                    rows.append((doc_id, lang, found[chosen].tobytes()))
            columns = list(zip(*rows)) or [()] * 3
            types = (pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "lang", "parts"])

    return cut


def fit_languages(
    docs: DataFrame, sample: int = 600, parts: int = 4, rounds: int = 12, seed: int = 5
) -> LanguageModel | None:
    """Train on ``docs(doc_id, text, lang)`` with a language and a letter.

    Uses at most ``sample`` documents of each language, picked by hash order, and
    ``parts`` windows spread over each of them. Only the chosen ids and windows, whose
    number these bound, leave the tasks that read the texts. Returns ``None`` without such documents.
    """
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    known = known.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):  # first in shares, so no task ranks a whole language
        turn = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        known = known.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= sample).drop("turn")
    texts = docs.select("doc_id", "text").join(F.broadcast(known.drop("share")), "doc_id")
    rows = texts.mapInArrow(_spread_windows(parts), "doc_id long, lang string, parts binary").collect()
    rows.sort()
    if not rows:
        return None
    languages = sorted({row["lang"] for row in rows})
    x, y = [], []
    for row in rows:
        x.append(np.frombuffer(row["parts"], np.uint8).reshape(-1, WINDOW))
        y += [languages.index(row["lang"])] * len(x[-1])
    return _train(np.concatenate(x), np.array(y), languages, rounds, np.random.default_rng(seed))


def _train(x: np.ndarray, y: np.ndarray, languages: list[str], rounds: int, random: np.random.Generator) -> LanguageModel:
    """Adam on the cross-entropy; of a filter only the place of its highest response learns."""
    total = FILTERS * len(WIDTHS)
    filters = [random.normal(0, 0.3, (width, SYMBOLS, FILTERS)).astype(np.float32) for width in WIDTHS]
    dense = random.normal(0, 0.3, (total, len(languages))).astype(np.float32)
    model = LanguageModel(languages, filters, np.zeros(total, np.float32), dense, np.zeros(len(languages), np.float32))
    weights = [*filters, model.bias, model.dense, model.dense_bias]
    speed, size, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(rounds):
        order = random.permutation(len(x))
        for start in range(0, len(x), 64):
            rows, truth = x[order[start : start + 64]], y[order[start : start + 64]]
            responses, places = [], []
            for width, weight in zip(WIDTHS, filters):
                response = sum(weight[i][rows[:, i : WINDOW - width + 1 + i]] for i in range(width))
                places.append(response.argmax(axis=1))
                responses.append(response.max(axis=1))
            pooled = np.maximum(np.concatenate(responses, axis=1) + model.bias, 0)
            error = np.exp(_log_softmax(pooled @ model.dense + model.dense_bias))
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            back = (error @ model.dense.T) * (pooled > 0)
            slopes = []
            for k, (width, weight) in enumerate(zip(WIDTHS, filters)):
                slope = np.zeros_like(weight)
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for i in range(width):
                    symbols = np.take_along_axis(rows, places[k] + i, axis=1)
                    np.add.at(slope[i], (symbols, np.arange(FILTERS)[None]), part)
                slopes.append(slope)
            slopes += [back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, speed, size):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def identify_language(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Predict the language of every whole text after learning from ``learn_from(doc_id, text, lang)``.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (probability, 0 to 1), one row
    per input row. Texts that are NULL or have no letter are ``und`` with score 0,
    and so is everything if there is nothing to learn from. Other columns are ignored.
    """
    model = fit_languages(learn_from)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_language(text, model) for text in batch.column("text").to_pylist()]
            names, scores = zip(*found) if found else ((), ())
            arrays = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, lang_pred string, score double")


def _language(text: str | None, model: LanguageModel | None) -> tuple[str, float]:
    if model is None or not has_letter(text):
        return "und", 0.0
    rows = windows(text.encode())
    total = np.zeros(len(model.languages))
    for start in range(0, len(rows), 64):  # bounds memory for very long texts
        part = rows[start : start + 64]
        letters = ((part > 1).sum(axis=1) / WINDOW)[:, None]
        total += (model.window_scores(part) * letters).sum(axis=0)
    chance = np.exp(_log_softmax(total[None])[0])
    return model.languages[int(chance.argmax())], float(chance.max())
