"""Toxic passages by a linear-chain conditional random field over words.

Documents carry the labels, so words are labelled first: a word counts as toxic
where it stands in a toxic document and is found in toxic documents, but hardly in
others, more often than chance explains. The field learns a weight for each word, for
the word before, and for the step from one tag to the next. Forward and backward passes
over the whole text then give each word's probability of being toxic. A word that was not learned takes the
weights of a toxic word with the same beginning, if no harmless word begins like that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters are lower-cased and everything else in ASCII becomes a space, so offsets stay the same.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Words that a pass takes one after the other; it works on many such rows of a text side by side.
ROW = 64
# Words whose probabilities are worked out at once, and bytes of text split into words at once.
BLOCK = 1 << 18
PIECE = 1 << 20
# Characters that inflected forms of a word share.
BEGINNING = 5
# Unlearned words whose number a task remembers.
REMEMBERED = 500_000


def plain_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_PLAIN).split()


def _split(plain: bytes) -> Iterator[list[bytes]]:
    """The words of a text that holds only words and spaces, about ``PIECE`` bytes at a time."""
    start = 0
    while start < len(plain):
        stop = plain.find(b" ", start + PIECE)
        stop = len(plain) if stop < 0 else stop
        yield plain[start:stop].split()
        start = stop


def beginning(word: bytes) -> bytes:
    return word.decode("utf-8", "replace")[:BEGINNING].encode()


class WordNumbers(dict):
    """Numbers of the learned words; another word has that of its beginning in ``beginnings``, or 0."""

    def __init__(self, numbers: dict[bytes, int], beginnings: dict[bytes, int]):
        super().__init__(numbers)
        self.beginnings = beginnings

    def __reduce__(self):
        return WordNumbers, (dict(self), self.beginnings)

    def __missing__(self, word: bytes) -> int:
        number = self.beginnings.get(beginning(word), 0)
        if len(self) < REMEMBERED:
            self[word] = number
        return number


@dataclass(frozen=True)
class ToxicityModel:
    """``numbers`` numbers the known words; ``own`` and ``before`` hold their weights for a word and the next."""

    numbers: WordNumbers
    own: np.ndarray
    before: np.ndarray
    steps: np.ndarray

    def word_numbers(self, plain: bytes) -> np.ndarray:
        pieces = [np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)) for words in _split(plain)]
        return np.concatenate([np.empty(0, np.int32), *pieces])

    def marginals(self, numbers: np.ndarray) -> np.ndarray:
        """Probability of the toxic tag for each word of one text.

        The text is one chain. Its blocks are worked off from the last to the first, each with the
        odds that the words before and after it give, so only one block's arrays are held.
        """
        move = np.exp(self.steps)
        starts = range(0, len(numbers), BLOCK)
        enter = [1.0]
        for start in starts[:-1]:
            enter.append(_pass(self._potential(numbers, start), move, enter[-1])[1])
        found, after = np.empty(len(numbers)), 1.0
        for start, before in zip(reversed(starts), reversed(enter)):
            potential = self._potential(numbers, start)
            forward, _ = _pass(potential, move, before)
            backward, after = _pass(potential[::-1], move.T, after)
            odds = forward * potential * backward[::-1]
            found[start : start + BLOCK] = odds / (1 + odds)
        return found

    def _potential(self, numbers: np.ndarray, start: int) -> np.ndarray:
        """How much each word of a block raises the odds of the toxic tag."""
        odds = self.own[numbers[start : start + BLOCK]]
        skip = 0 if start else 1  # the first word of the text has none before it
        odds[skip:] += self.before[numbers[start + skip - 1 : start + len(odds) - 1]]
        return _exp(odds)


def _exp(odds: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(odds, -30, 30))


def _sweep(potential: np.ndarray, move: np.ndarray, enter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of the toxic tag at each word from the words before it alone, and those after the last word.

    ``potential`` has a line per word and a column per row of text; ``enter`` holds the odds
    at the first word of each row.
    """
    (stay, start), (stop, go_on) = move
    before, odds = np.empty_like(potential), enter
    for t, raised in enumerate(potential):
        before[t] = odds
        odds = odds * raised
        odds = (start + go_on * odds) / (stay + stop * odds)
    return before, odds


def _pass(potential: np.ndarray, move: np.ndarray, enter: float) -> tuple[np.ndarray, float]:
    """:func:`_sweep` for one sequence of words.

    Its rows are swept side by side, again and again until each starts with the odds that the row
    before ends with. Every sweep settles at least one more row; as far words hardly matter, two or three settle all.
    """
    size = len(potential)
    rows = np.ones((-(-size // ROW), ROW))
    rows.reshape(-1)[:size] = potential
    rows = np.ascontiguousarray(rows.T)
    first = np.full(rows.shape[1], enter)
    while True:
        before, last = _sweep(rows, move, first)
        if np.allclose(first[1:], last[:-1], rtol=1e-10, atol=0):
            break
        first[1:] = last[:-1]
    before = before.T.reshape(-1)[:size]
    return before, float(_sweep(potential[-1:], move, before[-1])[1])


def _toxic_words(texts: list[list[bytes]], toxic: list[int], purity: float, doubt: float = 0.05) -> set[bytes]:
    """Words that are nearly always in toxic texts, and too often for chance.

    Surroundings are counted instead of texts, which keeps a much-copied toxic text
    from lending its harmless words weight. They are words a little apart, so
    an insult that always stands in the same phrase counts each time. Among all words
    seen as often, fewer than ``doubt`` are expected to pass by chance.
    """
    seen: tuple[dict, dict] = ({}, {})
    gap = [b""] * 4
    for words, label in zip(texts, toxic):
        for word, *around in set(zip(words, gap + words, words[4:] + gap)):
            seen[label].setdefault(word, set()).add(tuple(around))
    bad, good = (max(1, sum(map(len, seen[label].values()))) for label in (1, 0))
    share = bad / (bad + good)
    times = np.sort([len(seen[0].get(word, ())) + len(seen[1].get(word, ())) for word in seen[0].keys() | seen[1].keys()])
    found = set()
    for word, contexts in seen[1].items():
        hits, clean = len(contexts), len(seen[0].get(word, ()))
        if hits < purity * (hits + clean * bad / good):
            continue
        # Chernoff bound of the chance that so many of a harmless word's surroundings are toxic.
        part = hits / (hits + clean)
        chance = hits * log(share / part) + (clean * log((1 - share) / (1 - part)) if clean else 0)
        if part > share and chance + log(len(times) - np.searchsorted(times, hits + clean)) < log(doubt):
            found.add(word)
    return found


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = 1500, purity: float = 0.985, rounds: int = 60
) -> ToxicityModel | None:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Uses the whole texts of at most ``sample`` documents of each label, picked by hash order.
    Returns ``None`` when there is no toxic document or no word that marks one.
    """
    turn = [F.xxhash64("doc_id"), "doc_id"]
    known = labels.select("doc_id", "toxic").distinct()
    clean, bad = (known.where(F.col("toxic") == label).orderBy(*turn).limit(sample) for label in (0, 1))
    picked = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    picked = picked.join(F.broadcast(clean.union(bad)), "doc_id").orderBy(*turn, "toxic", "text").collect()
    texts = [plain_words(row["text"]) for row in picked]
    toxic = [row["toxic"] for row in picked]
    marked = _toxic_words(texts, toxic, purity)
    if not marked:
        return None
    numbers: dict[bytes, int] = {}
    for words in texts:
        for word in words:
            numbers.setdefault(word, len(numbers) + 1)
    numbered = [np.fromiter(map(numbers.get, words), np.int32, len(words)) for words in texts]
    tags = [np.fromiter((bool(label) and word in marked for word in words), bool, len(words)) for words, label in zip(texts, toxic)]
    own, before, steps = _learn(numbered, tags, len(numbers) + 1, rounds)
    # Unknown words count as harmless, so only words that raise a probability are kept.
    known = [(word, i) for word, i in numbers.items() if own[i] > own[0] + 0.5 or before[i] > 0.5]
    order = np.array([0, *(i for _, i in known)])
    places = {word: i + 1 for i, (word, _) in enumerate(known)}
    harmless = {beginning(word) for word in numbers if word not in marked}
    shared = {beginning(word): i for word, i in places.items() if word in marked}
    shared = {start: i for start, i in shared.items() if start not in harmless}
    return ToxicityModel(WordNumbers(places, shared), own[order], before[order], steps)


def _in_rows(texts: list[np.ndarray]) -> np.ndarray:
    """Texts cut into columns of ``ROW`` words, each text's last one filled up with zeros."""
    filled = [part for text in texts for part in (text, np.zeros(-len(text) % ROW, text.dtype))]
    return np.ascontiguousarray(np.concatenate(filled).reshape(-1, ROW).T)


def _learn(
    texts: list[np.ndarray], tags: list[np.ndarray], size: int, rounds: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximise the likelihood of the ``tags`` of numbered ``texts`` by gradient steps scaled per weight.

    Rows of a text take the odds at their ends from their neighbours' last round, so they
    form one chain as the weights settle.
    """
    x, y = _in_rows(texts), _in_rows(tags)
    previous = _in_rows([np.insert(text[:-1], 0, 0) if len(text) else text for text in texts])
    ends = np.cumsum([-(-len(text) // ROW) for text in texts if len(text)])
    inner = np.ones(x.shape[1] + 1, bool)  # borders between two rows of the same text
    inner[[0, *ends]] = False
    own, before, steps = np.zeros(size), np.zeros(size), np.zeros((2, 2))
    shared = -4.0  # a word is harmless unless its own weight says otherwise
    count = np.bincount(x.ravel(), minlength=size) + 1.0
    seen = np.array([[((y[:-1] == a) & (y[1:] == b)).sum() for b in (False, True)] for a in (False, True)])
    enter, after = np.ones(x.shape[1]), np.ones(x.shape[1])
    for _ in range(rounds):
        move = np.exp(steps)
        potential = _exp((own + shared)[x] + before[previous])
        forward, last = _sweep(potential, move, enter)
        backward, first = _sweep(potential[::-1], move.T, after)
        backward = backward[::-1]
        enter[1:] = np.where(inner[1:-1], last[:-1], 1)
        after[:-1] = np.where(inner[1:-1], first[1:], 1)
        forward *= potential
        odds = forward * backward
        miss = y - odds / (1 + odds)
        moved = _expected_steps(forward[:-1], (potential * backward)[1:], move)
        own += 8 * np.bincount(x.ravel(), miss.ravel(), size) / count - 0.002 * own
        before += 2 * np.bincount(previous.ravel(), miss.ravel(), size) / count - 0.02 * before
        before[0] = 0
        shared += 4 * miss.mean()
        steps += (seen - moved) / (seen + moved + 10)
    own[0] = 0
    return own + shared, before, steps


def _expected_steps(left: np.ndarray, right: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Expected number of each tag step, from the odds at its left and right word."""
    (stay, start), (stop, go_on) = move
    every = stay + start * right + left * (stop + go_on * right)
    return np.array([[(stay / every).sum(), (start * right / every).sum()], [(stop * left / every).sum(), (go_on * left * right / every).sum()]])


def find_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every document and locate its toxic words after learning from ``labels(doc_id, toxic)``.

    Returns one row per input row: ``doc_id``, ``score`` (highest probability of
    any word, 0 to 1), ``predicted`` (1 from ``threshold``) and ``spans``, the byte
    offsets ``(start, stop)`` in the UTF-8 text of each run of words that reach
    the threshold. Texts that are NULL or have no letters score 0. Labels that are
    NULL or name no document are ignored; without toxic labels every score is 0.
    """
    model = fit_toxicity(docs, labels)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores, spans = _tag_texts(texts, model, threshold)
            arrays = [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(spans, _SPANS)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "score", "spans"])

    schema = "doc_id long, score double, spans array<struct<start: long, stop: long>>"
    scored = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(tag, schema)
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _tag_texts(texts: list[bytes | None], model: ToxicityModel | None, threshold: float) -> tuple[list, list]:
    scores, spans = [], []
    quiet: dict[int, float] = {}
    for text in texts:
        plain = (text or b"").translate(_PLAIN)
        numbers = np.empty(0) if model is None else model.word_numbers(plain)
        if not numbers.any():  # only unknown words: all that counts is their number, and beyond a row not even that
            size = min(len(numbers), ROW)
            if size not in quiet:
                quiet[size] = float(model.marginals(np.zeros(size, np.int32)).max()) if size else 0.0
            scores.append(quiet[size])
            spans.append([])
            continue
        chance = model.marginals(numbers)
        scores.append(float(chance.max()))
        spans.append(_runs(plain, chance >= threshold))
    return scores, spans


def _runs(plain: bytes, toxic: np.ndarray) -> list[dict]:
    """Byte offsets of each run of toxic words in a text that holds only words and spaces."""
    if not toxic.any():
        return []
    edges = np.flatnonzero(np.diff(np.frombuffer(plain, np.uint8) != 32, prepend=False, append=False))
    runs = np.flatnonzero(np.diff(toxic, prepend=False, append=False))
    starts, stops = edges[::2][runs[::2]], edges[1::2][runs[1::2] - 1]
    return [{"start": start, "stop": stop} for start, stop in zip(starts.tolist(), stops.tolist())]
