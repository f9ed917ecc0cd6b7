"""Passages and lines that documents repeat word for word, found by hashing every stretch.

A passage may be pasted anywhere, so every run of 25 words is hashed, whatever stands
around it, and so is every shorter line as a whole, unless it is so short that texts
share it by chance or custom. The earliest occurrence by
document and place stays. Each later one is cut, in other documents and in the same
one, and overlapping runs join to the true ends of the passage.

Documents are dealt into blocks. A block first sends half of each of its distinct digests
and learns which ones other blocks may have. Only these it then sends in full, with the
first document that has them, to learn which an earlier document has. So a passage costs
one entry per block, however often it is repeated, and most text costs half a digest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import (
    ELSEWHERE,
    SHORT,
    key_ranges,
    keys_elsewhere,
    mixed,
    shared_keys,
    short_keys,
    window_hashes,
    word_hashes,
)

STRETCH = 25
# Bytes of text in a block; bounds memory, not results.
BLOCK_BYTES = 6_000_000
# Blocks whose digests are compared by one task, for a range of digests.
BLOCKS_PER_RANGE = 4

_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_POWERS = np.cumprod(np.full(STRETCH, 0x9E3779B97F4A7C15, np.uint64))
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def _word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte offset of every word."""
    blank = np.concatenate([[True], _SPACE[np.frombuffer(text, np.uint8)], [True]])
    edge = np.flatnonzero(blank[1:] != blank[:-1])
    return edge[::2], edge[1::2]


def stretches(text: bytes, line_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, first word and number of words of every run of 25 words, and of every line of ``line_words`` to 24."""
    words = word_hashes(text.lower().split())
    if not len(words):
        return words, np.empty(0, np.int64), np.empty(0, np.int64)
    runs = window_hashes(words, STRETCH)
    breaks = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) == 10)])
    first = np.flatnonzero(np.diff(breaks[_word_edges(text)[0]], prepend=-1))
    sizes = np.diff(first, append=len(words))
    place = np.minimum(np.arange(len(words)) - np.repeat(first, sizes), STRETCH - 1)
    lines = mixed(np.add.reduceat(words * _POWERS[place], first) + sizes.astype(np.uint64))
    short = (sizes >= line_words) & (sizes < STRETCH)
    return (
        np.concatenate([runs, lines[short]]),
        np.concatenate([np.arange(len(runs)), first[short]]),
        np.concatenate([np.full(len(runs), STRETCH), sizes[short]]),
    )


def _in_order(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _block_stretches(block: pa.Table, line_words: int) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of each text of an ordered block; its distinct digests with the first document and word; all places."""
    ids = block["doc_id"].to_pylist()
    found = [stretches(b"" if i is None else text or b"", line_words) for i, text in zip(ids, block["text"].to_pylist())]
    # The leading zero gives a block without words a digest, too.
    digests = np.concatenate([np.zeros(1, np.uint64), *(digests for digests, _, _ in found)])
    keys, index, places = np.unique(digests, return_index=True, return_inverse=True)
    docs = np.repeat(np.array([0, *(i or 0 for i in ids)]), [1, *(len(digests) for digests, _, _ in found)])
    words = np.concatenate([[0], *(first for _, first, _ in found)])
    return found, keys, docs[index], words[index], places[1:]


def _earlier(rows: pa.Table) -> pa.Table:
    """Tell each block the places of those digests of one range that an earlier document of another block has."""
    keys = [np.frombuffer(x, np.uint64) for x in rows["keys"].to_pylist()]
    docs = np.concatenate([np.frombuffer(x, np.int64) for x in rows["docs"].to_pylist()])
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, places, docs)
    later = np.split(docs != first[places], np.cumsum([len(x) for x in keys])[:-1])
    found = [np.frombuffer(at, np.int32)[x].tobytes() for at, x in zip(rows["at"].to_pylist(), later)]
    return pa.table([rows["block"], found], ["block", "later"])


def _cut(text: bytes, repeated: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[bytes, list[dict]]:
    """The text without its repeated stretches, and the byte offsets of what was cut."""
    starts, stops = _word_edges(text)
    depth = np.zeros(len(starts) + 1, np.int64)
    np.add.at(depth, first[repeated], 1)
    np.add.at(depth, first[repeated] + sizes[repeated], -1)
    edge = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
    spans = [{"start": int(starts[a]), "stop": int(stops[b - 1])} for a, b in zip(edge[::2], edge[1::2])]
    edges = [0, *(x for span in spans for x in span.values()), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def remove_repeated_passages(docs: DataFrame, carried: tuple[str, ...] = (), line_words: int = 12) -> DataFrame:
    """Cut passages of 25 words or more, and whole lines of at least ``line_words``, that occurred before.

    Returns, per input row, ``doc_id``, the remaining ``text``, ``removed``, the
    byte offsets ``(start, stop)`` of what was cut from the original UTF-8 text, and
    the ``carried`` columns as they were. An occurrence is earlier in a document with a
    smaller ``doc_id``, or further up in the same one if the two do not overlap.
    Case and white space are ignored in comparing. A text that is a single
    short line is a document, not a repeated line, and stays. So do NULL texts and
    rows without a ``doc_id``. Rows that repeat a ``doc_id`` count as one document,
    and each is cut by its own text.
    """
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    number = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), *carried)
    blocks = texts.select(F.pmod(number, F.lit(parts)).alias("block"), "*").groupBy("block")

    ranges = 1 + parts // BLOCKS_PER_RANGE

    def ask(block: pa.Table) -> pa.Table:
        return short_keys(block["block"][0].as_py(), _block_stretches(_in_order(block), line_words)[1], ranges)

    def send(block: pa.Table, answers: pa.Table) -> pa.Table:
        _, keys, first_docs, _, _ = _block_stretches(_in_order(block), line_words)
        shared = shared_keys(keys, ranges, dict(zip(answers["part"].to_pylist(), answers["elsewhere"].to_pylist())))
        at = np.flatnonzero(shared).astype(np.int32)
        found, cuts = key_ranges(keys[at], ranges)
        columns = [[x.tobytes() for x in np.split(column, cuts)][: len(found)] for column in (keys[at], first_docs[at], at)]
        ids = np.full(len(found), block["block"][0].as_py())
        return pa.table([pa.array(found), pa.array(ids), *(pa.array(c, pa.binary()) for c in columns)], ["part", "block", "keys", "docs", "at"])

    def cut(block: pa.Table, later: pa.Table) -> pa.Table:
        block = _in_order(block)
        found, keys, first_docs, first_words, places = _block_stretches(block, line_words)
        own = np.ones(len(keys), bool)
        own[np.frombuffer(b"".join(later["later"].to_pylist()), np.int32)] = False
        texts, removed, at = [], [], 0
        for doc_id, text, (digests, first, sizes) in zip(block["doc_id"].to_pylist(), block["text"].to_pylist(), found):
            mine = places[at : at + len(digests)]
            at += len(digests)
            spans = []
            repeated = ~own[mine] | (first_docs[mine] != doc_id) | (first >= first_words[mine] + sizes)
            if len(digests) == 1 and sizes[0] < STRETCH and sizes[0] == len(text.split()):
                repeated[:] = False
            if repeated.any():
                text, spans = _cut(text, repeated, first, sizes)
            texts.append(text)
            removed.append(spans)
        columns = [block["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(removed, _SPANS)]
        return pa.table([*columns, *(block[name] for name in carried)], ["doc_id", "text", "removed", *carried])

    answers = blocks.applyInArrow(ask, SHORT).groupBy("part").applyInArrow(keys_elsewhere, ELSEWHERE)
    sent = blocks.cogroup(answers.groupBy("block")).applyInArrow(send, "part long, block long, keys binary, docs binary, at binary")
    later = sent.groupBy("part").applyInArrow(_earlier, "block long, later binary")
    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in carried)
    schema = f"doc_id long, text string, removed array<struct<start: int, stop: int>>{kept}"
    return blocks.cogroup(later.groupBy("block")).applyInArrow(cut, schema)
