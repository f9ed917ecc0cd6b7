"""Token sequences of fixed length whose sources keep their target proportions.

Every source is a queue of tokens. Each round takes from every queue its share of a
window, cutting documents where the share ends, so a long document spreads over many
windows instead of filling them. How many tokens a source has given by any round
follows from its share, so all pieces are placed by running sums instead of one long
loop. The stream is then cut every 1024 tokens.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.storage import saved

LENGTH = 1024
SEPARATOR = 0
# Rows that one task sums up and tokens that are placed at once; both bound memory, not results.
QUEUE_ROWS = 20_000
SLICE = 4096


# How the byte-level vocabulary splits text before it joins bytes to tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_BLANK_NEXT_TO_SPACE = re.compile(r" \s|\s ")


class _Encoder(dict):
    """Ids of what stands after a blank, as bytes; a bounded cache, since most words come back often.

    A blank always starts a token of its own or that of the word after it. So a
    text without white space next to a blank splits there without changing its
    ids, and so does a word before its last full stop or comma.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        special = {END_OF_TEXT: len(ranks)}
        self.tokens = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.code = "H" if len(ranks) < 2**16 else "I"
        self.marks = {mark: self.whole(mark) for mark in ".,"}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= 1_000_000:
            self.clear()
        if part[-1:] in self.marks and part[-2:-1].isalpha():
            ids = self[part[:-1]] + self.marks[part[-1]]
        else:
            ids = self.whole(" " + part)
        self[part] = ids
        return ids

    def whole(self, text: str) -> bytes:
        ids = self.tokens.encode(text, allowed_special="all") if END_OF_TEXT in text else self.tokens.encode_ordinary(text)
        return array(self.code, ids).tobytes()

    def encode(self, text: str) -> bytes:
        if _BLANK_NEXT_TO_SPACE.search(text) or text[:1] == " " or text[-1:] == " ":
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


_ENCODERS: dict[str, _Encoder] = {}


def _tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``source``, the ids with the separator as bytes, and their number."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, _Encoder(tokenizer))
        end = array(encoder.code, [SEPARATOR]).tobytes()
        for batch in batches:
            ids = [encoder.encode(text or "") + end for text in batch.column("text").to_pylist()]
            sizes = [len(x) // len(end) for x in ids]
            arrays = [batch.column("doc_id"), batch.column("source"), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "source", "ids", "n"])

    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text")
    return texts.mapInArrow(encode, "doc_id long, source string, ids binary, n long")


def _queued(queue: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Number of tokens ahead of each row of ``queue(row, source, n)`` in its source, and the tokens of each source."""
    parts = max(1, queue.count() // QUEUE_ROWS)
    queue = queue.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    sums = queue.groupBy("source", "part").agg(F.sum("n").alias("size"))
    earlier = Window.partitionBy("source").orderBy("part")
    sums = saved(sums.withColumn("before", F.sum("size").over(earlier) - F.col("size")), "queue-sums")
    sizes = {row["source"]: row["size"] for row in sums.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    inside = Window.partitionBy("source", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    ahead = F.col("before") + F.sum("n").over(inside) - F.col("n")
    return queue.join(sums.drop("size"), ["source", "part"]).select("row", ahead.alias("ahead")), sizes


class _Rounds:
    """Where the tokens of each source stand in the stream."""

    def __init__(self, sizes: dict[str, int], targets: dict[str, float] | None):
        self.numbers = {source: i for i, source in enumerate(sorted(sizes))}
        self.sizes = np.array([sizes[source] for source in self.numbers], np.int64)
        shares = self.sizes / max(1, self.sizes.sum())
        named = np.array([(targets or {}).get(source, 0.0) for source in self.numbers])
        if (named > 0).any():
            named = named / named.sum()
            longest = (self.sizes[named > 0] / named[named > 0]).max()
            shares = np.where(named > 0, named, self.sizes / longest)
        self.quanta = shares * LENGTH

    def given(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each source has given before each round."""
        return np.minimum(np.floor(rounds[:, None] * self.quanta).astype(np.int64), self.sizes)

    def pieces(self, source: str, ahead: int, n: int) -> Iterator[tuple[int, int, int]]:
        """Start, length and place in the stream of each piece of ``n`` tokens that have ``ahead`` before them."""
        i = self.numbers[source]
        at, end = ahead, ahead + n
        while at < end:
            rounds = self.rounds_of(i, at, min(end, at + SLICE))
            given, after = self.given(rounds), self.given(rounds + 1)
            low, high = given[:, i], after[:, i]
            places = given.sum(axis=1) + (after - given)[:, :i].sum(axis=1) - low
            starts, stops = np.maximum(low, at), np.minimum(high, end)
            for start, stop, place in zip(starts.tolist(), stops.tolist(), places.tolist()):
                if start < stop:
                    yield start - ahead, stop - start, place + start
            at = int(stops[-1])

    def rounds_of(self, i: int, at: int, stop: int) -> np.ndarray:
        """The rounds in which a source gives its tokens from ``at`` to ``stop``, and perhaps one before and after."""
        quantum = self.quanta[i]
        if quantum >= 1:
            return np.arange(max(0, int(at / quantum) - 1), int(stop / quantum) + 2)
        # A rare source gives nothing in most rounds.
        tokens = np.arange(at, stop)
        rounds = np.ceil((tokens + 1) / quantum).astype(np.int64) - 1
        rounds -= np.floor(rounds * quantum) > tokens  # where the division was rounded
        rounds += np.floor((rounds + 1) * quantum) <= tokens
        return rounds


def _cutter(rounds: _Rounds):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, source, ids, n, ahead in zip(*(c.to_pylist() for c in batch.columns)):
                wide = np.frombuffer(ids, np.uint16 if len(ids) == 2 * n else np.uint32).astype("<u4")
                for start, left, place in rounds.pieces(source, ahead, n):
                    while left:
                        sequence, offset = divmod(place, LENGTH)
                        length = min(LENGTH - offset, left)
                        rows.append((doc_id, start, length, zlib.crc32(wide[start : start + length]), n, sequence, offset))
                        start, left, place = start + length, left - length, place + length
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return cut


def pack_documents(docs: DataFrame, tokenizer: str | None = None, targets: dict[str, float] | None = None) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024; only the last may be shorter.

    ``tokenizer`` is a file of byte-pair ranks (by default ``byte_bpe_50k.tiktoken``
    in the folder ``TOKENIZER_DIR``); id 0 ends each document. ``targets`` gives sources
    their share of each window, in any unit; without it, all sources run out together.
    A source without a share, or with one of 0, is spread evenly over all windows.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its document's
    ids before it), ``length``, ``ids_crc32`` (of little-endian unsigned 32-bit
    ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. NULL
    texts are empty and give one id; documents without a source form a queue;
    repeated rows are packed each time. Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = _tokenized(docs, path).withColumn("row", F.monotonically_increasing_id())
    tokens = saved(tokens, "tokens")
    queued, sizes = _queued(tokens.select("row", "source", "n"))
    pieces = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return tokens.join(queued, "row").select("doc_id", "source", "ids", "n", "ahead").mapInArrow(
        _cutter(_Rounds(sizes, targets)), pieces
    )
