"""Cross-entropy difference of documents under two matched n-gram models.

A target model is counted on trusted documents and a background model on all
documents, over the same vocabulary and with the same smoothing. Per symbol, the
difference of the two losses says how much more a text resembles the trusted
ones; its mean scores the document.

Both models count words and pairs of words, as many as the documents have. A text's
own words are left out of the counts that score it, so trusted texts gain nothing
from having been counted. A word that no other text has is spelled out instead, by
runs of three symbols.

Documents are dealt into blocks. A block sends its distinct words and pairs, each
once, to be summed over all blocks, and gets back the sums of those that other blocks
have, too. So neither a frequent word nor a large vocabulary has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved
from ledgerline.llm.text import ELSEWHERE, key_ranges, mixed, shared_keys, word_hashes

# Bytes of text in a block; bounds memory, not results.
BLOCK_BYTES = 6_000_000
# Blocks whose words are compared by one task, for a range of digests.
BLOCKS_PER_RANGE = 4
# Up to so many trusted ids (some 30 MB) are sent to every task; with more, texts move to meet them.
BROADCAST_IDS = 2_000_000
# Key under which the number of all words is counted.
ALL_WORDS = np.uint64(0)

# Spelling knows 64 symbols: white space, line feed, digit, 11 kinds of punctuation,
# letters without case, and the bytes of all other characters by their low bits.
VOCABULARY = 64


def _symbol(byte: int) -> int:
    char = chr(byte).lower()
    if byte >= 128:
        return 40 + byte % 24
    if "a" <= char <= "z":
        return 14 + ord(char) - 97
    if char.isdigit():
        return 2
    return 1 if byte == 10 else 0 if byte <= 32 else 3 + byte % 11


_LOOKUP = np.array([_symbol(b) for b in range(256)], np.int32)


def trigrams(text: bytes | None) -> np.ndarray:
    """Number of each run of three symbols, by its last symbol; the text starts after two blanks."""
    symbols = np.concatenate([np.zeros(2, np.int32), _LOOKUP[np.frombuffer(text or b"", np.uint8)]])
    return (symbols[:-2] * VOCABULARY + symbols[1:-1]) * VOCABULARY + symbols[2:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one partition: a row for each trigram that occurs in it."""
    totals = np.zeros((2, VOCABULARY**3), np.int64)
    for batch in batches:
        for text, trusted in zip(*(c.to_pylist() for c in batch.columns)):
            found = np.bincount(trigrams(text), minlength=VOCABULARY**3) if len(text or b"") > 50_000 else None
            if found is None:
                cells, times = np.unique(trigrams(text), return_counts=True)
            else:
                cells = np.flatnonzero(found)
                times = found[cells]
            totals[1, cells] += times
            if trusted:
                totals[0, cells] += times
    cells = np.flatnonzero(totals[1])
    columns = [pa.array(cells), pa.array(totals[0, cells]), pa.array(totals[1, cells])]
    yield pa.RecordBatch.from_arrays(columns, ["trigram", "target", "background"])


def losses(counts: np.ndarray, weight: float = 2.0) -> np.ndarray:
    """Loss in nats of every trigram's last symbol; rare contexts lean on shorter ones."""
    cube = counts.reshape(VOCABULARY, VOCABULARY, VOCABULARY).astype(np.float64)
    single = (cube.sum(axis=(0, 1)) + 1) / (cube.sum() + VOCABULARY)
    pair = cube.sum(axis=0)
    pair = (pair + weight * single) / (pair.sum(axis=1, keepdims=True) + weight)
    return -np.log((cube + weight * pair) / (cube.sum(axis=2, keepdims=True) + weight)).ravel()


def _keys(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a text's words, and of each word with the one before it."""
    words = word_hashes((text or b"").lower().split())
    return words, mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


def _block_keys(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sorted distinct keys of a block, the place of every key among them, and the number of words of each text."""
    found = [_keys(text) for text in texts]
    keys, places = np.unique(np.concatenate([[ALL_WORDS], *(k for pair in found for k in pair)]), return_inverse=True)
    return keys, places[1:], [len(words) for words, _ in found]


def _block_counts(texts: list[bytes | None], marks: list[bool | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Sorted distinct keys of a block, their counts in trusted and in all texts, every key's place, and the texts' sizes."""
    keys, places, sizes = _block_keys(texts)
    trusted, numbers = np.array([bool(x) for x in marks]), np.array(sizes)
    weights = np.repeat(trusted, numbers + np.maximum(numbers - 1, 0))
    counts = np.stack([np.bincount(places[weights], minlength=len(keys)), np.bincount(places, minlength=len(keys))])
    counts[:, 0] = numbers[trusted].sum(), numbers.sum()
    return keys, counts, places, sizes


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on, compressed: first bytes of all, then second bytes, and so on. Their width and size come first."""
    kind = np.min_scalar_type(numbers.max(initial=0))
    planes = numbers.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()
    return np.array([kind.itemsize, len(planes)], np.int64).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    width, size = np.frombuffer(data, np.int64, 2).tolist()
    planes = np.frombuffer(pa.decompress(memoryview(data)[16:], size, "zstd"), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"u{width}").ravel().astype(np.int64)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by the gaps between them, whose upper bytes are mostly zero."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data).view(np.uint64), dtype=np.uint64)


def _sums(rows: pa.Table) -> pa.Table:
    """Tell each block which of its keys of one range others have, and the counts of these over all blocks."""
    keys = [_unpacked_keys(x) for x in rows["keys"].to_pylist()]
    _, places, blocks = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    cuts = np.cumsum([len(x) for x in keys])[:-1]
    shared = np.split(blocks[places] > 1, cuts)
    columns = []
    for name in ("target", "background"):
        sums = np.bincount(places, np.concatenate([_unpacked(x) for x in rows[name].to_pylist()])).astype(np.int64)
        columns.append([_packed(x[which]) for x, which in zip(np.split(sums[places], cuts), shared)])
    bits = [np.packbits(x).tobytes() for x in shared]
    return pa.table([rows["part"], rows["block"], bits, *columns], ["part", "block", "elsewhere", "target", "background"])


def _word_losses(single: np.ndarray, pair: np.ndarray, total: float, every: float) -> np.ndarray:
    """Loss in nats of each word of a text, from its count, that of its pair with the word before, and all words'."""
    chance = (single / max(total, 1) + 1 / max(every, 1)) / 2
    chance[1:] = (chance[1:] + pair / np.maximum(single[:-1], 1)) / 2
    return -np.log(chance)


def _score_text(text: bytes | None, counts: np.ndarray, own: np.ndarray, totals: np.ndarray, trusted: bool, spelling: np.ndarray):
    """Number of symbols, and the mean loss per symbol of the target and the background model."""
    n = (len(own) + 1) // 2
    if not n:
        return len(text or b""), 0.0, 0.0
    blank = _BLANK[np.frombuffer(text, np.uint8)]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    spelled = np.add.reduceat(spelling[:, trigrams(text)], starts, axis=1, dtype=np.float64)
    others = counts - own * np.array([[trusted], [True]])
    left = totals - n * np.array([trusted, True])
    known = others[1, :n] > 0
    losses_of = (_word_losses(others[m, :n], others[m, n:], left[m], left[1]) for m in (0, 1))
    target, background = (np.where(known, loss, spelled[m]).sum() / len(text) for m, loss in enumerate(losses_of))
    return len(text), target, background


_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def cross_entropy_difference(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Score every document; ``trusted(doc_id)`` names those that the target model is counted on.

    Returns, per input row, ``doc_id``, ``n_symbols``, ``target_loss`` and
    ``background_loss`` (mean nats per symbol) and ``score``, the second minus the
    first: the higher, the closer a text is to the trusted ones. Words are compared
    without the case of A to Z. Texts that are NULL or have no words have zero losses
    and score 0. Without trusted documents the target model is uniform. Other
    columns are ignored.
    """
    marked = saved(trusted.where("doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("trusted")).distinct(), "trusted")
    marked = F.broadcast(marked) if marked.count() <= BROADCAST_IDS else marked
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(marked, "doc_id", "left")
    counts = texts.select("text", "trusted").mapInArrow(_count, "trigram long, target long, background long")
    counts = counts.groupBy("trigram").agg(F.sum("target"), F.sum("background")).toPandas().to_numpy(np.int64)
    tables = np.zeros((2, VOCABULARY**3), np.int64)
    tables[:, counts[:, 0]] = counts[:, 1:].T
    spelling = np.stack([losses(table) for table in tables]).astype(np.float32)

    parts = 1 + int(tables[1].sum()) // BLOCK_BYTES
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts))).groupBy("block")

    ranges = 1 + parts // BLOCKS_PER_RANGE

    def count(block: pa.Table) -> pa.Table:
        keys, counts, _, _ = _block_counts(block["text"].to_pylist(), block["trusted"].to_pylist())
        found, cuts = key_ranges(keys, ranges)
        columns = [[_packed_keys(x) for x in np.split(keys, cuts)], *([_packed(x) for x in np.split(c, cuts)] for c in counts)]
        ids = np.full(len(found), block["block"][0].as_py())
        return pa.table([pa.array(found), pa.array(ids), *columns], ["part", "block", "keys", "target", "background"])

    def score(block: pa.Table, sums: pa.Table) -> pa.Table:
        texts, marks = block["text"].to_pylist(), block["trusted"].to_pylist()
        keys, counts, places, sizes = _block_counts(texts, marks)
        sums = sums.sort_by("part")
        shared = shared_keys(keys, ranges, dict(zip(sums["part"].to_pylist(), sums["elsewhere"].to_pylist())))
        for own, name in zip(counts, ("target", "background")):
            own[shared] = np.concatenate([_unpacked(x) for x in sums[name].to_pylist()])
        rows, at = [], 0
        for text, mark, size in zip(texts, marks, sizes):
            mine = places[at : at + size + max(size - 1, 0)]
            at += len(mine)
            _, which, times = np.unique(mine, return_inverse=True, return_counts=True)
            rows.append(_score_text(text, counts[:, mine], times[which], counts[:, 0], bool(mark), spelling))
        size, own, other = np.array(rows, np.float64).reshape(-1, 3).T
        arrays = [block["doc_id"], *map(pa.array, (size.astype(np.int64), own, other, other - own))]
        return pa.table(arrays, ["doc_id", "n_symbols", "target_loss", "background_loss", "score"])

    counted = blocks.applyInArrow(count, "part long, block long, keys binary, target binary, background binary")
    summed = counted.groupBy("part").applyInArrow(_sums, f"{ELSEWHERE}, target binary, background binary")
    schema = "doc_id long, n_symbols long, target_loss double, background_loss double, score double"
    return blocks.cogroup(summed.groupBy("block")).applyInArrow(score, schema)
