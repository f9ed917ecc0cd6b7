"""Words and word shingles, for Python tasks (bytes) and as SQL expressions.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. Comparing text lower-cases A to Z only.
``bytes.split`` and ``bytes.lower`` follow exactly these rules on UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
SPACES = r" \t\n\u000B\u000C\r"
SPACE_CLASS = r"[\\x20\\x09-\\x0D]"

_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    dtype=np.uint64,
)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word's position."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    base = np.uint64(0x9E3779B97F4A7C15)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * base + hashes[i : len(hashes) - size + 1 + i]
    return mixed(total)


def key_ranges(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the equal key ranges that sorted ``keys`` fall into, and where to split the keys between them."""
    number = (keys // np.uint64((2**64 - 1) // ranges + 1 if ranges > 1 else 2**64 - 1)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(number)) + 1
    return number[np.concatenate([[0], cuts])[: len(number)]], cuts


SHORT = "part long, block long, short binary"
ELSEWHERE = "part long, block long, elsewhere binary"


def short_keys(block: int, keys: np.ndarray, ranges: int) -> pa.Table:
    """Half of each of a block's sorted keys, by range: enough to tell almost all that no other block has."""
    found, cuts = key_ranges(keys, ranges)
    shorts = [x.tobytes() for x in np.split(keys.astype(np.uint32), cuts)]
    return pa.table([pa.array(found), pa.array(np.full(len(found), block)), shorts], ["part", "block", "short"])


def keys_elsewhere(rows: pa.Table) -> pa.Table:
    """Tell each block, by one bit for each :func:`short_keys`, which keys of one range other blocks may have, too."""
    shorts = [np.frombuffer(x, np.uint32) for x in rows["short"].to_pylist()]
    every = np.concatenate(shorts)
    ordered = np.sort(every)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    place = np.searchsorted(twice, every)
    shared = np.zeros(len(every), bool) if not len(twice) else twice[np.minimum(place, len(twice) - 1)] == every
    bits = [np.packbits(x).tobytes() for x in np.split(shared, np.cumsum([len(x) for x in shorts])[:-1])]
    return pa.table([rows["part"], rows["block"], bits], ["part", "block", "elsewhere"])


def shared_keys(keys: np.ndarray, ranges: int, bits: dict[int, bytes]) -> np.ndarray:
    """Which of a block's sorted keys other blocks may have, from the answers of :func:`keys_elsewhere` by range."""
    found, cuts = key_ranges(keys, ranges)
    sizes = np.diff([0, *cuts, len(keys)])
    parts = [np.unpackbits(np.frombuffer(bits[part], np.uint8), count=size) for part, size in zip(found.tolist(), sizes)]
    return np.concatenate(parts).astype(bool)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 5-word shingle hashes; a shorter text is one shingle, no words give none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(SHINGLE_WORDS, len(words))))


def words_sql(text: str) -> str:
    """SQL: the words of ``text`` as an array; NULL and blank texts give an empty array."""
    trimmed = f"btrim({text}, '{SPACES}')"
    return f"if(coalesce({trimmed}, '') = '', array(), split({trimmed}, '{SPACE_CLASS}+'))"


def let_sql(value: str, name: str, body: str) -> str:
    """SQL: evaluate ``value`` once and use it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def shingles_sql(words: str) -> str:
    """SQL: hash of every 5-word run of the array ``words``, in order; a shorter array is one run."""
    parts = ", ".join(f"get({words}, i + {k})" for k in range(SHINGLE_WORDS))
    return (
        f"CASE WHEN size({words}) = 0 THEN array() "
        f"ELSE transform(sequence(0, greatest(size({words}) - {SHINGLE_WORDS}, 0)), i -> xxhash64({parts})) END"
    )
