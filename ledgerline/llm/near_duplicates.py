"""Near-duplicate documents by b-bit MinHash, banding and exact confirmation.

1. Texts with the same words are one class; only its smallest ``doc_id`` goes on.
2. Each class gets 128 minima of its shingle set. Runs of four minima are band
   keys; the low two bits of all minima are packed into 256 bits.
3. Classes that share a band key are first compared with the smallest one there.
   A pair whose packed bits suggest enough similarity is confirmed on full sets.
   Links make components.
4. Classes that share a band key but ended in different components are compared
   across those components, so no link between unlike texts is missed, and a
   group of near copies is never expanded into all its pairs. A text with too
   many shingles of its own can't be linked to anything: it is left out first.

Two sets at similarity 0.75 share no band key with probability 5e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import smallest_reachable
from ledgerline.llm.storage import saved
from ledgerline.llm.text import mixed, shingle_set

MINIMA = 128
BAND_ROWS = 4
KEPT_BITS = 2
SIMILARITY_PERCENT = 75
# Texts that must be compared with many others get so many minima for a closer estimate.
FINE_MINIMA = 1024

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**32, FINE_MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, FINE_MINIMA, dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_BAND_SALTS = _RANDOM.integers(0, 2**63, MINIMA // BAND_ROWS, dtype=np.uint64)

SIGNATURES = "doc_id long, digest binary, n_shingles long, b0 long, b1 long, b2 long, b3 long, bands array<long>"


def minima(shingles: np.ndarray, count: int = MINIMA) -> np.ndarray:
    """Smallest value of the set under each of the hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(count, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 1024):
        part = short[start : start + 1024, None] * _FACTORS[:count] + _SHIFTS[:count]
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """The low two bits of 64 minima at a time: an integer of their first bits, then one of their second bits."""
    low = mixed(lowest.astype(np.uint64)) & np.uint64(2**KEPT_BITS - 1)
    bits = low.reshape(-1, 1, 64) >> np.arange(KEPT_BITS, dtype=np.uint64)[:, None] & np.uint64(1)
    return np.bitwise_or.reduce(bits << np.arange(64, dtype=np.uint64), axis=2).ravel().view(np.int64)


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One key for each run of four minima."""
    rows = lowest.reshape(-1, BAND_ROWS).astype(np.uint64)
    return mixed((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_SALTS).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            shingles = shingle_set(text)
            if len(shingles):
                lowest = minima(shingles)
                words = b" ".join(text.lower().split())
                bits, bands = packed_bits(lowest).tolist(), band_keys(lowest).tolist()
                rows.append((doc_id, xxhash.xxh3_128_digest(words), len(shingles), *bits, bands))
            else:
                rows.append((doc_id, None, 0, None, None, None, None, None))
        names = ["doc_id", "digest", "n_shingles", "b0", "b1", "b2", "b3", "bands"]
        kinds = [pa.int64(), pa.binary(), pa.int64(), *[pa.int64()] * 4, pa.list_(pa.int64())]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def signatures(docs: DataFrame) -> DataFrame:
    """One row per document: digest of its words, set size, packed minima and band keys."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_sign, SIGNATURES)


def estimated_similarity(left: str, right: str, count: int = MINIMA) -> Column:
    """Jaccard estimate from two packed signatures, corrected for bits that agree by chance.

    Kept short, since the JVM doesn't compile the loop around a very long expression.
    """
    unequal = "+".join(
        "bit_count(" + " | ".join(f"({left}.b{i} ^ {right}.b{i})" for i in range(first, first + KEPT_BITS)) + ")"
        for first in range(0, count * KEPT_BITS // 64, KEPT_BITS)
    )
    chance = 2.0**-KEPT_BITS
    return F.expr(f"((1 - ({unequal}) / {count}D) - {chance}D) / {1 - chance}D")


def least_estimate(count: int) -> float:
    """Five standard deviations of the estimate below the least similarity to find."""
    chance, wanted = 2.0**-KEPT_BITS, SIMILARITY_PERCENT / 100
    agree = chance + (1 - chance) * wanted
    return wanted - 5 * (agree * (1 - agree) / count) ** 0.5 / (1 - chance)


def _fine_signatures(texts: DataFrame) -> DataFrame:
    """``node`` and the packed bits of many more minima for ``texts(node, text)``."""
    names = [f"b{i}" for i in range(FINE_MINIMA * KEPT_BITS // 64)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [packed_bits(minima(shingle_set(text), FINE_MINIMA)) for text in batch.column("text").to_pylist()]
            columns = np.array(bits, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([batch.column("node"), *map(pa.array, columns)], ["node", *names])

    return texts.select("node", "text").mapInArrow(sign, ", ".join(f"{name} long" for name in ["node", *names]))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked, last, left = [], None, None
        for a, b, text_a, text_b in zip(*(c.to_pylist() for c in batch.columns)):
            if last != a:
                last, left = a, shingle_set(text_a)
            right = shingle_set(text_b)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * shared >= SIMILARITY_PERCENT * (len(left) + len(right) - shared):
                linked.append((a, b))
        columns = list(zip(*linked)) or [(), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_confirm, "a long, b long")


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, text in zip(*(c.to_pylist() for c in batch.columns)):
            shingles = shingle_set(text).view(np.int64)
            nodes = np.full(len(shingles), node, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(shingles)], ["node", "shingle"])


def _common_shingles(texts: DataFrame) -> DataFrame:
    """``(node, common)``: how many of a text's shingles another one of ``texts(node, text)`` has too."""
    found = texts.mapInArrow(_explode_shingles, "node long, shingle long")
    shared = found.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return found.join(shared.select("shingle"), "shingle").groupBy("node").agg(F.count("*").alias("common"))


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components(node, component)``, which leave out the components' own nodes, after adding ``links(a, b)``."""
    if links.isEmpty():
        return components
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return smallest_reachable(known.union(links))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links) and ``kept`` (it is that
    document). NULL, empty and blank texts have no shingles and stay alone. Rows
    that repeat a ``doc_id`` count as one document and share its component. Rows
    without a ``doc_id`` cannot be linked: they get no component and are kept.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = saved(signatures(docs), "signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    signature = F.struct(F.col("doc_id").alias("node"), "n_shingles", "b0", "b1", "b2", "b3", "bands")
    heads = usable.groupBy("digest").agg(F.min(signature).alias("head")).select("digest", "head.*")
    heads = saved(heads, "heads")
    classes, heads = heads.select("digest", "node"), heads.drop("digest")

    keyed = heads.select("node", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = saved(keyed.join(shared.select("band", "first"), "band"), "members")

    sizes = f"100 * least(l.n_shingles, r.n_shingles) >= {SIMILARITY_PERCENT} * greatest(l.n_shingles, r.n_shingles)"
    alike = F.expr(sizes) & (estimated_similarity("l", "r") >= least_estimate(MINIMA))
    marks = heads.drop("bands")
    nodes = members.select("node").distinct()
    texts = docs.join(nodes, docs["doc_id"] == nodes["node"]).select("node", docs["text"].cast("binary").alias("text"))
    texts = saved(texts, "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return saved(_confirmed(saved(pairs.distinct(), "pairs"), texts), "confirmed")

    stars = members.where("first < node").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    stars = (
        stars.join(marks.alias("l"), F.col("a") == F.col("l.node"))
        .join(marks.alias("r"), F.col("b") == F.col("r.node"))
        .where(alike)
        .select("a", "b")
    )
    found = smallest_reachable(confirmed(stars))

    # Bands whose members are not all linked yet.
    named = members.join(found, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    mixed_bands = named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = saved(named.join(mixed_bands.where("low < high").select("band"), "band").drop("component"), "mixed-bands")
    common = saved(_common_shingles(texts.join(placed.select("node").distinct(), "node")), "common")
    # Similar sets share at least 3/7 of their summed sizes, or 3/4 of either one.
    share, least = SIMILARITY_PERCENT / (100 + SIMILARITY_PERCENT), SIMILARITY_PERCENT / 100
    placed = placed.join(common, "node").join(marks, "node").where(F.col("common") >= least * F.col("n_shingles"))
    # The text with the fewest shingles of its own is the most central one of its band.
    central = placed.groupBy("band").agg(F.max(F.struct(F.col("common") / F.col("n_shingles"), "node")).alias("top"))
    placed = saved(placed.join(central.select("band", F.col("top.node").alias("centre")), "band"), "linkable")
    enough = F.expr(f"least(l.common, r.common) >= {share - 1e-9}D * (l.n_shingles + r.n_shingles)")
    pair = [F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")]

    def in_components(rows: DataFrame) -> DataFrame:
        return rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))

    now = in_components(placed)
    centres = now.where("node = centre").alias("l")
    near = centres.join(now.alias("r"), F.expr("l.band = r.band AND l.component <> r.component")).where(alike & enough)
    found = _joined(found, confirmed(near.select(pair)))

    # What is still outside its centre's component is compared with the whole band.
    now = in_components(placed)
    main = now.where("node = centre").select("band", F.col("component").alias("main"))
    now = now.join(main, "band")
    open_bands = now.where("component <> main").select("band").distinct()
    now = saved(now.join(open_bands, "band").select("band", "node", "component", "main", "common", "n_shingles"), "placed")
    fine = saved(_fine_signatures(texts.join(now.select("node").distinct(), "node")), "fine-signatures")
    now = saved(now.join(fine, "node").join(heads.select("node", "bands"), "node"), "compared")
    outside = now.where("component <> main").alias("l")
    across = outside.join(now.alias("r"), F.expr("l.band = r.band AND l.component <> r.component"))
    across = across.where(F.expr(sizes) & enough & F.expr("r.component = r.main OR l.node < r.node"))
    across = across.where(estimated_similarity("l", "r", FINE_MINIMA) >= least_estimate(FINE_MINIMA))
    # Of all bands that two texts share, one gives the pair.
    across = across.where("l.band = array_min(array_intersect(l.bands, r.bands))")
    found = _joined(found, confirmed(across.select(pair)))

    named = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return (
        signed.select("doc_id", "digest", "n_shingles")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", F.expr("if(doc_id IS NULL, NULL, coalesce(component_id, doc_id))").alias("component_id"))
        .withColumn("kept", F.expr("doc_id IS NULL OR doc_id = component_id"))
    )
