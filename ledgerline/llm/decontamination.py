"""Test items inside training documents, by size-partitioned MinHash containment.

An item is much shorter than most documents, so the similarity of whole sets says
nothing. Instead each item keeps the smallest hashes of its shingles: a random
sample of the item, whose share found in a document estimates how much of the
item the document contains. How many are kept, and how many must be found,
depends on the item's size. Candidates are then confirmed on complete sets. All
of it is SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved
from ledgerline.llm.text import SHINGLE_WORDS, let_sql, shingles_sql, words_sql

# Items of at most so many shingles keep so many minima; a candidate holds so many of them.
# At three quarters containment a true one is missed less than once in ten thousand.
SIZE_CLASSES = ((8, 8, 3), (32, 16, 6), (2**31 - 1, 24, 10))


def _shingle_column(text: str) -> Column:
    return F.expr(let_sql(words_sql(f"lower({text})"), "w", f"array_distinct({shingles_sql('w')})"))


def _by_size(position: int) -> Column:
    cases = [f"WHEN size(shingles) <= {row[0]} THEN least({row[position]}, size(shingles))" for row in SIZE_CLASSES]
    return F.expr(f"CASE {' '.join(cases)} END")


def _short_items(texts: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Items under five words, each as one run, in documents that have that run anywhere."""
    items = benchmark.where("item_id IS NOT NULL").select("item_id", "text")
    items = items.select("item_id", F.expr(f"size({words_sql('lower(text)')})").alias("n"), _shingle_column("text")[0].alias("run"))
    items = saved(items.where(f"n BETWEEN 1 AND {SHINGLE_WORDS - 1}"), "short-items")
    lengths = [row["n"] for row in items.select("n").distinct().collect()]
    if not lengths:
        return None
    runs = ", ".join(
        f"if(size(w) < {n}, array(), transform(sequence(0, greatest(size(w) - {n}, 0)), "
        f"i -> xxhash64({', '.join(f'get(w, i + {k})' for k in range(n))})))"
        for n in lengths
    )
    found = F.expr(let_sql(words_sql("lower(text)"), "w", f"array_distinct(concat({runs}))"))
    pairs = texts.select("doc_id", F.explode(found).alias("run")).join(items, "run")
    return pairs.select("doc_id", "item_id", F.lit(1).alias("n_shingles"), F.lit(1).alias("n_shared"), F.lit(1.0).alias("containment"))


def contained_items(docs: DataFrame, benchmark: DataFrame, containment: float = 0.75) -> DataFrame:
    """Find ``benchmark(item_id, text)`` items that documents contain.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (distinct 5-word shingles of
    the item), ``n_shared`` and ``containment`` for each pair that reaches the
    threshold. An item under five words counts as one shingle and is found wherever
    these words follow each other. NULL and blank texts on either side match nothing, rows
    without an id are left out, repeated rows give one pair. Other columns are
    ignored.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", _shingle_column("text").alias("shingles"))
    items = saved(items.where("size(shingles) > 0").withColumn("item", F.monotonically_increasing_id()), "items")
    # Written first, so that Spark broadcasts the minima only if their true size allows it.
    minima = items.select(
        "item", _by_size(2).alias("needed"), F.explode(F.slice(F.array_sort("shingles"), 1, _by_size(1))).alias("shingle")
    )
    minima = saved(minima, "minima")

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = texts.select("doc_id", F.explode(_shingle_column("text")).alias("shingle")).join(minima, "shingle")
    candidates = found.groupBy("doc_id", "item").agg(F.count("*").alias("hits"), F.first("needed").alias("needed"))
    candidates = saved(candidates.where("hits >= needed").select("doc_id", "item"), "candidates")

    pairs = texts.join(candidates, "doc_id").join(items, "item")
    pairs = pairs.select(
        "doc_id", "item_id", F.size("shingles").alias("n_shingles"),
        F.size(F.array_intersect(_shingle_column("text"), "shingles")).alias("n_shared"),
    ).withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    pairs = pairs.where(F.col("containment") >= containment)
    short = _short_items(texts, benchmark)
    return (pairs if short is None else pairs.union(short)).distinct()
