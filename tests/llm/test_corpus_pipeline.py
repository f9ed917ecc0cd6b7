"""Rows that repeat a ``doc_id`` pass the corpus pipeline's stages one by one."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from ledgerline.session import shared_dir
from tests.llm.test_text_operators import prose


def test_rows_that_repeat_an_id_are_judged_one_by_one(spark):
    passage, copy = prose(60), prose(90)
    texts = [(1, passage), (2, f"{prose(80)} {passage}"), (2, f"{prose(70)} {passage}"), (3, copy), (3, copy), (None, copy), (2, prose(50))]
    rows = [(i, text, "en", f"source {n}", len(text)) for n, (i, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = corpus_pipeline.saved(corpus_pipeline.with_row_keys(docs), "keyed")
    docs = corpus_pipeline.saved(corpus_pipeline.keep_one_of_each(spark, docs, ""), "one-of-each")
    left = sorted(corpus_pipeline.cut_repeats(spark, docs, "").collect(), key=lambda r: r.source)
    assert [r.doc_id for r in left if r.text != copy] == [1, 2, 2, 2]
    assert [r.text for r in left if r.text != copy] == [passage, *(t.replace(passage, "") for i, t in texts if i == 2)]
    assert sum(r.text == copy for r in left) == 1
    assert all(r.n_chars == len(r.text) for r in left)


def test_all_stages_and_what_they_leave_behind(spark, tmp_path):
    """Good documents stay, bad, copied and leaked ones go, and only the result is left in the work folder."""
    passage, leak, good = prose(60), prose(30), [prose(120) for _ in range(40)]
    bad = [" ".join(w.upper() + "$$$" for w in prose(60).split()) for _ in range(40)]
    extra = [good[0], f"{prose(90)} {passage}", f"{prose(90)} {passage}", f"{prose(90)} {leak}", None, ""]
    texts = good + bad + extra
    ids = [2**63 - 1 if i == 3 else i for i in range(len(texts))]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(n < 40), 0) for n, i in enumerate(ids[:80]) if n % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = set(map(str, work_tables(spark)))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert left >= set(ids[:40]) | {81, 82} and not left & ({80, 83} | set(range(40, 80)))
    assert len(set(map(str, work_tables(spark))) - before) == 1
    assert corpus_pipeline.with_row_keys(docs.union(docs.limit(1))).select("row_key").distinct().count() == len(texts) + 1


def work_tables(spark):
    folder = shared_dir(spark).removeprefix("file:")
    return Path(folder, "ledgerline").glob("*")
