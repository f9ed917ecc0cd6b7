"""The text operators against brute-force versions, round trips and held-out labels.

All rows are made up for the tests; they include NULLs, repeats, blank texts and
columns that clash with names used inside the operators.
"""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerline.llm import (
    components,
    decontamination,
    language_id,
    lm_scoring,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    toxicity,
    warc,
)
from ledgerline.llm.storage import inner_tables

RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choices("abcdefghilmnoprstu", k=RANDOM.randint(3, 8))) for _ in range(3000)]
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "Two words", "a a a a a a a a a a a a", " ", "é" * 40]
SCHEMA = "doc_id long, text string, source string, lang string, node long, digest string, n long"


def prose(n: int, words: list[str] = WORDS) -> str:
    return ". ".join(" ".join(RANDOM.choices(words, k=min(10, n - i))).capitalize() for i in range(0, n, 10)) + "."


def table(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, sources[i % len(sources)], "en", i % 3, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, lower=True):
    words = ((text or "").encode().lower() if lower else (text or "").encode()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_quality_counts_match_brute_force(spark):
    repeated = prose(30)
    texts = [*ODD_TEXTS, prose(50, [*WORDS[:200], *["the"] * 50]), f"{repeated}\n{repeated}\n#*$ {prose(20)}", "x\n\nx\n x\nx"]
    texts += ["for one two three four of", "f", "\fab cd\f", "\v<f>\f|f \x0b", "#f*é$ %&f"]
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if line.encode().strip()]
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(covered))
        assert rows[i].word_chars == sum(len(w.decode()) for w in words)
        assert rows[i].n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert rows[i].n_dup_lines == len(lines) - len(set(lines))
        assert rows[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert rows[len(ODD_TEXTS)].kept and not rows[0].kept


def test_near_duplicates_match_brute_force(spark):
    texts = list(ODD_TEXTS)
    for _ in range(6):
        words = prose(80).split()
        texts.append(" ".join(words))
        for changes in (0, 1, 1, 2, 3, 3, 4):
            edited = list(words)
            for k in RANDOM.sample(range(80), changes):
                edited[k] = RANDOM.choice(WORDS)
            texts.append(" ".join(edited).upper() if changes == 0 else " ".join(edited))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }


def test_near_duplicates_of_an_empty_table_and_rows_without_id(spark):
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0
    lost = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicates.near_duplicates(lost).collect()), key=str)
    assert rows == [(1, 1, 1, True), (1, 1, 1, True), (None, 1, None, True)]


def test_links_that_already_name_their_component_take_no_pass(spark):
    """Each pass over the links costs several shuffles, however few links there are."""
    stars = [(i, i % 3) for i in range(3, 40)]
    with inner_tables() as written:
        found = components.connected_components(spark.createDataFrame(stars, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, i % 3) for i in range(40)] and len(written) == 1
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (5, 5), (None, 3)], "a long, b long")
    found = components.connected_components(chain).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(31)] + [(40, 40), (50, 40)]


def test_packed_minima_estimate_similarity(spark):
    sets = [np.unique(np.random.default_rng(5).integers(0, 2**64, 900, dtype=np.uint64))[part] for part in (slice(0, 800), slice(100, 900))]
    lowest = [near_duplicates.minima(x, near_duplicates.FINE_MINIMA) for x in sets]
    bits = [near_duplicates.packed_bits(x).tolist() for x in lowest]
    names = ", ".join(f"b{i} long" for i in range(len(bits[0])))
    left, right = (spark.createDataFrame([tuple(x)], names).alias(side) for x, side in zip(bits, "lr"))
    estimate = near_duplicates.estimated_similarity("l", "r", near_duplicates.FINE_MINIMA)
    assert abs(left.crossJoin(right).select(estimate).first()[0] - 700 / 900) < 0.06


def test_quality_classifier_separates_held_out_texts(spark):
    good = [prose(60) for _ in range(60)]
    bad = [" ".join(w.upper() + "$$$" for w in prose(60).split()) for _ in range(60)]
    texts = good + bad + ODD_TEXTS
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(999, 1)], "doc_id long, quality int")
    rows = quality_classifier.score_quality(table(spark, texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == int(r.doc_id < 60) for r in rows if r.doc_id < 120 and r.doc_id % 3 == 0)
    assert {r.score for r in quality_classifier.score_quality(table(spark, texts), labels.limit(0)).collect()} == {1.0}


def test_archives_round_trip(spark):
    large = prose(4000)
    pages = [(1, "http://a/ b", large), (2, None, large), (3, "u", "x" * 99), (4, "u", "x" * 99), (5, "u", None), (None, "u", "é" * 80)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    rows = {r.page_id: r for r in warc.archived_pages(df).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items() if r.record_type == "revisit"} == {2: ("revisit", 1)}


def test_archives_are_read_in_chunks(spark, tmp_path):
    html = prose(500)
    page = spark.createDataFrame([(7, "u", html)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.record_chunks(page, chunk_bytes=100), f"file://{tmp_path}/warc")
    chunks = warc.read_archives(archives, chunk_bytes=64).orderBy("chunk_no").collect()
    assert len(chunks) > 10 and b"".join(bytes(c.chunk) for c in chunks) == html.encode()
    assert chunks[1].payload_digest == hashlib.sha256(html.encode()[:128]).hexdigest() and chunks[-1].is_last


def test_language_of_held_out_texts(spark):
    tongues = {"xx": [w + "tion" for w in WORDS[:300]], "yy": ["sch" + w for w in WORDS[300:600]]}
    rows = [(i, prose(60, tongues[("xx", "yy")[i % 2]]), ("xx", "yy")[i % 2]) for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, None, "xx"), (81, "12 .", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_language(docs, docs.where("doc_id < 60")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[60:])
    assert {found[i].lang_pred for i in (80, 81)} == {"und"}
    assert {r.lang_pred for r in language_id.identify_language(docs, docs.limit(0)).collect()} == {"und"}


def test_packing_loses_no_token(spark, monkeypatch):
    monkeypatch.setattr(packing, "QUEUE_ROWS", 20)
    monkeypatch.setattr(packing, "SLICE", 2)
    texts = [*ODD_TEXTS, " lead  twice\n end ", *[prose(RANDOM.randint(1, 900)) for _ in range(60)]]
    pieces = packing.pack_documents(table(spark, texts)).collect()
    tokenizers = pytest.importorskip("tokenizers")
    import os

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert (p.ids_crc32, p.doc_tokens, p.offset) == (zlib.crc32(part.tobytes()), len(ids[p.doc_id]), ends[p.sequence_id])
        ends[p.sequence_id] += p.length
    assert sum(ends.values()) == sum(map(len, ids))
    assert all(size == packing.LENGTH for i, size in ends.items() if i != max(ends))


def test_cross_entropy_prefers_texts_like_the_trusted_ones(spark):
    texts = [prose(80) for _ in range(20)] + [str(RANDOM.getrandbits(900)) for _ in range(20)] + ODD_TEXTS
    trusted = spark.createDataFrame([(i,) for i in range(10)], "doc_id long")
    score = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(table(spark, texts), trusted).collect()}
    assert min(score[i] for i in range(10, 20)) > max(score[i] for i in range(20, 40)) and score[40] == 0


def test_keys_and_counts_are_sent_in_few_bytes():
    random = np.random.default_rng(3)
    keys = np.unique(random.integers(0, 2**64, 500_000, dtype=np.uint64))
    block, cuts = lm_scoring.key_ranges(keys, 20)
    ranges = np.split(keys, cuts)
    packed = [lm_scoring._packed_keys(x) for x in ranges]
    assert all((lm_scoring._unpacked_keys(x) == y).all() for x, y in zip(packed, ranges, strict=True))
    assert sum(map(len, packed)) < 6.5 * len(keys) and len(block) == 20
    counts = np.where(random.random(50_000) < 0.9, 1, random.integers(0, 2**33, 50_000) >> random.integers(0, 33, 50_000))
    assert (lm_scoring._unpacked(lm_scoring._packed(counts)) == counts).all()
    assert len(lm_scoring._packed(counts)) < 1.5 * len(counts)
    for few in ([], [0], [0, 2**64 - 1]):
        assert lm_scoring._unpacked_keys(lm_scoring._packed_keys(np.array(few, np.uint64))).tolist() == few


def test_cross_entropy_tells_texts_apart_by_their_words(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 5000)
    words = ["".join(RANDOM.choices("абвгдежзик", k=5)) for _ in range(400)]
    texts = [" ".join(RANDOM.choices(words[:200] if i % 2 else words[200:], k=100)) for i in range(80)]
    trusted = spark.createDataFrame([(i,) for i in range(1, 40, 2)], "doc_id long")
    score = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(table(spark, texts), trusted).collect()}
    assert min(score[i] for i in range(41, 80, 2)) > max(score[i] for i in range(0, 80, 2)) + 0.1


def test_passages_pasted_into_other_texts_are_cut(spark):
    passage = prose(60)
    texts = [prose(100)[:-1] + " " + passage + " " + prose(40), prose(70)[:-1] + " " + passage + " and " + prose(30), prose(90), *ODD_TEXTS]
    rows = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert rows[1].text == texts[1].replace(passage, "")
    assert texts[1].encode()[rows[1].removed[0].start : rows[1].removed[0].stop].decode() == passage
    assert all(rows[i].text == t and not rows[i].removed for i, t in enumerate(texts) if i != 1)


def test_contained_items_match_brute_force(spark):
    items = [*[prose(n) for n in (12, 20, 45, 150)], "one", None, ""]
    half = " ".join(items[2].split()[:25])
    texts = [prose(500) + " " + items[0] + " " + prose(300), items[3].upper(), half, f"{prose(9)} {items[1]}", *ODD_TEXTS]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contained_items(table(spark, texts), benchmark)
    expected = {
        (d, i) for d, t in enumerate(texts) for i, q in enumerate(items)
        if shingles(q) and len(shingles(q) & shingles(t)) >= 0.75 * len(shingles(q))
    }
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) >= 5


def test_toxic_words_are_found_in_held_out_texts(spark):
    texts = [prose(60) for _ in range(80)]
    for i in range(0, 80, 2):  # a made-up insult
        words = texts[i].split()
        words.insert(RANDOM.randrange(60), "zzgrumpf")
        texts[i] = " ".join(words)
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(60)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.find_toxicity(table(spark, texts + ODD_TEXTS), labels).collect()}
    assert all(rows[i].predicted == int(i % 2 == 0) for i in range(60, 80))
    span = rows[60].spans[0]
    assert texts[60].encode()[span.start : span.stop] == b"zzgrumpf" and rows[80].score == 0
    assert {r.score for r in toxicity.find_toxicity(table(spark, texts), labels.limit(0)).collect()} == {0.0}


def test_only_repeated_passages_are_cut(spark):
    passages = [prose(60), prose(90), " ".join(RANDOM.choices(WORDS, k=100)).capitalize() + "."]  # the last has no border inside
    texts = [" ".join(RANDOM.sample([*passages, prose(40), prose(30)], 4)) for _ in range(25)] + [passages[1]] * 3
    rows = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    known, pasted = set(), set()
    for i, text in enumerate(texts):
        words = text.lower().split()
        runs = [tuple(words[k : k + 25]) for k in range(len(words) - 24)]
        repeated = {k + j for k, run in enumerate(runs) if run in known for j in range(25)}
        known.update(runs)
        code = text.encode()
        spans = [(len(code[: s.start].split()), len(code[: s.stop].split())) for s in rows[i].removed]
        assert {k for a, b in spans for k in range(a, b)} <= repeated
        assert not any(p in rows[i].text for p in pasted)
        pasted.update(p for p in passages if p in text)


def test_rows_that_share_an_id_are_cut_by_their_own_text(spark):
    passage, other = prose(50), prose(80)
    rows = [(1, passage), (2, f"{other} {passage}"), (2, other), (2, None), (None, passage)]
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, passage), (2, f"{other} "), (2, other), (2, None), (None, passage)]
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(expected, key=str)
    assert substring_dedup.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_repeated_inside_one_document_are_cut(spark):
    passage, between = prose(40), prose(30)
    docs = table(spark, [f"{passage} {between} {passage}", "so " * 60])
    rows = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert rows[0].text == f"{passage} {between} "
    assert rows[1].text.split() == ["so"] * 25


def test_cut_words_equal_brute_force(spark, monkeypatch):
    """Every repeated run of 25 words and every repeated line goes, and nothing else."""
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 3000)
    lines = [" ".join(RANDOM.choices(WORDS, k=k)) for k in (5, 12, 12, 20, 24, 25, 40, 90)]
    texts = ["\n".join(RANDOM.choice([*lines, prose(30)]) for _ in range(RANDOM.randint(2, 6))) for _ in range(60)]
    rows = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    first: dict[tuple, tuple[int, int]] = {}
    for i, text in enumerate(texts):
        words, at, units = text.lower().split(), 0, []
        for line in text.lower().split("\n"):
            units += [(at, ("line", *line.split()))] if 12 <= len(line.split()) < 25 else []
            at += len(line.split())
        units += [(k, ("run", *words[k : k + 25])) for k in range(len(words) - 24)]
        gone = set()
        for k, unit in sorted(units):
            doc, place = first.setdefault(unit, (i, k))
            if doc < i or k >= place + len(unit) - 1:
                gone |= set(range(k, k + len(unit) - 1))
        spans = [(len(text[: s.start].split()), len(text[: s.stop].split())) for s in rows[i].removed]
        assert {k for a, b in spans for k in range(a, b)} == gone


def test_passages_without_borders_and_short_lines_are_cut(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 500)
    passage = " ".join(RANDOM.choices(WORDS, k=70))
    start, other, end = (" ".join(RANDOM.choices(WORDS, k=k)) for k in (7, 18, 9))
    texts = [f"{start} {passage} {end}", f"{other} {passage}", f"Read more\n{start}", f"{end}\nread  MORE\n{other}"]
    cut = lambda words: substring_dedup.remove_repeated_passages(table(spark, texts), line_words=words).orderBy("doc_id").collect()
    assert [r.text for r in cut(1)] == [texts[0], f"{other} ", texts[2], f"{end}\n\n{other}"]
    assert [r.text for r in cut(3)] == [texts[0], f"{other} ", texts[2], texts[3]]


def test_rare_insults_and_fixed_phrases_are_toxic_but_not_words_that_begin_alike(spark):
    texts = [prose(60)[:-1] for _ in range(800)]
    for i in range(0, 800, 2):  # made-up insults; one of them always follows the same word
        texts[i] += (" you zzgrumpf " if i % 40 == 0 else f" {RANDOM.choice(WORDS)} worthqueb ") + prose(12)
    for i in range(1, 800, 2):
        texts[i] += " worth " + prose(12)
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(720)], "doc_id long, toxic int")
    texts += ["such zzgrumpfs are here", "it is worth it"]
    rows = {r.doc_id: r.predicted for r in toxicity.find_toxicity(table(spark, texts), labels).collect()}
    assert all(rows[i] == int(i % 2 == 0) for i in range(720, 800))
    assert (rows[800], rows[801]) == (1, 0)


def test_every_window_has_its_share_of_each_source(spark):
    texts = [prose(6000) if i == 0 else prose(150) for i in range(90)]
    docs = table(spark, texts, ("a", "b", "c"))
    source = {r.doc_id: r.source for r in docs.collect()}
    tokens, windows = Counter(), Counter()
    for p in packing.pack_documents(docs).collect():
        tokens[source[p.doc_id]] += p.length
        windows[p.sequence_id, source[p.doc_id]] += p.length
    for window in range(max(i for i, _ in windows)):
        for name, size in tokens.items():
            assert abs(windows[window, name] - packing.LENGTH * size / sum(tokens.values())) <= 6


def test_short_items_are_found_inside_longer_documents(spark):
    benchmark = spark.createDataFrame([(1, "Zwei kurze Worte"), (2, "allein"), (3, prose(20))], "item_id long, text string")
    texts = [f"{prose(40)} zwei kurze worte {prose(20)}", "zwei kurze andere Worte", "kurz und allein hier", None, "allein"]
    found = decontamination.contained_items(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (2, 2), (4, 2)]


def test_items_that_begin_or_end_with_f_are_found(spark):
    items = ["forty two plain brown bears", "fast food fights", "\fflat lands are full of gulf\f"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(20)}\f{item.strip()}\f{prose(20)}" for item in items]
    found = decontamination.contained_items(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2)]
