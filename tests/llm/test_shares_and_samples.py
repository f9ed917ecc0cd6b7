"""Where packing places tokens for any shares, and how training texts for languages are read."""

import random

import pytest

from ledgerline.llm import language_id, packing


@pytest.mark.parametrize(
    "targets", [None, {"a": 0.5, "b": 0.5}, {"a": 30, "b": 10, "c": 0}, {"a": 0.0}, {"c": 1e-3, "a": 1}, {"unknown": 1}]
)
def test_every_token_has_a_place_of_its_own(targets, monkeypatch):
    monkeypatch.setattr(packing, "SLICE", 50)
    chance = random.Random(1)
    sizes = {"a": 9000, "b": 2500, "c": 3, "": 1}
    rounds = packing._Rounds(sizes, targets)
    places = []
    for source, size in sizes.items():
        at = 0
        while at < size:
            n = min(size - at, chance.choice([1, 7, 400, 3000]))
            pieces = list(rounds.pieces(source, at, n))
            assert [start for start, _, _ in pieces] == [sum(p[1] for p in pieces[:i]) for i in range(len(pieces))]
            assert sum(length for _, length, _ in pieces) == n
            places += [place + k for _, length, place in pieces for k in range(length)]
            at += n
    assert sorted(places) == list(range(sum(sizes.values())))


def test_rare_sources_are_placed_without_walking_all_rounds():
    rounds = packing._Rounds({"common": 10**13, "rare": 800}, None)
    places = [place for _, _, place in rounds.pieces("rare", 0, 800)]
    assert len(places) == 800 and places == sorted(places) and places[-1] < 10**13 + 800


def test_languages_are_learned_from_chosen_windows_only(spark, monkeypatch):
    letters = {"x": "abcde", "y": "vwxyz"}  # two made-up languages
    chance = random.Random(3)
    text = lambda lang: " ".join("".join(chance.choices(letters[lang], k=5)) for _ in range(200))
    rows = [(i, text("xy"[i % 2]), "xy"[i % 2]) for i in range(80)] + [(90, "12", "x"), (91, None, "y"), (92, "ab", None), (None, "ab", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    seen = []
    train = language_id._train
    monkeypatch.setattr(language_id, "_train", lambda x, y, *rest: seen.append((len(x), sum(y))) or train(x, y, *rest))
    model = language_id.fit_languages(docs, sample=20, parts=3)
    assert model.languages == ["x", "y"] and 110 <= seen[0][0] <= 120 and seen[0][1] >= 54
    assert all(language_id._language(t, model)[0] == lang for i, t, lang in rows[:80])
    assert language_id.fit_languages(docs.where("doc_id = 90")) is None
