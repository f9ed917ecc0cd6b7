"""The tag probabilities of toxic passages against enumeration and a plain loop."""

import itertools
import math
import random

import numpy as np

from ledgerline.llm import toxicity
from ledgerline.llm.toxicity import ToxicityModel, WordNumbers

# A small model set by hand; "grump" and "zork" are made-up insults.
MODEL = ToxicityModel(
    WordNumbers({b"you": 1, b"grump": 2, b"zork": 3}, {}),
    np.array([-3.0, -2.5, 2.0, 0.5]),
    np.array([0.0, 1.5, 0.3, -0.4]),
    np.array([[0.4, -0.6], [-0.2, 0.9]]),
)


def weight(numbers, tags):
    """Unnormalised probability of one way to tag the words."""
    total = 0.0
    for i, (number, tag) in enumerate(zip(numbers, tags)):
        total += tag * (MODEL.own[number] + (MODEL.before[numbers[i - 1]] if i else 0))
        total += MODEL.steps[tags[i - 1], tag] if i else 0
    return math.exp(total)


def test_marginals_equal_enumeration():
    chance = random.Random(2)
    for size in range(1, 9):
        numbers = np.array([chance.randrange(4) for _ in range(size)], np.int32)
        ways = {tags: weight(numbers, tags) for tags in itertools.product((0, 1), repeat=size)}
        expected = [sum(w for tags, w in ways.items() if tags[i]) / sum(ways.values()) for i in range(size)]
        assert np.allclose(MODEL.marginals(numbers), expected)


def test_long_texts_are_one_chain(monkeypatch):
    numbers = np.random.default_rng(4).integers(0, 4, 1500).astype(np.int32)
    numbers[300:900] = 3  # undecided words, so that far ones matter
    whole = MODEL.marginals(numbers)
    for block in (1, 63, 64, 500):
        monkeypatch.setattr(toxicity, "BLOCK", block)
        assert np.allclose(MODEL.marginals(numbers), whole, rtol=1e-8)
    forward, move = [np.ones(2)], np.exp(MODEL.steps)
    backward = [np.ones(2)]
    raised = [np.exp([0, MODEL.own[n] + (MODEL.before[numbers[i - 1]] if i else 0)]) for i, n in enumerate(numbers)]
    for i in range(len(numbers) - 1):
        forward.append((forward[-1] * raised[i]) @ move)
        forward[-1] /= forward[-1].sum()
        backward.append(move @ (backward[-1] * raised[-1 - i]))
        backward[-1] /= backward[-1].sum()
    both = np.array(forward) * np.array(raised) * np.array(backward[::-1])
    assert np.allclose(whole, both[:, 1] / both.sum(axis=1))


def test_a_phrase_scores_the_same_at_every_position(monkeypatch):
    texts = [b"so " * n + b"you grump" + b", so" * 40 for n in range(20, 200)]
    monkeypatch.setattr(toxicity, "PIECE", 100)
    scores, spans = toxicity._tag_texts(texts, MODEL, 0.5)
    assert max(scores) - min(scores) < 1e-9 and min(scores) > 0.5
    for text, found in zip(texts, spans):
        assert [text[s["start"] : s["stop"]].split()[-1] for s in found] == [b"grump"]


def test_texts_without_known_words_score_by_length_up_to_a_row():
    texts = [None, b"", b" 12 \xc2\xa0", *(b"so " * n for n in (1, 2, 63, 64, 65, 3000))]
    scores, spans = toxicity._tag_texts(texts, MODEL, 0.5)
    assert scores[:2] == [0.0, 0.0] and not any(spans)
    for text, score in zip(texts[3:], scores[3:]):
        assert math.isclose(score, MODEL.marginals(np.zeros(len(text.split()), np.int32)).max(), rel_tol=1e-9)
