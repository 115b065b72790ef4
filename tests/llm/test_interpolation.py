"""The language model against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import interpolation

SCHEMA = "doc_id bigint, text string, kind int, slice string, score int"


def sentence(rng):
    """A sentence in which each word mostly decides the next."""
    word, out = rng.randrange(20), []
    for _ in range(rng.randint(1, 25)):
        out.append(f"W{word}" if rng.random() < 0.1 else f"w{word}")
        word = (3 * word + 1) % 20 if rng.random() < 0.8 else rng.randrange(40)
    return " ".join(out)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 7, "s", 8) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def tokens(text):
    return [w.decode().lower() for w in (text or "").encode().split()] + [None]


@pytest.mark.parametrize("order, entries", [(1, 10**6), (2, 10**6), (2, 500), (3, 900)])
def test_scores_match_plain_counts(spark, monkeypatch, order, entries):
    monkeypatch.setattr(interpolation, "ENTRIES_PER_RANGE", entries)
    rng = random.Random(2)
    texts = [sentence(rng) for _ in range(300)] + ["", None, " \t", "never seen before", "w1 " * 400]
    held = []
    learn = interpolation.learned_weights
    monkeypatch.setattr(interpolation, "learned_weights", lambda *a: held.append(learn(*a)) or held[-1])
    got = interpolation.score_texts(frame(spark, texts), F.col("doc_id") % 5 != 1, order).collect()
    learned = [tokens(t) for i, t in enumerate(texts) if i % 5 != 1]
    grams = [Counter() for _ in range(order)]
    for t in learned:
        padded = ["<"] * (order - 1) + t
        for k in range(order):
            grams[k].update(tuple(padded[i - k:i + 1]) for i in range(order - 1, len(padded)))
    total, distinct = sum(map(len, learned)), len(grams[0])
    assert len(got) == len(texts)
    for r in got:
        words = tokens(texts[r.doc_id])
        padded = ["<"] * (order - 1) + words
        base = score = known = 0
        for i in range(order - 1, len(padded)):
            c = grams[0][padded[i],]
            known += c > 0
            p = (c + 0.5) / (total + 0.5 * (distinct + 1))
            base += math.log10(p)
            for k in range(order):
                context = sum(n for g, n in grams[k].items() if g[:-1] == tuple(padded[i - k:i])) if k else total
                w = held[0][k][context.bit_length()]
                p = w * grams[k][tuple(padded[i - k:i + 1])] / max(context, 1) + (1 - w) * p
            score += math.log10(p)
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 != 1, len(words), known, total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)
    if order > 1:
        unseen = [r for r in got if not r.learned and r.n_tokens > 5]
        assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_weights_make_held_back_texts_likeliest():
    rng = np.random.default_rng(1)
    base, ratios = np.full(4000, 0.01), rng.choice([0.0, 0.3], (1, 4000))
    buckets = np.full((1, 4000), 3)
    weights = np.full((1, interpolation.BUCKETS), 0.5)
    for _ in range(200):
        taken, reached = interpolation.expected_uses(base, ratios, buckets, weights)
        weights = np.where(reached > 0, taken / np.maximum(reached, 1), weights)
    likelihood = lambda w: np.log(w * ratios[0] + (1 - w) * base).sum()
    assert likelihood(weights[0, 3]) >= max(likelihood(w) for w in np.linspace(0.01, 0.99, 99))


def test_little_to_learn_from(spark):
    nothing = interpolation.score_texts(frame(spark, ["a b", None]), F.lit(False)).collect()
    assert [(r.learned, r.n_known, r.train_tokens, r.score) for r in nothing] == [(False, 0, 0, 0.0)] * 2
    assert interpolation.score_texts(frame(spark, []), F.lit(True)).count() == 0
    same = interpolation.score_texts(frame(spark, ["a b", "a b"]), F.lit(True)).collect()
    assert same[0].score == same[1].score and same[0].n_known == 3
