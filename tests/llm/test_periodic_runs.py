"""Periodic runs against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from rillet.llm import periodic_runs


def runs_of(words):
    """(start, length, period) of every stretch of four periods or more, tried period by period."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            begin = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            stretch = words[begin:at + period]
            if len(stretch) >= 4 * period and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.add((begin, len(stretch), period))
            at = max(at, begin + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        size = rng.choice([1, 2, 3, 5, 8, 13, 20])
        root = words[-size:] if len(words) > 3 and rng.random() < 0.5 else [rng.randint(0, rng.choice([1, 2, 3])) for _ in range(size)]
        words += (root * 9)[:len(root) * rng.choice([1, 2, 3, 4, 5, 7]) + rng.randint(0, len(root))]
    return words[:260]


def test_all_runs_are_found():
    rng = random.Random(5)
    for _ in range(400):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 4))]
        codes = np.array([w for t in texts for w in t], np.int64)
        found = periodic_runs.find_runs(codes, np.array([len(t) for t in texts]))
        assert [tuple(r) for r in found.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in runs_of(t)]


def test_equal_contexts_are_selected_alike():
    rng = np.random.default_rng(3)
    part = rng.integers(0, 9, 200)
    codes = np.concatenate([part, rng.integers(0, 9, 57), part])
    chosen, _ = periodic_runs.synchronising_set(codes, 8, np.zeros(len(codes), bool))
    inside = lambda start: {int(i) - start for i in chosen if start <= i <= start + 200 - 16}
    assert inside(0) == inside(257) and np.diff(chosen).max() <= 8


def test_documents_and_digests(spark):
    phrase = "once more with Feeling "
    texts = ["", None, " \t\n", "a b a b a b a b c", "\va " * 5, "x x x x x x", phrase * 6 + "once end", "End " + phrase * 4,
             "é é " * 7, "x x x x x x"]
    ids = [*range(8), None, 5]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in zip(ids, texts)], "doc_id bigint, text string, runs int, collapsed string")
    found = periodic_runs.periodic_runs(docs.repartition(3))
    digests = {(r.doc_id, r.runs_sha256): r for r in periodic_runs.run_digests(found).collect()}
    got = found.collect()
    assert len(got) == len(texts)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in got:
        words = [w.decode() for w in (texts[ids.index(r.doc_id)] or "").encode().split()]
        runs = [x for x in runs_of(words) if x[1] >= 6]
        gone = {i for a, n, p in runs for i in range(a + p, a + n)}
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        d = digests[r.doc_id, sha("".join(f"{a},{n},{p}\n" for a, n, p in runs))]
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0])) if runs else (None,) * 3
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert d.exponent_milli == (best[1] * 1000 // best[2] if runs else None) and d.collapsed_sha256 == sha(r.collapsed)
    assert periodic_runs.run_digests(periodic_runs.periodic_runs(docs.limit(0))).count() == 0
