"""Training-text operators against brute-force versions, round trips and held-out texts.

All texts are made up for the tests. The rows include nulls, empty texts, repeated rows and
columns whose names clash with the operators' own.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import (chat, components, decontamination, language, packing, queries, separators, simhash, sketches,
                        suffix_dedup, toxicity, warc)

SCHEMA = "doc_id bigint, text string, spans int, fingerprint int, anchor int"


def frame(spark, texts, ids=None):
    rows = [(i, t, 1, 2, 3) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(n, seed, size=40):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(30)]
    return " ".join(rng.choice(words) + rng.choice(["", "", ".", ","]) for _ in range(n))[:n * size]


def corpus():
    a, b = prose(60, 1), prose(50, 2)
    return [a, a, b, b[:90] + "zz" + b[92:], "x" * 70 + "yé", None, "", "short", b[30:] + a[:60], "ab" * 40, b]


@pytest.mark.parametrize("crowded", [10_000, 2, 1])
def test_repeats_match_brute_force(spark, crowded):
    texts, size = corpus(), 24
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + size] for t in data for i in range(len(t) - size + 1))
    expected = {}
    for i, t in enumerate(data):
        gone = {p for s in range(len(t) - size + 1) if seen[t[s:s + size]] > 1 for p in range(s, s + size)}
        mask = "".join("x" if p in gone else " " for p in range(len(t)))
        expected[i] = (len(t), len(gone), len(mask.split()), bytes(c for p, c in enumerate(t) if p not in gone))
    got = suffix_dedup.cut_repeats(frame(spark, texts), length=size, anchor=12, crowded=crowded).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_longest_matches():
    text = np.frombuffer(b"banana\xffbandana\xff", np.uint8)
    raw = text.tobytes()
    common = lambda i, j: len(os.path.commonprefix([raw[i:], raw[j:]]))
    assert suffix_dedup.longest_matches(text).tolist() == [
        max(common(i, j) for j in range(len(raw)) if j != i) for i in range(len(raw))]


def test_masks_cover_every_close_pair():
    masks = simhash.covering_masks(4)
    rng = random.Random(1)
    for _ in range(500):
        apart = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(int(m) & apart == 0 for m in masks)


def test_near_duplicates_match_brute_force(spark):
    texts = corpus() + [prose(300, 5), prose(300, 5).replace("a", "A"), prose(300, 5) + " end"]
    got = simhash.near_duplicates(frame(spark, texts, [*range(10), 10, None, 12, 12]), radius=4).collect()
    values = [r.fingerprint for r in got]
    group = list(range(len(got)))
    for _ in got:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r.doc_id for r, h in zip(got, group) if h == g and r.doc_id is not None), default=None) for g in group}
    assert len(got) == len(texts)
    assert [r.component_id for r in got] == [least[g] for g in group]


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in components.components(links).collect()} == {(i, 0) for i in range(1, 41)}


def test_chat_round_trip_and_history(spark):
    odd = r"\### assistant: </turn> ok \\ #"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "a:b", None), (None, 0, None, "x"), (2, 0, "user", "hi"), (2, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    done = chat.format_conversations(turns).orderBy("conv_id", "position").collect()
    assert [chat.read_turn(r.piece) for r in done if r.conv_id == 1] == [("user", odd), ("assistant", odd), ("a:b", "")]
    learned = [chat.unescape(r.piece[r.text_start:r.text_end]) for r in done if r.in_loss]
    assert learned == [odd] and len(done) == len(rows)
    numbered = lambda turns: f"{len(turns)} turns:" + chat.marked_turns(turns)
    assert any(r.rewrites_history for r in chat.format_conversations(turns, numbered, context=None).collect())
    assert chat.conversation_digests(chat.format_conversations(turns)).count() == 3


def test_templates_may_look_at_all_earlier_turns(spark):
    # Made-up turns; the template numbers them.
    turns = spark.createDataFrame([(1, i, "user", f"t{i}") for i in range(4)], "conv_id bigint, turn int, role string, text string")
    numbered = lambda turns: "".join(f"{i}. {text}\n" for i, (_, text) in enumerate(turns, 1))
    done = chat.format_conversations(turns, numbered).orderBy("position").collect()
    assert [r.piece for r in done] == ["1. t0\n", "2. t1\n", "3. t2\n", "4. t3\n"]


def test_hilbert_curve_moves_one_step_at_a_time():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_key(cells, bits=3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_token_once(spark):
    texts = corpus() + [prose(900, 8)]
    definition = queries.word_tokenizer_json()
    pieces = packing.pack_documents(frame(spark, texts), definition, length=64).collect()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.token_ids) for p in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for size in Counter({s: sum(p.length for p in pieces if p.sequence_id == s) for s in {p.sequence_id for p in pieces}}).values():
        assert size <= 64 and size & (size - 1) == 0


def test_language_of_mixed_texts(spark):
    make = lambda letters, seed: " ".join("".join(random.Random(f"{seed}{i}").choice(letters) for _ in range(5)) for i in range(150))
    rows = [(i, make(*(("abcde", i) if i % 2 else ("vwxyz", i))), "aa" if i % 2 else "zz") for i in range(40)]
    model = language.train(spark.createDataFrame([*rows, (99, None, "aa"), (98, "abc", None)], "doc_id int, text string, lang string"))
    mixed = make("abcde", 77) + " " + make("vwxyz", 78)[:300]
    texts = [make("abcde", 71), make("vwxyz", 72), mixed, None, "", "12 34 !"]
    got = {r.doc_id: r for r in language.detect_language(frame(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["aa", "zz", "aa", "und", "und", "und"]
    assert 0.6 < got[2].score < 0.9 < got[0].score <= 1


def test_language_of_short_texts_is_learned_beside_long_ones(spark):
    make = lambda letters, seed, n: " ".join("".join(random.Random(f"{seed}{i}").choice(letters) for _ in range(5)) for i in range(n))
    rows = [(i, make("abcde", i, 200), "aa") for i in range(40)]
    rows += [(100 + i, make("vwxyz", i, 12), "zz") for i in range(40)] + [(200 + i, make("你好世界和平", i, 1), "zh") for i in range(40)]
    model = language.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    texts = [make("abcde", 71, 100), make("vwxyz", 72, 9), make("你好世界和平", 73, 1), make("vwxyz", 74, 100)]
    got = {r.doc_id: r.lang_pred for r in language.detect_language(frame(spark, texts), model).collect()}
    assert [got[i] for i in range(4)] == ["aa", "zz", "zh", "zz"]


def test_clauses_are_weighed_by_their_kind():
    kinds = lambda *symbols: [toxicity.KINDS[k] for k in np.flatnonzero(toxicity.clause_weights(list(symbols)))]
    insult = (3, "insult", 1.0, False)
    assert kinds(insult) == ["insult"]
    assert kinds((2, "negation", 1.0, False), insult) == ["denied_insult"]
    assert kinds((1, "report", 1.0, False), insult) == ["reported_insult"]
    assert kinds((1, "target", 1.0, False), insult) == ["aimed_insult"]
    assert kinds((1, "target", 1.0, True), insult) == ["insult"]


def test_toxicity_is_learned_from_labels(spark):
    rows = [(i, prose(30, i) + (" you grobble ." if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(160)]
    model = toxicity.train(spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "doc_id int, text string, toxic int"))
    assert "grobble" in model.terms
    got = {r.doc_id: r.score for r in toxicity.toxicity(frame(spark, [prose(40, 500), "what a Grobble!", None, ""]), model).collect()}
    assert got[1] > 0.7 > got[0] and got[2] == got[3] < 0.5


def test_token_files_across_blocks(spark, workdir):
    ids = [5, 5, 9, 9, 1, 2, 3, 4, 5, 6, 7, 8, 9, 1]
    np.array(ids, "<u2").tofile(f"{workdir}/a.bin")
    np.array([1, 9], "<u2").tofile(f"{workdir}/b.bin")
    open(f"{workdir}/empty.bin", "wb").close()
    for block in (2, 6, 100):
        got = separators.document_token_counts(spark, workdir, 9, block_bytes=block).orderBy("path", "document").collect()
        assert [(r.document, r.start, r.n_tokens, r.closed) for r in got] == [
            (0, 0, 2, True), (1, 3, 0, True), (2, 4, 8, True), (3, 13, 1, False), (0, 0, 1, True)]


def test_sketches_recover_differences():
    rng = random.Random(4)
    pool = [rng.getrandbits(64) for _ in range(3000)]
    sizes = [(0, 0, 0), (1, 1, 0), (1, 0, 0), (5, 5, 4), (40, 40, 27), (40, 40, 0), (300, 2, 1), (900, 1000, 880), (1500, 1400, 0), (70, 70, 70)]
    for n, m, shared in sizes * 5:
        rng.shuffle(pool)
        a, b = {*pool[:n]}, {*pool[n - shared:n - shared + m]}
        first, second = (sketches.Sketch.read(sketches.fingerprint(x).text()) for x in (a, b))
        assert sketches.differing(first, second) == a ^ b and first.digests() == a
        assert sketches.likeness(first, second) == pytest.approx(shared / (n + m - shared) if n + m else 1)


def test_versions_are_compared_by_their_sentences(spark):
    rows = [(1, "One. Two! Three\nFour", "Two! One. Five. Three", 1), (2, None, "", 2), (None, "A. A. A.", "A.", 3), (1, "x", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, other string, cells int").repartition(2)
    got = {r.cells: r for r in sketches.compare_texts(docs, ["text", "other"], [("text", "other")]).collect()}
    assert {k: r.near_text_other for k, r in got.items()} == pytest.approx({1: 3 / 5, 2: 1.0, 3: 1.0, 4: 0.0})
    assert got[3].text == got[3].other != got[1].text and got[2].text == got[2].other == got[4].other and got[3].doc_id is None


def test_benchmark_items_are_found(spark):
    item = " ".join(f"w{i}" for i in range(60))
    edited = item.replace("w0 ", "new ").replace("w59", "other")
    docs = frame(spark, [f"before {item}, after", f"then {edited}.", prose(80, 3), None, "", "w1 w2 w3 w4 w5 w6", "Tiny item here"])
    bench = spark.createDataFrame([(1, item), (2, "tiny, item"), (3, None), (4, "")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_matches(docs, bench).collect()}
    assert set(got) == {(0, 1), (1, 1), (6, 2)} and got[0, 1] == 1 > got[1, 1] >= 0.8
    assert decontamination.benchmark_matches(docs, bench.where("item_id > 2")).count() == 0


def test_texts_shorter_than_a_benchmark_item_are_compared(spark):
    words = [f"w{i}" for i in range(60)]
    short = [list("abcdefgh"), words[:59], words[6:], words[:52], words[:51], words[:40]]
    docs = frame(spark, [" ".join(w) for w in short])
    bench = spark.createDataFrame([(1, " ".join(words)), (2, "a b c d e f g h i")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_matches(docs, bench).collect()}
    assert got == pytest.approx({(0, 2): 4 / 5, (1, 1): 55 / 56, (2, 1): 50 / 56, (3, 1): 48 / 56, (4, 1): 47 / 56})


def test_archives_read_back(spark, workdir):
    big = "é" * 800
    pages = [(1, "http://a", big), (2, None, big), (3, "http://c", ""), (4, "http://d", ""), (5, "http://e", prose(400, 4))]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("payload", F.encode("html", "UTF-8"))
    index = warc.write_archives(warc.record_types(df), f"{workdir}/warc", frame_bytes=2000)
    got = {int(r.record_id): r for r in warc.read_records(index).collect()}
    assert {k: r.record_type for k, r in got.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert got[1].refers_to == "2" and got[1].payload_bytes == 1600 and got[1].payload_digest == got[2].payload_digest
    assert all(bytes(got[i].payload).decode() == text for i, _, text in pages if i != 1)
    for file in {r.file for r in index.collect()}:
        with open(file.removeprefix("file:"), "rb") as f:
            sizes = warc.read_seek_table(f.read())
        assert len(sizes) == index.where(F.col("file") == file).select("frame_at").distinct().count()


def test_reads_are_spread_by_their_bytes(spark, workdir, monkeypatch):
    pages = spark.createDataFrame([(i, "u", prose(400, i).encode()) for i in range(40)], "page_id bigint, url string, payload binary")
    index = warc.write_archives(warc.record_types(pages), f"{workdir}/archives", frame_bytes=2000)
    size = index.agg(F.sum("record_bytes")).first()[0]
    monkeypatch.setattr(warc, "TASK_BYTES", size // 9)
    assert warc.read_records(index).select(F.spark_partition_id()).distinct().count() > 4
    os.makedirs(f"{workdir}/ids")
    ids = np.random.default_rng(1).integers(0, 50, 60_000).astype("<u2")
    ids.tofile(f"{workdir}/ids/a.bin")
    monkeypatch.setattr(separators, "TASK_BYTES", 10_000)
    counts = separators.document_token_counts(spark, f"{workdir}/ids", 7, block_bytes=4000).collect()
    ends = [-1, *np.flatnonzero(ids == 7).tolist()] + ([] if ids[-1] == 7 else [len(ids)])
    assert sorted((r.start, r.n_tokens) for r in counts) == [(a + 1, b - a - 1) for a, b in zip(ends, ends[1:])]
    written = [f for f in os.listdir(queries_folder(spark)) if f.startswith("separators-")]
    newest = max(written, key=lambda f: os.path.getmtime(f"{queries_folder(spark)}/{f}"))
    assert len([f for f in os.listdir(f"{queries_folder(spark)}/{newest}") if f.endswith(".parquet")]) > 6


def queries_folder(spark):
    return spark.conf.get("spark.checkpoint.dir") + "/rillet"


def test_empty_tables_give_no_rows(spark):
    none = frame(spark, [""]).where("doc_id < 0")
    assert suffix_dedup.cut_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, queries.word_tokenizer_json()).count() == 0
    assert language.train(none.withColumn("lang", F.lit("x"))) is None
    assert language.detect_language(none, None).count() == 0
    assert sketches.compare_texts(none, ["text"], []).count() == 0
