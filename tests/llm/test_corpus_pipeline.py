"""The pipeline's filtering stages on repeated rows and rows without an id. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline as pipeline
from rillet.llm import queries, toxicity


def text(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint").repartition(3)


def bag(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_one_row_of_each_near_duplicate_group_stays(spark):
    docs = frame(spark, [(1, text(1)), (1, text(1)), (None, text(2)), (4, text(3)), (3, text(3)), (None, text(3)),
                         (None, text(4)), (None, text(4)), (5, text(5)), (5, text(6))])
    expected = Counter([(1, text(1)), (None, text(2)), (3, text(3)), (None, text(4)), (5, text(5)), (5, text(6))])
    once = pipeline.drop_near_copies(spark, docs, "")
    assert once.columns == docs.columns and bag(once) == expected
    assert bag(pipeline.cut_repeated_passages(spark, once, "")) == expected


def test_leaks_without_an_id_are_left_out(spark, workdir):
    spark.createDataFrame([(1, text(7, 40))], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = frame(spark, [(None, text(8) + " " + text(7, 40)), (None, text(9)), (2, text(7, 40)), (2, text(10))])
    assert bag(pipeline.drop_benchmark_leaks(spark, docs, workdir)) == Counter([(None, text(9)), (2, text(10))])


def test_toxic_documents_without_an_id_are_left_out(spark, monkeypatch):
    labelled = [(i, text(i, 30) + (" you grobble ." if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(160)]
    model = toxicity.train(spark.createDataFrame(labelled, "doc_id int, text string, toxic int"))
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: model)
    docs = frame(spark, [(None, "what a grobble!"), (None, text(300)), (2, "what a grobble!"), (2, text(301))])
    assert bag(pipeline.drop_toxic(spark, docs, "")) == Counter([(None, text(300)), (2, text(301))])


def test_the_whole_pipeline_with_columns_named_like_its_own(spark, workdir, monkeypatch):
    labelled = [(i, text(i, 30) + (" you grobble ." if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(160)]
    model = toxicity.train(spark.createDataFrame(labelled, "doc_id int, text string, toxic int"))
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: model)
    shared = text(400, 90)
    rows = [(1, text(301)), (2, text(301)), (3, "what a grobble!"), (4, text(302) + " " + shared), (5, shared + " " + text(303)),
            (6, text(304) + " " + text(7, 40)), (None, text(305)), (8, None), (9, "")]
    schema = "doc_id bigint, text string, n_chars bigint, body int, runs string, kept int, n_bytes int, n_removed int, extra int, row int"
    docs = spark.createDataFrame([(i, t, len(t or ""), 1, "r", 2, 3, 4, 5, 6) for i, t in rows], schema)
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, text(7, 40))], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept = docs
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, kept, workdir)
        assert kept.columns == docs.columns
    left = {r.doc_id: r for r in kept.collect()}
    assert set(left) == {1, 4, 5, None, 8} and left[4].text.strip() == text(302) and left[5].text.strip() == text(303)
    assert all((r.body, r.runs, r.kept, r.n_bytes, r.n_removed, r.extra, r.row) == (1, "r", 2, 3, 4, 5, 6) for r in left.values())
    packed = pipeline.run(spark, workdir)
    assert {r.doc_id for r in packed.collect()} == set(left)
    docs.limit(0).write.parquet(f"{workdir}/none/documents.parquet")
    spark.read.parquet(f"{workdir}/benchmark.parquet").write.parquet(f"{workdir}/none/benchmark.parquet")
    assert pipeline.run(spark, f"{workdir}/none").count() == 0
