"""The corpus jobs and the pipeline over a small folder of made-up tables."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakebatch.llm import jobs

WORDS = "river stone walks under grey light while people carry bread along quiet roads before winter comes again".split()
QUIZ = "which of these nine planets turns slowly around the smaller northern sun every year"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(21)
    docs, labels = [], []
    for i in range(300):
        good = i % 2 == 0
        text = " ".join(draw.choices(WORDS, k=60)) + "." if good else " ".join(draw.choices(["$$$", "!!!", "click", "win", "xx", "###"], k=60))
        docs.append((i, text, "en", "made-up", len(text)))
        labels.append((i, int(good), 0))
    texts = dict((d[0], d[1]) for d in docs)
    docs += [(1000, texts[0] + " again", "en", "made-up", 1), (1001, texts[2], "en", "made-up", 1)]  # copies of 0 and 2
    docs += [(1002, " ".join(WORDS * 3) + " " + QUIZ, "en", "made-up", 1), (1003, f"{texts[4]} Write to ann@example.org at 10.0.0.1.", None, None, None)]
    docs += [(1004, None, None, None, None)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": ([("q1", QUIZ), ("q2", None)], "item_id string, text string"),
        "embeddings": ([(1, "a", [1.0, 0.0]), (2, "a", [2.0, 0.001]), (3, "b", [1.0, 0.0]), (4, "a", None)], "vec_id long, label string, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_digests_name_the_spans_and_items(spark, root):
    found = _by_id(jobs.documents_with_personal_data(spark, root))[1003]
    text = spark.read.parquet(f"{root}/documents.parquet").where("doc_id = 1003").first().text
    spans = ",".join(f"{kind}:{text.index(s)}:{text.index(s) + len(s)}" for kind, s in (("email", "ann@example.org"), ("ip", "10.0.0.1")))
    assert (found.n_email, found.n_ip, found.base_sha256) == (1, 1, hashlib.sha256(spans.encode()).hexdigest())
    leaks = _by_id(jobs.benchmark_contamination(spark, root))
    assert leaks[1002].n_hit == len(QUIZ.split()) and leaks[1002].items_sha256 == hashlib.sha256(b"q1").hexdigest()
    assert [i for i, r in leaks.items() if r.contaminated] == [1002] and leaks[1004].n_words == 0


def test_groups_and_scores(spark, root):
    groups = _by_id(jobs.near_copy_groups(spark, root))
    assert groups[1000].component_id == 0 and groups[1001].component_id == 2 and groups[1004].component_id == 1004
    vectors = _by_id(jobs.near_equal_embeddings(spark, root), "vec_id")
    assert [(vectors[i].component_id, vectors[i].n_links, vectors[i].kept) for i in (1, 2, 3, 4)] == [(1, 1, True), (1, 1, False), (3, 0, True), (4, 0, True)]
    scores = [r for r in jobs.quality_scores(spark, root).where("held_out and doc_id < 1000").collect()]
    assert scores and sum(r.predicted == (r.doc_id % 2 == 0) for r in scores) >= 0.95 * len(scores)


def test_each_stage_takes_effect(spark, root):
    docs, seen = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, root).checkpoint()
        assert docs.columns == before, name
        seen[name] = _by_id(docs)
    good = {i for i in range(300) if i % 2 == 0}
    assert len(good & set(seen["quality"])) >= 0.95 * len(good) and len(set(seen["quality"]) & set(range(1, 300, 2))) <= 8
    assert {0, 2} <= set(seen["near_copies"]) and not {1000, 1001} & set(seen["near_copies"])
    assert set(seen["near_copies"]) - set(seen["decontamination"]) == {1002}
    masked = [r.text for r in seen["personal_data"].values() if r.text and ("ann@example.org" in r.text or "10.0.0.1" in r.text)]
    assert not masked and len(seen["personal_data"]) == len(seen["decontamination"])

    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(seen["personal_data"])
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.where("n > 4096 or n != end").count() == 0
