import random

from pyspark.sql import functions as F

from lakebatch.llm.quality import is_held_out, quality_model, score


def _text(draw, good):
    words = ["river", "stone", "walks", "under", "light", "the", "of", "small"]
    text = " ".join(draw.choices(words, k=draw.randint(5, 60)))
    return text if good else "!! ".join(text.upper().split())


def test_held_out_documents_are_told_apart(spark):
    """Made-up good texts in plain words and bad ones in shouted words."""
    draw = random.Random(8)
    rows = [(i, _text(draw, i % 4 != 0)) for i in range(600)] + [(None, "x"), (700, None), (701, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = score(docs, quality_model(docs, labels)).withColumn("held_out", is_held_out(F.col("doc_id"))).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 600]
    assert sum((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in held) >= 0.97 * len(held) > 100


def test_without_labels_every_text_scores_the_same(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "C!")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score(docs, quality_model(docs, labels)).collect()} == {0.5}
