import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakebatch.llm import language_model
from lakebatch.llm.language_model import is_held_out, score, train


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.fixture(scope="module")
def docs():
    """Made-up sentences of two invented languages, with odd rows."""
    draw = random.Random(9)
    languages = [["".join(draw.choices("abcdefgh", k=3)) + end for _ in range(60)] for end in ("ing", "ção")]
    texts = [" ".join(draw.choices(languages[i % 2], k=draw.randint(1, 60))) for i in range(400)]
    texts += ["", None, " \n", "Only\tHERE once", "ABCING abcing", "word " * 3000]
    return list(enumerate(texts)) + [(3, texts[3]), (None, texts[4])]


def test_plain_shares_match_counting(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n", F.lit("clash")).repartition(4)
    known = df.where(~is_held_out(F.col("doc_id")))
    counts = collections.Counter(t for row in known.collect() for t in _tokens(row.text))
    n, distinct = sum(counts.values()), len(counts)
    expected = []
    for key, text in docs:
        tokens = _tokens(text)
        logs = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (distinct + 1))) for t in tokens)
        expected.append((key, len(tokens), sum(counts[t] > 0 for t in tokens), round(logs, 6)))
    model = train(known)
    assert model.n_tokens.sum() == n and model.n_distinct.sum() == distinct
    got = score(df, model).collect()
    assert sorted(((r.id, r.n_tokens, r.n_known, round(r.share_score, 6)) for r in got), key=repr) == sorted(expected, key=repr)


def test_held_out_texts_are_likelier_than_by_plain_shares(spark, docs):
    df = spark.createDataFrame(docs, "doc_id long, text string")
    held_out = is_held_out(F.col("doc_id"))
    sums = score(df.where(held_out), train(df.where(~held_out))).agg(F.sum("score"), F.sum("share_score"), F.sum("n_tokens")).first()
    assert sums[0] > sums[1] + 0.15 * sums[2]


def test_shuffled_words_of_two_languages_are_less_likely(spark, docs):
    df = spark.createDataFrame(docs, "doc_id long, text string")
    one, other = docs[10][1].split()[:20], docs[11][1].split()[:20]
    n = min(len(one), len(other))
    apart = " ".join(one[:n] + other[:n])
    mixed = " ".join(word for pair in zip(one[:n], other[:n]) for word in pair)
    got = {r.id: r.score for r in score(spark.createDataFrame([(1, apart), (2, mixed)], "doc_id long, text string"), train(df)).collect()}
    assert got[1] > got[2]


def test_probabilities_of_the_next_token_sum_to_one(spark, docs):
    model = train(spark.createDataFrame(docs, "doc_id long, text string"))
    slots = [np.array([5, 77]), np.array([6, 5]), np.array([7, 1]), np.array([8, 2])]
    shares = language_model._class_shares(model.weights, model.bias, slots)
    assert np.allclose(shares.sum(axis=1), 1, atol=1e-5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = train(none)
    assert score(none, model).count() == 0
    row = score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.share_score) == (3, 0, 0.0)
