import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from lakebatch.llm import resampling
from lakebatch.llm.resampling import resample


def _features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % resampling.BUCKETS for run in runs]


def _plainly(docs, target, longest, percent=10, least=20):
    corpus = [_features(text, longest) for _, text in docs]
    s = collections.Counter(b for _, found in corpus for b in found)
    t = collections.Counter(b for text in target for b in _features(text, longest)[1])
    all_s, all_t, n = sum(s.values()), sum(t.values()), resampling.BUCKETS
    rows = []
    for (key, _), (words, found) in zip(docs, corpus):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + n) / ((s[b] + 1) * (all_t + n)))) for b in found)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    eligible = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[:percent * len(eligible) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


@pytest.fixture(scope="module")
def docs():
    """Made-up texts with repeated lines, short and empty lines, other separators and odd rows."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé9", k=draw.randint(1, 5))) for _ in range(80)]
    lines = [" ".join(draw.choices(vocabulary, k=draw.choice([0, 1, 2, 3, 9, 30]))) for _ in range(40)]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(1, 12))) for _ in range(300)]
    texts += ["", None, "\n\n", "A-B_c\r\nD,e  \x00f", "Word " * 4000, "日本 語\n" * 30]
    return list(enumerate(texts))


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_weights_and_draw_match_plain_python(spark, docs, longest, monkeypatch):
    monkeypatch.setattr(resampling, "CHUNK_BYTES", 5000)
    target = [docs[5][1], docs[6][1] + "\nunseen words", None]
    corpus = spark.createDataFrame(docs, "doc_id long, text string").withColumn("weight", F.lit("clash")).repartition(5)
    got = resample(corpus, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert sorted(map(tuple, got.collect())) == _plainly(docs, target, longest)


def test_texts_like_the_target_are_drawn(spark):
    """Made-up documents: one in ten is about boats, as the target is."""
    draw = random.Random(5)
    boats, trains = "sail harbour mast tide anchor".split(), "rail station track signal ticket".split()
    docs = [(i, " ".join(draw.choices(boats if i % 10 == 0 else trains, k=40))) for i in range(200)]
    target = spark.createDataFrame([(" ".join(draw.choices(boats, k=200)),)], "text string")
    got = resample(spark.createDataFrame(docs, "doc_id long, text string"), target).where("rank is not null").collect()
    assert sorted(r.id for r in got) == list(range(0, 200, 10))


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "word " * 30), (1, "word " * 30), (1, "word " * 30), (2, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    got = resample(df, none, percent=100).collect()
    assert sorted(r.rank for r in got if r.rank is not None) == [1, 2, 3]
    assert resample(spark.createDataFrame([], "doc_id long, text string"), none).count() == 0
