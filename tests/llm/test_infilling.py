import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakebatch.llm.infilling import WideCharacters, infilling_examples, original_text


def _plainly(key, text):
    """The example worked out with strings and regular expressions."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return key, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return key, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of one to four bytes a character, marks and near marks, repeated and odd rows."""
    texts = [
        "The quick brown fox", "naïve café, 3 times", "日本語 text 𝒳 mixed 🎉🎉", "a<P>b", "<S", "S><P", "<<<>>>", "", None, "\n\n",
        "é", "x", "word " * 5000, "Ω" * 3000, "áb", "line\r\nbreak\x00",
    ]
    rows = [(i, texts[i % len(texts)]) for i in range(160)]
    return rows + [(None, "no id"), (3, "used id"), (3, "used id")]


def test_examples_match_plain_strings(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("output", F.lit("clash")).repartition(3)
    got = infilling_examples(df)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((_plainly(*row) for row in rows), key=repr)
    assert {r.form for r in got.collect()} == {"plain", "psm", "spm"}


def test_original_texts_come_back(spark, rows):
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    back = infilling_examples(df).select("id", original_text(F.col("output"), F.col("form")).alias("text"))
    assert dict(back.collect()) == {i: text or "" for i, (_, text) in enumerate(rows)}


def test_places_convert_both_ways():
    text = "aé日🎉b" * 3
    index = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    places = np.array([len(text[:i].encode()) for i in characters])
    assert (index.bytes_before(characters) == places).all()
    assert (index.characters_before(places) == characters).all()


def test_empty_table(spark):
    assert infilling_examples(spark.createDataFrame([], "doc_id string, text string")).count() == 0
