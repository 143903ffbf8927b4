import random
import re

from pyspark.sql import functions as F

from lakebatch.llm.decontamination import contamination, without_leaks


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _brute_force(docs, items):
    out = []
    for key, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, item_text in items:
            tokens = _words(item_text)
            n = min(10, len(tokens))
            windows = {tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1)} if n else set()
            for i in range(len(words) - n + 1 if n else 0):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= {str(item)} if item is not None else set()
        out.append((key, len(words), len(hit), tuple(sorted(found))))
    return sorted(out, key=repr)


def test_hits_match_a_plain_search(spark):
    """Made-up items and documents that quote them whole, in part, with changed words, or not at all."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcéßx9", k=3))
    items = [(i, " ".join(word() for _ in range(draw.choice([4, 9, 10, 11, 30])))) for i in range(12)]
    items += [(3, "a second text under a used id that has more than ten words"), (None, items[4][1] + " tail"), (90, None), (91, " -- ")]
    docs = []
    for i in range(80):
        text = [word() for _ in range(draw.randint(0, 60))]
        quote = (draw.choice(items)[1] or "").upper().split()
        start = draw.randint(0, max(0, len(quote) - 9))
        text[5:5] = quote[start:start + draw.choice([8, 9, 10, 11, 40])]
        docs.append((i, ", ".join(text)))
    docs += [(0, docs[0][1]), (None, docs[1][1]), (200, None), (201, ""), (202, "z " * 20000 + (items[3][1] + " ") * 3)]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", F.lit("clash"))
    items_df = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(docs_df, items_df).collect()
    want = _brute_force(docs, items)
    assert sorted(((r.id, r.n_words, r.n_hit, tuple(r["items"])) for r in got), key=repr) == want
    clean = without_leaks(docs_df, items_df)
    assert clean.columns == docs_df.columns
    assert sorted((r.doc_id for r in clean.collect()), key=repr) == sorted((k for k, _, hit, _ in want if not hit), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[2:4] for r in contamination(docs, items).collect()] == [(2, 0)]
    assert contamination(docs.limit(0), items).count() == 0
