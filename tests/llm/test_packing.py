import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakebatch.llm import packing
from lakebatch.llm.packing import best_fit, pack_documents, word_encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_as_the_tokenizer_does():
    """Made-up strings with contractions, accents, odd spaces and symbols."""
    draw = random.Random(2)
    parts = ["Don't", "we'll", "x's", " ", "\n", "\t", " ", "é", "é", "ß", "İ", "Σ", "12", "½", "_", "|", "!!", "…", "漢字", "a-b", "word", "<|x|>", "'", "²", "Ab"]
    tokenizer = Tokenizer.from_file(PATH)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 8)))
        assert np.frombuffer(word_encoder(PATH).encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_best_fit_never_overfills():
    lengths = np.random.default_rng(1).integers(1, 101, 5000)
    bins, offsets = best_fit(lengths, 100)
    assert np.bincount(bins, lengths).max() <= 100
    assert bins.max() + 1 <= 1.02 * -(-lengths.sum() // 100)
    for b in range(20):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert (offsets[own] == np.cumsum([0, *lengths[own][:-1]])).all()


@pytest.mark.parametrize("items_per_task", [100_000, 7])
def test_pieces_fill_sequences_without_gaps(spark, monkeypatch, items_per_task):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", items_per_task)
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(["ab", "cde", "Fg!"], k=draw.choice([0, 3, 20, 50, 130])))) for i in range(120)]
    rows += [(5, rows[5][1]), (None, "no id"), (900, None), (901, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("clash")).repartition(6)
    pieces = [r.asDict() for r in pack_documents(df, PATH, capacity=64).collect()]
    tokenizer = Tokenizer.from_file(PATH)
    want = []
    for key, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want += [(key, k, s, len(ids[s:s + 64]), zlib.crc32(np.array(ids[s:s + 64], "<u4").tobytes())) for k, s in enumerate(range(0, len(ids), 64))]
    assert sorted(((p["id"], p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in pieces), key=repr) == sorted(want, key=repr)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    # with few items for each task some space between tasks stays free
    assert len(sequences) <= (1.1 if items_per_task > 7 else 1.35) * sum(p["length"] for p in pieces) / 64 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
