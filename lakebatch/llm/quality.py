"""Score the quality of texts with supervised subword embeddings.

Each word, each pair of neighbouring words and each run of four bytes has a learned vector, found
by its hash. A document is the mean of its vectors and a softmax layer turns that mean into a
score. The model is trained with numpy by stochastic gradient descent on a bounded sample of
labelled documents. To score, the vectors are folded into one number per hash, so a document costs
one lookup per feature and whole texts of any length are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakebatch.llm.hashing import mix, ngram_hashes, text_chunks, word_hashes

BUCKETS = 1 << 16
DIMENSIONS = 16
EPOCHS = 12
LEARNING_RATE = 0.5
# About how many labelled documents the model is trained on at most, drawn by a hash.
TRAINING_ROWS = 4000

_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: the feature buckets of all rows, and the row each belongs to."""
    for start, end, data, offsets in text_chunks(column, fold_case=False):
        words, first = word_hashes(data, offsets, _WORD_BYTES)
        word_rows = np.repeat(np.arange(end - start), np.diff(first))
        pairs = ngram_hashes(words, 2)
        same = word_rows[1:] == word_rows[:-1]
        wide = data.astype(np.uint32)
        grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24 if len(data) > 3 else wide[:0]
        gram_rows = np.repeat(np.arange(end - start), np.diff(offsets))
        inside = gram_rows[3:] == gram_rows[:-3]
        spread = (grams[inside] * np.uint32(2654435761)) >> np.uint32(16)
        buckets = [(words % np.uint64(BUCKETS)).astype(np.int64), (pairs[same] % np.uint64(BUCKETS)).astype(np.int64), spread.astype(np.int64)]
        yield start, end, np.concatenate(buckets), np.concatenate([word_rows, word_rows[1:][same], gram_rows[3:][inside]])


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each document with their shares of all its features."""
    for batch in batches:
        for start, end, buckets, rows in _features(batch.column("text")):
            order = np.argsort(rows, kind="stable")
            parts = np.split(buckets[order], np.searchsorted(rows[order], np.arange(1, end - start)))
            counted = [np.unique(p, return_counts=True) for p in parts]
            lengths = np.cumsum([0] + [len(ids) for ids, _ in counted])
            shares = [n / max(n.sum(), 1) for _, n in counted]
            yield pa.RecordBatch.from_arrays([
                batch.column("label").slice(start, end - start),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate([i for i, _ in counted]).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(shares).astype(np.float32))),
            ], ["label", "features", "shares"])


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Fit the model to (``key``, ``text``, ``label`` 0 or 1) and fold it to one weight per bucket and a bias.

    Of more than ``rows`` documents about that many take part, drawn by a hash of ``key`` and text;
    rows with another label or none are left out. Both labels weigh the same in total. Without rows
    of both labels every text scores the same.
    """
    usable = labelled.where(F.col("label").isin(0, 1))
    share = min(1.0, rows / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    table = drawn.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int")).mapInArrow(_training_features, "label int, features array<int>, shares array<float>").toArrow()
    labels = table["label"].to_numpy()
    counts = np.bincount(labels, minlength=2)
    if counts.min() == 0:
        return np.zeros(BUCKETS, np.float32), float(np.sign(counts[1] - counts[0]))
    features, shares = table["features"].combine_chunks(), table["shares"].combine_chunks()
    offsets = features.offsets.to_numpy() - features.offsets[0].as_py()
    features, shares = features.flatten().to_numpy(), shares.flatten().to_numpy()

    random = np.random.default_rng(7)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    weight = len(labels) / (2 * counts)
    steps, total = 0, EPOCHS * len(labels)
    for _ in range(EPOCHS):
        for i in random.permutation(len(labels)):
            rate = LEARNING_RATE * (1 - steps / total)
            steps += 1
            ids, share = features[offsets[i]:offsets[i + 1]], shares[offsets[i]:offsets[i + 1], None]
            mean = (vectors[ids] * share).sum(axis=0)
            logits = output @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            error *= rate * min(weight[labels[i]], 5.0)
            back = error @ output
            output -= np.outer(error, mean)
            bias -= error
            # features of a document share its gradient; scaled so that rare ones learn as well
            vectors[ids] -= np.minimum(share * 50, 1) * back
    direction = output[1] - output[0]
    return vectors @ direction, float(bias[1] - bias[0])


def score(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns with ``score_col`` added: 0 to 1, higher where label 1 is likelier.

    Null and empty texts, and texts without a feature, get the score of the bias alone.
    """
    weights, bias = model
    schema = StructType([*docs.schema.fields, StructField(score_col, DoubleType())])
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for start, end, buckets, rows in _features(batch.column(at)):
                sums = np.bincount(rows, weights[buckets], minlength=end - start)
                counts = np.bincount(rows, minlength=end - start)
                scores[start:end] = 1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1) + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_col])
    return docs.mapInArrow(run, schema)


def is_held_out(key: Column) -> Column:
    """Whether a row is kept from training: crc32 of the key as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on the labelled documents that are not held out; null keys match nothing."""
    known = labels.where(~is_held_out(F.col(id_col))).select(F.col(id_col).alias("key"), F.col(label_col).alias("label"))
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return train(texts.join(known, "key"), rows)
