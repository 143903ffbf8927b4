"""Score texts with a maximum-entropy language model trained on the corpus itself.

The probability of a token is that of its class, given the tokens before it, times that of the token
within its class:

* Classes group words by their last bytes, which tell much about language and part of speech. A softmax
  over the classes adds up learned weights of the token before, the two before, and the second and third
  before alone (skip features). Features are hashed to a fixed number of weight rows.
* Within a class a softmax has one weight per token, so its solution is the share of counts. The counts of
  all tokens stay a distributed table that grows with the corpus.

The weights are trained on every training document: tasks add up how often each class followed a feature,
and how often the model expected it to; the difference is the gradient. Texts are scored in sparse numpy
batches. Only the most frequent tokens' counts are sent to all tasks; there can be at most ``FREQUENT`` of
them, as each has at least that part of all tokens. The others are joined.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakebatch.llm.hashing import text_chunks, word_hashes
from lakebatch.session import checkpoint_dir

# Rows of weights that features are hashed to, classes (the last one is the end of a text) and updates.
SLOTS = 1 << 15
CLASSES = 32
UPDATES = 2
STEP = 0.4
# How many examples a feature needs before it outweighs the general share of the classes.
PRIOR = 200.0
FREQUENT = 1 << 20

END = np.uint64(0x5851F42D4C957F2D)
_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False
# Odd multipliers that hash the contexts: before, two before (both words), second before, third before.
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
_SHIFT = np.uint64(64 - SLOTS.bit_length() + 1)


@dataclasses.dataclass
class Tokens:
    """The tokens of some texts in order, each text followed by ``END``."""

    keys: np.ndarray
    classes: np.ndarray
    row: np.ndarray
    place: np.ndarray

    def slots(self) -> list[np.ndarray]:
        """For each kind of feature the weight row of every token's context; ``END`` stands before a text."""
        def before(k: int) -> np.ndarray:
            shifted = np.full_like(self.keys, END)
            shifted[k:] = self.keys[:-k]
            return np.where(self.place >= k, shifted, END)

        one, two, three = before(1), before(2), before(3)
        mixed = [one * _MIX[0], one * _MIX[1] + two * _MIX[2], two * _MIX[3], three * _MIX[4]]
        return [(m >> _SHIFT).astype(np.int64) for m in mixed]


def read_tokens(column: pa.Array) -> Iterator[tuple[int, int, Tokens]]:
    """For runs of rows: their tokens."""
    for start, end, data, offsets in text_chunks(column):
        words, first = word_hashes(data, offsets, _WORD_BYTES)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        inside = _WORD_BYTES[data]
        last = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False)))
        second = np.where((last > 0) & inside[last - 1] & ~edge[last], data[last - 1], 0) if len(last) else last
        rows, lengths = end - start, np.diff(first)
        keys, classes = np.full(len(words) + rows, END), np.full(len(words) + rows, CLASSES - 1)
        at = np.arange(len(words)) + np.repeat(np.arange(rows), lengths)
        keys[at] = words
        classes[at] = ((data[last].astype(np.int64) * 256 + second) * 2654435761 >> 7) % (CLASSES - 1)
        row = np.repeat(np.arange(rows), lengths + 1)
        yield start, end, Tokens(keys, classes, row, np.arange(len(keys)) - (first[:-1] + np.arange(rows))[row])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of tokens with their classes, and (without class) of each pair of weight row and class."""
    def counts(keys: np.ndarray, classes: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
        classes = pa.nulls(len(keys), pa.int32()) if classes is None else pa.array(classes, pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), classes, pa.array(n, pa.int64())], ["key", "class", "n"])

    followed = np.zeros(SLOTS * CLASSES, np.int64)
    for batch in batches:
        found = []
        for _, _, tokens in read_tokens(batch.column(0)):
            for slots in tokens.slots():
                followed += np.bincount(slots * CLASSES + tokens.classes, minlength=len(followed))
            keys, seen, n = np.unique(tokens.keys, return_index=True, return_counts=True)
            found.append((keys, tokens.classes[seen], n))
        if found:
            keys, seen, which = np.unique(np.concatenate([k for k, _, _ in found]), return_index=True, return_inverse=True)
            n = np.bincount(which, np.concatenate([n for _, _, n in found])).astype(np.int64)
            yield counts(keys, np.concatenate([c for _, c, _ in found])[seen], n)
    used = np.flatnonzero(followed)
    yield counts(used, None, followed[used])


def _expect(weights: np.ndarray, bias: np.ndarray):
    """Sum up how often the model expects each class after each feature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros((CLASSES, SLOTS))
        for batch in batches:
            for _, _, tokens in read_tokens(batch.column(0)):
                slots = tokens.slots()
                shares = np.ascontiguousarray(_class_shares(weights, bias, slots).T)
                for i in range(CLASSES):
                    for at in slots:
                        expected[i] += np.bincount(at, shares[i], SLOTS)
        used = np.flatnonzero(expected.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), *(pa.array(e[used], pa.float32()) for e in expected)], ["slot", *(f"c{i}" for i in range(CLASSES))]
        )
    return run


def _class_shares(weights: np.ndarray, bias: np.ndarray, slots: list[np.ndarray]) -> np.ndarray:
    """The softmax over all classes for each token's context."""
    shares = weights[slots[0]]
    for at in slots[1:]:
        shares += weights[at]
    shares += bias
    shares -= shares.max(axis=1, keepdims=True)
    np.exp(shares, out=shares)
    shares /= shares.sum(axis=1, keepdims=True)
    return shares


@dataclasses.dataclass
class LanguageModel:
    """``counts``: (``token``, ``n``) of all training tokens; ``n_tokens`` and ``n_distinct`` of them in each class."""

    counts: DataFrame
    n_tokens: np.ndarray
    n_distinct: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train(docs: DataFrame, text_col: str = "text", updates: int = UPDATES) -> LanguageModel:
    """Fit a model to all texts of ``docs``; a null text is an empty one."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count, "key long, class int, n long").groupBy(F.col("class").isNull().alias("context"), "key").agg(
        F.min("class").alias("class"), F.sum("n").alias("n")
    ).checkpoint()
    tokens = counted.where("not context")
    n_tokens, n_distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in tokens.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect():
        n_tokens[row["class"]], n_distinct[row["class"]] = row["n"], row["distinct"]

    # one number for each weight: a fixed size for any corpus
    found = counted.where("context").select("key", "n").toArrow()
    followed = np.zeros(SLOTS * CLASSES)
    followed[found["key"].to_numpy()] = found["n"].to_numpy()
    followed = followed.reshape(SLOTS, CLASSES)
    share = (n_tokens + 1) / (n_tokens + 1).sum()
    bias, prior = np.log(share).astype(np.float32), PRIOR * share
    uses = followed.sum(axis=1, keepdims=True)
    weights = (STEP * np.log((followed + prior) / (uses + PRIOR) / share)).astype(np.float32)
    columns = [f"c{i}" for i in range(CLASSES)]
    for _ in range(updates):
        sums = texts.mapInArrow(_expect(weights, bias), "slot int, " + ", ".join(f"{c} float" for c in columns))
        sums = sums.groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
        expected = np.zeros((SLOTS, CLASSES))
        expected[sums["slot"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], axis=1)
        gradient = followed - expected
        weights += (STEP * gradient / ((followed + expected) / 2 + prior)).astype(np.float32)
    return LanguageModel(tokens.select(F.col("key").alias("token"), "n"), n_tokens, n_distinct, weights, bias)


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of each whole text, its end included.

    Words are runs of characters other than space and tab to carriage return, with A-Z in lower case. Half
    a count is added for each known token, and half a one stands for all unknown tokens (in a class, or in
    total for the plain share).

    Returns one row per input row, repeated rows included: (``id``, ``n_tokens``, ``n_known`` tokens that the
    model was trained on, ``share_score`` from the tokens' plain shares alone, ``score`` of the model). Null
    and empty texts consist of their end.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    total, distinct = model.n_tokens.sum(), model.n_distinct.sum()
    frequent = model.counts.where(F.col("n") * FREQUENT >= int(total)).toArrow().sort_by("token")
    known, uses = frequent["token"].to_numpy(), frequent["n"].to_numpy()
    within = np.log10(model.n_tokens + 0.5 * (model.n_distinct + 1))
    weights, bias = model.weights, model.bias

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(uses + 0.5)
        for batch in batches:
            for start, end, tokens in read_tokens(batch.column("text")):
                rows = end - start
                keys, which = np.unique(tokens.keys.view(np.int64), return_inverse=True)
                at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                value = np.where(hit, logs[at], 0.0) if len(known) else np.zeros(len(keys))
                shares = _class_shares(weights, bias, tokens.slots())[np.arange(len(which)), tokens.classes]
                of_class = np.log10(np.maximum(shares, 1e-30)) - within[tokens.classes]
                # the other tokens of each text with their numbers
                rare = np.flatnonzero(~hit[which])
                pairs, n = np.unique(tokens.row[rare] * len(keys) + which[rare], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(rows + 1) * len(keys))
                others = pa.StructArray.from_arrays([pa.array(keys[pairs % len(keys)]), pa.array(n, pa.int64())], ["token", "uses"])
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(start, rows) for c in ("row", "id")), pa.array(np.bincount(tokens.row, minlength=rows), pa.int64()),
                    pa.array(np.bincount(tokens.row, hit[which], rows).astype(np.int64)), pa.array(np.bincount(tokens.row, value[which], rows)),
                    pa.array(np.bincount(tokens.row, of_class, rows)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others),
                ], ["row", "id", "n_tokens", "n_known", "logs", "of_class", "others"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    scored = texts.mapInArrow(
        run, f"row long, id {id_type}, n_tokens long, n_known long, logs double, of_class double, others array<struct<token: long, uses: long>>"
    ).checkpoint()
    others = scored.select("row", F.explode("others").alias("other")).select("row", "other.token", "other.uses").join(model.counts, "token")
    half = float(np.log10(0.5))
    # every other token counts as unknown first; what a known one has more is added
    more = others.groupBy("row").agg(
        F.sum("uses").alias("more_known"), F.sum(F.col("uses") * (F.log10(F.col("n") + 0.5) - half)).alias("more_logs")
    )
    unknown = F.coalesce(F.aggregate("others", F.lit(0).cast("long"), lambda a, o: a + o["uses"]), F.lit(0))
    logs = F.col("logs") + unknown * half + F.coalesce("more_logs", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("share_score"),
        (logs + F.col("of_class")).alias("score"),
    )


def is_held_out(key: Column, folds: int = 5) -> Column:
    """Whether a row is kept from training: crc32 of the key as text leaves 1 when divided by ``folds``."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 1, F.lit(False))
