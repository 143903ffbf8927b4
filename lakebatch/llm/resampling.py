"""Draw the documents of a corpus that resemble a target corpus, by importance resampling.

Texts are compared by hashed features: runs of consecutive words. A feature that the target uses more
than the corpus does adds to a document's weight, a rarer one takes away. Random numbers with a Gumbel
distribution are added to the weights, so that the documents with the highest sums are a sample drawn
in proportion to the weights, without replacement.

Web texts repeat many lines: menus, notices, licences. Each task therefore cuts its texts at line breaks
and works out the features of every different line once, however often it occurs. Features that run over
a line break are added separately, from the words around the breaks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakebatch.llm.hashing import ngram_hashes, word_hashes
from lakebatch.session import checkpoint_dir

BUCKETS = 10_000
# Bytes of text whose lines are compared at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 21

_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class LineFeatures:
    """The features of some texts: those within each different line, and those across line breaks.

    ``n_words`` holds the number of words of each text.
    """

    def __init__(self, texts: pa.Array, buckets: int, longest: int):
        self.buckets, self.longest, self.rows = buckets, longest, len(texts)
        cut = pc.split_pattern(texts, "\n")
        self.text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(cut).to_numpy(zero_copy_only=False))
        lines = cut.flatten().dictionary_encode()
        self.line_of = lines.indices.to_numpy()
        distinct = lines.dictionary.cast(pa.large_binary())
        self.lines = len(distinct)
        _, offsets, data = distinct.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(distinct) + 1)
        self._raw = (bytes(data) if data is not None else b"").lower()
        data = np.frombuffer(self._raw, np.uint8)
        self._words, self._first = word_hashes(data, offsets, _WORD_BYTES)
        self._spans = self._word_spans(data, offsets)
        self.line_words = np.diff(self._first)
        self.n_words = np.bincount(self.text_of, self.line_words[self.line_of], len(texts)).astype(np.int64)
        within = [self._bucket_runs(np.arange(len(self._words)), n) for n in range(1, longest + 1)]
        owner = np.repeat(np.arange(self.lines), self.line_words)
        inside = [owner[:len(b)] == owner[n:n + len(b)] for n, b in enumerate(within)]
        self._within = np.concatenate([b[keep] for b, keep in zip(within, inside)])
        self._within_line = np.concatenate([owner[:len(b)][keep] for b, keep in zip(within, inside)])
        self._across, self._across_text = self._over_breaks()

    @staticmethod
    def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = np.concatenate([[False], _WORD_BYTES[data], [False]])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        return starts, ends

    def _bucket_runs(self, places: np.ndarray, n: int) -> np.ndarray:
        """Buckets of all runs of ``n`` words in the sequence of words at ``places``."""
        keys = self._words[places] if n == 1 else ngram_hashes(self._words[places], n)
        _, seen, which = np.unique(keys, return_index=True, return_inverse=True)
        starts, ends = self._spans
        hashes = np.empty(len(seen), np.int64)
        for i, at in enumerate(seen.tolist()):
            run = places[at:at + n]
            hashes[i] = zlib.crc32(b" ".join([self._raw[a:b] for a, b in zip(starts[run].tolist(), ends[run].tolist())]))
        return (hashes % self.buckets)[which]

    def _over_breaks(self) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and texts of the features that begin in one line and end in another."""
        reach = self.longest - 1
        if not reach or not self.rows:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        # only the outer words of a line can be part of them; short lines count whole
        first, words = self._first[self.line_of], self.line_words[self.line_of]
        head = np.where(words > 2 * reach, reach, words)
        tail = np.where(words > 2 * reach, reach, 0)
        starts = np.stack([first, first + words - tail], axis=1).ravel()
        lengths = np.stack([head, tail], axis=1).ravel()
        places = _ranges(starts, lengths)
        line = np.repeat(np.arange(len(self.line_of)), head + tail)
        text = self.text_of[line]
        found = []
        for n in range(2, self.longest + 1):
            buckets = self._bucket_runs(places, n)
            last = slice(n - 1, n - 1 + len(buckets))
            crossing = (line[:len(buckets)] != line[last]) & (text[:len(buckets)] == text[last])
            found.append((buckets[crossing], text[:len(buckets)][crossing]))
        return np.concatenate([b for b, _ in found]), np.concatenate([t for _, t in found])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each text's features, given one value per bucket."""
        per_line = np.bincount(self._within_line, values[self._within], self.lines)
        return np.bincount(self.text_of, per_line[self.line_of], self.rows) + np.bincount(self._across_text, values[self._across], self.rows)

    def totals(self) -> np.ndarray:
        """How many features of all texts fall in each bucket."""
        uses = np.bincount(self.line_of, minlength=self.lines)
        return np.bincount(self._within, uses[self._within_line], self.buckets) + np.bincount(self._across, minlength=self.buckets)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``CHUNK_BYTES`` of text each."""
    before = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(before, before[start] + CHUNK_BYTES, "right")) - 1)
        yield start, end
        start = end


def feature_totals(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets)
        for batch in batches:
            for start, end in _chunks(batch.column(0)):
                totals += LineFeatures(batch.column(0).slice(start, end - start), buckets, longest).totals()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used].astype(np.int64))], ["bucket", "n"])

    counted = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(buckets, np.int64)
    totals[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: thousandths of the log ratio of its shares, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.float64)


def _ranked(rows: DataFrame, order: list, out: str) -> DataFrame:
    """All rows numbered from 1 in ``order``, without sorting them in one task."""
    parted = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = parted.groupBy("_part").agg(F.count("*").alias("_rows"))
    # one row per task of the sort
    before = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return parted.join(F.broadcast(before), "_part").withColumn(out, F.col("_before") + place).drop("_part", "_before")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             percent: int = 10, least_words: int = 20, longest: int = 2, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Weigh all documents by their likeness to ``target`` and draw ``percent`` of those with enough words.

    Words are runs of digits, letters and characters outside ASCII, with A-Z in lower case; a feature is a
    run of up to ``longest`` words. The draw depends on ``seed`` and the ids only. Equal scores are drawn in
    the order of ids, nulls first. Null and empty texts have no features and weigh 0.

    Returns one row per input row, repeated rows included: (``id``, ``n_features``, ``weight``, ``score``,
    ``rank`` from 1 in the order drawn, or null).
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    wanted = target.select(F.coalesce(F.col(target_text_col), F.lit("")).alias("text"))
    gains = bucket_gains(feature_totals(texts.select("text"), buckets, longest), feature_totals(wanted, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _chunks(batch.column("text")):
                found = LineFeatures(batch.column("text").slice(start, end - start), buckets, longest)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(start, end - start), pa.array(found.n_words),
                    pa.array(found.sums(np.ones(buckets)).astype(np.int64)), pa.array(found.sums(gains).astype(np.int64)),
                ], ["id", "n_words", "n_features", "weight"])

    weights = texts.mapInArrow(weigh, f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).checkpoint()
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    ranked = _ranked(eligible, [F.desc("score"), F.asc("id"), F.asc("weight"), F.asc("n_features")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long"))
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("id", "n_features", "weight", "score", "rank")
