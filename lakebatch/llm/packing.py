"""Pack tokenised documents into fixed-length training sequences with little padding.

Each partition tokenises its documents and packs the pieces best-fit, longest first. Sequences that
come out nearly full are final. The others travel on as single items: fewer tasks in every round
pack them together again, until one task has seen all that is left or nothing fits any more. Only
the few underfull sequences of a partition move, never the documents.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.session import checkpoint_dir

SEQUENCE_TOKENS = 4096
END_ID = 1
# Free tokens up to which a sequence counts as full.
SLACK = 48
# Items that one task packs at once.
ITEMS_PER_TASK = 100_000
# Words whose token ids a process remembers.
KNOWN_WORDS = 1_000_000


# Letters whose lower case depends on their place or has several characters.
_UNUSUAL = re.compile("[\u03a3\u03c2\u0130\u1e9e\u0149\u01f0\u0390\u03b0\u0300-\u036f]")
# Letters together, digits alone, anything else together: how the tokenizer cuts a word.
_PARTS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class WordEncoder:
    """Token ids of whole texts from a lower-casing, byte-level tokenizer that drops white space.

    Such a tokenizer never joins characters across white space, so every distinct word is encoded
    once per process and its ids are reused. Common words are cut into parts here and only their
    parts go to the model; words with an apostrophe or unusual characters take the tokenizer's full path.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[bytes, bytes] = {b"": b""}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        shown = part if part.isascii() else self.byte_level.pre_tokenize_str(part)[0][0]
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii():
            if text.isalpha():
                return self._part(text)
            plain = "'" not in text and "|" not in text and text.isprintable()
        else:
            text = text.lower()
            plain = text.strip(".,;:!?*%$#&").isalpha() and is_normalized("NFC", text) and not _UNUSUAL.search(text)
        if not plain:
            return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        parts = _PARTS.findall(text)
        for part in parts:
            if part not in self.parts:
                self.parts[part] = self._part(part)
        return b"".join([self.parts[part] for part in parts])

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words = text.encode("utf-8", "replace").lower().replace(b"\n", b" ").split(b" ")
        if len(self.words) > KNOWN_WORDS:
            self.words, self.parts = {b"": b""}, {}
        known = self.words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join([known[w] for w in words])


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each process, so that tasks profit from words seen before."""
    return WordEncoder(path)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; items are placed longest first into the fullest bin with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, made = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = open_rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[i], offsets[i] = chosen, capacity - room
        left = room - need
        if not by_room[left]:
            open_rooms |= 1 << left
        by_room[left].append(chosen)
    return bins, offsets


def _tokenise(path: str, capacity: int):
    names = ["id", "piece", "start", "length", "ids_crc32", "bin", "bin_offset"]

    def packed(rows: list[tuple], ids: pa.Array, first_bin: int) -> tuple[pa.RecordBatch, int]:
        columns = [np.array(c, np.int64) for c in zip(*rows)]
        bins, offsets = best_fit(columns[3], capacity)
        picked = ids.take(pa.array(columns[0]))
        batch = pa.RecordBatch.from_arrays(
            [picked, pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:]), pa.array(bins + first_bin), pa.array(offsets)], names
        )
        return batch, first_bin + int(bins.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = word_encoder(path)
        end = np.array([END_ID], "<u4").tobytes()
        first_bin = TaskContext.get().partitionId() << 40
        rows, owners, count = [], [], 0
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), capacity * 4)):
                    part = ids[at:at + capacity * 4]
                    rows.append((count + i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            owners.append(batch.column(0))
            count += batch.num_rows
            if len(rows) >= ITEMS_PER_TASK:
                result, first_bin = packed(rows, pa.concat_arrays(owners), first_bin)
                yield result
                rows, owners, count = [], [], 0
        if rows:
            yield packed(rows, pa.concat_arrays(owners), first_bin)[0]
    return run


def _merge(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("bin", pa.int64()), ("length", pa.int64())])).sort_by("bin")
        bins, lengths = table["bin"].to_numpy(), table["length"].to_numpy()
        if len(bins):
            into, offsets = best_fit(lengths, capacity)
            first = np.full(into.max() + 1, -1, np.int64)
            first[into[offsets == 0]] = bins[offsets == 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bins), pa.array(first[into]), pa.array(offsets), pa.array(lengths)], ["bin", "into", "shift", "length"]
            )
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign every document's tokens, with an end token after each, to sequences of ``capacity`` tokens.

    ``tokenizer_path`` names a ``tokenizers`` file, on every executor, whose model ignores case and
    drops white space. Only documents longer than ``capacity`` are cut; all their pieces but the
    last are full. Null and empty texts are an end token alone.

    Returns one row per piece: (``id``, ``piece``, ``start`` and ``length`` in the document's ids,
    ``ids_crc32`` over the ids as little-endian unsigned 32-bit numbers, ``sequence_id``, ``offset``
    in the sequence, gapless from 0).
    """
    checkpoint_dir(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _tokenise(tokenizer_path, capacity),
        f"id {id_type}, piece int, start long, length long, ids_crc32 long, bin long, bin_offset long",
    ).checkpoint()
    open_bins = (
        pieces.groupBy("bin").agg(F.sum("length").alias("length")).where(F.col("length") < capacity - SLACK).checkpoint()
    )
    moves = open_bins.select("bin", F.col("bin").alias("into"), F.lit(0).cast("long").alias("shift"))
    count = open_bins.count()
    while count > 1:
        tasks = -(-count // ITEMS_PER_TASK)
        spread = open_bins.repartition(tasks, "bin") if tasks > 1 else open_bins.coalesce(1)
        step = spread.mapInArrow(_merge(capacity), "bin long, into long, shift long, length long").checkpoint()
        by_step = step.select(F.col("bin").alias("into"), F.col("into").alias("next"), F.col("shift").alias("more"))
        moves = moves.join(by_step, "into", "left").select(
            "bin", F.coalesce("next", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
        ).checkpoint()
        open_bins = step.groupBy(F.col("into").alias("bin")).agg(F.sum("length").alias("length")).where(
            F.col("length") < capacity - SLACK
        ).checkpoint()
        left = open_bins.count()
        if tasks == 1 or left > 0.95 * count:
            break
        count = left
    return pieces.join(moves, "bin", "left").select(
        "id", "piece", "start", "length", "ids_crc32", F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("bin_offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
