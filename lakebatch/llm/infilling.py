"""Rearrange documents so that a model learns to fill in the middle of a text.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the end. Cuts fall
between units: runs of letters, and single other characters. Places are counted in bytes, as texts are
stored; only the characters that take more than one byte are recorded, with the bytes they take beyond
one, so that a place converts to characters with one binary search and costs nothing in plain ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakebatch.llm.hashing import text_chunks

# Marks before the prefix, the suffix and the middle of a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_CONTINUES = np.zeros(256, bool)
_CONTINUES[0x80:0xC0] = True


class WideCharacters:
    """The characters of UTF-8 data that take more than one byte, to convert between bytes and characters."""

    def __init__(self, data: np.ndarray):
        self.bytes_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes_at]
        self.excess = np.cumsum(np.concatenate([[0], 1 + (lead >= 0xE0) + (lead >= 0xF0)]))
        self.characters_at = self.bytes_at - self.excess[:-1]

    def characters_before(self, byte: np.ndarray) -> np.ndarray:
        """How many characters start before each byte place, which must lie between characters."""
        return byte - self.excess[np.searchsorted(self.bytes_at, byte)]

    def bytes_before(self, character: np.ndarray) -> np.ndarray:
        """How many bytes the first so many characters take."""
        return character + self.excess[np.searchsorted(self.characters_at, character)]


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte places where units start; texts lie between consecutive ``offsets``."""
    letter = _LETTER[data]
    start = ~_CONTINUES[data]
    start[1:] &= ~(letter[1:] & letter[:-1])
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[first] = True
    return np.flatnonzero(start)


def _rearrange(infill_percent: int, suffix_first_percent: int):
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = batch.column("draw").to_pylist()
            for start, end, data, offsets in text_chunks(batch.column("text"), fold_case=False):
                draw = np.array([[int(d[i:i + 8], 16) for i in (0, 8, 16, 24)] for d in draws[start:end]], np.int64).T
                units = unit_starts(data, offsets)
                first = np.searchsorted(units, offsets)
                n = np.diff(first)
                cuts = np.sort([draw[0] % (n + 1), draw[1] % (n + 1)], axis=0)
                # a cut after the last unit is the end of the text
                places = np.append(units, 0)[first[:-1] + cuts]
                places = np.where(cuts == n, offsets[1:], places)
                wide = WideCharacters(data)
                begin, low, high = (wide.characters_before(at) for at in (offsets[:-1], *places))
                raw, forms, outputs = data.tobytes(), [], []
                for i, (a, b, c, d) in enumerate(zip(offsets[:-1].tolist(), *places.tolist(), offsets[1:].tolist())):
                    text = raw[a:d]
                    if not text or draw[2, i] % 100 >= infill_percent or any(m in text for m in (prefix_mark, suffix_mark, middle_mark)):
                        forms.append("plain")
                        outputs.append(text)
                    elif draw[3, i] % 100 < suffix_first_percent:
                        forms.append("spm")
                        outputs.append(b"".join([suffix_mark, raw[c:d], prefix_mark, raw[a:b], middle_mark, raw[b:c]]))
                    else:
                        forms.append("psm")
                        outputs.append(b"".join([prefix_mark, raw[a:b], suffix_mark, raw[c:d], middle_mark, raw[b:c]]))
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(start, end - start), pa.array(n, pa.int64()), pa.array(forms, pa.string()),
                    pa.array(low - begin, pa.int64(), mask=plain), pa.array(high - low, pa.int64(), mask=plain),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ], ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])
    return run


def infilling_examples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                       infill_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """One training example per document, most of them with the middle moved to the end.

    Cuts and form follow from a hash of ``seed`` and the id, so they are the same in every run; a null id
    counts as empty. About ``infill_percent`` of the texts are rearranged, of these about
    ``suffix_first_percent`` as suffix, prefix, middle (``spm``), the others as prefix, suffix, middle
    (``psm``). Other texts, empty and null ones, and those that hold one of the marks stay as they
    are (``plain``).

    Returns one row per input row, repeated rows included: (``id``, ``n_units``, ``form``, ``prefix_chars``
    and ``middle_chars`` in characters or null if plain, ``output``).
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), draw.alias("draw"))
    return rows.mapInArrow(
        _rearrange(infill_percent, suffix_first_percent),
        f"id {id_type}, n_units long, form string, prefix_chars long, middle_chars long, output string",
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])
    ).otherwise(output)
