"""Find personal data in texts, plain or disguised, and report where it stands in the source.

Plain identifiers are matched in the text as it is. Disguised ones are found in a normalised copy:
look-alike characters become the ASCII ones they imitate, spelled digits become digits, and
"name (at) host dot org" becomes an address. Each rewrite records where its source characters
stood, so a match in the copy maps back to exact positions in the text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span(start, 0, domain.end())
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        parts, at = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield Span(at, 1, end)
            at = end + 1


def _passes_luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _numbers(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 40 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _passes_luhn(digits):
            yield Span(m.start(), 2, m.end())
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                yield Span(m.start(), 3, m.end())


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly: for each kind the leftmost matches that do not overlap.

    An email needs a dotted host; an IP address four parts of at most 255; a card 14 to 19 digits
    that pass the Luhn check, single spaces or hyphens allowed between; a phone number a leading
    "+" and 10 to 15 digits. A match that fails its check is dropped and not tried again shorter.
    """
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        spans += _addresses(text)
        spans += _numbers(text)
    return sorted(spans)


# Cyrillic and Greek letters beside the Latin letters they look like.
_LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m",
    "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԝ": "w", "А": "A", "В": "B", "С": "C",
    "Е": "E", "Н": "H", "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "У": "Y",
    "Х": "X", "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z",
    "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
}
# Full-width forms lie a fixed distance from ASCII; the digits of other scripts start at these points.
_PLAIN = {ord(k): v for k, v in _LOOKALIKES.items()} | {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
_PLAIN |= {zero + d: str(d) for zero in (0x660, 0x6F0, 0x966, 0x1D7CE, 0x1D7D8, 0x1D7E2, 0x1D7EC, 0x1D7F6) for d in range(10)}
_PLAIN |= {0x2010: "-", 0x2011: "-", 0x2012: "-", 0x2013: "-", 0x2024: ".", 0x3002: ".", 0x00A0: " ", 0x2009: " ", 0x202F: " "}
_IMITATIONS = frozenset(map(chr, _PLAIN))

_DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9", "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6",
    "sieben": "7", "acht": "8", "neun": "9", "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9", "zéro": "0", "un": "1", "deux": "2",
    "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
}
_SIGN_WORDS = {"plus": "+", "dot": ".", "point": "."}
_DIGIT_WORD = "(?:" + "|".join(_DIGIT_WORDS) + "|[0-9])"
_ADDRESS_PART = rf"{_DIGIT_WORD}(?:[ ,-]{{1,3}}{_DIGIT_WORD}){{0,2}}"
# at least seven spelled or single digits in a row, with "dot" allowed between, or fewer in four parts like an IP address
_SPELLED = re.compile(
    rf"(?<!\w)(?:(?:plus[ ,-]{{1,3}})?{_DIGIT_WORD}(?:[ ,-]{{1,3}}(?:(?:dot|point)[ ,-]{{1,3}})?{_DIGIT_WORD}){{6,}}"
    rf"|{_ADDRESS_PART}(?:[ ,-]{{1,3}}(?:dot|point)[ ,-]{{1,3}}{_ADDRESS_PART}){{3}})(?!\w)", re.I
)
# "un" alone is no sign of a spelled number
_COUNTED = frozenset(_DIGIT_WORDS) - {"un"}
_BRACKETS = frozenset("[({<")
_TOKEN = re.compile(r"\w+|\W+")
_AT_DOT = re.compile(
    r"(?P<at>\s{0,3}[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]\s{0,3}|\s{1,3}@\s{0,3}(?=[a-z0-9])|(?<=[a-z0-9])@\s{1,3}"
    r"|(?<=[a-z0-9])\s{1,3}at\s{1,3}(?=[a-z0-9-]{1,63}(?:\s{1,3}dot\s{1,3}[a-z0-9-]{1,63}){0,4}"
    r"\s{0,3}[\[({<]?\s{0,3}dot\s{0,3}[\])}>]?\s{0,3}[a-z]{2,4}(?![a-z0-9])))"
    r"|(?P<dot>\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}|(?<=[a-z0-9])\s{1,3}dot\s{1,3}(?=[a-z0-9]))"
    r"|(?P<hidden>[\u00ad\u200b-\u200d\u2060\ufeff]+)", re.I
)
_HIDDEN = frozenset("\u00ad\u200b\u200c\u200d\u2060\ufeff")


def _rewrites(text: str, characters: frozenset[str]) -> list[tuple[int, int, str]]:
    """Source spans to replace, with what replaces them. The patterns run only where they can match."""
    edits = []
    lowered = text.lower()
    if not _COUNTED.isdisjoint(lowered.replace("-", " ").replace(",", " ").split()):
        for run in _SPELLED.finditer(text):
            for token in _TOKEN.finditer(text, run.start(), run.end()):
                word = token[0].lower()
                edits.append((token.start(), token.end(), _DIGIT_WORDS.get(word) or _SIGN_WORDS.get(word) or (word if word.isdigit() else "")))
    if "@" in characters or "dot" in lowered or not _BRACKETS.isdisjoint(characters) or not _HIDDEN.isdisjoint(characters):
        for m in _AT_DOT.finditer(text):
            edits.append((m.start(), m.end(), "@" if m["at"] else "." if m["dot"] else ""))
    edits.sort()
    kept, end = [], 0
    for edit in edits:
        if edit[0] >= end:
            kept.append(edit)
            end = edit[1]
    return kept


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that appear once disguises are removed, as spans of the text itself."""
    characters = frozenset(text)
    copy = text if _IMITATIONS.isdisjoint(characters) else text.translate(_PLAIN)
    edits = _rewrites(copy, characters)
    if not edits and copy is text:
        return []
    # piece i of the normalised text starts at target[i] and comes from the source at source[i]
    pieces, target, source, whole, length, done = [], [0], [0], [False], 0, 0
    for start, end, new in edits:
        pieces += [copy[done:start], new]
        length += start - done
        target += [length, length + len(new)]
        source += [start, end]
        whole += [True, False]
        length += len(new)
        done = end
    normal = "".join([*pieces, copy[done:]])
    spans = []
    for span in plain_spans(normal):
        i, j = bisect_right(target, span.start) - 1, bisect_right(target, span.end - 1) - 1
        start = source[i] if whole[i] else source[i] + span.start - target[i]
        end = source[j + 1] if whole[j] else source[j] + span.end - target[j]
        spans.append(Span(start, span.kind, end))
    return spans


def all_spans(text: str) -> list[tuple[Span, bool]]:
    """Plain spans, and disguised ones that reach beyond the plain ones they overlap; the flag tells which."""
    plain = plain_spans(text)
    covered: list[list[int]] = []  # plain spans, those that overlap joined
    for span in plain:
        if covered and span.start < covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], span.end)
        else:
            covered.append([span.start, span.end])
    starts = [start for start, _ in covered]
    added = []
    for span in disguised_spans(text):
        i = bisect_right(starts, span.start) - 1
        if i < 0 or span.end > covered[i][1]:
            added.append((span, True))
    return sorted([(s, False) for s in plain] + added)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])
    for batch in batches:
        at = batch.schema.get_field_index("source_text")
        found = [
            [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "disguised": hidden} for s, hidden in all_spans(text.as_py() or "")]
            for text in batch.column(at)
        ]
        columns = [c for i, c in enumerate(batch.columns) if i != at] + [pa.array(found, pa.list_(item))]
        yield pa.RecordBatch.from_arrays(columns, [n for n in batch.schema.names if n != "source_text"] + ["spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (``id``, ``spans``), the spans sorted by start, then kind.

    Positions count code points; the end is exclusive. Null and empty texts have no spans.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("source_text")).mapInArrow(
        _scan, f"id {id_type}, spans {SPANS_TYPE}"
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str) -> str:
    """The text with each identifier replaced by its kind, such as ``<EMAIL>``."""
    pieces, done = [], 0
    for span, _ in all_spans(text):
        if span.end > done:
            pieces += [text[done:max(done, span.start)]] + ([f"<{KINDS[span.kind].upper()}>"] if span.start >= done else [])
            done = span.end
    return "".join([*pieces, text[done:]])


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with identifiers in ``text_col`` replaced; null texts stay null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [None if (t := text.as_py()) is None else redact(t) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, c.type) if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema
            )
    return docs.mapInArrow(run, docs.schema)
