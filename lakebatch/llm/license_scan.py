"""Detect licence statements with an ordered set of signature rules, as DataFrame expressions.

Texts are compared as words joined by single spaces, so punctuation and line breaks do not matter.
A rule is a regular expression with a keyword; only rules whose keyword is among a text's words are
tried. Where detections overlap, one that lies inside another gives way, and of detections that
only touch, the one of the lower priority does.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakebatch.llm.words import let, words


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int  # 1 names a licence and its version, 2 a licence, 3 only hints at one


# Phrases that always count, with their labels.
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}

# Licences with versions: label, names as words, keyword, versions.
_VERSIONED = (
    ("gpl", "gnu gpl|gpl|gnu general public licen[cs]e|general public licen[cs]e", ("gpl", "general"), "1.0 2.0 3.0"),
    ("lgpl", "gnu lgpl|lgpl|gnu (?:lesser|library) general public licen[cs]e", ("lgpl", "lesser", "library"), "2.0 2.1 3.0"),
    ("agpl", "gnu agpl|agpl|gnu affero general public licen[cs]e", ("agpl", "affero"), "1.0 3.0"),
    ("gfdl", "gfdl|gnu free documentation licen[cs]e", ("gfdl", "documentation"), "1.1 1.2 1.3"),
    ("apache", "apache(?: software)? licen[cs]e|apache", ("apache",), "1.0 1.1 2.0"),
    ("mpl", "mpl|mozilla public licen[cs]e", ("mpl", "mozilla"), "1.0 1.1 2.0"),
    ("epl", "epl|eclipse public licen[cs]e", ("epl", "eclipse"), "1.0 2.0"),
    ("eupl", "eupl|european union public licen[cs]e", ("eupl", "european"), "1.0 1.1 1.2"),
    ("cddl", "cddl|common development and distribution licen[cs]e", ("cddl", "development"), "1.0 1.1"),
    ("artistic", "artistic licen[cs]e", ("artistic",), "1.0 2.0"),
    ("afl", "afl|academic free licen[cs]e", ("afl", "academic"), "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "osl|open software licen[cs]e", ("osl", "software"), "1.0 2.0 2.1 3.0"),
    ("cecill", "cecill", ("cecill",), "1.0 1.1 2.0 2.1"),
    ("ofl", "ofl|sil open font licen[cs]e|open font licen[cs]e", ("ofl", "font"), "1.0 1.1"),
    ("lppl", "lppl|latex project public licen[cs]e", ("lppl", "latex"), "1.0 1.1 1.2 1.3"),
    ("psf", "psf licen[cs]e|python software foundation licen[cs]e", ("psf", "python"), "2.0"),
    ("zpl", "zpl|zope public licen[cs]e", ("zpl", "zope"), "1.1 2.0 2.1"),
    ("php", "php licen[cs]e", ("php",), "3.0 3.01"),
    ("odbl", "odbl|open database licen[cs]e", ("odbl", "database"), "1.0"),
    ("boost", "boost software licen[cs]e|bsl", ("boost", "bsl"), "1.0"),
)
# Licences without versions: label, keyword, pattern, priority.
_PLAIN = (
    ("mit", "mit", "mit licen[cs]e|licen[cs]ed under(?: the)? mit|mit x11", 2),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy", 1),
    ("isc", "isc", "isc licen[cs]e", 2),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose", 1),
    ("bsd-2-clause", "bsd", "bsd 2 clause|2 clause bsd|simplified bsd licen[cs]e|freebsd licen[cs]e", 1),
    ("bsd-3-clause", "bsd", "bsd 3 clause|3 clause bsd|new bsd licen[cs]e|modified bsd licen[cs]e", 1),
    ("bsd-4-clause", "bsd", "bsd 4 clause|4 clause bsd|original bsd licen[cs]e", 1),
    ("bsd", "bsd", "bsd licen[cs]e|bsd style licen[cs]e", 2),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 2),
    ("bsd-0-clause", "0bsd", "0bsd", 1),
    ("zlib", "zlib", "zlib licen[cs]e|zlib libpng licen[cs]e", 2),
    ("unlicense", "unlicense", "the unlicense|unlicense", 2),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain", 1),
    ("wtfpl", "wtfpl", "wtfpl", 1),
    ("cc0", "cc0", "cc0(?: 1 0)?", 1),
    ("cc0", "dedication", "creative commons zero|public domain dedication", 2),
    ("public-domain", "domain", "public domain", 3),
    ("apache-2.0", "apache", "www apache org licenses license 2 0", 1),
    ("proprietary", "proprietary", "proprietary and confidential|proprietary licen[cs]e", 2),
    ("proprietary", "confidential", "strictly confidential|confidential and proprietary", 3),
    ("no-derivatives", "reproduced", "(?:may not|no part of this [a-z]+ may) be reproduced", 3),
    ("permission-required", "permission", "without(?: the)?(?: prior)?(?: express)? written permission", 3),
    ("copyright", "copyright", "copyright(?: c)? [12][0-9]{3}", 3),
    ("unknown", "licensed", "(?:is |are )?licen[cs]ed under", 3),
    ("unknown", "license", "subject to the terms of (?:the|this) licen[cs]e|see (?:the )?license(?: file)? for details", 3),
)
# Creative Commons: variants as words with the names of their terms, and versions.
_COMMONS = {
    "by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(?:s|atives)",
    "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:s|atives)",
}
_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"


def _rules() -> list[Rule]:
    rules = [Rule(label, keyword, pattern, priority) for label, keyword, pattern, priority in _PLAIN]
    for label, names, keywords, versions in _VERSIONED:
        for keyword in keywords:
            rules.append(Rule(label, keyword, f"(?:{names})", 2))
            for version in versions.split():
                major, minor = version.split(".")
                number = f"{major}(?: {minor})" + "?" * (minor == "0")
                rules.append(Rule(f"{label}-{version}", keyword, f"(?:{names})(?: licen[cs]e)?(?: version| v)? v?{number}(?: only| or(?: any)? later(?: version)?)?", 1))
    for terms, name in _COMMONS.items():
        label = "cc-" + terms.replace(" ", "-")
        rules += [Rule(label, "cc", f"cc {terms}", 2), Rule(label, "commons", f"creative commons {name}", 2)]
        for version in _COMMONS_VERSIONS.split():
            number = version.replace(".", " ")
            rules.append(Rule(f"{label}-{version}", "cc", f"cc {terms} {number}", 1))
            rules.append(Rule(f"{label}-{version}", "commons", f"creative commons {name}(?: international| generic| unported| licen[cs]e)* {number}", 1))
            rules.append(Rule(f"{label}-{version}", "creativecommons", f"creativecommons org licenses {terms} {number}", 1))
    return rules


RULES = _rules()
# How sure a detection makes us, by the rule's priority.
_CERTAINTY = {1: 1.0, 2: 0.8, 3: 0.4}


def _phrase_starts(tokens: Column, phrase: tuple[str, ...]) -> Column:
    """Word positions at which the phrase begins."""
    def begins(word: Column, i: Column) -> Column:
        found = word == phrase[0]
        for k, other in enumerate(phrase[1:], 1):
            found = found & (F.get(tokens, i + k) == other)
        return F.when(found, i)

    places = F.array_compact(F.transform(tokens, begins))
    return F.when(F.array_contains(tokens, phrase[-1]), places).otherwise(F.array().cast("array<int>"))


def _detections(tokens: Column) -> Column:
    """All rule matches as (start, -end, priority, label), positions in the joined words."""
    keywords = sorted({rule.keyword for rule in RULES})
    table = F.array(*[
        F.struct(F.lit(r.keyword).alias("keyword"), F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"), F.lit(r.priority).alias("priority"), F.lit(r.label).alias("label"))
        for r in RULES
    ])

    def places(joined: Column, rule: Column) -> Column:
        matches = F.regexp_extract_all(joined, rule["pattern"], F.lit(0))
        around = F.split(joined, rule["pattern"], -1)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,back:int,priority:int,label:string>>").alias("found"))
        return F.aggregate(F.zip_with(around, matches, lambda a, m: F.struct(F.length(a).alias("gap"), F.length(m).alias("size"))), start, lambda s, x: F.struct(
            (s["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("at"),
            F.when(x["size"].isNull(), s["found"]).otherwise(F.concat(s["found"], F.array(F.struct(
                (s["at"] + x["gap"]).alias("start"), (-(s["at"] + x["gap"] + x["size"])).alias("back"), rule["priority"].alias("priority"), rule["label"].alias("label"),
            )))).alias("found"),
        ), lambda s: s["found"])

    held = F.array_intersect(tokens, F.lit(keywords))
    return let(held, lambda words_held: F.when(F.size(words_held) > 0, let(
        F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" ")),
        lambda joined: F.flatten(F.transform(F.filter(table, lambda r: F.array_contains(words_held, r["keyword"])), lambda r: places(joined, r))),
    )).otherwise(F.array().cast("array<struct<start:int,back:int,priority:int,label:string>>")))


def _resolve(detections: Column) -> Column:
    """The labels that stay and the highest certainty among them.

    A detection within an earlier one gives way, and of two that overlap the one of lower priority does.
    ``last`` is the latest one kept so far, which the next may still replace.
    """
    none = F.struct(F.lit(-1).alias("end"), F.lit(9).alias("priority"), F.lit(None).cast("string").alias("label"))
    start = F.struct(none.alias("last"), F.array().cast("array<string>").alias("labels"), F.lit(9).alias("surest"))

    def settled(kept: Column) -> list[Column]:
        return [
            F.array_union(kept["labels"], F.array_compact(F.array(kept["last"]["label"]))).alias("labels"),
            F.least(kept["surest"], kept["last"]["priority"]).alias("surest"),
        ]

    def step(kept: Column, d: Column) -> Column:
        end, last = -d["back"], kept["last"]
        overlaps = d["start"] < last["end"]
        new = F.struct(end.alias("end"), d["priority"].alias("priority"), d["label"].alias("label"))
        return F.when((end <= last["end"]) | (overlaps & (d["priority"] > last["priority"])), kept).when(
            overlaps & (d["priority"] < last["priority"]), F.struct(new.alias("last"), kept["labels"].alias("labels"), kept["surest"].alias("surest"))
        ).otherwise(F.struct(new.alias("last"), *settled(kept)))

    def finish(kept: Column) -> Column:
        labels, surest = settled(kept)
        certainty = F.lit(0.0)
        for priority, value in _CERTAINTY.items():
            certainty = F.when(surest == priority, value).otherwise(certainty)
        return F.struct(labels, certainty.alias("score"))

    return F.aggregate(F.array_sort(detections), start, step, finish)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licences it names.

    Columns: ``id``, ``n_words``, ``n_phrases`` (places where a phrase of ``PHRASES`` stands),
    ``first_word`` and ``last_word`` (the smallest and largest word position such a phrase starts at,
    null without one), ``phrase_labels``, ``labels`` (those and the rules' labels, sorted) and
    ``score`` (0 to 1, how sure the surest detection is). The label "unknown" says that a licence is
    mentioned but not which; it gives way to any other. Null and empty texts have no words.
    """
    def scan(tokens: Column) -> Column:
        starts = [_phrase_starts(tokens, phrase) for phrase in PHRASES]
        return F.struct(F.size(tokens).alias("n_words"), F.array(*starts).alias("starts"), _resolve(_detections(tokens)).alias("kept"))

    found = docs.select(F.col(id_col).alias("id"), let(words(F.col(text_col)), scan).alias("found"))
    labels = F.array(*[F.when(F.size(F.col("found.starts")[i]) > 0, label) for i, label in enumerate(PHRASES.values())])
    places = F.flatten("found.starts")
    phrase_labels = F.array_sort(F.array_compact(labels))
    all_labels = F.array_sort(F.array_union(phrase_labels, F.col("found.kept.labels")))
    return found.select(
        "id", F.col("found.n_words").cast("long").alias("n_words"), F.size(places).cast("long").alias("n_phrases"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        phrase_labels.alias("phrase_labels"), F.when(F.size(all_labels) > 1, F.array_remove(all_labels, "unknown")).otherwise(all_labels).alias("labels"),
        F.greatest("found.kept.score", F.when(F.size(places) > 0, _CERTAINTY[3]).otherwise(0.0)).alias("score"),
    )
