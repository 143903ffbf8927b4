import re

from pyspark.sql import functions as F

from lakebatch.llm.license_scan import PHRASES, RULES, scan_licenses


def _words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_labels_counts_and_places(spark):
    texts = [
        "Released under the MIT License.", "CC BY-SA 4.0, all rights reserved. ALL RIGHTS, reserved", "cc by cc by", None, "", "é",
        "GNU General Public License, version 3 or later", "Licensed under the Apache License, Version 2.0", "no such thing, limited",
        "cc by " * 20000, "the rights reserved by all", "SPDX: LGPL-2.1-only", "© 2020 x", "general public", "mit",
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("labels", F.lit("clash"))
    got = scan_licenses(df).collect()
    assert len(got) == len(rows)
    by_id = {r.id: r for r in got}
    for key, text in rows:
        words = _words(text)
        starts = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
        r = by_id[key]
        assert (r.n_words, r.n_phrases) == (len(words), len(starts)), text
        assert (r.first_word, r.last_word) == ((min(starts)[0], max(starts)[0]) if starts else (None, None))
        assert list(r.phrase_labels) == sorted({label for _, label in starts}) and set(r.phrase_labels) <= set(r["labels"])
        assert 0 <= r.score <= 1
    labels = {k: set(r["labels"]) for k, r in by_id.items()}
    assert labels[0] == {"mit"} and labels[7] == {"apache-2.0"} and labels[11] == {"lgpl-2.1"}
    assert labels[1] == {"cc-by", "cc-by-sa-4.0", "reserved"} and labels[6] == {"gpl", "gpl-3.0"}
    assert labels[8] == labels[14] == labels[3] == set()
    assert len(RULES) > 200


def test_the_rule_of_higher_priority_wins_where_two_overlap(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [f"Not without written {grant}", grant, "Not without written permission. " + grant]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["labels"] for r in sorted(got, key=lambda r: r.id)] == [["mit"], ["mit"], ["mit", "permission-required"]]
