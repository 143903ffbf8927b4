"""Feeds whose fields change, against a report worked out in plain Python."""

import collections
import datetime as dt
import gzip
import json
import os

from lakebatch.plans import feeds
from tests.landing_fixture import write_landing


def _report(lines):
    rows, kinds, days = collections.Counter(), collections.defaultdict(set), collections.defaultdict(set)
    for line in lines:
        found = set()

        def walk(value, path):
            if isinstance(value, dict):
                for name, inner in value.items():
                    walk(inner, (*path, name))
            elif isinstance(value, list):
                for inner in value:
                    walk(inner, (*path, "element"))
            elif value is not None:
                found.add(".".join(path))
                kinds[".".join(path)].add(type(value))

        walk(line, ())
        try:
            day = dt.datetime.strptime(str(line.get("created_at"))[:10], "%Y-%m-%d").date()
        except ValueError:
            day = None
        for path in found:
            rows[path] += 1
            days[path] |= {day} - {None}
    names = {(int,): "bigint", (float,): "double", (float, int): "double", (bool,): "boolean"}
    return {
        (p, names.get(tuple(sorted(kinds[p], key=lambda t: t.__name__)), "string"), n, min(days[p], default=None), max(days[p], default=None))
        for p, n in rows.items()
    }


def test_every_field_of_a_changing_feed_is_kept(spark, tmp):
    # made-up lines: fields that change kind, nest deeper, are null, empty, rare or differ in case only
    lines = [
        {"id": 1, "created_at": "2024-03-04T00:00:00Z", "size": 1, "x": 2, "tags": []},
        {"id": 2, "created_at": "2024-03-05T00:00:00+05:30", "size": 1.0, "x": "two", "tags": ["a", "b", 3], "never": None},
        {"id": 3, "created_at": "2024-02-30T00:00:00Z", "size": 2, "x": {"y": {"z": True}}, "tags": [{"n": 1}, {"n": None}, [5]]},
        {"id": 4, "created_at": None, "x": [], "empty": "", "ID": "other", "big": 12345678901234567890123, "no": False},
        {"id": 5, "created_at": 20240304, "e": 1e3, "no": "no"},
        {},
    ]
    bad = ['{"id":6,"cr', "", '{"id":7}{"id":8}', '{"id":9,"id":10}']
    land = write_landing(os.path.join(tmp, "landing"), {"2024-03-04-0.json.gz": lines[:3] + bad, "2024-03-05-0.json.gz": lines[3:]})
    raw, quarantine = os.path.join(tmp, "raw"), os.path.join(tmp, "q")
    assert feeds.load_feed(spark, land, raw, quarantine) == (len(lines), len(bad))
    assert {tuple(r) for r in feeds.field_report(spark, raw).collect()} == _report(lines)
    assert sorted(r.bad_line for r in spark.read.json(quarantine).collect()) == sorted(bad)


def test_report_of_landed_lines_matches_plain_python(spark, tmp):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "landed_lines.parquet"))
    os.makedirs(os.path.join(tmp, "landing"))
    texts = collections.defaultdict(list)
    for row in table.collect():
        texts[row.source_file].append(row.line)
    for name, lines in texts.items():
        with gzip.open(os.path.join(tmp, "landing", name), "wt", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
    parsed = []
    for line in (line for lines in texts.values() for line in lines):
        try:
            parsed.append(json.loads(line))
        except ValueError:
            pass
    raw = os.path.join(tmp, "raw")
    assert feeds.load_feed(spark, os.path.join(tmp, "landing"), raw, os.path.join(tmp, "q")) == (len(parsed), table.count() - len(parsed))
    assert {tuple(r) for r in feeds.field_report(spark, raw).collect()} == _report(parsed)
