import random
import re

from pyspark.sql import functions as F

from lakebatch.llm.personal_data import all_spans, disguised_spans, find_personal_data, plain_spans, redact, redact_personal_data


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (2 if i % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _simple(text):
    """The same rules as plain regular expressions, without care for very long texts."""
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m[0]))


def test_plain_spans_follow_the_patterns():
    """Random made-up strings of the characters that matter, so odd neighbours and overlaps occur."""
    draw = random.Random(5)
    parts = ["a@b.cd", "@", ".", "1.2.3.4", "255.1", "+", "+49 (30) 123-4567", "4111 1111 1111 1111", "4111-1111", " ", "-", "9", "_x", "é", "(", "é@x.y"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 9)))
        assert [tuple(s) for s in plain_spans(text)] == _simple(text), text


def test_disguises_map_back_to_the_source():
    """Made-up identifiers."""
    cases = {
        "write to jane.doe (at) example (dot) org today": "jane.doe (at) example (dot) org",
        "jane at example dot com": "jane at example dot com",
        "é: jаne@exаmple.com!": "jаne@exаmple.com",
        "call plus four nine three zero one two three four five six seven now": "plus four nine three zero one two three four five six seven",
        "host one nine two dot one six eight dot one dot two.": "one nine two dot one six eight dot one dot two",
        "ask eight dot eight dot eight dot eight first": "eight dot eight dot eight dot eight",
        "ask one zero dot zero dot zero point one": "one zero dot zero dot zero point one",
        "card ４１１１ 1111 1111 1111": "４１１１ 1111 1111 1111",
        "jane​@example.com": "jane​@example.com",
    }
    for text, want in cases.items():
        assert want in [text[s.start:s.end] for s, _ in all_spans(text)], text
    for text in ("we met at noon, one two three dots", "un deux trois", "look at that dot there", "", "@" * 50):
        assert disguised_spans(text) == []


def test_disguise_of_a_part_does_not_hide_the_whole():
    """Made-up addresses whose end alone is a plain one."""
    for address, end in (("jаne@example.com", "ne@example.com"), ("jane dot doe@example.com", "doe@example.com")):
        text = f"to {address}, soon"
        assert [(text[s.start:s.end], hidden) for s, hidden in all_spans(text)] == [(address, True), (end, False)]
        assert redact(text) == "to <EMAIL>, soon"
    assert [hidden for _, hidden in all_spans("é jane@example.com ｘ")] == [False]


def test_long_texts_take_linear_time():
    for piece in ("a", "1", "1.", "@", "+1", "(", " ", "one ", "a@b.", "é"):
        all_spans(piece * 200_000)


def test_rows_with_nulls_and_extra_columns(spark):
    rows = [(1, "a@b.cd 1.2.3.4"), (1, "a@b.cd 1.2.3.4"), (None, "x"), (3, None), (4, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("clash"))
    got = sorted(((r.id, [(s.kind, s.start, s.end) for s in r.spans]) for r in find_personal_data(df).collect()), key=repr)
    found = [("email", 0, 6), ("ip", 7, 14)]
    assert got == sorted([(1, found), (1, found), (None, []), (3, []), (4, [])], key=repr)
    masked = redact_personal_data(df)
    assert masked.schema.names == df.schema.names
    assert sorted((r.text for r in masked.collect()), key=repr) == sorted(["<EMAIL> <IP>"] * 2 + ["x", None, ""], key=repr)
    assert find_personal_data(df.limit(0)).count() == 0
    assert redact("nothing here") == "nothing here"
