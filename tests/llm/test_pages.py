import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakebatch.llm.html_text import extract_main_text, main_text
from lakebatch.llm import url_filter, warc
from lakebatch.llm.url_filter import Rule, judge_urls
from lakebatch.llm.warc import make_record, payload_digest, read_archives, read_records, write_archives

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy</div>
<article><header><h1>Caf&eacute; &amp; more</h1></header><p><b>First
 part.<br><p>Sh<i>or</i>t.</p><aside>Side</aside><form><p>Mail</p></form><p>Last &lt;one&gt;.</p>
<section class="comments"><p>I disagree</p></section></article><div id="cookie-notice">We use cookies</div><footer>&copy; x</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Café & more First part. Short. Last <one>."


def test_page_that_marks_no_article():
    menu = "<div><a href=x>Home</a></div>" * 6
    text = "<div>" + "Plain words in a long line of text. " * 4 + "</div><div>Ok.</div><div>" + "And more words follow. " * 5 + "</div>"
    assert main_text(menu + text + menu + "<div>Imprint</div>") == " ".join((("Plain words in a long line of text. " * 4) + "Ok. " + "And more words follow. " * 5).split())
    assert main_text("<p>cut off <b") == "cut off" and main_text("") == ""
    main_text("<" * 100_000 + "<a " * 100_000)


def test_story_beside_marked_teasers_and_comments():
    story = "The ferry left the harbour before dawn with forty people. " * 12
    teasers = "<article><h3>Next</h3><p>Ten ideas for the garden in spring.</p></article>" * 4
    assert main_text(f"<div><p>{story}</p><p>It came back.</p></div>{teasers}") == story + "It came back."
    assert main_text(f"<main><p>{story}</p>{teasers}</main>") == story.strip()
    comment = "<article class='comment'><p>" + "I saw it leave and do not agree. " * 9 + "</p></article>"
    assert main_text(f"<main><h1>Ferry</h1><article><p>Short news.</p></article></main>{comment}") == "Ferry Short news."


def test_wrappers_named_after_what_they_hold():
    text = "The ferry left the harbour before dawn with forty people. " * 12
    comments = "<section class='comments'><p>" + "I saw it leave and do not agree. " * 40 + "</p></section>"
    imprint = "<div>" + "Published by the harbour office every day but Sunday. " * 2 + "</div>"
    for story in (f"<article><p>{text}</p></article>", f"<div><p>{text}</p></div>"):
        for names in ("class='content has-sidebar'", "id=page-with-comments", "class='content sidebar-right'", "class='layout no-ads'"):
            got = main_text(f"<body><div {names}>{story}{comments}<div class=sidebar>Tides</div></div></body>")
            assert got == text.strip(), names
        assert main_text(f"<form id=aspnet>{story}<form class=search>Find</form></form>{comments}") == text.strip()
    assert main_text(f"<div class='sidebar-left'><article>{text}</article></div>{imprint}") == text.strip()


def test_short_lines_of_an_unmarked_article():
    text = "The ferry left the harbour before dawn with forty people. " * 3
    top = "<h1>Ferry</h1><div>By Ann</div><div>1 May</div><div>Harbour</div>"
    gap = "<div class=ad>Buy</div>" * 3 + "<ul>" + "<li><a href=x>Other news</a></li>" * 4 + "</ul>"
    assert main_text(f"{top}<p>{text}</p>{gap}<p>It came back.</p>") == f"Ferry By Ann 1 May Harbour {text}It came back."
    assert main_text("<h1>Ferry</h1><p>It came back.</p>") == "Ferry It came back."
    assert main_text("<main><article>Ferry</article></main>") == "Ferry"


def test_no_part_of_an_article_is_lost():
    text = "The ferry left the harbour before dawn with forty people. " * 3
    links = "<div><a href=x>Other news</a></div>" * 4
    assert main_text("<div>Closed</div>") == "Closed"
    assert main_text(f"<p>{text}</p>{links}<p>It came back.</p>{links}<div>Imprint</div>") == f"{text}It came back."
    for name in ("related-work", "social-history", "search-for-survivors"):
        assert main_text(f"<article><p>{text}</p><section class={name}><p>Two more ferries.</p></section></article>") == f"{text}Two more ferries."
    for name in ("related", "related-posts", "comments", "share-buttons"):
        assert main_text(f"<article><p>{text}</p><section class={name}><p>Two more ferries.</p></section></article>") == text.strip()
    assert main_text(f"<p>{text}</p><p>See the <a href=x>full harbour report</a>.</p>") == f"{text}See the full harbour report."
    assert main_text(f"<h1>Ferry</h1><article><p>{text}</p></article>") == f"Ferry {text}".strip()
    assert main_text(f"<h1>Site</h1><article><h1>Ferry</h1><p>{text}</p></article>") == f"Ferry {text}".strip()


def test_extraction_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (None, None, None), (3, "v", "")], "page_id long, url string, html string")
    rows = extract_main_text(pages.withColumn("text", F.lit("clash"))).collect()
    assert sorted(len(r.text) for r in rows) == [0, 0, 42, 42]


def test_rules_and_link_graph(spark):
    """Made-up hosts: one links to a blocked host only, one is linked from an allowed host."""
    page = lambda i, url, *to: (i, url, "".join(f'<p><a class=x href="http://{t}/">x</a>' for t in to))
    rows = [
        page(1, "https://Bad.org/x"), page(2, "https://farm.io/a?b#c", "bad.org"), page(3, "http://good.com/a", "fine.io"),
        page(4, "http://fine.io/a", "worse.org"), page(5, "http://www.good.com/en/a"), page(6, "no scheme"), (7, None, None),
        page(8, "http://xgood.com"), page(8, "http://xgood.com"), page(9, "http://worse.org/"),
    ]
    rules = [Rule("bad.org", "/", "block"), Rule("worse.org", "/", "block"), Rule("good.com", "/", "allow"), Rule("good.com", "/en/", "block")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("rule", F.lit("clash"))
    got = sorted((r.id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect())
    assert got == [
        (1, "bad.org", "/x", "bad.org/", "block"), (2, "farm.io", "/a", None, "block"), (3, "good.com", "/a", "good.com/", "allow"),
        (4, "fine.io", "/a", None, "allow"), (5, "www.good.com", "/en/a", "good.com/en/", "block"), (6, "", "", None, "allow"),
        (7, "", "", None, "allow"), (8, "xgood.com", "", None, "allow"), (8, "xgood.com", "", None, "allow"),
        (9, "worse.org", "/", "worse.org/", "block"),
    ]


@pytest.mark.parametrize("busy_share", [1000, 4])
def test_link_farms_of_any_size_are_blocked(spark, monkeypatch, busy_share):
    """Made-up hosts: farms link to a blocked host, others link to the farms or mostly elsewhere."""
    monkeypatch.setattr(url_filter, "BUSY_SHARE", busy_share)

    def link(*to):
        return "".join(f'<a href="http://{t}/">x</a>' for t in to)

    rows = [(f"http://farm{i}.io/", link("bad.org")) for i in range(40)] + [("http://bad.org/x/", "")] * 3 + [("http://bad.org/", "")]
    rows += [("http://fan.io/", link("farm0.io")), ("http://mixed.io/", link("bad.org", "one.io", "two.io"))]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id int, url string, html string")
    got = {r.host: r.verdict for r in judge_urls(pages, [Rule("bad.org", "/x/", "block")]).collect()}
    assert got == {f"farm{i}.io": "block" for i in range(40)} | {"bad.org": "block", "fan.io": "allow", "mixed.io": "allow"}


def test_archives_round_trip(spark, tmp):
    draw = random.Random(1)
    pages = [(i, f"http://h/{i}", "".join(draw.choices("aé\r\n<>", k=draw.choice([0, 5, 3000])))) for i in range(60)]
    pages += [(100, "http://h/c", pages[2][2]), (101, None, None), (None, "x y\nz", "only null ids"), (7, "http://h/7", pages[7][2])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    write_archives(df.repartition(3), f"{tmp}/archives")
    rows = read_archives(spark, f"{tmp}/archives").collect()
    assert len(rows) == len(pages)
    largest = {}
    for key, _, html in pages:
        if key is not None:
            largest[html or ""] = max(largest.get(html or "", key), key)
    want = []
    for key, _, html in pages:
        data, top = (html or "").encode(), largest.get(html or "")
        stored = top is None or key == top
        want.append((str(key) if key is not None else None, len(data), payload_digest(data), "response" if stored else "revisit", None if stored else str(top)))
    assert sorted(((r.key, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=repr) == sorted(want, key=repr)
    assert all(r.payload is None or payload_digest(r.payload) == r.payload_digest for r in rows)


def test_archives_are_cut_by_size(spark, tmp, monkeypatch):
    monkeypatch.setattr(warc, "PORTION_BYTES", 2000)
    monkeypatch.setattr(warc, "PORTIONS_PER_FILE", 4)
    draw = random.Random(2)
    sizes = [10] * 200 + [9000] * 5 + [50000]
    pages = [(i, None, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))) for i, n in enumerate(sizes)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp}/archives")
    lengths = sorted(f.stat().st_size for f in Path(tmp, "archives").glob("part-*"))
    assert len(lengths) > 10 and lengths[-2] < 20000 and lengths[-1] < 50000
    assert {r.key: r.payload_bytes for r in read_archives(spark, f"{tmp}/archives").collect()} == {str(i): n for i, n in enumerate(sizes)}


def test_reader_checks_framing_and_digests():
    date = "2024-01-01T00:00:00Z"
    archive = make_record("1", "http://a", b"one", None, date) + make_record("2", "http://b", b"x" * 17_000_000, None, date) + make_record("3", None, b"", "1", date)
    assert archive.endswith(b"\0")
    assert [r.headers["WARC-Type"] for r in read_records(archive)] == ["response", "response", "revisit"]
    assert gzip.GzipFile(fileobj=io.BytesIO(archive)).read().count(b"WARC/1.1\r\n") == 3
    with pytest.raises(ValueError):
        list(read_records(archive[:-30]))
    changed = gzip.decompress(make_record("1", "http://a", b"one", None, date)).replace(b"\r\n\r\none", b"\r\n\r\ntwo")
    with pytest.raises(ValueError):
        list(read_records(gzip.compress(changed)))
