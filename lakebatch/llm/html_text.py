"""Extract the main text of web pages by the distribution of text over their lines.

Markup is stripped first: each block element gives one line, and elements that are never part of an
article (menus, scripts, adverts, forms, comments and the like) give none. An element named
like one of these stays if it turns out to wrap the article. The lengths of
neighbouring lines are then summed over a sliding window. The article begins where the sums surge
and ends where they dive to nothing; the text between is kept, short lines included, and so are the
short lines that lead up to the surge and a closing sentence after some links. What was left out makes
no gap. Lines in an ``article`` or ``main`` element weigh more, but a longer story beside such elements
outweighs them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
# Characters a window needs to mark an article; without such a window the heaviest block is the article.
SURGE = 80
# What a character in an article or main element counts for.
MARKED_WEIGHT = 3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*>|<[a-z!?/][^<>]*+\Z", re.I | re.S
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SENTENCE = re.compile(r"[.!?…。！？।؟][\"'”’»)]*\Z")
_WORD = re.compile(r"[a-z]+")

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rb rp rt s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NEVER_TEXT = frozenset(
    "head nav footer aside noscript template iframe object svg canvas button select menu dialog audio video map".split()
)
_WHOLE_PAGE = frozenset(("html", "body", "main"))
# Where a line stands: outside marked elements, in main alone, or from here on in the n-th article.
_OUTSIDE, _MAIN, _FIRST_ARTICLE = 0, 1, 2
# Words in a class, id or role that mark something other than the article.
_SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promotion related respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
# Words that say nothing of the content in such a name, as in "related-posts".
_PARTS = frozenset(
    "area articles bar block box button buttons card cards column container content footer form group header icons inner item items "
    "latest link links list main more outer overlay panel post posts row section slot stories text thread top wrap wrapper".split()
)
# After these a name tells what a layout holds or lacks, as in "page-with-comments".
_HOLDING = re.compile(r"(?<![a-z])(?:has|no|with|without)(?![a-z]).*")
# Other names of an element that may hold the article all the same.
_CONTENT = frozenset("article body container content entry layout main page post primary site story text wrap wrapper".split())
_LAYOUT = frozenset("form sidebar widget".split())


class _Line(NamedTuple):
    text: str
    place: int
    links: int  # how much of the text is links
    box: int  # the innermost element around it that is named like surroundings; 0 for none
    in_flow: bool  # whether it is a paragraph or a list item
    is_title: bool  # whether it is the page's headline

    def is_sentence(self) -> bool:
        """Whether it is a sentence with words of its own, whatever it links to."""
        return self.in_flow and self.links + 2 < len(self.text) and _SENTENCE.search(self.text) is not None

    def is_links(self) -> bool:
        return 2 * self.links > len(self.text) and not self.is_sentence()


class _Box(NamedTuple):
    parent: int
    # It is the article if its text exceeds all other that may be so many times; 0 if it never is.
    factor: int
    is_article: bool


def _factor(name: str, rest: str, in_article: bool) -> int | None:
    """None for an element that is not named like surroundings, else the factor of its box.

    In an article only a name that says nothing else counts: ``related`` does, ``related-work`` does not.
    """
    if name in _WHOLE_PAGE or "=" not in rest and name != "form":
        return None
    listed, content = {"form"} if name == "form" else set(), False
    for value in _NAMED.findall(rest):
        for one in "".join(value).lower().split():
            words = _WORD.findall(_HOLDING.sub("", one))
            found = _SURROUNDINGS.intersection(words)
            if in_article and not found.union(_PARTS).issuperset(words):
                found = set()
            listed |= found
            content = content or not found and not _CONTENT.isdisjoint(words)
    return (1 if content else 4 if listed <= _LAYOUT else 0) if listed else None


def _left_out(lines: list[_Line], boxes: list[_Box], with_main: set[int]) -> list[bool]:
    """Whether each box is left out; one stays if it, or a box in it, holds the article."""
    own, articles = [0] * len(boxes), Counter()
    for line in lines:
        own[line.box] += len(line.text) - line.links
        if line.place >= _FIRST_ARTICLE and not boxes[line.box].is_article:
            articles[line.box, line.place] += len(line.text) - line.links
    # beside an article outside all boxes, one inside is rather a teaser or a comment
    factor = 4 if any(box == 0 for box, _ in articles) else 1
    holding = with_main | {box for (box, _), size in articles.items() if size > factor * own[0]}
    eligible = own[0] + sum(size for size, box in zip(own, boxes) if box.factor)
    holding |= {i for i, box in enumerate(boxes) if box.factor and own[i] > box.factor * (eligible - own[i])}
    for i in range(len(boxes) - 1, 0, -1):
        if i in holding:
            holding.add(boxes[i].parent)
    return [i > 0 and i not in holding for i in range(len(boxes))]


def _lines(html: str) -> list[_Line]:
    """The text of each block outside the elements left out."""
    lines, text, links = [], [], 0
    link = articles = 0
    is_open = {"article": 0, "main": 0}
    in_flow = is_title = False
    skipped, depth = "", 0  # the element being left out, and how often it is open
    boxes, box, with_main = [_Box(0, 0, False)], 0, set()
    opened, closed = defaultdict(list), set()  # the box of each open element, 0 if it has none; boxes that ended

    def place() -> int:
        return _FIRST_ARTICLE + articles - 1 if is_open["article"] else _MAIN if is_open["main"] else _OUTSIDE

    def end_line() -> None:
        nonlocal links
        joined = " ".join("".join(text).split())
        if joined:
            lines.append(_Line(joined, place(), links, box, in_flow, is_title))
        text.clear()
        links = 0

    def end_element(name: str) -> None:
        nonlocal box
        if opened[name]:
            closed.add(opened[name].pop())
            while box and box in closed:
                box = boxes[box].parent

    def add(piece: str) -> None:
        nonlocal links
        if piece and not skipped:
            piece = unescape(piece)
            text.append(piece)
            if link:
                links += len(piece.strip())

    done = 0
    for m in _MARKUP.finditer(html):
        add(html[done:m.start()])
        done = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        closes = bool(m["close"])
        if skipped:
            if name == skipped and not m["rest"].endswith("/"):
                depth += -1 if closes else 1
            if depth == 0 or skipped == "p" and name not in _INLINE and name not in _VOID:
                skipped = ""
            if name != "p" or closes:
                continue
        if name == "a":
            link = 0 if closes else 1
        if name in _INLINE:
            if not closes and _factor(name, m["rest"], is_open["article"] > 0) is not None:
                skipped, depth = name, 1
            continue
        end_line()
        if name in _VOID:
            continue
        in_flow, is_title = name in ("p", "li") and not closes, name == "h1" and not closes
        if opened["p"]:
            end_element("p")
        if closes:
            end_element(name)
        elif name in _NEVER_TEXT or name == "header" and place() == _OUTSIDE:
            skipped, depth = name, 1
            continue
        else:
            factor = _factor(name, m["rest"], is_open["article"] > 0)
            if factor is not None:
                boxes.append(_Box(box, factor, name == "article"))
                box = len(boxes) - 1
            opened[name].append(box if factor is not None else 0)
            if name == "main":
                with_main.add(box)
        if name in is_open:
            articles += name == "article" and not closes and not is_open[name]
            is_open[name] = max(0, is_open[name] + (-1 if closes else 1))
    add(html[done:])
    end_line()
    if len(boxes) > 1:
        out = _left_out(lines, boxes, with_main)
        lines = [line for line in lines if not out[line.box]]
    return lines


def _blocks(lengths: list[int]) -> list[tuple[int, bool, list[int]]]:
    """Stretches of lines between dives of the window sums: weight, whether a sum surges, and the lines."""
    blocks, inside = [], False
    for i, length in enumerate(lengths):
        ahead = sum(lengths[i:i + WINDOW_LINES])
        if length:
            weight, surges, block = blocks.pop() if inside else (0, False, [])
            block.append(i)
            blocks.append((weight + length, surges or ahead >= SURGE, block))
        inside = ahead > 0 and (inside or length > 0)
    return blocks


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by single spaces; empty if there is none.

    The heaviest part of the page is the article: a block outside marked elements, the text of
    ``main``, or an ``article``. Other parts belong to it if they are of its kind or weigh at least half
    as much, so that teasers beside a story are left out. A headline directly before an article belongs to
    it. Outside marked elements, lines that are mostly links are left out, unless they are sentences; those
    that are no paragraphs or list items are menus and part blocks. A sentence right after such links
    still closes the block before them.
    """
    lines = [line for line in _lines(html) if line.place or not line.in_flow or not line.is_links()]
    parts = []  # kind, weight, whether it surges, lines
    by_place = defaultdict(list)
    for i, line in enumerate(lines):
        by_place[line.place].append(i)
    for place, at in by_place.items():
        lengths = [
            MARKED_WEIGHT * len(lines[i].text) if place else 0 if lines[i].is_links() else len(lines[i].text) for i in at
        ]
        parts += [(min(place, _FIRST_ARTICLE), weight, surges, [at[i] for i in block]) for weight, surges, block in _blocks(lengths)]
    if not parts:
        return ""
    # of blocks without a surge only one is the article, and only if nothing surges
    kind, best, surging, heaviest = max(parts, key=lambda part: (part[2], part[1]))
    if not surging and kind == _OUTSIDE:
        return " ".join(lines[i].text for i in heaviest)
    # an article in main shares it with its headline, so main's own text stays with it
    kept = [
        i for part, weight, surges, block in parts
        if (surges or part) and (part == kind or kind == _FIRST_ARTICLE and part or 2 * weight >= best) for i in block
    ]
    for (before, _, surged, _), (part, _, surges, block) in zip(parts, parts[1:]):
        if before == part == kind == _OUTSIDE and surged and not surges and lines[block[0]].is_sentence():
            kept.append(block[0])
    first = min(kept)
    if kind != _OUTSIDE and first and lines[first - 1].is_title and not any(lines[i].is_title for i in kept):
        kept.append(first - 1)
    return " ".join(lines[i].text for i in sorted(kept))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: (``id``, ``url``, ``text``); a null or empty page has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).mapInArrow(
        run, f"id {id_type}, url string, text string"
    )
