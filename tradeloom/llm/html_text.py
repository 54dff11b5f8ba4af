"""The main text of web pages by tag-path ratios.

Text is gathered by block, and every block has the path of elements that leads to it.
For each path, the text length and punctuation per block are combined: prose has long,
punctuated blocks, menus have short, bare ones. Scores are smoothed along the path, so a
heading or a list inside an article shares the score of the article around it, and
paths well below the page's usual score are dropped. Elements that say what they are
(navigation, footers, forms, scripts, blocks named as adverts, notices or comments)
never count. A name that only tells of the layout, such as a sidebar's, does not drop an
element that holds most of the page's prose.

Defined results: null or empty html gives an empty text, and so does a page without a
block of prose; unclosed elements end where a browser ends them; every page is read
whole, in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
DROPPED = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
CONTENT = {"html", "body", "main", "article"}
#: Words in class, id or role that name something other than the article.
NAMED = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo", "promotion",
    "comment", "comments", "reply", "replies", "respond", "disqus", "cookie", "cookies", "consent", "notice", "notices", "alert",
    "sidebar", "aside", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar",
    "footer", "header", "masthead", "share", "sharing", "social", "related", "recommended", "newsletter", "subscribe", "signup",
    "popup", "modal", "overlay", "widget", "login", "search", "contentinfo", "complementary",
}
#: Those that the element around a whole page can have in its name, too.
LAYOUT = {"sidebar", "aside", "header", "masthead", "menu", "nav", "navbar", "toolbar", "widget", "overlay", "search"}
#: Beside these, a name tells what an element has, or whose header it is.
HAVING = {"has", "have", "with", "without", "no"}
ARTICLE = {"article", "post", "entry", "content", "story"}
#: Elements of running text; directly under body they belong together.
FLOW = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre"}
#: Elements that end an open one of the given names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
LEAST_SHARE = 0.2
#: How many elements with layout names can lie around the article without being dropped.
WRAPPERS = 8


class Paths:
    """The tag paths of a page as a tree, so that each takes one entry however deep it is."""

    def __init__(self) -> None:
        self.above, self.tags, self.known = [0], [""], {}

    def below(self, path: int, tag: str) -> int:
        if (path, tag) not in self.known:
            self.known[path, tag] = len(self.tags)
            self.above.append(path)
            self.tags.append(tag)
        return self.known[path, tag]


def other_parts(names: str) -> set[str]:
    """The words in class names, ids and roles that say an element is not the article."""
    found = set()
    for name in names.lower().split():
        parts = set(re.findall("[a-z]+", name))
        if not parts & HAVING:
            found |= parts & NAMED - ({"header"} if parts & ARTICLE else set())
    return found


class Blocks(HTMLParser):
    """Collects (path, text) of every block that is not dropped.

    Elements are numbered in the order of their start tags. ``held`` has the length of
    the prose in each one dropped for a layout name; those in ``spared`` are not dropped.
    """

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.paths, self.path = Paths(), [0]
        self.times_open: dict[str, int] = defaultdict(int)
        self.dropped_from: int | None = None
        self.text: list[str] = []
        self.found: list[tuple[int, str]] = []
        self.spared, self.number, self.prose = spared, 0, 0
        self.held: dict[int, int] = {}
        self.holder: int | None = None

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append((self.path[-1], text))
        self.text = []

    def shut(self, depth: int) -> None:
        """Ends all elements from this depth on."""
        if any(x not in INLINE for x in self.open[depth:]):
            self.flush()
        for tag in self.open[depth:]:
            self.times_open[tag] -= 1
        del self.open[depth:], self.path[depth + 1 :]
        if self.dropped_from is not None and self.dropped_from >= depth:
            self.dropped_from = self.holder = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.text.append(" ")
            if tag == "hr":
                self.flush()
            return
        if tag not in INLINE:
            ends = ENDS.get(tag, {"p"})
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth] in ends:
                    self.shut(depth)
                    break
                if self.open[depth] not in INLINE:
                    break
            self.flush()
        self.number += 1
        if self.dropped_from is None and self.drops(tag, attrs):
            self.dropped_from = len(self.open)
        self.open.append(tag)
        self.times_open[tag] += 1
        self.path.append(self.path[-1] if tag in INLINE else self.paths.below(self.path[-1], tag))

    def drops(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED or (tag == "header" and not self.times_open["article"] and not self.times_open["main"]):
            return True
        if tag in CONTENT:
            return False
        if any(k == "hidden" for k, _ in attrs):
            return True
        parts = other_parts(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        if parts and parts <= LAYOUT:
            if self.number in self.spared:
                return False
            self.holder = self.number
        return bool(parts)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1) if self.times_open[tag] else ():
            if self.open[depth] == tag:
                self.shut(depth)
                break

    def handle_data(self, data: str) -> None:
        if self.dropped_from is None:
            self.text.append(data)
            if PUNCTUATION.search(data):
                self.prose += len(data)
        elif self.holder is not None and PUNCTUATION.search(data) and not any(self.times_open[x] for x in DROPPED):
            self.held[self.holder] = self.held.get(self.holder, 0) + len(data)


def path_scores(blocks: list[tuple[int, str]], paths: Paths) -> dict[int, float]:
    """Length and punctuation per block of each path, smoothed over the elements around it."""
    count, chars, marks = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text in blocks:
        count[path] += 1
        chars[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
    fused = {p: chars[p] / count[p] * (1 + marks[p] / count[p]) for p in count}
    size = len(paths.tags)
    total, weight = [0.0] * size, [0] * size
    for path, value in fused.items():
        total[path], weight[path] = value * chars[path], chars[path]
    # A path is numbered after the one above it: totals go up, then their averages come down.
    for path in range(size - 1, 0, -1):
        total[paths.above[path]] += total[path]
        weight[paths.above[path]] += weight[path]
    shares, around, flowing = [0.0] * size, [0] * size, [True] * size
    for path in range(1, size):
        above, tag = paths.above[path], paths.tags[path]
        page = tag in ("html", "body")
        shares[path] = shares[above] + (0.0 if page or not weight[path] else total[path] / weight[path])
        around[path] = around[above] + (not page)
        flowing[path] = flowing[above] and (page or tag in FLOW)
    loose = [p for p in fused if flowing[p]]
    together = sum(fused[p] * chars[p] for p in loose) / sum(chars[p] for p in loose) if loose else 0.0
    scores = {}
    for path in fused:
        near, n = (shares[path], around[path]) if around[path] else (total[path] / weight[path], 1)
        scores[path] = (near + together) / (n + 1) if flowing[path] else near / n
    return scores


def parse(html: str) -> Blocks:
    """The page's blocks; an element with most of the prose is not dropped for a layout name."""
    spared: frozenset[int] = frozenset()
    for wrappers in range(WRAPPERS + 1):
        parser = Blocks(spared)
        parser.feed(html)
        parser.close()
        parser.flush()
        most = max(parser.held, key=parser.held.get, default=None)
        if most is None or 2 * parser.held[most] <= parser.prose + sum(parser.held.values()) or wrappers == WRAPPERS:
            break
        spared |= {most}
    return parser


def main_text(html: str | None) -> str:
    parser = parse(html or "")
    if not parser.found:
        return ""
    scores = path_scores(parser.found, parser.paths)
    usual = sum(scores[p] * len(t) for p, t in parser.found) / sum(len(t) for _, t in parser.found)
    return " ".join(t for p, t in parser.found if scores[p] >= LEAST_SHARE * usual)


def extract_text(html: Column) -> Column:
    """The main text of each page; never null."""

    @F.pandas_udf(StringType())
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)
