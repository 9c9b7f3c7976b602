"""Main text of web pages by scoring the element tree.

Every paragraph gives points for its length and commas to the elements around
it, fewer the further out they are, and an element's points are discounted by
the share of its text that is links. The best element is the article's
container; siblings that score well too, or hold real paragraphs, stay with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.S
)
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Opening one of these ends an open element of the kinds listed.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
#: Where the search for an element to end stops.
SCOPES = {"table", "ul", "ol", "dl", "article", "section", "div", "body", "main", "blockquote"}
#: Never part of an article.
FOREIGN = RAW | set(
    "nav footer aside button select noscript template svg canvas object dialog menu head audio video map".split()
)
FOREIGN_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
FOREIGN_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|"
    r"sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Readers' own words: never the article, however much of the page they fill.
READER_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.I)
#: Names that say how a page is laid out around an element, not what it is.
LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|hide|is|no|show|with|without)[_-]\S+", re.I)
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|page|post|story|text)(?:$|[\s_-])", re.I)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))")
COMMAS = re.compile("[,،、，]")
#: An element named like a page's surroundings, or a form, is still read if it
#: holds over half of the page's running text, in at least this many paragraphs.
LEAST_PARAGRAPHS = 3
PARAGRAPHS = set("p pre td th li dd dt blockquote h1 h2 h3 h4 h5 h6 figcaption".split())


class Page:
    """Elements of a page in the order in which they open, and its blocks.

    ``parent`` always comes before its child, so one pass down the lists
    visits parents first and one pass up visits children first.
    """

    def __init__(self, html: str) -> None:
        self.parent, self.tag, self.foreign, self.bonus = [0], ["html"], [False], [0.0]
        #: Elements that are foreign unless they hold most of the page.
        self.doubtful = [False]
        #: (element, text outside links, text) pieces by block.
        self.blocks: list[list[tuple[int, bool, str]]] = [[]]
        self._read(html)
        if any(self.doubtful):
            self._settle()

    def _open(self, tag: str, attributes: str, at: int) -> int:
        values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = LAYOUT_NAMES.sub("", f"{values.get('class', '')} {values.get('id', '')}")
        in_article = "article" in (self.tag[at], self.tag[self.parent[at]])
        hidden = (
            values.get("aria-hidden") == "true"
            or re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes) is not None
            or "display:none" in values.get("style", "").replace(" ", "")
        )
        foreign = (
            tag in FOREIGN
            or tag == "header" and not in_article
            or hidden
            or values.get("role") in FOREIGN_ROLES
        )
        named = tag not in ("html", "body", "article", "main") and FOREIGN_NAMES.search(names) is not None
        foreign = foreign or named and READER_NAMES.search(names) is not None
        self.parent.append(at)
        self.tag.append(tag)
        self.foreign.append(foreign or self.foreign[at])
        self.doubtful.append(named or tag == "form")
        self.bonus.append(25.0 * (tag in ("article", "main")) + 10.0 * (ARTICLE_NAMES.search(names) is not None))
        return len(self.tag) - 1

    def _settle(self) -> None:
        """Decide which doubtful elements are foreign by what they hold."""
        letters, paragraphs = [0] * len(self.tag), [0] * len(self.tag)
        for pieces in self.blocks:
            size = sum(len(text.strip()) for at, link, text in pieces if not link and not self.foreign[at])
            if not size:
                continue
            at = pieces[0][0]
            while self.tag[at] in INLINE:
                at = self.parent[at]
            if self.tag[at] in ("p", "pre", "blockquote"):
                letters[at] += size
                paragraphs[at] += 1
        for at in range(len(self.tag) - 1, 0, -1):
            letters[self.parent[at]] += letters[at]
            paragraphs[self.parent[at]] += paragraphs[at]
        for at in range(1, len(self.tag)):
            most = 2 * letters[at] > letters[0] and paragraphs[at] >= LEAST_PARAGRAPHS
            self.foreign[at] = self.foreign[at] or self.foreign[self.parent[at]] or self.doubtful[at] and not most

    def _closed(self, at: int, tags: set[str], scopes: set[str]) -> int:
        """Parent of the nearest open element of ``tags``, else ``at``."""
        above = at
        while above and self.tag[above] not in tags:
            if self.tag[above] in scopes:
                return at
            above = self.parent[above]
        return self.parent[above] if above else at

    def _read(self, html: str) -> None:
        at, links, place, end = 0, 0, 0, len(html)
        while place < end:
            found = MARKUP.search(html, place)
            begin = found.start() if found else end
            if begin > place:
                self.blocks[-1].append((at, links > 0, unescape(html[place:begin])))
            if not found:
                break
            place = found.end()
            closing, tag = found[1], (found[2] or "").lower()
            if not tag:
                continue
            if tag == "br":
                self.blocks[-1].append((at, links > 0, " "))
            elif tag not in INLINE and self.blocks[-1]:
                self.blocks.append([])
            if tag == "a":
                links = 0 if closing else 1
            if closing:
                at = self._closed(at, {tag}, set() if tag not in INLINE else SCOPES)
                continue
            if tag in VOID:
                continue
            if tag not in INLINE:
                at = self._closed(at, {"p"}, SCOPES)
            if tag in ENDS:
                at = self._closed(at, ENDS[tag], SCOPES)
            if tag in RAW:
                close = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(html, place)
                place = close.start() if close else end
                at = self._open(tag, "", at)
                continue
            if not found[3].endswith("/") or tag not in ("svg", "path"):
                at = self._open(tag, found[3], at)


def main_text(html: str) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    page = Page(html)
    count = len(page.tag)
    points, letters, linked = [0.0] * count, [0] * count, [0] * count
    texts = []
    for pieces in page.blocks:
        own = [(at, link, text) for at, link, text in pieces if not page.foreign[at]]
        text = " ".join("".join(text for _, _, text in own).split())
        if not text:
            continue
        at = own[0][0]
        while page.tag[at] in INLINE:
            at = page.parent[at]
        texts.append((at, text))
        in_links = min(len(text), sum(len(t.strip()) for _, link, t in own if link))
        letters[at] += len(text)
        linked[at] += in_links
        given = (1 + len(COMMAS.findall(text)) + min(len(text) / 100, 3)) * (1 - in_links / len(text))
        above = page.parent[at] if page.tag[at] in PARAGRAPHS else at
        for share in (1, 2, 6, 9, 12):
            points[above] += given / share
            if not above:
                break
            above = page.parent[above]
    if not texts:
        return ""
    for at in range(count - 1, 0, -1):
        letters[page.parent[at]] += letters[at]
        linked[page.parent[at]] += linked[at]
    scores = [
        (points[at] + page.bonus[at]) * (1 - linked[at] / letters[at]) if points[at] and letters[at] else 0.0
        for at in range(count)
    ]
    best = max(range(count), key=lambda at: (scores[at], -at))
    if not scores[best]:
        return ""
    kept = [False] * count
    for at in range(count):
        sibling = at and page.parent[at] == page.parent[best] and best
        good = sibling and letters[at] and (
            scores[at] >= max(10.0, scores[best] / 5)
            or page.tag[at] == "p" and letters[at] > 80 and linked[at] < letters[at] / 4
        )
        kept[at] = at == best or bool(good) or at > 0 and kept[page.parent[at]]
    return "\n".join(text for at, text in texts if kept[at])


def extract(html: Column) -> Column:
    """Main text of an HTML column; null counts as empty."""

    @F.arrow_udf(T.StringType())
    def extracted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([main_text(page.as_py()) for page in column], pa.string())

    return extracted(F.coalesce(html, F.lit("")))


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages``.

    Pages without an article, null and empty ones have an empty text.
    Repeated rows each get a row; other columns are not read.
    """
    texts = pages.select("page_id", "url", extract(F.col("html")).alias("text"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
