"""Extract the main text of web pages with a style tree for each site.

The pages of one host share their layout. Merging their element trees shows, for
each place in the layout, how much its content and the layout inside it vary over
the pages that have it. What is much the same on every page (low entropy) is
furniture: menus, notices, sign-up boxes. Such branches are taken off each page,
after those whose element or class says what they are: adverts, forms, reader
comments and the like, wherever they stand.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A start or end tag: slash, name, attributes. A quote counts only behind an equals sign.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>""")
NAMING = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements that are never main text.
FURNITURE = RAW | frozenset("nav footer aside head menu button select dialog svg canvas object audio video".split())
#: Words for reader comments.
COMMENTS = frozenset("comment comments disqus replies respond".split())
#: Words for the head of a site, or of an article.
HEADERS = frozenset("header masthead".split())
#: Words that mark furniture, also as the id of a part of the article.
MARKS = COMMENTS | frozenset(
    "ad ads advert advertisement advertising breadcrumb breadcrumbs contentinfo cookie cookies footer modal nav navbar "
    "navigation newsletter popup promo promotion share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
#: Words that mark furniture as a class or role; the id of an article's section may be one of them too.
CLASS_MARKS = MARKS | frozenset("banner complementary form menu notice related search widget".split())
#: Words that may stand beside these in a name, such as ``comment-list`` or ``site-footer``.
BESIDE = frozenset(
    "area articles bar block body bottom box button buttons container entry fixed global inline inner item items js left links list "
    "login main page post posts primary right secondary section signup site slot thread tools top unit wrapper".split()
)
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: An element that one of these opens ends, if it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
MAIN = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class Block:
    """A run of text; ``place`` names where it stands in the page's layout."""

    place: str
    in_main: bool
    in_title: bool
    branch: int
    parts: list[str] = field(default_factory=list)


@dataclass
class Element:
    """An open element; ``branch`` is the innermost branch around it that its name marks as furniture."""

    name: str
    place: str
    hidden: bool
    branch: int


def marked_by(attributes: str, in_main: bool) -> set[str]:
    """The words of an element's class, id and role that mark it as furniture. A
    name counts if it has nothing but such words and those of ``BESIDE``."""
    found: set[str] = set()
    for kind, *values in NAMING.findall(attributes):
        for name in "".join(values).split():
            words = {w.lower() for w in PARTS.findall(name)}
            marks = words & (CLASS_MARKS if in_main else CLASS_MARKS | HEADERS)
            section = in_main and kind.lower() == "id" and len(words) == 1 and not marks & MARKS
            if marks and not section and words <= marks | BESIDE:
                found |= marks
    return found


def within(place: str, label: str) -> str:
    """The name of a place in the layout: a digest of the labels on the way there."""
    return hashlib.blake2b(f"{place}/{label}".encode("utf-8", "replace"), digest_size=8).hexdigest()


class Page:
    """The blocks of text of a page outside its marked furniture, and the layout inside each place.

    A branch marked by its name goes with all it holds. It stays if it holds the
    article (an ``article`` or ``main`` element), unless it is named for comments or
    is itself part of the article. First-level headings stay in a marked header,
    and so does a form around one, which spans the page.
    The time to read a page grows with its length, however its tags are nested.
    """

    def __init__(self, page: str):
        self.layout: dict[str, list[str]] = {}
        self._open: list[Element] = [Element("", "", False, 0)]
        self._names: Counter[str] = Counter()
        self._hidden = 0
        self._around, self._marks, self._rescued, self._titled = [0], [set()], {0}, {0}
        self._found: list[Block] = []
        self._current: Block | None = None
        self._read(page)
        self.blocks = self._kept()

    def _in_main(self) -> bool:
        return any(self._names[name] for name in MAIN)

    def _text(self, text: str) -> None:
        if self._hidden or not text:
            return
        if self._current is None:
            top = self._open[-1]
            self._current = Block(top.place, self._in_main(), self._names["h1"] > 0, top.branch)
            self._found.append(self._current)
        self._current.parts.append(text)

    def _read(self, page: str) -> None:
        at, last_end = 0, page.rfind(">")
        while (start := page.find("<", at)) >= 0:
            self._text(page[at:start])
            follows = page[start + 1 : start + 2]
            if page.startswith("<!--", start):
                end = page.find("-->", start + 4)
                at = end + 3 if end >= 0 else len(page)
            elif start > last_end:  # no tag ends from here on; an unfinished one is no text
                rest = page[start:]
                cut = rest.rfind("<")
                unfinished = re.match(r"<[/a-zA-Z!?]", rest[cut:])
                self._text(rest[:cut] if unfinished else rest)
                return
            elif follows in ("!", "?"):
                at = page.find(">", start) + 1
            elif tag := TAG.match(page, start):
                at = self._tag(page, tag)
            else:
                self._text("<")
                at = start + 1
        self._text(page[at:])

    def _tag(self, page: str, tag: re.Match[str]) -> int:
        """Open or close an element; returns where the page goes on."""
        name = tag[2].lower()
        if name not in INLINE:
            self._current = None
        if tag[1]:
            if self._names[name]:
                while self._close() != name:
                    pass
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(page, tag.end())
            return (page.find(">", end.end()) + 1 or len(page)) if end else len(page)
        elif name not in EMPTY:
            self._end_siblings(name)
            self._push(name, tag[3])
        return tag.end()

    def _close(self) -> str:
        element = self._open.pop()
        self._names[element.name] -= 1
        self._hidden -= element.hidden
        return element.name

    def _end_siblings(self, name: str) -> None:
        ends = ENDS.get(name, {"p"} if name not in INLINE else ())
        depth = 0
        if any(self._names[n] for n in ends):
            for up, element in enumerate(reversed(self._open), 1):
                if element.name in ends:
                    depth = up
                elif element.name not in INLINE:
                    break
        for _ in range(depth):
            self._close()

    def _push(self, name: str, attributes: str) -> None:
        top, in_main = self._open[-1], self._in_main()
        hidden = name in FURNITURE or (name == "header" and not in_main)
        marks = {"form"} if name == "form" else set()
        if attributes and name not in HEADINGS and name not in ("html", "body") and (in_main or name not in MAIN):
            marks |= marked_by(attributes, in_main)
        branch = top.branch
        if name in MAIN and not in_main:
            self._reach(self._rescued, branch)
        if name == "h1":
            self._reach(self._titled, branch)
        if marks:
            self._around.append(branch)
            self._marks.append(marks | {"inside"} if in_main else marks)
            branch = len(self._around) - 1
        place = top.place
        if name not in INLINE:
            words = {w.lower() for found in NAMING.findall(attributes) for w in PARTS.findall("".join(found[1:]))} if attributes else ()
            label = ".".join([name, *sorted(words)])
            if not self._hidden:
                self.layout.setdefault(place, []).append(label)
            place = within(place, label)
        self._open.append(Element(name, place, hidden, branch))
        self._names[name] += 1
        self._hidden += hidden

    def _reach(self, reached: set[int], branch: int) -> None:
        while branch not in reached:
            reached.add(branch)
            branch = self._around[branch]

    def _kept(self) -> list[tuple[str, bool, str]]:
        gone, gone_title = [False], [False]
        for number, (around, marks) in enumerate(zip(self._around[1:], self._marks[1:]), 1):
            article = number in self._rescued and not marks & COMMENTS and "inside" not in marks
            spans_page = marks == {"form"} and number in self._titled
            goes = not article and not spans_page
            gone.append(gone[around] or goes)
            gone_title.append(gone_title[around] or (goes and not marks <= HEADERS))
        kept = [b for b in self._found if not (gone_title if b.in_title else gone)[b.branch]]
        texts = [(b, " ".join(html.unescape("".join(b.parts)).split())) for b in kept]
        return [(b.place, b.in_main, text) for b, text in texts if text]


def main_text(blocks: list[tuple[str, bool, str]], furniture: set[str]) -> str:
    """Join the blocks of the article, or of the page if it has none, that don't
    lie at a place of ``furniture``. If nothing is left, all of them count."""
    if any(in_main for _, in_main, _ in blocks):
        blocks = [b for b in blocks if b[1]]
    varied = [b for b in blocks if b[0] not in furniture]
    return "\n".join(text for _, _, text in varied or blocks)


def site_furniture(pages: DataFrame, least_pages: int, least_importance: float) -> DataFrame:
    """The layout places of each host that hardly vary: (``of``, ``places``).

    Two things may vary at a place: its text, and the order of the elements in it.
    The importance of each is its entropy over the pages that have the place, as a
    share of the entropy if all differed; the greater one counts. It takes
    ``least_pages`` pages with a place to tell.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, str, bool, bytes]] = []
            for site, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page, content = Page(text or ""), {}
                for place, _, block in page.blocks:
                    content.setdefault(place, []).append(block)
                for is_text, parts in ((True, content), (False, {p: page.layout.get(p, []) for p in content})):
                    for place, found in parts.items():
                        digest = hashlib.blake2b("\n".join(found).encode("utf-8", "replace"), digest_size=8).digest()
                        rows.append((site, place, is_text, digest))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.string(), pa.string(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "place", "is_text", "value"])

    found = pages.select("host", "html").mapInArrow(places, "host string, place string, is_text boolean, value binary")
    same = found.groupBy("host", "place", "is_text", "value").count()
    merged = same.groupBy("host", "place", "is_text").agg(
        F.sum("count").alias("pages"), F.sum(F.col("count") * F.log(F.col("count").cast("double"))).alias("repeated")
    )
    importance = (F.log("pages") - F.col("repeated") / F.col("pages")) / F.log("pages")
    judged = merged.filter(F.col("pages") >= max(least_pages, 2)).groupBy("host", "place").agg(F.max(importance).alias("importance"))
    return judged.filter(F.col("importance") < least_importance).groupBy(F.col("host").alias("of")).agg(F.collect_set("place").alias("places"))


#: Pages of one host are dealt over this many tasks.
HOST_PARTS = 32


def extract_text(
    pages: DataFrame, least_pages: int = 3, least_importance: float = 0.1,
    id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url`` and the main ``text``.

    A block of text is one line; lines follow the page. A page without main text,
    or a null page, has an empty text. Pages with a null URL or one without a
    host are a site of their own. Repeated rows are extracted like any other, and
    very long pages are read whole.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host.alias("host"))
    furniture = site_furniture(rows, least_pages, least_importance)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(Page(page or "").blocks, set(places or ()))
                for page, places in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)))
    copies = furniture.withColumn("of_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long"))))
    joined = dealt.join(copies, (F.col("host") == F.col("of")) & (F.col("part") == F.col("of_part")), "left")
    return joined.select("page_id", "url", "html", "places").mapInArrow(
        extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string"
    )
