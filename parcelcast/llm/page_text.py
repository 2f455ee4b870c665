"""The main text of web pages, without the template of their site.

Menus, notices and sidebars stand on many pages of a host in the same words. Every element of a page
is hashed with all that it contains, Spark counts on how many pages of its host each hash stands,
and elements that recur on many of them are deleted. What a template fills anew on each page, such
as adverts and reader comments, is known by its tags and by the words of its class and id.

The article is the `article` or `main` element. Where a page has none, it is the innermost element
that holds nearly all that is left. Paragraphs of an article stay even if they recur, since authors
repeat themselves and articles are copied.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import chain
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelcast.llm.storage import stored
from parcelcast.llm.url_lists import host_of
from parcelcast.sources.tables import read_table

#: An element belongs to the template if it is on this share of the host's different pages, and on LEAST_PAGES.
TEMPLATE_SHARE = 0.1
LEAST_PAGES = 3
#: The least share of its surroundings' text that makes an element the article.
ARTICLE_SHARE = 0.8
#: Up to this many hashes are sent to all tasks; beyond it pages are joined in SALTS parts of a host.
MOST_BROADCAST = 500_000
SALTS = 64

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
BLOCKS = PROSE | frozenset(
    "address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form header hr"
    " html li main menu nav ol section summary table tbody tfoot thead tr ul".split())
CELLS = frozenset(("td", "th", "br"))
#: Elements that hold a page or its article as a whole.
WHOLE = frozenset(("html", "body", "article", "main"))
#: Elements without any part in an article.
NEVER = frozenset(
    "head script style noscript template svg canvas iframe object audio video nav aside footer form button select textarea"
    " dialog menu".split())
#: Words of a class, an id or a role that name other parts of a page.
OTHER_PARTS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo"
    " cookie cookies disqus disclaimer footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager"
    " pagination popup promo promoted promotion reactions related replies respond share sharing sidebar sidebars social"
    " sponsor sponsored subscribe subscription teaser toolbar widget widgets".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ABOUT_OTHERS = frozenset(("has", "with", "without", "no"))
#: Elements that end an open one of the same kind without an end tag.
_ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
_KEEPS_OPEN = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}}


def hints(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words of an element's classes, id and role, less names like has-sidebar, which tell of other elements."""
    found: set[str] = set()
    for name in chain.from_iterable((value or "").split() for key, value in attrs if key in ("class", "id", "role")):
        words = [word.lower() for word in _WORD.findall(name)]
        if words and words[0] not in _ABOUT_OTHERS:
            found.update(words)
    return found


@dataclass
class Element:
    tag: str
    parent: int
    other: bool
    parts: list[bytes] = field(default_factory=list)
    digest: int = 0


class Page(HTMLParser):
    """The elements of a page in the order of their start tags, and its blocks of text with their elements."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", -1, False)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [0]
        self._tags: Counter[str] = Counter()
        self._text: list[str] = []
        self.feed(html)
        self.close()
        while self._open:
            self._end_last()

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((self._open[-1], text))
            self.elements[self._open[-1]].parts.append(text.encode("utf-8", "replace"))

    def _end_last(self) -> None:
        element = self.elements[self._open[-1]]
        if element.tag in BLOCKS or element.tag in NEVER or element.parent < 0:
            self._flush()
        self._open.pop()
        self._tags[element.tag] -= 1
        if element.parts and element.parent >= 0:
            whole = blake2b(element.tag.encode() + b"\0" + b"\0".join(element.parts), digest_size=8).digest()
            element.digest = int.from_bytes(whole, signed=True)
            self.elements[element.parent].parts.append(whole)
        element.parts = []

    def _end(self, tags: set[str], within: frozenset[str] | set[str] = frozenset()) -> None:
        """End the innermost open element with one of ``tags``, unless one of ``within`` is open inside it."""
        if not any(self._tags[tag] for tag in tags):
            return
        for at in range(len(self._open) - 1, 0, -1):
            tag = self.elements[self._open[at]].tag
            if tag in tags:
                while len(self._open) > at:
                    self._end_last()
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CELLS:
            self._text.append(" ")
        if tag in BLOCKS or tag in NEVER:
            self._end({"p"}, BLOCKS - PROSE)
            self._flush()
        if tag in _ENDS_OPEN:
            self._end(_ENDS_OPEN[tag], _KEEPS_OPEN.get(tag, {"table", "select"}))
        if tag in VOID or tag not in BLOCKS | NEVER:
            # Inline elements only matter for the text; those that hold blocks stay transparent.
            return
        parent = self._open[-1]
        header = tag == "header" and not self._tags["article"] and not self._tags["main"]
        hidden = any(name == "hidden" for name, _ in attrs)
        other = tag in NEVER or header or hidden or (tag not in ("html", "body") and bool(hints(attrs) & OTHER_PARTS))
        self.elements.append(Element(tag, parent, other))
        self._open.append(len(self.elements) - 1)
        self._tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in CELLS:
            self._text.append(" ")
        self._end({tag})

    def handle_data(self, data: str) -> None:
        self._text.append(data)


def _within(page: Page, marked: list[bool]) -> list[bool]:
    """Which elements are marked or stand inside a marked one."""
    inside = list(marked)
    for i, element in enumerate(page.elements[1:], 1):
        inside[i] = marked[i] or inside[element.parent]
    return inside


def _article(page: Page, gone: list[bool]) -> list[bool]:
    """Which elements stand in the article, ``gone`` being those known to be no part of it."""
    for tag in ("article", "main"):
        found = [element.tag == tag and not gone[i] for i, element in enumerate(page.elements)]
        if any(found):
            return _within(page, found)
    size = [0] * len(page.elements)
    for at, text in page.blocks:
        size[at] += 0 if gone[at] else len(text)
    for i in range(len(size) - 1, 0, -1):
        size[page.elements[i].parent] += size[i]
    innermost = 0
    for i, element in enumerate(page.elements):
        if element.parent == innermost and element.tag not in PROSE and size[i] > ARTICLE_SHARE * size[innermost]:
            innermost = i
    return _within(page, [i == innermost for i in range(len(size))])


def page_text(html: str, template: Set[int] = frozenset()) -> str:
    """The article of a page whose host has ``template`` (hashes of elements), blocks two line breaks apart.

    A title that stands before the article belongs to it.
    """
    page = Page(html)
    other = [element.other for element in page.elements]
    recurs = [element.digest in template and element.tag not in WHOLE for element in page.elements]
    article = _article(page, _within(page, list(map(or_, other, recurs))))
    repeated = [article[i] and element.tag in PROSE for i, element in enumerate(page.elements)]
    gone = _within(page, [o or (r and not p) for o, r, p in zip(other, recurs, repeated, strict=True)])
    found: list[str] = []
    begun = False
    for at, text in page.blocks:
        begun = begun or (article[at] and not gone[at])
        if not gone[at] and (article[at] or (not begun and page.elements[at].tag == "h1")):
            found.append(text)
    return "\n\n".join(found)


def _elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each page a hash of its own text, and the distinct hashes of its elements."""
    for batch in batches:
        own, hashes = [], []
        for html in batch:
            page = Page(html.as_py() or "")
            gone = _within(page, [element.other for element in page.elements])
            text = "\n".join(text for at, text in page.blocks if not gone[at])
            own.append(int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), signed=True))
            hashes.append(list({element.digest for element in page.elements if element.digest}))
        yield pa.StructArray.from_arrays([pa.array(own, pa.int64()), pa.array(hashes, pa.list_(pa.int64()))], ["own", "hashes"])


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, hash) of the elements that recur on many pages of their host.

    Pages of a host with the same text of their own count as one, so a copied article is no template.
    A host has at most 1 / TEMPLATE_SHARE times as many of them as its average page has elements.
    """
    found = pages.select(host_of(F.col("url")).alias("host"), F.arrow_udf(_elements, "struct<own:bigint,hashes:array<bigint>>")("html").alias("e"))
    found = found.where("host is not null").select("host", "e.*").dropDuplicates(["host", "own"])
    # A null stands for the page itself, so that one pass counts pages and elements.
    counts = found.select("host", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "hashes")).alias("hash"))
    counts = stored(counts.groupBy("host", "hash").agg(F.count("*").alias("n")).where(f"n >= {LEAST_PAGES}"), "elements")
    hosts = counts.where("hash is null").select("host", F.col("n").alias("pages"))
    return counts.where("hash is not null").join(hosts, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages")).select("host", "hash")


def _texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, templates in batches:
        yield pa.array([page_text(html.as_py() or "", set(template.as_py() or ()))
                        for html, template in zip(pages, templates, strict=True)], pa.string())


def extracted_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    Inside a block white space is one space; blocks are joined by two line breaks. A null or empty
    page gives an empty text. Pages without a host have no template, and what is known by its tags,
    class or id is still left out. Repeated rows stay, and other columns are not read.
    """
    templates = stored(site_templates(pages), "templates")
    small = templates.count() <= MOST_BROADCAST
    by_host = templates.groupBy("host").agg(F.collect_list("hash").alias("template"))
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    if small:
        joined = pages.join(F.broadcast(by_host), "host", "left")
    else:
        salted = by_host.withColumn("part", F.explode(F.expr(f"sequence(0, {SALTS - 1})")))
        joined = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")).join(salted, ["host", "part"], "left")
    text = F.arrow_udf(_texts, "string")("html", "template")
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted_pages(read_table(spark, tables_dir, "pages"))
