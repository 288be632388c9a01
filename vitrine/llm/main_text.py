"""Main text of web pages, found where the pages of a host agree that it lies.

Every page scores its containers by the text they hold outside links and votes
for the best one by its path of tags and classes, numbers left out.  Spark counts
the votes per host.  A second pass reads each page's text from the paths that won
on its host, so that a page whose own scores mislead follows the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrow import slices
from vitrine.llm.storage import store
from vitrine.llm.urls import host

# HTML elements without content, those that don't end a block of text, and those whose end tag may be missing.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q ruby rp rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
IMPLIED_END = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
LISTS = frozenset("ul ol dl table".split())

# Elements that never hold the main text, and words in class, id and role that mark such parts of a page.
ASIDE_TAGS = frozenset("head title script style noscript template iframe object svg canvas nav menu header footer aside form button "
                       "select textarea dialog".split())
ASIDE_WORDS = frozenset("ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice popup "
                        "modal nav navigation navbar menu breadcrumb breadcrumbs header footer contentinfo sidebar complementary "
                        "comment comments commentlist disqus respond replies share sharing social related newsletter subscribe search".split())
ABSENCE = frozenset("no not has with without".split())

# Conditional comments and CDATA sections, which HTML reads as comments up to the next ">".
_SECTION = re.compile(r"<!\[[^>]*(>|$)")

#: A path wins on its host from this share of its pages' votes; so at most ten win.
WINNING_SHARE = 0.1


def _beside(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element is a menu, an advert, a comment or another part beside the main text."""
    if tag in ASIDE_TAGS:
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''} {attributes.get('role') or ''}".lower().split():
        words = re.split("[-_]+", name)
        if words[0] not in ABSENCE and not ASIDE_WORDS.isdisjoint(words):
            return True
    return False


class Page(HTMLParser):
    """The blocks of text of one page and the elements around them, in page order.

    An element is (parent, path, tag, number after its last descendant); a
    block is (element, text, characters in links).
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [[-1, "", "", None]]
        self.blocks = []
        self.open = [("", 0, False, False)]  # tag, element, beside the main text, in a link
        self.text, self.linked = [], 0
        self.feed(_SECTION.sub("", html))
        if html.rfind("<!--") > html.rfind("-->"):
            self.feed("-->")  # an open comment reaches to the end
        self.close()
        self._end_block()
        for _, element, _, _ in self.open:
            self._end_element(element)

    def _end_element(self, element: int) -> None:
        if self.elements[element][3] is None:
            self.elements[element][3] = len(self.elements)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1][1], text, self.linked))
        self.text, self.linked = [], 0

    def _close(self, tags: tuple[str, ...], until: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element with one of ``tags`` and all within it, unless one of ``until`` is in between."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                if any(tag not in INLINE for tag, *_ in self.open[depth:]):
                    self._end_block()
                while len(self.open) > depth:
                    own, element, *_ = self.open.pop()
                    if own not in INLINE and element != self.open[-1][1]:
                        self._end_element(element)
                return
            if self.open[depth][0] in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self.text.append(" ")
            return
        inline = tag in INLINE
        if not inline:
            self._end_block()
            self._close(("p",), LISTS | {"td", "th", "button", "article", "section", "div"})
            if tag in IMPLIED_END:
                self._close(IMPLIED_END[tag], LISTS)
        _, parent, beside, linked = self.open[-1]
        attributes = dict(attrs)
        beside = beside or _beside(tag, attributes)
        element = parent
        if not inline and not beside:
            classes = sorted(re.sub(r"\d+", "", name) for name in (attributes.get("class") or "").split())
            path = blake2b(f"{self.elements[parent][1]}/{tag}.{'.'.join(classes)}".encode("utf-8", "replace"), digest_size=12).hexdigest()
            element = len(self.elements)
            self.elements.append([parent, path, tag, None])
        self.open.append((tag, element, beside, linked or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an HTML element

    def handle_endtag(self, tag: str) -> None:
        self._close((tag,), frozenset() if tag not in INLINE else frozenset({"p", "div", "td", "li", "article", "section"}))

    def handle_data(self, data: str) -> None:
        _, _, beside, linked = self.open[-1]
        if not beside:
            self.text.append(data)
            self.linked += len(data) if linked else 0

    def best(self) -> int | None:
        """The container with the most text outside links, its own and half of its children's; an article around it stands for it."""
        scores = {}
        for element, text, linked in self.blocks:
            gain = max(len(text) - 2 * linked, 1)
            if self.elements[element][2] not in ("", "html", "body", "main", "article", "section", "div", "td"):
                element = self.elements[element][0]  # a paragraph, heading or list item counts for what holds it
            while element >= 0 and gain > 0.5:
                scores[element] = scores.get(element, 0.0) + gain
                element, gain = self.elements[element][0], gain / 2
        if not scores:
            return None
        chosen = min(scores, key=lambda e: (-scores[e], e))
        around = chosen
        while around > 0:
            if self.elements[around][2] == "article":
                chosen = around
            around = self.elements[around][0]
        return chosen

    def within(self, chosen: list[int]) -> str:
        """The blocks inside the chosen elements, one a line."""
        kept, k, end = [], 0, 0
        for element, text, _ in self.blocks:
            while k < len(chosen) and chosen[k] <= element:
                end = max(end, self.elements[chosen[k]][3])
                k += 1
            if element < end:
                kept.append(text)
        return "\n".join(kept)

    def read(self, paths: list[str]) -> str:
        """The text at the first of ``paths`` that holds any; where none does, that of the page's best container."""
        for path in paths:
            text = self.within([i for i, element in enumerate(self.elements) if element[1] == path])
            if text:
                return text
        best = self.best()
        return "" if best is None else self.within([best])


def winning_paths(pages: DataFrame) -> DataFrame:
    """Per ``site``, the ``paths`` that hold the main text of its pages, most votes first."""
    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            sites, paths = [], []
            for site, html in zip(batch["site"].to_pylist(), batch["html"]):
                page = Page(html.as_py())
                best = page.best()
                if best:  # text outside all elements has no path
                    sites.append(site)
                    paths.append(page.elements[best][1])
            yield pa.RecordBatch.from_arrays([pa.array(sites, pa.string()), pa.array(paths, pa.string())], ["site", "path"])

    votes = pages.select("site", "html").mapInArrow(vote, "site string, path string").groupBy("site", "path").agg(F.count(F.lit(1)).alias("votes"))
    ballots = votes.groupBy("site").agg(F.sum("votes").alias("cast"))
    won = votes.join(ballots, "site").where(F.col("votes") >= WINNING_SHARE * F.col("cast"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("place"), "path")))  # at most 1 / WINNING_SHARE of them
    return won.groupBy("site").agg(F.transform(ranked, lambda one: one["path"]).alias("paths"))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments are left out.  Each block's white space becomes single spaces, and
    blocks are joined by one newline in page order.

    Null and blank pages give an empty text.  Pages without a host, or on a host
    where no path won, are read by their own scores.  Repeated rows vote again
    and give repeated results; other columns are ignored.  A page is parsed
    whole.  The winning paths are joined by host; Spark broadcasts them only
    where their measured size allows it, and splits a hot host's pages otherwise.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"),
                        host(F.col("url")).alias("site"))
    paths = store(winning_paths(rows.where("site <> ''")))
    known = rows.join(paths, "site", "left").select(
        "page_id", "url", "html", F.coalesce("paths", F.array().cast("array<string>")).alias("paths"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [Page(html.as_py()).read(paths) for html, paths in zip(batch["html"], batch["paths"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return known.mapInArrow(read, "page_id bigint, url string, text string")
