"""Main text of web pages, from the containers that each site's pages agree on.

A page alone may mislead: a short article loses against a long list of teasers. Pages of
one host share their templates, though. So every page first votes for the container that
looks most like its article. Votes name a container by the tags and classes on the way to
it, numbers in classes written as 0. Spark counts the votes per host, and every page is
read again with the paths that won on its host.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.storage import read_table, stored

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# an open element of the second kind ends where one of the first starts
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "body": {"head"}}
HOLDERS = frozenset("table ul ol dl select td th".split())  # what is open outside of them stays open
NO_TEXT = frozenset("script style template noscript iframe object svg math canvas audio video head title".split())
AROUND = frozenset("nav footer aside form button select textarea dialog menu".split())
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu form".split())
# words in classes and ids of what stands around an article
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar masthead topbar "
    "footer sidebar widget widgets related recommended recommendations teaser teasers share sharing social "
    "cookie cookies consent gdpr notice notices disclaimer alert popup modal overlay paywall "
    "newsletter subscribe subscription signup login comment comments disqus replies respond".split())
ARTICLE_WORDS = frozenset("article post entry story content text body".split())
STATES = frozenset("has with no without is js".split())  # classes like has-sidebar tell what is elsewhere
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OUTWARD = 0.6  # credit for a text's container that the next one outwards gets
DIGITS = re.compile(r"\d+")
TAG_START = re.compile("</?[a-zA-Z]")


@dataclass
class Element:
    """An open or closed element: its place in the tree and what it holds directly."""

    tag: str
    parent: int
    path: int           # hash of the tags and classes down to it
    around: bool        # stands around the article, or in something that does
    block: int          # the nearest element, itself included, that is not just part of a line
    weight: float = 1.0
    score: float = 0.0


@dataclass
class Block:
    """Text between two block boundaries, directly in one element."""

    element: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0     # characters inside links


def stands_around(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element's tag, role, classes or id say that it is no part of an article."""
    if tag in AROUND or tag == "header" and not in_article or "hidden" in attrs:
        return True
    if (attrs.get("role") or "").lower() in AROUND_ROLES or (attrs.get("aria-hidden") or "").lower() == "true":
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = [w.lower() for w in WORDS.findall(name)]
        if words and words[0] not in STATES and not AROUND_WORDS.isdisjoint(words):
            return True
    return False


class Page(HTMLParser):
    """A page's elements and blocks of text, in page order. Tags may be left open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, 0, False, 0)]
        self.blocks: list[Block] = []
        self.open = [0]
        self.links = self.silent = 0
        self.fresh = True   # the next text begins a new block
        unfinished = html.rfind("<")
        if TAG_START.match(html, max(0, unfinished)) and html.find(">", unfinished) < 0:
            html = html[:unfinished]
        self.feed(html)
        self.close()
        self._score()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag not in VOID:
                self._push(tag, dict(attrs))
            return
        self.fresh = True
        if tag in VOID:
            return
        self._end_open("p", {"p"})
        if tag in ENDS_BEFORE:
            self._end_open(tag, ENDS_BEFORE[tag])
        self._push(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML only void elements close themselves

    def _push(self, tag: str, attrs: dict[str, str | None]) -> None:
        up = self.elements[self.open[-1]]
        classes = sorted(set(DIGITS.sub("0", attrs.get("class") or "").lower().split()))
        named = not ARTICLE_WORDS.isdisjoint(w for c in classes for w in WORDS.findall(c))
        path = up.path if tag in INLINE else xxhash.xxh64_intdigest(" ".join([tag, *classes]), up.path)
        around = up.around or stands_around(tag, attrs, any(self.elements[k].tag == "article" for k in self.open)
                                            if tag == "header" else False)
        self.silent += tag in NO_TEXT
        block = up.block if tag in INLINE and around == up.around else len(self.elements)
        self.elements.append(Element(tag, self.open[-1], path, around, block, 1.5 if named else 1.0))
        self.open.append(len(self.elements) - 1)

    def _pop_to(self, at: int) -> None:
        """Close the open elements from ``at`` on."""
        for k in self.open[at:]:
            tag = self.elements[k].tag
            self.silent -= tag in NO_TEXT
            self.links -= tag == "a"
            self.fresh |= tag not in INLINE
        del self.open[at:]

    def _end_open(self, tag: str, ended: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[at]].tag
            if name in ended:
                self._pop_to(at)
                ended = ended - {"p"}
                if tag == "p":
                    return
            elif name in HOLDERS or name not in INLINE and tag == "p":
                return

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[at]].tag
            if name == tag:
                self._pop_to(at)
                return
            if tag in INLINE and name not in INLINE or name in ("td", "th") and tag != "table" and tag != "tr":
                break
        self.fresh |= tag not in INLINE

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        inside = self.elements[self.open[-1]].block
        if self.fresh or not self.blocks or self.blocks[-1].element != inside:
            if not data.strip() and (self.fresh or not self.blocks):
                return
            self.blocks.append(Block(inside))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        self.blocks[-1].linked += len(data) * (self.links > 0)

    def _score(self) -> None:
        """Credit each block's unlinked text to its containers, less to those further out."""
        for b in self.blocks:
            if self.elements[b.element].around:
                continue
            worth, k = float(max(0, sum(map(len, b.parts)) - 2 * b.linked)), b.element
            if self.elements[k].tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"):
                k = self.elements[k].parent
            while worth >= 1:
                self.elements[k].score += worth * self.elements[k].weight
                worth, k = worth * OUTWARD if k else 0, self.elements[k].parent

    def best(self) -> Element:
        """The container that holds the most text of its own, the outermost of equals; or
        the article element that it is in."""
        best = inside = max(self.elements, key=lambda e: e.score)
        while inside.tag != "article" and inside.parent:
            inside = self.elements[inside.parent]
        return inside if inside.tag == "article" else best

    def text(self, paths: list[int]) -> str:
        """Text of the containers on the first of ``paths`` that holds a good part of what
        the page's own best container does; of that container if none does."""
        best = self.best()
        chosen = {}
        for path in [*paths, best.path]:
            chosen = {k: e.score for k, e in enumerate(self.elements) if e.path == path and e.score > 0 and e.tag not in INLINE}
            if chosen and max(chosen.values()) >= best.score / 4:
                break
        least = max(chosen.values(), default=0) / 5
        inside = [False] * len(self.elements)
        for k, e in enumerate(self.elements):  # parents come first
            inside[k] = not e.around and (inside[e.parent] or chosen.get(k, -1) >= least)
        blocks = (" ".join("".join(b.parts).split()) for b in self.blocks if inside[b.element])
        return " ".join(filter(None, blocks))


def signed(path: int) -> int:
    return path - (1 << 64) if path >> 63 else path


def extract_main_text(pages: DataFrame, least_share: float = 0.05) -> DataFrame:
    """``pages`` rows (as struct ``page``) with ``text``, the article on the page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments
    are left out; character references are decoded and white space becomes single spaces.
    A path wins on a host if ``least_share`` of its votes are for it, so hosts may have
    several templates. Pages without a host, or with none of its paths, are read by their
    own best container. NULL, empty and text-less pages give an empty text; repeated rows
    vote and are returned every time.
    """
    host = F.regexp_extract(F.lower(F.col("url").cast("string")), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    rows = pages.select(F.struct("*").alias("page"), F.coalesce(host, F.lit("")).alias("host"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            best = [Page(html).best() for html in b["html"]]
            yield pd.DataFrame({"host": b["host"], "path": [signed(e.path) for e in best],
                                "score": [e.score for e in best]})

    votes = (rows.where("host != ''").select("host", "html").mapInPandas(vote, "host string, path long, score double")
             .where("score > 0").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")))
    votes = stored(votes, "page-votes")
    total = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    winners = (votes.join(total, "host").where(F.col("votes") >= least_share * F.col("total")).groupBy("host")
               .agg(F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)["path"].alias("paths")))

    @F.pandas_udf("string")
    def read(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([Page(h).text([] if p is None else [int(k) % (1 << 64) for k in p]) for h, p in zip(html, paths)],
                         dtype=object)

    # winners are few, so Spark sends them to the pages unless their measured size forbids it
    return rows.join(stored(winners, "page-winners"), "host", "left").select("page", read("html", "paths").alias("text"))


def run_extract_main_text(spark: SparkSession, path: str) -> DataFrame:
    """The article of every page in the whole ``pages`` table."""
    out = extract_main_text(read_table(spark, path, "pages").select("page_id", "url", "html"))
    return out.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
