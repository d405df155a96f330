"""Main text of web pages, with a site's repeated framing found by a suffix array of its pages.

Markup is a first hint: menus, footers, forms and what is named like them are
framing, and an article element mostly holds the main text.  What it leaves
open is settled by repetition.  The words outside articles make one stream for
each page, and the streams of a host are put together and their suffixes
sorted.  Neighbours in that order that begin with the same six words, on
different pages, are repeats; a block mostly covered by them is framing too.
The text outside articles that is left is the page's main text if there is
more of it than in any article, which then is a teaser.

A large site is sorted in parts of bounded size.  Each part passes on every
run of words once, with the pages that have it, so repeats between parts count
like those within one, and a menu on a million pages stays a few rows.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from lakeshift.llm.shared import small_side, stored, table

#: Words that make a repeat, and the share of a block's words, or of its characters in links, that makes it framing.
RUN, COVERED = 6, 0.5
#: Words of a site that are sorted together, about.
PART_WORDS = 1 << 20

MAIN, OPEN, FRAME = 0, 1, 2
#: While a page is read: framing by its name only, and articles inside such framing.
NAMED, HELD = 3, 4

_UNSEEN = frozenset("script style noscript template svg head iframe object select textarea button".split())
_FRAMING = frozenset("nav footer aside form menu dialog".split())
_ARTICLE = frozenset(("article", "main"))
#: Elements that hold a single block: a name alone does not make framing of them.
_SINGLE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_FRAMING_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)"
)
_PLAIN_WORD = r"(?:area|bar|block|box|container|list|section|site|wrapper)"
#: Whole names in class, id or role that mean framing: "cookie-notice" does, "has-sidebar" does not.
_FRAMING_NAME = re.compile(
    rf"(?:^|\s)(?:{_PLAIN_WORD}[_-])?{_FRAMING_WORD}(?:[_-](?:{_FRAMING_WORD}|{_PLAIN_WORD}))*(?:$|\s)", re.IGNORECASE
)


class Block(NamedTuple):
    """A piece of a page: its number among articles (0: outside), characters in links, and whether its own name says framing."""

    kind: int
    text: str
    article: int = 0
    linked: int = 0
    hinted: bool = False


class _Open(NamedTuple):
    """An open element: kind None is unseen; ``holder`` is the position of the outermost named framing."""

    tag: str = ""
    kind: int | None = OPEN
    holder: tuple[int, int] | None = None
    article: int = 0
    hinted: bool = False


class _Blocks(HTMLParser):
    """Splits a page into blocks.  Names of the elements at ``trusted`` positions do not count."""

    def __init__(self, trusted: frozenset[tuple[int, int]] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.trusted = trusted
        self.holders: set[tuple[int, int]] = set()  # positions of the outermost named framing around articles
        self.open: list[_Open] = []
        self.names: Counter[str] = Counter()  # tags in ``open``
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.articles, self.linked, self.in_link = 0, 0, False

    @property
    def inner(self) -> _Open:
        return self.open[-1] if self.open else _Open()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.inner.kind, text, self.inner.article, min(self.linked, len(text)), self.inner.hinted))
        self.parts, self.linked = [], 0

    def close_element(self) -> str:
        tag = self.open.pop().tag
        self.names[tag] -= 1
        return tag

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            if tag == "br":
                self.parts.append("\n")
            elif tag not in _INLINE:
                self.end_block()
            return
        if tag not in _INLINE:
            self.end_block()
        if tag == "a":
            self.in_link = True
        _, kind, holder, article, hinted = self.inner
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        if kind is not None:
            if tag in _UNSEEN or hidden:
                kind = None
            elif kind == FRAME or tag in _FRAMING or (tag == "header" and kind not in (MAIN, HELD)):
                kind = FRAME
            else:
                named = tag not in ("html", "body") and self.getpos() not in self.trusted and _FRAMING_NAME.search(names)
                if tag in _ARTICLE and not (named and kind == NAMED):
                    kind = MAIN if holder is None else HELD
                    if not article:
                        self.articles += 1
                        article = self.articles
                    if holder is not None:
                        self.holders.add(holder)
                elif named and tag in _SINGLE:
                    hinted = True
                elif named:
                    kind, holder = NAMED, holder or self.getpos()
        if tag in _INLINE:
            # Inline elements are often left open; only those that change the kind are followed.
            if kind == self.inner.kind:
                return
            self.end_block()
        elif tag in ("p", "li") and self.inner.tag == tag:
            self.close_element()
            return self.handle_starttag(tag, attrs)
        self.open.append(_Open(tag, kind, holder, article, hinted))
        self.names[tag] += 1

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if self.names[tag]:
            self.end_block()
            while self.close_element() != tag:
                pass
        elif tag not in _INLINE:
            self.end_block()

    def handle_data(self, data):
        if self.inner.kind is not None:
            self.parts.append(data)
            self.linked += len(data) if self.in_link else 0


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space made single.

    A name makes framing of an element with articles in it only if the page has at least as much text elsewhere.
    """
    trusted: frozenset[tuple[int, int]] = frozenset()
    while True:
        parser = _Blocks(trusted)
        parser.feed(html or "")
        parser.close()
        parser.end_block()
        held = sum(len(b.text) for b in parser.blocks if b.kind == HELD)
        if held <= sum(len(b.text) for b in parser.blocks if b.kind in (MAIN, OPEN)):
            return [b._replace(kind=min(b.kind, FRAME)) for b in parser.blocks]
        trusted |= parser.holders


def _open_to_repeats(block: Block) -> bool:
    return block.kind == OPEN or (block.kind == MAIN and block.hinted)


def _stream(blocks: list[Block]) -> np.ndarray:
    """Hashes of a page's words, without those of plain article text."""
    words = [w for b in blocks if b.kind != MAIN or b.hinted for w in b.text.split()]
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def _runs(stream: np.ndarray) -> np.ndarray:
    """A hash of the first words of every suffix that has enough of them."""
    found = np.zeros(max(len(stream) - RUN + 1, 0), np.uint64)
    for k in range(RUN):
        found = (found ^ stream[k : k + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found.view(np.int64)


def _covered(blocks: list[Block], repeated: frozenset[int]) -> list[bool]:
    """Whether repeats cover most of each block; never of plain article text."""
    stream = _stream(blocks)
    edge = np.zeros(len(stream) + 1, int)
    for at in np.flatnonzero([run in repeated for run in _runs(stream).tolist()]):
        edge[at] += 1
        edge[at + RUN] -= 1
    covered, at, found = np.cumsum(edge) > 0, 0, []
    for block in blocks:
        size = len(block.text.split()) if block.kind != MAIN or block.hinted else 0
        found.append(bool(covered[at : at + size].sum() > COVERED * size))
        at += size
    return found


def main_text(blocks: list[Block], repeated: frozenset[int]) -> str:
    """The text of a page; ``repeated`` are those of its runs of words that other pages of the site have too."""
    framing = _covered(blocks, repeated) if repeated else [False] * len(blocks)
    left = [b for b, gone in zip(blocks, framing) if not gone and not (b.hinted and b.linked > COVERED * len(b.text))]
    own = Counter()
    for block in left:
        if block.kind != FRAME:
            own[block.article] += len(block.text) - block.linked
    outside = own.pop(0, 0)
    kind = MAIN if own and max(own.values()) >= outside else OPEN
    return "\n\n".join(b.text for b in left if b.kind == kind)


@F.pandas_udf(StructType().add("stream", BinaryType()).add("words", LongType()).add("text", StringType()).add("blocks", StringType()))
def _read_pages(pages: pd.Series) -> pd.DataFrame:
    """Each page's stream with a hash of it, and its text, or its blocks where repeats have a say in the text."""
    rows = []
    for html in pages:
        blocks = page_blocks(html)
        stream = _stream(blocks).tobytes()
        asks = any(map(_open_to_repeats, blocks))
        text = None if asks else main_text(blocks, frozenset())
        rows.append((stream, xxhash.xxh3_64_intdigest(stream) >> 1, text, json.dumps(blocks) if asks else None))
    return pd.DataFrame(rows, columns=["stream", "words", "text", "blocks"])


def sorted_suffixes(streams: list[np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """(run of words, streams that have it) for each run, from the sorted suffixes of all streams put together."""
    streams_runs = [_runs(s) for s in streams]
    whole = np.concatenate([np.zeros(0, np.uint64), *streams])
    before = np.cumsum([0, *map(len, streams)])
    starts = np.concatenate([np.zeros(0, np.int64), *(b + np.arange(len(r)) for b, r in zip(before, streams_runs))]).astype(np.int64)
    if not len(starts):
        return []
    page = np.repeat(np.arange(len(streams)), [len(r) for r in streams_runs])
    runs = np.concatenate(streams_runs)
    # Six words deep is enough: a longer repeat is covered by the repeats of six words in it.
    order = np.lexsort((page, *(whole[starts + k] for k in reversed(range(RUN)))))
    page, runs, starts = page[order], runs[order], starts[order]
    new = np.ones(len(order), bool)
    new[1:] = np.any([whole[starts[1:] + k] != whole[starts[:-1] + k] for k in range(RUN)], axis=0)
    first = new.copy()
    first[1:] |= page[1:] != page[:-1]
    group = np.cumsum(new)[first]
    edges = np.flatnonzero(np.diff(group, prepend=0))
    return list(zip(runs[new].tolist(), np.split(page[first], edges[1:])))


def site_repeats(pages: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """(host, words, repeated): the runs of words that each stream shares with others of its host.

    ``pages`` has host, words, stream and asks; streams that nobody asks about take part, but are not listed.
    """
    streams = pages.groupBy("host", "words").agg(F.any_value("stream").alias("stream"), F.max("asks").alias("asks"))
    streams = stored(streams.where(F.octet_length("stream") >= 8 * RUN), "page-streams")
    sizes = streams.groupBy("host").agg(F.ceil(F.sum(F.octet_length("stream")) / (8 * part_words)).cast("int").alias("parts"))
    large = small_side(stored(sizes.where("parts > 1"), "large-sites"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = streams.join(large, "host", "left").select("*", F.pmod(F.xxhash64("words"), parts).alias("part")).withColumn("parts", parts)

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        found = sorted_suffixes([np.frombuffer(s, np.uint64) for s in rows["stream"]])
        if rows["parts"].iloc[0] == 1:
            found = [(run, on) for run, on in found if len(on) > 1]
        words, asks = rows["words"].to_numpy(), rows["asks"].to_numpy(bool)
        listed = [(run, len(on), words[on[asks[on]]]) for run, on in found]
        return pd.DataFrame(listed, columns=["run", "pages", "asking"]).assign(host=rows["host"].iloc[0])

    schema = "run long, pages long, asking array<long>, host string"
    runs = stored(dealt.groupBy("host", "part").applyInPandas(shared, schema), "site-runs")
    repeats = runs.groupBy("host", "run").agg(F.sum("pages").alias("on")).where("on > 1").select("host", "run")
    asking = runs.where(F.size("asking") > 0).join(repeats, ["host", "run"]).select("host", "run", F.explode("asking").alias("words"))
    return asking.groupBy("host", "words").agg(F.collect_list("run").alias("repeated"))


@F.pandas_udf(StringType())
def _texts(pages: pd.Series, repeated: pd.Series) -> pd.Series:
    found = zip(pages, repeated)
    return pd.Series([main_text([Block(*b) for b in json.loads(p)], frozenset(() if r is None else r)) for p, r in found], dtype=object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``; an empty line parts the blocks of a text.

    A null or empty page has an empty text.  Pages with the same words outside
    articles count as one, so copies of a page do not hide each other.  Plain
    text of an article stays even if other pages repeat it.  Pages without a
    host are compared with each other.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    read = pages.select("page_id", "url", host.alias("host"), _read_pages("html").alias("read"))
    read = stored(read.select("page_id", "url", "host", "read.*"), "read-pages")
    asks = F.col("blocks").isNotNull()
    repeats = site_repeats(read.select("host", "words", "stream", asks.alias("asks")))
    settled = read.where(~asks).select("page_id", "url", "text")
    open_pages = read.where(asks).join(repeats, ["host", "words"], "left")
    return settled.union(open_pages.select("page_id", "url", _texts("blocks", "repeated")))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
