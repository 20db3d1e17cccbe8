"""Main text of web pages, with the place of the article agreed on by all pages of a host.

Each page scores its containers and votes for the path of the best. A path is the
tags and classes from the top, without digits, so it fits pages of one template.
Of the paths on a page, the one with most votes of its host tells where to extract,
also on pages where an advert or a long comment outweighs a short article.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.session import checkpoint_dir

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var".split()
)
#: Elements that a new block closes, and the tags that do so.
OPEN_ENDED = {
    "p": None,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}
NEVER_TEXT = set("script style noscript template svg math head title iframe object audio video canvas".split())
BESIDE_TEXT = set("nav footer aside form button select textarea dialog menu".split())
BESIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|header"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|share|sidebar"
    r"|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
ARTICLE = {"article", "main"}

#: What an element that is beside the text by its name doesn't hold. One that does is a
#: wrapper named for its layout, such as "has-sidebar", or the head of the article.
OF_TEXT = {"h1", "main"}

#: A layout with at least this part of all pages is a frequent one; there are 1000 of them at most.
FREQUENT = 1000


def _digest(parts: Iterable[str]) -> str:
    return hashlib.blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=12).hexdigest()


class _Page(HTMLParser):
    """The elements of a page and its blocks of text in order.

    Of each element: parent, tag, path, whether it or one around it is beside the text by
    its tag, and whether it is so by its own name. A path is a digest of the tags and
    classes from the top, so that deep nesting takes no more room.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.paths, self.beside, self.named = [-1], ["#"], [""], [False], [False]
        self.blocks: list[tuple[int, str, int]] = []
        self.clear = [False]
        self.top, self.text, self.linked, self.in_link = 0, [], 0, False
        self.feed(html)
        self.close()
        self._end_block()
        for at in range(1, len(self.tags)):
            self.named[at] |= self.named[self.parents[at]]
        self.blocks = [block for block in self.blocks if not self.named[block[0]]]

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.top, text, self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.in_link = self.in_link or tag == "a"
            return
        if tag in VOID:
            self.text.append(" ")
            return
        self._end_block()
        own = self.tags[self.top]
        if own in OPEN_ENDED and (OPEN_ENDED[own] is None or tag in OPEN_ENDED[own]):
            self.top = self.parents[self.top]
        names = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        classes = sorted(re.sub(r"\d+", "", names.get("class", "")).split())
        inside = self.top
        while tag == "header" and inside and self.tags[inside] not in ARTICLE:
            inside = self.parents[inside]
        beside = (
            self.beside[self.top]
            or tag in NEVER_TEXT
            or tag in BESIDE_TEXT
            or (tag == "header" and not inside)
            or "hidden" in names
        )
        named = tag not in (*ARTICLE, "html", "body", "header") and bool(BESIDE_WORDS.search(" ".join(names.values())))
        if tag in OF_TEXT:
            above = self.top
            # Elements that were cleared before have nothing named around them.
            while above and not self.clear[above]:
                self.named[above], self.clear[above] = False, True
                above = self.parents[above]
        self.parents.append(self.top)
        self.tags.append(tag)
        self.paths.append(_digest([self.paths[self.top], tag, *classes]))
        self.beside.append(beside)
        self.named.append(named)
        self.clear.append(False)
        self.top = len(self.tags) - 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        at = self.top
        while at and self.tags[at] != tag:
            at = self.parents[at]
        if at:
            self._end_block()
            self.top = self.parents[at]

    def handle_data(self, data: str) -> None:
        if not self.beside[self.top]:
            self.text.append(data)
            self.linked += len(data) * self.in_link

    def best_path(self) -> tuple[str, float]:
        """The container with most running text: all of its own blocks, half of its children's."""
        scores: dict[int, float] = {}
        for at, text, linked in self.blocks:
            worth = max(len(text) - 2 * linked, 0)
            if self.tags[at] in OPEN_ENDED or re.fullmatch("h[1-6]|blockquote|pre|ul|ol", self.tags[at]):
                at = self.parents[at]
            while self.tags[at] in ("ul", "ol", "dl", "tr", "tbody", "blockquote"):
                at = self.parents[at]
            scores[at] = scores.get(at, 0) + worth
            above = self.parents[at]
            if above > 0:
                scores[above] = scores.get(above, 0) + worth / 2
        best = max(scores, key=lambda at: (scores[at], -at), default=0)
        return self.paths[best], scores.get(best, 0.0)

    def places(self) -> dict[str, list[tuple[int, int]]]:
        """Each path with text, sorted, and where its blocks are: the first and the number for each element."""
        first, end = [len(self.blocks)] * len(self.tags), [0] * len(self.tags)
        for i, (at, _, _) in enumerate(self.blocks):
            first[at], end[at] = min(first[at], i), i + 1
        for at in range(len(self.tags) - 1, 0, -1):
            above = self.parents[at]
            first[above], end[above] = min(first[above], first[at]), max(end[above], end[at])
        found: dict[str, list[tuple[int, int]]] = {}
        for at, path in enumerate(self.paths):
            if end[at]:
                found.setdefault(path, []).append((first[at], end[at] - first[at]))
        return dict(sorted(found.items()))


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1))


def _layout(paths: Iterable[str]) -> bytes:
    return hashlib.blake2b("\n".join(paths).encode(), digest_size=16).digest()


_VOTES = pa.schema(
    {"host": pa.string(), "layout": pa.binary(), "paths": pa.list_(pa.string()), "path": pa.string(), "score": pa.float64()}
)
_PLACE = pa.struct({"first": pa.int32(), "n": pa.int32()})
_BLOCKS = {"layout": pa.binary(), "own": pa.int32(), "blocks": pa.list_(pa.string()), "places": pa.list_(pa.list_(_PLACE))}


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            page = _Page(html.as_py() or "")
            paths, (path, score) = list(page.places()), page.best_path()
            rows.append((host, _layout(paths), paths, path, score))
        columns = list(zip(*rows, strict=True)) or [[]] * len(_VOTES)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _VOTES, strict=True)], schema=_VOTES)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for html in batch.column("html"):
            page = _Page(html.as_py() or "")
            places = page.places()
            own = list(places).index(page.best_path()[0]) if places else None
            at = [[{"first": first, "n": n} for first, n in of] for of in places.values()]
            rows.append((_layout(places), own, [text for _, text, _ in page.blocks], at))
        columns = list(zip(*rows, strict=True)) or [[]] * len(_BLOCKS)
        kept = [name for name in batch.schema.names if name != "html"]
        arrays = [pa.array(c, kind) for c, kind in zip(columns, _BLOCKS.values(), strict=True)]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *arrays], [*kept, *_BLOCKS])


def layout_places(pages: DataFrame) -> DataFrame:
    """``host``, ``layout``, ``place`` and ``frequent``: which of a layout's sorted paths most pages of the host voted for.

    A layout is the set of paths with text on a page. Pages of one layout are counted in
    every task before they are shuffled, so a host with very many pages is no burden.
    Pages without text don't vote, and layouts without any path voted for are left out.
    """
    checkpoint_dir(pages.sparkSession)
    read = pages.select(_host(F.col("url")).alias("host"), "html")
    seen = (
        read.mapInArrow(_votes, "host string, layout binary, paths array<string>, path string, score double")
        .withColumn("paths", F.transform("paths", lambda path: F.xxhash64(path)))
        .groupBy("host", "layout", "path")
        .agg(F.first("paths").alias("paths"), F.count_if(F.col("score") > 0).alias("n"), F.sum("score").alias("score"),
             F.count(F.lit(1)).alias("pages"))
        .checkpoint()
    )
    total = seen.agg(F.sum("pages")).first()[0] or 0
    votes = seen.where("n > 0").groupBy("host", "path").agg(F.sum("n").alias("n"), F.sum("score").alias("score"))
    votes = votes.select("host", F.xxhash64("path").alias("key"), F.struct("n", "score", "path").alias("votes"))
    frequent = (F.sum("pages") * FREQUENT >= total).alias("frequent")
    layouts = seen.groupBy("host", "layout").agg(F.first("paths").alias("paths"), frequent)
    candidates = layouts.select("host", "layout", "frequent", F.posexplode("paths").alias("place", "key"))
    return candidates.join(votes, ["host", "key"]).groupBy("host", "layout", "frequent").agg(
        F.max_by("place", "votes").alias("place")
    )


def main_text(pages: DataFrame) -> DataFrame:
    """The article of each row of ``pages`` (``page_id``, ``url``, ``html``): ``text`` and ``n_chars``.

    Of the paths that have text on the page, the one that most pages of the host voted
    for is taken; where none has a vote, the page's own best container. Null or empty
    html and pages without text give an empty text. Pages without a host in their url
    vote together. The places of frequent layouts are sent to all tasks; the pages of any
    other layout meet in one task, and are less than a thousandth of all.
    """
    rows = pages.select("page_id", "url", _host(F.col("url")).alias("host"), "html")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("html").schema)
    read = rows.mapInArrow(
        _blocks, f"{kept}, layout binary, own int, blocks array<string>, places array<array<struct<first: int, n: int>>>"
    )
    places = layout_places(pages)
    frequent = places.where("frequent").select("host", "layout", F.col("place").alias("known"))
    read = read.join(F.broadcast(frequent), ["host", "layout"], "left")
    # A page whose place is known gets a key of its own, which no layout has, so that such pages spread over all tasks.
    own_key = F.unhex(F.lpad(F.hex(F.xxhash64("page_id", "url")), 16, "0"))
    read = read.withColumn("layout", F.when(F.col("known").isNull(), F.col("layout")).otherwise(own_key))
    found = read.join(places.where("NOT frequent").drop("frequent"), ["host", "layout"], "left")
    at = F.get("places", F.coalesce("known", "place", "own"))
    parts = F.flatten(F.transform(at, lambda of: F.slice("blocks", of["first"] + 1, of["n"])))
    found = found.select("page_id", "url", F.coalesce(F.array_join(parts, " "), F.lit("")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
