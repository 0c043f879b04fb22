"""Main text of web pages, found with a site style tree.

The pages of a host are laid over one another: elements with the same path of
tags and classes become one node of the host's tree.  What a node holds on
different pages tells what it is for.  Adverts and notices repeat, articles
don't, so a node's importance is one minus the mean entropy of its texts over
the pages, with a small share for how much its layout varies.  Branches under
a node of low importance are cut from every page.  Pages with the same article
count as one.

A host with few pages can't show what repeats.  The same tree is therefore
also kept for all hosts together, and a node must be important in both.
Elements that HTML itself sets apart from the content (``nav``, ``footer``,
``form`` and the like) never count as main text.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.workspace import run_folder

#: Elements that run inside a line of text and so neither end a block nor make a node.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that HTML sets apart from the content.
APART = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split())
#: Names of classes and ids that page authors give to reader comments and page furniture, whose texts may differ from page to page.
NAMED_APART = frozenset("comment comments sidebar breadcrumb breadcrumbs cookie cookies".split())
#: An element that ends an open one of the same kind.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

LAYOUT_SHARE = 0.1
LEAST_IMPORTANCE = 0.6
#: Stands for the tree of all hosts.
ALL_HOSTS = "*"


class Blocks(HTMLParser):
    """The blocks of text of a page, in order, as (path of the element, text), without those in elements set apart."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, path, set apart
        self.text: list[str] = []
        self.found: list[tuple[str, str]] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text and not (self.open and self.open[-1][2]):
            self.found.append((self.open[-1][1] if self.open else "", text))

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            return
        if tag == "br":
            self.text.append(" ")
            return
        self._end_block()
        if tag in ENDS_PARAGRAPH and self.open and self.open[-1][0] == "p":
            self.open.pop()
        elif self.open and self.open[-1][0] in CLOSES.get(tag, ()):
            self.open.pop()
        if tag in EMPTY:
            return
        named = " ".join(value or "" for name, value in attributes if name in ("class", "id")).lower().split()
        _, above, apart = self.open[-1] if self.open else ("", "", False)
        header = tag == "header" and "article" not in above
        apart = apart or header or tag in APART or not NAMED_APART.isdisjoint(named)
        self.open.append((tag, f"{above}/{'.'.join([tag, *sorted(set(named))])}", apart))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in EMPTY:
            return
        self._end_block()
        if any(tag == name for name, _, _ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def blocks(html: str | None) -> list[tuple[str, str]]:
    """The (path, text) blocks of a page that may be main text; none for null."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page._end_block()
    return page.found


def _article(found: list[tuple[str, str]]) -> int:
    """A hash that pages with the same article share, whatever stands around it.

    The article is the main heading and the element kind with the most text.
    Where there is no heading, a long notice could pass for it, so all blocks count.
    """
    size: dict[str, int] = {}
    for path, text in found:
        size[path] = size.get(path, 0) + len(text)
    heading = [block for block in found if block[0].rpartition("/")[2].partition(".")[0] == "h1"]
    most = max(size, key=lambda path: (size[path], path), default="")
    parts = heading + [block for block in found if block[0] == most] if heading else found
    return xxhash.xxh3_64_intdigest("\n".join(text for _, text in parts)) >> 1


def _observed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each page its article and its nodes, each with the hashes of its texts."""
    for batch in batches:
        rows = []
        for host, page, html in zip(batch["host"], batch["page"], batch["html"], strict=True):
            held: dict[str, list[int]] = {}
            found = blocks(html)
            for path, text in found:
                held.setdefault(path, []).append(xxhash.xxh3_64_intdigest(text) >> 1)
            rows.append((host, page, _article(found), [{"path": path, "texts": held[path]} for path in sorted(held)]))
        yield pd.DataFrame(rows, columns=["host", "page", "article", "nodes"])


def observed_nodes(pages: DataFrame) -> DataFrame:
    """(host, page, article, nodes) of `pages`, which has columns host, page and html; written out, so that pages are read once for it."""
    seen = pages.select("host", "page", "html").mapInPandas(_observed, "host string, page long, article long, nodes array<struct<path: string, texts: array<long>>>")
    folder = run_folder(pages.sparkSession, "site_style")
    seen.write.parquet(folder)
    return pages.sparkSession.read.schema(seen.schema).parquet(folder)


def style_tree(observed: DataFrame) -> DataFrame:
    """(host, path, pages, importance) of every node of every host's tree, and of the tree of all hosts together.

    Pages with the same article count as one in each tree, or copies would
    make the article look like something that pages share.
    """
    trees = observed.select("host", "page", "article", "nodes").union(observed.select(F.lit(ALL_HOSTS), "page", "article", "nodes"))
    once = trees.groupBy("host", "article").agg(F.min(F.struct("page", "nodes")).alias("first"))
    held = once.select("host", F.explode("first.nodes").alias("node")).select("host", "node.*")
    # For each page and node: the node itself (kind 0), its texts (1) and its layout, the number of its blocks (2).
    texts = F.transform(F.array_distinct("texts"), lambda text: F.struct(F.lit(1).alias("kind"), text.alias("value")))
    other = F.array(*[F.struct(F.lit(kind).alias("kind"), value.cast("long").alias("value")) for kind, value in ((0, F.lit(0)), (2, F.size("texts")))])
    counts = held.select("host", "path", F.explode(F.concat(other, texts)).alias("fact")).groupBy("host", "path", "fact.kind", "fact.value").agg(F.count(F.lit(1)).alias("n"))
    # A text on n pages has entropy log n, and counts once for each of them; the same sum over the layouts gives that of the layout.
    weighted = F.col("n") * F.log("n")
    nodes = counts.groupBy("host", "path").agg(
        F.sum(F.when(F.col("kind") == 0, F.col("n"))).alias("pages"),
        (F.sum(F.when(F.col("kind") == 1, weighted)) / F.sum(F.when(F.col("kind") == 1, F.col("n")))).alias("repeats"),
        F.sum(F.when(F.col("kind") == 2, weighted)).alias("layout"),
    )
    most = F.log("pages")
    importance = (1 - LAYOUT_SHARE) * (1 - F.col("repeats") / most) + LAYOUT_SHARE * (1 - F.col("layout") / (F.col("pages") * most))
    return nodes.select("host", "path", "pages", F.when(F.col("pages") > 1, importance).otherwise(1.0).alias("importance"))


def _cut_paths(observed: DataFrame, tree: DataFrame) -> DataFrame:
    """(host, page, cut): for pages that have any, their own paths that lie in a branch of low importance."""
    low = tree.where(F.col("importance") < LEAST_IMPORTANCE).select(F.col("host").alias("tree"), F.col("path").alias("branch"))
    held = observed.select("host", "page", F.explode("nodes.path").alias("path"))
    parts = F.split("path", "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    branches = F.filter(above, lambda branch: (branch != "") | (F.col("path") == ""))
    known = held.select("host", "path").distinct().select("host", "path", F.explode(branches).alias("branch"))
    known = known.select("host", "path", "branch", F.explode(F.array("host", F.lit(ALL_HOSTS))).alias("tree"))
    cut = known.join(low, ["tree", "branch"], "left_semi").select("host", "path").distinct()
    return held.join(cut, ["host", "path"], "left_semi").groupBy("host", "page").agg(F.collect_set("path").alias("cut"))


def main_texts(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """`pages` with main_text: the blocks of text in important branches, joined by line feeds.

    White space in a block becomes single spaces.  Null and empty pages have
    the empty text.  Pages without a host share one tree.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), r"^\w+://([^/?#:]*)", 1))
    # Whether a path is cut depends on the host alone, so pages whose hashes happen to be equal do no harm.
    hosted = pages.withColumn("__host", host).withColumn("__page", F.xxhash64(html_column))
    observed = observed_nodes(hosted.select(F.col("__host").alias("host"), F.col("__page").alias("page"), F.col(html_column).alias("html")))
    cut = _cut_paths(observed, style_tree(observed)).select(F.col("host").alias("__host"), F.col("page").alias("__page"), F.col("cut").alias("__cut"))

    @F.pandas_udf("string")
    def extract(html: pd.Series, cut: pd.Series) -> pd.Series:
        def text(page: str | None, gone: list[str] | None) -> str:
            gone = set() if gone is None else set(gone)
            return "\n".join(block for path, block in blocks(page) if path not in gone)

        return pd.Series([text(*row) for row in zip(html, cut, strict=True)], dtype=object)

    joined = hosted.join(cut, ["__host", "__page"], "left")
    return joined.withColumn("main_text", extract(html_column, "__cut")).drop("__host", "__page", "__cut")
