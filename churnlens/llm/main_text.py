"""The main text of web pages, with the help of a style tree for each site.

Pages of one host share templates. Their document trees are merged: a node of the
style tree is an element's path of tags, classes and ids. Its importance is the larger
of two entropies over the host's pages, of what it looks like (how many blocks of text
it holds) and of what it says. A menu or notice that is alike everywhere has low
entropy and is removed from every page of the host. Pages of equal content count once,
so articles that many pages copy stay whole.

Markup that declares itself comes first: elements for navigation, forms, scripts and
the like, or whose class or id names an advert, menu or comment list, never count as
content. Where a page marks its article, the main text lies in that element. Inside it a
site's template shows as elements with a class or id, and each is judged by all that it
holds: a repeated box goes as a whole, while a repeated heading, table head or plain
paragraph stays with the part of the article that it belongs to.

Defined results: a null or empty page has no text. White space in a block becomes one
blank, character references are decoded, and blocks are joined by line breaks in page
order. Pages without a usable URL form one host. Rows may repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

#: Pages a host needs before its style tree speaks, and the importance below which a node goes.
PAGES, IMPORTANT = 5, 0.3
#: Parts that the pages of a host are dealt into, so that a large host is no single task.
PARTS = 64
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ASIDE = frozenset("nav footer aside form script style noscript template button select textarea iframe svg head dialog menu".split())
BLOCKS = frozenset("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
NAMED_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|share|sharing|sidebar|skip|social|sponsored|subscribe|toolbar|widget)(?=$|[\s_-])", re.IGNORECASE
)
#: Elements that belong to the text around them, whatever their class or id.
LABELS = frozenset("h1 h2 h3 h4 h5 h6 caption figcaption summary thead tbody tfoot tr th td dt dd li".split())
ASIDE_ROLES = frozenset("banner navigation contentinfo complementary search form dialog alert menu menubar".split())


class Blocks(HTMLParser):
    """Collects a page's blocks of text as (path, whether in the marked article, text).

    Inside the article the path ends at the closest element that a template could repeat.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, bool, str]] = []
        self.open: list[tuple[str, str, bool]] = []  # tag, name in the path, whether set aside
        self.text: list[str] = []

    def end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                inside = any(tag in ("article", "main") for tag, _, _ in self.open)
                path = [(tag, name) for tag, name, _ in self.open]
                while inside and path[-1][0] not in ("article", "main") and (path[-1][0] in LABELS or path[-1][0] == path[-1][1]):
                    path.pop()
                self.found.append((">".join(name for _, name in path), inside, text))
            self.text = []

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        if tag in ("article", "main"):  # an element left open before the article doesn't hold it
            while self.open and self.open[-1][2]:
                self.open.pop()
        if tag in BLOCKS and self.open and any(t == "p" for t, _, _ in self.open):
            self.leave("p")
        if tag in ("li", "td", "th", "tr", "dt", "dd", "option") and self.open and self.open[-1][0] == tag:
            self.open.pop()
        given = {k: v or "" for k, v in attributes}
        named = f"{given.get('class', '')} {given.get('id', '')}".strip()
        inside = any(t in ("article", "main") for t, _, _ in self.open)
        aside = tag in ASIDE or tag == "header" and not inside or given.get("role", "").lower() in ASIDE_ROLES or "hidden" in given
        aside = aside or tag not in ("html", "body", "article", "main") and bool(NAMED_ASIDE.search(named))
        aside = aside or bool(self.open) and self.open[-1][2]
        self.open.append((tag, ".".join([tag, *named.split()]), aside))

    def finish(self) -> None:
        self.close()
        self.end_block()

    def leave(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


def blocks(html: str | None) -> list[tuple[str, bool, str]]:
    """The blocks of a page that are not set aside by their own markup."""
    parser = Blocks()
    parser.feed(html or "")
    parser.finish()
    return parser.found


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def parts(html: str | None) -> tuple[int, list[dict], list[dict]]:
    """A digest of a page's content, the content in runs of equal path, and what each node of the page looks like and says."""
    found = blocks(html)
    content = [b for b in found if b[1]] or found
    nodes: dict[str, list[str]] = {path: [] for path, _, _ in found}
    for path, inside, text in found:
        for end in [i for i, c in enumerate(path) if c == ">"] if inside else []:
            if path[:end] in nodes:
                nodes[path[:end]].append(text)
        nodes[path].append(text)
    ids = {path: digest(path) for path in nodes}
    runs = [{"path": ids[path], "text": "\n".join(text for _, _, text in run)} for path, run in groupby(content, key=lambda b: b[0])]
    return digest("\n".join(run["text"] for run in runs)), runs, [{"path": ids[p], "look": len(t), "says": digest("\n".join(t))} for p, t in nodes.items()]


def main_text(df: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """``key``, ``url`` and the page's main ``text``."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = df.select(F.col(key).alias("id"), F.col(url).alias("url"), host.alias("host"), F.col(html).alias("html"))

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content, runs, nodes = zip(*map(parts, batch.html), strict=True) if len(batch) else ((), (), ())
            yield batch[["id", "url", "host"]].assign(content=content, runs=runs, nodes=nodes)

    schema = "url string, host string, content long, runs array<struct<path long, text string>>, nodes array<struct<path long, look int, says long>>"
    read = pages.mapInPandas(parsed, f"id {dict(df.dtypes)[key]}, {schema}")  # parsed twice, as keeping every text would fill the disk

    nodes = read.select("host", "content", F.explode("nodes").alias("node"))
    each = nodes.groupBy("host", "content", "node.path").agg(F.min(F.struct("node.look", "node.says")).alias("one"))
    each = stored(each.select("host", "path", "one.*"))

    def entropy(of: str) -> DataFrame:
        """Entropy of a node's variants over the pages that have it, as a share of the most possible."""
        variants = each.groupBy("host", "path", of).agg(F.count("*").alias("n"))
        sums = variants.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
        return sums.filter(F.col("pages") >= PAGES).select("host", "path", (1 - F.col("s") / (F.col("pages") * F.log("pages"))).alias(of))

    importance = entropy("look").join(entropy("says"), ["host", "path"])
    low = importance.filter(F.greatest("look", "says") < IMPORTANT).groupBy("host").agg(F.collect_set("path").alias("low"))
    low = low.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = read.select("id", "url", "host", "runs", F.pmod(F.xxhash64("id", "content"), F.lit(PARTS)).cast("int").alias("part"))
    kept = F.filter("runs", lambda run: ~F.array_contains(F.coalesce("low", F.array().cast("array<bigint>")), run["path"]))
    joined = dealt.join(low, ["host", "part"], "left")
    return joined.select(F.col("id").alias(key), F.col("url").alias(url), F.array_join(F.transform(kept, lambda run: run["text"]), "\n").alias("text"))
