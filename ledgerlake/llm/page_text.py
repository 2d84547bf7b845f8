"""Main text of web pages by what the pages of a site have in common.

The pages of a host are merged into one style tree: elements with the same
names and classes on the way from the root are one node.  A node whose content
is much the same on all pages carries no information; importance is the
entropy of its contents over the pages that hold it, between 0 (always equal)
and 1 (at least as varied as a few pages that all differ), whatever the size of
the host.  Nodes and branches of low importance are taken out of each page,
as are elements whose name or class says that they are not content, unless
they hold most of the page's text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.columns import add_columns, without
from ledgerlake.operators.materialize import materialize

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)([^>]*)>|<[!?/][^>]*>",
    re.S | re.I)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
ASIDE = {"nav", "header", "footer", "aside", "form", "head", "menu", "dialog", "button", "select"}
ASIDE_WORD = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|respond"
    r"|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|share|sharing|social|related|widget|login|signup|search)")
PART_WORD = r"(?:site|page|main|top|bottom|left|right|box|bar|area|wrap|wrapper|container|block|section|list|slot|unit|inner|links?|buttons?|form|\d+)"
#: a whole class, id or role that names an element beside the content: "ad-box" and "site-footer", but not "no-sidebar" or "comments-open"
ASIDE_NAMES = re.compile(rf"(?<!\S)(?:{PART_WORD}[-_]+)*{ASIDE_WORD}(?:[-_]+(?:{ASIDE_WORD}|{PART_WORD}))*(?!\S)", re.I)
NEVER_BY_NAME = {"html", "body", "main", "h1", "h2", "h3", "h4", "h5", "h6"}  # the id of a heading repeats its words
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SMALL_SIDE_ROWS = 200_000


def blocks(html: str) -> Iterator[tuple[int, int, str]]:
    """Branch, node and text of every block of content, in page order.

    Elements that are no content by their tag or name are left out with all they
    hold, unless that is more than half of the page's text.
    """
    found, parents = all_blocks(html)
    held = [0] * len(parents)
    for _, _, aside, text in found:
        held[aside] += len(text)
    for aside in range(len(parents) - 1, 0, -1):
        held[parents[aside]] += held[aside]
    for branch, node, aside, text in found:
        if not aside or 2 * held[aside] > held[0]:
            yield branch, node, text


def all_blocks(html: str) -> tuple[list[tuple[int, int, int, str]], list[int]]:
    """Branch, node, innermost aside element and text of every block, in page order; and the aside element around each aside element.

    Aside elements are numbered in page order from 1; 0 is the page.

    Nodes are numbered by a hash of the names on the way to them; a branch is
    the outermost element below the body.  Forgotten end tags are tolerated: a
    new block ends an open paragraph, an end tag ends what is open inside.
    """
    stack: list[tuple[str, int, int, int]] = []  # name, node, branch, aside element
    open_names: dict[str, int] = {}
    text: list[str] = []
    found: list[tuple[int, int, int, str]] = []
    parents = [0]

    def close(name: str) -> None:
        while open_names.get(name):
            ended = stack.pop()[0]
            open_names[ended] -= 1
            if ended == name:
                return

    def block() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            text.clear()
            _, node, branch, aside = stack[-1] if stack else ("", 0, 0, 0)
            if words:
                found.append((branch, node, aside, words))

    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            text.append(html[at: m.start()])
        at = m.end()
        if m[3] is None:
            continue
        name = m[3].lower()
        if name in BLOCKS:
            block()
        elif name == "br":
            text.append(" ")
        if m[2]:
            close(name)
            continue
        if name in VOID or name not in BLOCKS and not m[4]:
            continue
        if name in BLOCKS:
            close("p")
        if name == "body":
            close("head")
        names = " ".join("".join(x) for x in NAMES.findall(m[4])) if m[4] else ""
        _, parent, branch, aside = stack[-1] if stack else ("", 0, 0, 0)
        begins_aside = name in ASIDE or bool(names) and name not in NEVER_BY_NAME and ASIDE_NAMES.search(names) is not None
        if name not in BLOCKS:
            if not begins_aside:
                continue
            block()
        if begins_aside:
            parents.append(aside)
            aside = len(parents) - 1
        node = xxhash.xxh64_intdigest(f"{name} {names}", parent) >> 1
        stack.append((name, node, branch or (0 if name in ("html", "body") else node), aside))
        open_names[name] = open_names.get(name, 0) + 1
    if at < len(html):
        text.append(html[at:])
    block()
    return found, parents


def host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def low_nodes(pages: DataFrame, html: str, least: float, pages_needed: int) -> DataFrame:
    """For each ``_host`` the style tree nodes (``_low``) whose importance, or whose branch's, is below ``least``.

    All blocks of a node on one page are one content, so cells and list entries
    count by what they say together.  Entropy is measured against that of
    ``pages_needed`` different pages: a larger host does not lower it.
    """

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                name, page = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                found: dict[tuple[int, int], list[str]] = defaultdict(list)
                for branch, node, text in blocks(page or ""):
                    found[branch, node].append(text)
                if found:
                    branch, node = zip(*found, strict=True)
                    texts = ["\n".join(t) for t in found.values()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found)), pa.array(branch, pa.int64()), pa.array(node, pa.int64()),
                         pa.array([xxhash.xxh64_intdigest(t) >> 1 for t in texts], pa.int64()), pa.array(map(len, texts), pa.int64())],
                        names=["_host", "branch", "node", "content", "size"])

    n = F.col("n")
    entropy = F.log(n) - F.col("same") / n
    nodes = (
        pages.select("_host", html).mapInArrow(contents, "_host string, branch long, node long, content long, size long")
        .groupBy("_host", "branch", "node", "content").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
        .groupBy("_host", "branch", "node").agg(F.sum("n").alias("n"), F.sum(n * F.log(n)).alias("same"), F.sum("size").alias("size"))
        .withColumn("importance", F.when(n < pages_needed, 1.0).otherwise(F.least(F.lit(1.0), entropy / math.log(max(pages_needed, 2)))))
    )
    branches = nodes.groupBy("_host", "branch").agg((F.sum(F.col("importance") * F.col("size")) / F.sum("size")).alias("whole"))
    low = nodes.join(branches, ["_host", "branch"]).where((F.col("importance") < least) | (F.col("whole") < least))
    return low.groupBy("_host").agg(F.collect_set("node").alias("_low"))


def main_text(pages: DataFrame, url: str = "url", html: str = "html", least: float = 0.3, pages_needed: int = 8) -> DataFrame:
    """``pages`` without ``html``, plus ``text``: the blocks of content in page order, joined by line ends.

    A node is judged once ``pages_needed`` pages of its host hold it; pages
    without a host are one site.  A page that would lose all its content to the
    style tree keeps it.  Null and empty pages have an empty text; an input
    column ``text`` is replaced.
    """
    pages = without(pages, ["_host", "_low", *(["text"] if html != "text" else [])]).withColumn("_host", host(url))
    low = materialize(low_nodes(pages, html, least, pages_needed))
    few = low.agg(F.sum(F.size("_low"))).first()[0] or 0

    def extracted(column: pa.Array, nodes: pa.Array) -> list:
        out = []
        for page, dropped in zip(column, nodes, strict=True):
            found, gone = list(blocks(page.as_py() or "")), set(dropped.as_py() or ())
            out.append("\n".join([t for _, node, t in found if node not in gone] or [t for _, _, t in found]))
        return [pa.array(out, pa.string())]

    joined = pages.join(F.broadcast(low) if few <= SMALL_SIDE_ROWS else low, "_host", "left")
    return add_columns(joined, [T.StructField("text", T.StringType())], [html, "_low"], extracted, drop=("_host", "_low", html))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
