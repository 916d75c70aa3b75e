"""Main text of web pages, by a style tree of each host.

The DOMs of a host's pages are merged: elements that have the same tags and classes from the root on are
one node of the host's style tree. A node's importance is the entropy of what its pages show there, over
the most that so many pages could have: of its presentation (the sequence of child elements) and of its
content (the text). What looks and reads alike on nearly every page, such as a menu, has a low importance,
and its branch is removed from each page.

Markup that names a role comes first, because entropy can't judge a host of few pages, nor an article that
has many copies. Elements for headers, navigation, notices, adverts, forms or reader comments are never important;
an ``article`` or ``main`` element always is, and if a page has one, only what is in it is main text, without
the branches that the host repeats in its articles. Such an element in a wrapper whose class names another role,
as in ``layout with-sidebar``, is main text if the page has no other and less text elsewhere. Copies of a page
count once in the tree, and so do equal branches of articles with the same heading.

* null or empty html, or a page without main text: an empty text
* null url: the page belongs to the tree of all pages without one
* repeated rows: each gets the same text; empty table: no rows
* all columns are kept; ``text`` replaces one of the same name
"""

from __future__ import annotations

import re
import zlib
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starcube.llm.storage import staged, table

LEAST_IMPORTANCE = 0.3
#: A node is judged by entropy if it comes in at least so many different pages of its host.
LEAST_PAGES = 5

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
CONTAINERS = {"article", "aside", "body", "div", "dl", "footer", "form", "header", "main", "nav", "ol", "section", "table", "ul"}
MAIN = {"article", "main"}
NEVER_MAIN = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript", "object", "script", "select",
    "style", "svg", "template", "textarea",
}
# Words in a class or id that name such a role; the second set only outside of an article.
NOISE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
NOISE_OUTSIDE = {"alert", "header", "masthead", "search", "topbar"}
# Articles in a wrapper of such a name are the readers' own.
COMMENTS = {"comment", "comments", "disqus", "respond"}
_WORD = re.compile(r"[a-z]+")
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Elements whose content isn't markup.
_RAW = {name: re.compile(rf"</{name}\b", re.I) for name in ("script", "style", "textarea", "title")}


class _Page:
    """Reads a page once: its main text, and what it shows at each node of the style tree."""

    def __init__(self, unimportant: frozenset[str] = frozenset(), nodes: bool = False):
        self.unimportant, self.nodes = unimportant, [] if nodes else None
        self.main: list[str] = []
        self.wrapped: list[str] = []
        self.rest: list[str] = []
        self.everything: list[str] = []
        self.has_main = False
        self.heading = ""
        # open elements: tag, node, state, child tags, where its text begins. States: main; wrapped, for main text in a
        # wrapper of another role; named, for the rest of such a wrapper; removed; None for all else
        self.open: list[tuple[str, str, str | None, list[str], int]] = [("", "", None, [], 0)]

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._text(" ")
        if tag in VOID:
            return
        if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and self.open[-1][0] == tag:
            self._close()
        _, above, state, children, _ = self.open[-1]
        if tag in INLINE and not attributes:
            self.open.append((tag, above, state, children, 0))
            return
        names = " ".join(a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes) if k.lower() in ("class", "id", "role")).lower()
        node = above
        if tag in CONTAINERS:
            children.append(tag)
            node = f"{above}/{tag}{'.' * bool(names)}{names}"
        if state != "removed":
            state = self._state(tag, names, state, node != above and node in self.unimportant)
        self.open.append((tag, node, state, [] if tag in CONTAINERS else children, len(self.everything)))

    def _state(self, tag: str, names: str, above: str | None, unimportant: bool) -> str | None:
        # a text's class can have any subject, such as "social-studies", so only a whole name tells its role
        words = set(_WORD.findall(names) if tag in CONTAINERS else names.split())
        within = above in ("main", "wrapped")
        if tag in NEVER_MAIN:
            return "removed"
        if tag not in ("html", "body") and (words & NOISE_NAMES or not within and tag not in MAIN and words & NOISE_OUTSIDE):
            return "removed" if within or tag in MAIN or words & COMMENTS else "named"
        if tag in MAIN:
            self.has_main |= above is None
            return above if within else "wrapped" if above == "named" else "main"
        return "removed" if unimportant else above

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._text(" ")
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                while len(self.open) > i:
                    self._close()
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def _text(self, data: str) -> None:
        state = self.open[-1][2]
        if self.nodes is not None:
            self.everything.append(data)
        elif state == "main":
            self.main.append(data)
        elif state == "wrapped":
            self.wrapped.append(data)
        elif state is None:
            self.rest.append(data)

    def _close(self) -> None:
        tag, node, state, children, begin = self.open.pop()
        if self.nodes is None or tag == "body" or tag not in CONTAINERS and tag != "h1":
            return
        text = " ".join("".join(self.everything[begin:]).split())
        within = state in ("main", "wrapped")
        if tag == "h1":
            self.heading = self.heading or text * within
        else:
            self.nodes.append((node, zlib.crc32(" ".join(children).encode()), zlib.crc32(text.encode()), within))

    def read(self, html: str) -> _Page:
        at = 0
        while tag := _TAG.search(html, at):
            if tag.start() > at:
                self._text(unescape(html[at : tag.start()]))
            at = tag.end()
            if name := (tag[2] or "").lower():
                if tag[1]:
                    self._end(name)
                    continue
                self._start(name, tag[3])
                if name in _RAW:
                    end = _RAW[name].search(html, at)
                    at = end.start() if end else len(html)
        self._text(unescape(html[at:]))
        while len(self.open) > 1:
            self._close()
        return self


def main_text(html: str | None, unimportant: frozenset[str] = frozenset()) -> str:
    page = _Page(unimportant).read(html or "")
    main, wrapped, rest = (" ".join("".join(part).split()) for part in (page.main, page.wrapped, page.rest))
    return main if page.has_main else max(rest, wrapped, key=len)


def _nodes(batches):
    for batch in batches:
        rows = set()
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            page = _Page(nodes=True).read(html or "")
            copy = zlib.crc32((html or "").encode())
            article = zlib.crc32(page.heading.encode()) if page.heading else copy
            rows.update((host, article if within else copy, node, look, text) for node, look, text, within in page.nodes)
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "page", "node", "look", "text"])


def style_tree(pages: DataFrame) -> DataFrame:
    """``host``, ``node``, ``pages`` and ``importance`` from a table of ``host`` and ``html``."""
    shown = pages.mapInArrow(_nodes, "host string, page long, node string, look long, text long").distinct()
    kinds = F.explode(F.array(F.struct(F.lit("look").alias("kind"), F.col("look").alias("value")), F.struct(F.lit("text").alias("kind"), F.col("text").alias("value"))))
    counted = shown.select("host", "node", kinds.alias("x")).groupBy("host", "node", "x").count()
    total, spread = F.sum("count"), F.sum(F.col("count") * F.log("count"))
    entropy = F.when(total > 1, (F.log(total) - spread / total) / F.log(total)).otherwise(1.0)
    each = counted.groupBy("host", "node", "x.kind").agg(total.alias("pages"), entropy.alias("entropy"))
    return each.groupBy("host", "node").agg(F.max("pages").alias("pages"), F.max("entropy").alias("importance"))


def extract(frame: DataFrame, html: str, host: Column) -> DataFrame:
    """The rows with ``text``, the main text of their html."""
    from pyspark.sql.pandas.types import to_arrow_schema

    known = frame.withColumn("_host", F.coalesce(host, F.lit("")))
    tree = style_tree(known.select(F.col("_host").alias("host"), F.col(html).alias("html")))
    low = tree.where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    removed = staged(low.groupBy(F.col("host").alias("_host")).agg(F.collect_set("node").alias("_removed")), "style_tree")
    schema = StructType([*(f for f in frame.schema if f.name != "text"), StructField("text", StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            texts = [main_text(page, frozenset(nodes or ())) for page, nodes in zip(batch.column(html).to_pylist(), batch.column("_removed").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in arrow.names[:-1]), pa.array(texts, pa.string())], schema=arrow)

    return known.join(removed, "_host", "left").mapInArrow(run, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, source_dir, "pages").select("page_id", "url", "html")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    return extract(pages, "html", host).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
