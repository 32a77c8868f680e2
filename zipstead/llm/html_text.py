"""The main text of web pages, by a graphical model over the page's tree.

Each block element is main text or furniture.  Its own features (tag, class
names, share of linked text) speak for one or the other, and a potential
between parent and child makes neighbours in the tree agree.  Sum-product
messages, first from the leaves up and then from the root down, give each
element's exact probability in time linear in the page.  All numbers are
learned from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipstead.llm.labelled_pages import PAGES

#: Elements whose content is never shown as text.
HIDDEN = "script|style|head|title|template|noscript|svg|iframe|textarea|select|object|math"
#: Elements that stand in a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link q"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag closes open elements of these kinds, up to the given container.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
}
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b{_ATTRIBUTES}>.*?(?:</(?P=hidden)\s*>|\Z)|<[!?][^>]*>"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>{_ATTRIBUTES})>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Page:
    """Block elements in page order, and the runs of text between their tags."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["page"])
    rest: list[str] = field(default_factory=lambda: [""])
    linked: list[int] = field(default_factory=lambda: [0])
    letters: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """The tree of block elements; missing and stray closing tags are forgiven."""
    page = Page()
    open_, parts, at, links = 0, [], 0, 0

    def flush() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                page.blocks.append((open_, text))
                page.letters[open_] += len(text)
            parts.clear()

    def add(text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                page.linked[open_] += len(text.strip())

    def close(names: set[str], until: set[str]) -> None:
        nonlocal open_
        node = open_
        while node > 0 and page.tag[node] not in names:
            if page.tag[node] in until:
                return
            node = page.parent[node]
        if node > 0:
            open_ = page.parent[node]

    for token in _TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if token["close"] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        links = 0
        if token["close"]:
            close({tag}, set())
        elif tag not in VOID:
            close({"p"}, {"td", "th", "button", "table"})
            if tag in CLOSES:
                close(*CLOSES[tag])
            page.parent.append(open_)
            page.tag.append(tag)
            page.rest.append(token["rest"])
            page.linked.append(0)
            page.letters.append(0)
            open_ = len(page.parent) - 1
    add(html[at:])
    flush()
    return page


@lru_cache(100_000)
def _traits(parent: str, tag: str, rest: str) -> tuple[str, ...]:
    names = _NAMES.findall(rest)
    return (f"<{tag}>", f"<{parent}><{tag}>", *sorted({w for name in names for w in _WORD.findall("".join(name).lower())}))


def features(page: Page, node: int) -> tuple[str, ...]:
    """What speaks for or against an element on its own."""
    rest = page.rest[node]
    own = _traits(page.tag[page.parent[node]], page.tag[node], rest if "=" in rest else "")
    if page.letters[node]:
        return (*own, "links" if 2 * page.linked[node] > page.letters[node] else "prose")
    return own


@dataclass(frozen=True)
class Model:
    """Log-odds of main text for each feature; odds that a child is main text under either kind of parent."""

    feature: dict[str, float]
    under_main: float
    under_other: float


def train(pages: tuple[str, ...] = PAGES, smoothing: float = 0.03) -> Model:
    """Potentials from the counts in labelled pages."""
    seen = {True: Counter(), False: Counter()}
    nodes: Counter = Counter()
    pairs: Counter = Counter()
    for html in pages:
        page = parse(html)
        labels = [False]
        for node in range(1, len(page.parent)):
            rest, above = page.rest[node], labels[page.parent[node]]
            label = "data-main" in rest or (above and "data-other" not in rest)
            labels.append(label)
            page.rest[node] = rest.replace("data-main", "").replace("data-other", "")
            seen[label].update(features(page, node))
            nodes[label] += 1
            pairs[above, label] += 1
    share = lambda f, label: (seen[label][f] + smoothing) / (nodes[label] + 2 * smoothing)
    odds = lambda above: (pairs[above, True] + smoothing) / (pairs[above, False] + smoothing)
    return Model({f: log(share(f, True) / share(f, False)) for f in {*seen[True], *seen[False]}}, odds(True), odds(False))


def _bounded(x: float) -> float:
    return min(max(x, -40.0), 40.0)


def marginals(page: Page, model: Model) -> list[float]:
    """Log-odds that each element is main text, given the whole page.

    Children come after their parents, so one pass backwards sends all messages
    up and one forwards sends them down.
    """
    a, b = model.under_main, model.under_other
    main_main, main_other, other_main, other_other = a / (1 + a), 1 / (1 + a), b / (1 + b), 1 / (1 + b)
    n = len(page.parent)
    weight = model.feature
    belief = [sum(weight.get(f, 0.0) for f in features(page, i)) for i in range(n)]
    up = [0.0] * n
    for i in range(n - 1, 0, -1):
        e = exp(_bounded(belief[i]))
        up[i] = log((main_main * e + main_other) / (other_main * e + other_other))
        belief[page.parent[i]] += up[i]
    belief[0] = -40.0  # what stands outside all elements is furniture unless its own block says otherwise
    for i in range(1, n):
        e = exp(_bounded(belief[page.parent[i]] - up[i]))
        belief[i] += log((main_main * e + other_main) / (main_other * e + other_other))
    return belief


def main_text(html: str | None, model: Model) -> str:
    """The main text's blocks, one per line."""
    page = parse(html or "")
    if len(page.parent) == 1:
        return "\n".join(text for _, text in page.blocks)
    belief = marginals(page, model)
    return "\n".join(text for node, text in page.blocks if belief[node] > 0)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text", model: Model | None = None) -> DataFrame:
    """``pages`` with the main text in the string column ``into``.

    White space in a block becomes one space, character references are decoded,
    and blocks are joined by line breaks in page order.  A null or empty page
    has an empty text; one without any block element is text as it stands.
    Pages are read whole and one by one.  A column named ``into`` is replaced.
    """
    model = model or train()
    rest = pages.drop(into) if into != html else pages
    at = rest.columns.index(html)
    schema = rest.select("*", F.lit("").alias("_text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(v.as_py(), model) for v in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "_text"])

    found = rest.mapInArrow(run, schema)
    return found.select(*[F.col(f"`{c}`") for c in rest.columns if c != into], F.col("_text").alias(into))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
