"""Main-text extraction from HTML with a tree-structured graphical model.

Elements and text blocks of a page are the nodes of a tree; each is content
or not.  Every node has a potential from its own features, every edge one from
the states of parent and child.  Sum-product messages, once upward and once
downward, give each block's exact probability of being content.  The weights
are trained by maximum likelihood on labelled pages.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?][^>]*+>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[a-z]+")
# Elements that run within a line of text; all others end the block before them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when another of their kind begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
# What authors call the parts around an article.
ASIDE_TAGS = frozenset("nav footer header aside form button select menu dialog head".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus disclaimer footer header masthead menu nav navbar navigation newsletter notice "
                        "popup promo related reply respond share sharing sidebar social sponsor sponsored subscribe "
                        "toolbar widget".split())
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_NAMES = frozenset("article articlebody body content entry main post story text".split())


@dataclass
class Node:
    """An element, or with ``text`` a text block; ``parent`` is its place in the page's list."""

    parent: int
    features: tuple[str, ...]
    text: str | None = None
    label: bool = False


@dataclass
class TreeModel:
    """Log-potentials: per feature for the content state, per pair of parent and child states."""

    weights: dict[str, float] = field(default_factory=dict)
    edges: list[list[float]] = field(default_factory=lambda: [[1.0, -1.0], [-0.5, 1.0]])


def parse(page: str) -> list[Node]:
    """The tree of a page as a list in page order, parents first; node 0 is the root."""
    nodes, stack = [Node(-1, ("root",))], [("", 0)]
    held: list[str] = []
    linked = links = at = 0

    def close_block() -> None:
        nonlocal held, linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            nodes.append(Node(stack[-1][1], _block_features(text, linked), text))
        held, linked = [], 0

    for found in MARKUP.finditer(page):
        piece = page[at:found.start()]
        at = found.end()
        if piece:
            held.append(piece)
            linked += len(piece) if links else 0
        closing, tag = found[2], found[3]
        if tag is None:
            if found[1] and found[1].lower() != "textarea":
                held.append(" ")
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                held.append(" ")
            continue
        close_block()
        links = 0
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in VOID:
            if tag in SELF_CLOSING and stack[-1][0] == tag:
                stack.pop()
            nodes.append(Node(stack[-1][1], _element_features(tag, found[4] or "")))
            if not (found[4] or "").endswith("/"):
                stack.append((tag, len(nodes) - 1))
    held.append(page[at:])
    close_block()
    return nodes


def _element_features(tag: str, attributes: str) -> tuple[str, ...]:
    names = {part for found in NAMES.finditer(attributes) for part in NAME_PART.findall(found[found.lastindex].lower())} \
        if "=" in attributes else ()
    found = [f"tag {tag}"]
    if tag in ASIDE_TAGS or not ASIDE_NAMES.isdisjoint(names):
        found.append("aside")
    elif tag in ARTICLE_TAGS or not ARTICLE_NAMES.isdisjoint(names):
        found.append("article")
    return tuple(found)


def _block_features(text: str, linked: int) -> tuple[str, ...]:
    size = min(len(text).bit_length(), 10)
    return ("block", f"size {size}", f"links {min(4, round(4 * linked / len(text)))}",
            "sentence" if text[-1] in ".!?…:;\"”»" else "no sentence")


def marginals(nodes: list[Node], model: TreeModel) -> tuple[list[float], list[tuple[float, float, float, float]]]:
    """Each node's probability of being content, and each edge's joint probabilities of parent and child.

    Messages go from the blocks up to the root and back down; both are kept as log-odds-free pairs that sum to one.
    """
    weights = model.weights
    factor = [[math.exp(x) for x in row] for row in model.edges]
    (e00, e01), (e10, e11) = factor
    content = []
    for node in nodes:
        score = sum([weights.get(f, 0.0) for f in node.features])
        content.append(1 / (1 + math.exp(-score)) if -60 < score < 60 else float(score > 0) * (1 - 2e-26) + 1e-26)
    own = [(1 - p, p) for p in content]
    belief = list(own)
    upward = [(1.0, 1.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        b0, b1 = belief[i]
        m0, m1 = e00 * b0 + e01 * b1, e10 * b0 + e11 * b1
        total = m0 + m1
        upward[i] = m0, m1 = m0 / total, m1 / total
        p0, p1 = belief[nodes[i].parent]
        p0, p1 = p0 * m0, p1 * m1
        belief[nodes[i].parent] = (p0 / (p0 + p1), p1 / (p0 + p1))
    joint = [(0.0, 0.0, 0.0, 0.0)] * len(nodes)
    for i in range(1, len(nodes)):
        p0, p1 = belief[nodes[i].parent]
        m0, m1 = upward[i]
        p0, p1 = p0 / max(m0, 1e-300), p1 / max(m1, 1e-300)
        b0, b1 = belief[i]
        j00, j01, j10, j11 = p0 * e00 * b0, p0 * e01 * b1, p1 * e10 * b0, p1 * e11 * b1
        total = j00 + j01 + j10 + j11
        joint[i] = (j00 / total, j01 / total, j10 / total, j11 / total)
        belief[i] = ((j00 + j10) / total, (j01 + j11) / total)
    return [b for _, b in belief], joint


def label_by_markup(nodes: list[Node]) -> bool:
    """Label a page whose author marked the article up; false if the author did not.

    Content is what stands within the article element and in none of the parts around it.
    """
    marked = False
    for node in nodes[1:]:
        above = nodes[node.parent]
        inside = above.label or "tag article" in node.features or "tag main" in node.features
        node.label = inside and "aside" not in node.features
        marked = marked or node.label and node.text is not None
        if "aside" in above.features or "aside below" in above.features:
            node.label = False
            if node.text is None:
                node.features = (*node.features, "aside below")
    for node in nodes:
        node.features = tuple(f for f in node.features if f != "aside below")
    return marked


def fit(pages: list[list[Node]], epochs: int = 12, rate: float = 0.1, seed: int = 5) -> TreeModel:
    """Maximum likelihood on labelled trees, one page at a time.

    Parts named as standing around an article, and as the article itself, start
    with weights of that sign, which labelled pages then move.  In every other
    page the article's element loses its name, so that the model also learns
    from sizes, links and neighbours.
    """
    model = TreeModel({"aside": -6.0, "article": 1.0})
    rng = random.Random(seed)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for nodes in rng.sample(pages, len(pages)):
            plain = rng.random() < 0.5
            seen = [Node(n.parent, tuple(f for f in n.features if not (plain and f in ("article", "tag article", "tag main"))),
                         n.text, n.label) for n in nodes]
            likely, joint = marginals(seen, model)
            gradient: dict[str, float] = defaultdict(float)
            for node, p in zip(seen, likely):
                for f in node.features:
                    gradient[f] += node.label - p
            for f, g in gradient.items():
                model.weights[f] = model.weights.get(f, 0.0) * 0.9999 + step * max(-2.0, min(2.0, g))
            for node, odds in zip(seen[1:], joint[1:]):
                for k, p in enumerate(odds):
                    true = 2 * seen[node.parent].label + node.label == k
                    model.edges[k // 2][k % 2] += step * (true - p) / len(seen)
    return model


def train(pages: DataFrame, html_col: str = "html", sample_pages: int = 300) -> TreeModel:
    """Fit the model on up to ``sample_pages`` pages, picked by a hash, whose authors marked up the article.

    The bound holds for the fit alone.  Without any such page the starting weights remain.
    Only hashes are ranked, so no task sends pages that are not picked; copies of a page count once.
    """
    page = F.col(html_col)
    marked = (pages.select(page.alias("page"), F.xxhash64(page).alias("mark"))
              .where(page.rlike("(?i)<(article|main)[ >]") & (F.length(page) < 1 << 16)))
    picked = [r["mark"] for r in marked.select("mark").distinct().orderBy("mark").limit(sample_pages).collect()]
    sample = marked.where(F.col("mark").isin(picked)).groupBy("mark").agg(F.min("page").alias("page")).orderBy("mark")
    trees = [parse(r["page"]) for r in sample.collect()]
    return fit([t for t in trees if label_by_markup(t)])


def main_text(page: str, model: TreeModel) -> str:
    """Content blocks of a page, in page order, with an empty line between them."""
    nodes = parse(page)
    likely = marginals(nodes, model)[0]
    return "\n\n".join(n.text for n, p in zip(nodes, likely) if n.text is not None and p > 0.5)


def extract(pages: DataFrame, model: TreeModel, html_col: str = "html") -> DataFrame:
    """``row`` (a struct of all columns but the page itself) and ``text`` of every page.

    Null and empty pages, and pages without content, have an empty text.  One row per input row.
    """
    rows = pages.select(F.struct(*[c for c in pages.columns if c != html_col]).alias("row"), F.col(html_col).alias("page"))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [main_text(page or "", shared.value) for page in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    return rows.mapInArrow(extracted, rows.select("row", F.lit("").alias("text")).schema)
