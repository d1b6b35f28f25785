"""The main text of web pages.

A page's block elements form a tree. Gradient-boosted trees say of each how
likely it belongs to the article, from its tag and attributes, its text and links,
and its place among its ancestors and siblings. A block can only stay if all around it
stay, so the best choice for the whole page is made from the leaves up.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What is never shown: comments, declarations, and elements with their content.
HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|head|template|noscript|svg|iframe|select|textarea)\b.*?(?:</\1\s*>|$)|<[!?][^>]*>", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
TOKEN = re.compile("[a-z]+")

#: Elements that begin a block of their own, by what they are for.
KINDS = {
    "content": ["article", "main"],
    "text": ["p", "pre", "blockquote", "figure", "figcaption", "dd", "dt", "dl", "address", "details", "summary"],
    "heading": ["h1", "h2", "h3", "h4", "h5", "h6", "hgroup"],
    "list": ["ul", "ol", "li"],
    "table": ["table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"],
    "box": ["div", "section", "body", "html", "center", "hr"],
    "around": ["nav", "header", "footer", "aside", "menu", "dialog"],
    "input": ["form", "fieldset", "button", "label", "legend"],
}
KIND_OF = {tag: kind for kind, tags in KINDS.items() for tag in tags}
#: A new element of these ends an open one of the same tag.
ENDS_ITSELF = {"p", "li", "dd", "dt", "tr", "td", "th"}

#: Words that sites use in classes, ids and roles.
CONTENT_NAMES = ["article", "content", "entry", "story", "post", "body", "text", "main", "prose"]
OTHER_NAMES = [
    "ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo", "nav", "navigation", "menu", "breadcrumb",
    "breadcrumbs", "header", "masthead", "footer", "copyright", "sidebar", "aside", "widget", "related", "recommended", "notice",
    "cookie", "cookies", "consent", "alert", "popup", "modal", "form", "search", "login", "signup", "subscribe", "newsletter",
    "comment", "comments", "discussion", "reply", "respond", "share", "social", "tags", "pagination",
]

FEATURES = (
    *KINDS, "says_content", "says_other", "within_content", "within_other", "letters", "own_letters", "link_share", "density",
    "words_in_block", "depth", "siblings", "place",
)


@dataclass
class Block:
    tag: str
    parent: int
    depth: int
    names: set[str]
    own: int = 0  # characters of text directly in it
    linked: int = 0
    pieces: int = 0
    children: list[int] = field(default_factory=list)


def parse(html: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The page's blocks, parents first, and its pieces of text in page order, each with its block."""
    blocks = [Block("html", -1, 0, set())]
    texts: list[tuple[int, str]] = []
    run: list[str] = []
    at, links = 0, 0

    def close_run() -> None:
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            texts.append((at, text))
            blocks[at].own += len(text)
            blocks[at].pieces += 1

    html = HIDDEN.sub(lambda m: "" if m[0].startswith("<!--") else " ", html)  # a comment may stand inside a word
    end = 0
    for tag in TAG.finditer(html):
        piece = html[end : tag.start()]
        end = tag.end()
        run.append(piece)
        if links:
            blocks[at].linked += len(piece)
        name = tag[2].lower()
        if name == "a":
            links = 0 if tag[1] else 1
        if name in ("br", "img", "input"):
            run.append(" ")
        if name not in KIND_OF:
            continue
        close_run()
        links = 0
        if tag[1] or name in ENDS_ITSELF:  # leave the open element of that tag, if there is one
            upper = at
            while upper > 0 and blocks[upper].tag != name and (tag[1] or KIND_OF[blocks[upper].tag] in ("text", "heading")):
                upper = blocks[upper].parent
            if upper > 0 and blocks[upper].tag == name:
                at = blocks[upper].parent
        elif blocks[at].tag == "p":
            at = blocks[at].parent
        if not tag[1] and name != "hr":
            names = {t for m in NAMED.finditer(tag[3]) for t in TOKEN.findall((m[1] or m[2] or m[3] or "").lower())} if tag[3] else set()
            blocks[at].children.append(len(blocks))
            blocks.append(Block(name, at, blocks[at].depth + 1, names))
            at = len(blocks) - 1
    run.append(html[end:])
    close_run()
    return blocks, texts


def describe(blocks: list[Block]) -> np.ndarray:
    """A row of ``FEATURES`` for each block."""
    n = len(blocks)
    letters, linked, below = [b.own for b in blocks], [b.linked for b in blocks], [1] * n
    for k in range(n - 1, 0, -1):
        up = blocks[k].parent
        letters[up] += letters[k]
        linked[up] += linked[k]
        below[up] += below[k]
    kinds, content, other = list(KINDS), set(CONTENT_NAMES), set(OTHER_NAMES)
    within, rows = [(0, 0)] * n, []
    for k, block in enumerate(blocks):
        kind = KIND_OF[block.tag]
        says = bool(block.names & content), bool(block.names & other)
        up = within[block.parent] if k else (0, 0)
        within[k] = up[0] or says[0] or kind == "content", up[1] or says[1] or kind in ("around", "input")
        brothers = blocks[block.parent].children if k else [0]
        rows.append([
            *(kind == x for x in kinds), *says, *up, np.log1p(letters[k]), np.log1p(block.own), linked[k] / max(1, letters[k]),
            np.log1p(letters[k] / below[k]), np.log1p(block.own / max(1, block.pieces)), block.depth, np.log1p(len(brothers)),
            0.0 if len(brothers) == 1 else (k - brothers[0]) / max(1, brothers[-1] - brothers[0]),
        ])
    return np.array(rows, float)


class BoostedTrees:
    """Gradient boosting of small regression trees for a yes-or-no label."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 3, rate: float = 0.3, n_bins: int = 24):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in rows.T]
        self.depth, self.trees = depth, []
        bins, odds = self.bins(rows), np.zeros(len(rows))
        for _ in range(n_trees):
            p = 1 / (1 + np.exp(-odds))
            tree = self.grow(bins, labels - p, p * (1 - p), rate)
            self.trees.append(tree)
            odds += self.values(tree, bins)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(self.edges, rows.T)])

    def grow(self, bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature and bin to cut at for each inner node of a full tree, and the leaves' values."""
        inner = 2**self.depth - 1
        feature, cut, node = np.zeros(inner, int), np.full(inner, 1 << 30), np.zeros(len(bins), int)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            best = 1e-9
            s_all, w_all = slope[here].sum(), weight[here].sum()
            for f, edges in enumerate(self.edges):
                s = np.bincount(bins[here, f], slope[here], len(edges) + 1).cumsum()[:-1]
                w = np.bincount(bins[here, f], weight[here], len(edges) + 1).cumsum()[:-1]
                gain = s**2 / (w + 1) + (s_all - s) ** 2 / (w_all - w + 1) - s_all**2 / (w_all + 1)
                if len(gain) and gain.max() > best:
                    best, feature[k], cut[k] = gain.max(), f, gain.argmax()
            node[here] = 2 * k + 1 + (bins[here, feature[k]] > cut[k])
        leaves = [np.bincount(node - inner, x, inner + 1) for x in (slope, weight)]
        return feature, cut, rate * leaves[0] / (leaves[1] + 1)

    def values(self, tree: tuple, bins: np.ndarray) -> np.ndarray:
        feature, cut, leaves = tree
        node, every = np.zeros(len(bins), int), np.arange(len(bins))
        for _ in range(self.depth):
            node = 2 * node + 1 + (bins[every, feature[node]] > cut[node])
        return leaves[node - len(feature)]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        return np.sum([self.values(tree, bins) for tree in self.trees], axis=0)


def chosen(blocks: list[Block], odds: np.ndarray) -> list[bool]:
    """The blocks that stay: the choice of most summed log odds in which none stays without its parent."""
    best = [float(o) * (1 + b.pieces) for b, o in zip(blocks, odds)]
    for k in range(len(blocks) - 1, 0, -1):
        best[blocks[k].parent] += max(0.0, best[k])
    stays = [best[0] > 0]
    for k in range(1, len(blocks)):
        stays.append(best[k] > 0 and stays[blocks[k].parent])
    return stays


def example_page(draw: random.Random) -> tuple[str, set[str]]:
    """A made-up page to learn from, and the texts of its article."""
    serial, article = iter(range(10**6)), set()

    def text(low: int, high: int, mine: bool = False) -> str:
        words = " ".join("".join(draw.choices("aeionrstl", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high)))
        words = f"{words} {next(serial)}."
        if mine:
            article.add(words)
        return words

    def named(names: list[str]) -> str:
        return f' {draw.choice(["class", "id"])}="{draw.choice(["", "site-", "x "])}{draw.choice(names)}"'

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{text(1, 3)}</a></li>' for _ in range(n)) + "</ul>"

    def around() -> str:
        body = draw.choice([links(draw.randint(2, 8)), text(2, 30), f"<p>{text(5, 60)}</p>" * draw.randint(1, 3), f"<h3>{text(1, 4)}</h3>{links(3)}"])
        if draw.random() < 0.5:
            tag = draw.choice(KINDS["around"] + ["form"])
            return f"<{tag}{named(OTHER_NAMES) if draw.random() < 0.3 else ''}>{body}</{tag}>"
        tag = draw.choice(["div", "section"])
        return f"<{tag}{named(OTHER_NAMES)}>{body}</{tag}>"

    parts = [f"<h1>{text(2, 9, True)}</h1>"] if draw.random() < 0.8 else []
    for _ in range(draw.randint(1, 12)):
        shape = draw.random()
        if shape < 0.75:
            parts.append(f"<p>{text(1, 120, True)}</p>")
        elif shape < 0.85:
            parts.append(f"<h2>{text(1, 6, True)}</h2>")
        elif shape < 0.92:
            parts.append("<ul>" + "".join(f"<li>{text(1, 15, True)}</li>" for _ in range(draw.randint(1, 5))) + "</ul>")
        else:
            parts.append(around())
    tag = draw.choice(["article", "main", "div", "div", "section"])
    name = named(CONTENT_NAMES) if tag in ("div", "section") and draw.random() < 0.9 or draw.random() < 0.2 else ""
    page = [around() for _ in range(draw.randint(0, 4))] + [f"<{tag}{name}>{''.join(parts)}</{tag}>"] + [around() for _ in range(draw.randint(0, 4))]
    inside = "".join(page)
    return f"<html><body>{f'<div>{inside}</div>' if draw.random() < 0.3 else inside}</body></html>", article


def learn_blocks(n_pages: int = 500, seed: int = 11) -> BoostedTrees:
    """Train on made-up pages; a block belongs to the article if most of its text does."""
    draw, rows, labels = random.Random(seed), [], []
    for _ in range(n_pages):
        html, article = example_page(draw)
        blocks, texts = parse(html)
        mine, total = [0] * len(blocks), [0] * len(blocks)
        for at, text in texts:
            while at >= 0:
                mine[at] += len(text) * (text in article)
                total[at] += len(text)
                at = blocks[at].parent
        rows.append(describe(blocks))
        labels += [2 * m > t for m, t in zip(mine, total)]
    return BoostedTrees(np.concatenate(rows), np.array(labels, float))


def main_text(html: Column, model: BoostedTrees, pages_at_once: int = 200) -> Column:
    """The article's blocks, one to a line; empty for null, empty and text-free pages."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for start in range(0, len(batch), pages_at_once):
                pages = [parse(x or "") for x in batch.slice(start, pages_at_once).to_pylist()]
                odds = model.log_odds(np.concatenate([describe(blocks) for blocks, _ in pages]))
                at = 0
                for blocks, texts in pages:
                    stays = chosen(blocks, odds[at : at + len(blocks)])
                    found.append("\n".join([text for k, text in texts if stays[k]]))
                    at += len(blocks)
            yield pa.array(found, pa.string())

    return extract(html)
