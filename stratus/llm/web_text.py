"""Main text of web pages by boosted trees over the nodes of the document tree.

Each node is described by its tag and attributes, its depth and siblings and
the density of text and links below it.  Trees say how likely a node holds
main text; a decoding over the whole page then settles contradictions: nothing
below a rejected node is kept, and the kept nodes are those whose evidence
is strongest together.

The trees learn from the pages themselves.  Their long paragraphs and their
other texts are laid out again in many kinds of pages, with menus, notices,
comments and so on around and within the main text, so where the main text is
is known.  Half of the new pages name their parts as pages in English often do;
the others have no telling names, so that pages in any language are learned too.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 600
LAYOUTS = 3  # new pages made from each of them
TREES, DEPTH = 12, 5
LONG_TEXT = 60  # characters of a paragraph that is taken for main text in training

BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
UNREAD = set("button datalist head iframe noscript object option script select style svg template textarea title".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Names that pages give to parts around the main text, and to the main text.
AROUND = set("ad ads advert advertisement aside banner bar breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus "
             "footer form header login menu modal nav navbar navigation newsletter notice pagination popup promo recommended related "
             "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split())
MAIN = set("article blog body content entry main page post story text".split())


class PageTree(HTMLParser):
    """The block elements of a page and the runs of text between them, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.around, self.main, self.keep = ["#page"], [-1], [0], [0], [False]
        self.parts: dict[int, list[str]] = {}  # text by node
        self.linked: dict[int, int] = {}
        self.open, self.run, self.unread, self.links = [0], None, [], 0
        self.feed(html)
        self.close()

    def add(self, tag: str, around: int = 0, main: int = 0, keep: bool = False) -> int:
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        self.around.append(around)
        self.main.append(main)
        self.keep.append(keep or self.keep[self.open[-1]])
        return len(self.tag) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread or tag in UNREAD:
            if tag in UNREAD and tag != "head":
                self.unread.append(tag)
        elif tag == "a":
            self.links += 1
        elif tag in EMPTY:
            self.handle_data(" ")
        elif tag in BLOCKS:
            if self.tag[self.open[-1]] == "p" or self.tag[self.open[-1]] in CLOSES.get(tag, ()):
                self.open.pop()
            names = set(re.findall("[a-z]+", " ".join(value.lower() for name, value in attrs if value and name in ("class", "id", "role"))) + [tag]) if attrs else {tag}
            self.open.append(self.add(tag, len(names & AROUND), len(names & MAIN), any(name == "data-main" for name, _ in attrs)))
            self.run = None

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            if tag in self.unread:
                while self.unread.pop() != tag:  # what was left open in it, such as options, ends too
                    pass
            elif tag in ("body", "html"):
                self.unread.pop()
        elif tag == "a":
            self.links = max(self.links - 1, 0)
        elif tag in BLOCKS:
            self.run = None
            for i in range(len(self.open) - 1, 0, -1):
                if self.tag[self.open[i]] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if self.unread:
            return
        if self.run is None:
            if not data.strip():
                return
            self.run = self.add("#text")
            self.parts[self.run] = []
        self.parts[self.run].append(data)
        if self.links:
            self.linked[self.run] = self.linked.get(self.run, 0) + len(data)

    def texts(self) -> dict[int, str]:
        return {node: " ".join("".join(parts).split()) for node, parts in self.parts.items()}

    def features(self, texts: dict[int, str]) -> np.ndarray:
        """One row for each node."""
        n, parent = len(self.tag), self.parent
        chars, links, stops, nodes, children = ([0] * n for _ in range(5))
        for node, text in texts.items():
            chars[node], links[node] = len(text), min(self.linked.get(node, 0), len(text))
            stops[node] = text.count(".") + text.count(",")
        depth, around, main, place = [0] * n, self.around[:], self.main[:], [0] * n
        for i in range(1, n):
            up = parent[i]
            depth[i], around[i], main[i] = depth[up] + 1, around[i] + around[up], main[i] + main[up]
            place[i] = children[up]
            children[up] += 1
        for i in range(n - 1, 0, -1):
            up = parent[i]
            chars[up] += chars[i]
            links[up] += links[i]
            stops[up] += stops[i]
            nodes[up] += nodes[i] + 1
        # Parts that repeat side by side and have parts themselves, such as comments, and how much text stands before a node.
        kinds: dict[tuple[int, str], int] = {}
        for i in range(1, n):
            if children[i] > 1:
                kinds[parent[i], self.tag[i]] = kinds.get((parent[i], self.tag[i]), 0) + 1
        alike, before, seen = [0] * n, [0] * n, 0
        for i in range(1, n):
            alike[i] = max(alike[parent[i]], kinds.get((parent[i], self.tag[i]), 0) if children[i] > 1 else 0)
            before[i] = seen
            seen += len(texts.get(i, ""))
        up = np.maximum(parent, 0)
        chars_, links_, stops_, nodes_, children_ = (np.array(x, np.float32) for x in (chars, links, stops, nodes, children))
        total = np.maximum(chars_, 1)
        kind = np.array([("p" == t) + 2 * (t[:1] == "h" and t[1:].isdigit()) + 3 * (t == "li") + 4 * (t == "#text") for t in self.tag])
        return np.stack([
            np.log1p(chars_), links_ / total, stops_ / total, np.log1p(chars_ / (nodes_ + 1)), np.log1p(nodes_), np.array(depth),
            np.array(self.around), np.array(around), np.array(self.main), np.array(main), kind, kind[up],
            np.array(place) / np.maximum(children_[up], 1), np.log1p(children_[up]), np.log1p(chars_[up]), links_[up] / total[up],
            np.log1p((chars_[up] - chars_) / np.maximum(children_[up] - 1, 1)), chars_ / max(total[0], 1),
            np.array(alike), np.array(before) / max(total[0], 1)], axis=1).astype(np.float32)

    def holds_main(self) -> np.ndarray:
        """Whether a node holds marked text; known in training pages only."""
        out = np.zeros(len(self.tag), bool)
        for i in range(len(self.tag) - 1, 0, -1):
            out[i] |= self.tag[i] == "#text" and self.keep[i]
            out[self.parent[i]] |= out[i]
        return out


def lay_out(page: PageTree, texts: dict[int, str], own: random.Random) -> str:
    """A new page with the long paragraphs of ``page`` as marked main text among its other texts."""
    long = [t for node, t in texts.items() if len(t) >= LONG_TEXT and page.linked.get(node, 0) < len(t) / 3 and not page.around[page.parent[node]]]
    other = [t for t in texts.values() if t not in long] or ["More"]
    if not long:
        return ""
    some = lambda: escape(" ".join(own.choice(other if own.random() < 0.6 else long)[:own.choice([20, 80, 300])].split(" ")))
    menu = lambda: "<ul>" + "".join(f'<li><a href="/">{some()[:30]}</a></li>' for _ in range(own.randint(2, 9))) + "</ul>"
    prose = lambda: own.choice(["<p>{}</p>", "<div>{}</div>", "{}"]).format(some())
    named = own.random() < 0.5
    name = lambda names: f' {own.choice(["class", "id"])}="{own.choice(names)}"' if named else ""
    part = lambda tag, names, inner: f"<{tag}>{inner}</{tag}>" if tag and own.random() < 0.5 else f"<div{name(names)}>{inner}</div>"
    remark = lambda: own.choice(["", f"<span>{some()[:15]}</span>", f"<h4>{some()[:15]}</h4>", f"<div>{some()[:15]}</div>"]) + "".join(f"<p>{some()}</p>" for _ in range(own.choice([1, 1, 2])))
    parts = {
        "nav": lambda: part("nav", ["menu", "main-nav", "navbar", "breadcrumbs"], menu()),
        "header": lambda: part("header", ["header", "site-header", "top-banner"], prose() + own.choice(["", menu()])),
        "footer": lambda: part("footer", ["footer", "site-footer"], prose() + own.choice(["", menu()])),
        "aside": lambda: part("aside", ["sidebar", "related", "widget", "recommended posts"], prose() + menu()),
        "notice": lambda: part("", ["cookie-notice", "notice", "consent banner", "newsletter"], prose()),
        "ad": lambda: part("", ["ad", "advert", "sponsored", "promo"], prose()),
        "form": lambda: part("form", ["search", "login-form", "subscribe"], f"<label>{some()[:20]}</label><input>"),
        "comments": lambda: part("", ["comments", "comment-list", "discussion", "replies"], own.choice(["", "<h3>{}</h3>"]).format(some()[:20]) + "".join(f"<div{name(['comment', 'reply'])}>{remark()}</div>" for _ in range(own.randint(1, 8)))),
    }
    pick = lambda n: "".join(parts[own.choice(list(parts))]() for _ in range(own.randint(0, n)))
    body, title = "", own.random() < 0.7
    for i, text in enumerate(long[:own.choice([1, 3, 10, 40])]):
        tag = "h1" if title and not i else own.choice(["p"] * 8 + ["li", "blockquote", "h2", "div"])
        shown = escape(text[:60] if tag[0] == "h" else text[:own.choice([6, 15, 30, 60, 200, 5000, 5000, 5000])])
        body += f"<{tag} data-main>{shown}</{tag}>" + (parts[own.choice(["ad", "aside", "notice", "form"])]() if own.random() < 0.08 else "")
    body += own.choice(["", "", parts["comments"]()])
    main = own.choice(["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", f"<div{name(['content', 'post entry'])}>{{}}</div>", "<div>{}</div>", "{}"])
    return f"<html><body>{parts['nav']()}{pick(3)}{main.format(body)}{pick(3)}{own.choice(['', parts['footer']()])}</body></html>"


@dataclass
class PageModel:
    """Boosted trees as arrays ``[tree, node]``; the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray  # -1 in leaves
    cut: np.ndarray
    value: np.ndarray

    def evidence(self, x: np.ndarray) -> np.ndarray:
        """Log-odds that each row is a node with main text."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                tested = feature[node]
                node = np.where(tested < 0, node, 2 * node + 1 + (x[rows, tested] > cut[node]))
            total += value[node]
        return 2 * total

    def extract(self, pages: list[str | None]) -> list[str]:
        trees = [PageTree(html or "") for html in pages]
        texts = [tree.texts() for tree in trees]
        features = [tree.features(text) for tree, text in zip(trees, texts)]
        evidence = self.evidence(np.concatenate(features)) if features else np.zeros(0)
        out, at = [], 0
        for tree, text in zip(trees, texts):
            kept = consistent(tree.parent, evidence[at:at + len(tree.parent)].tolist())
            at += len(tree.parent)
            out.append("\n".join(t for node, t in text.items() if kept[node] and t))
        return out

    def column(self, html: Column | str) -> Column:
        """Main text of a column of HTML: blocks in page order, one to a line; empty if there is none."""
        model = self

        def run(pages: pa.Array) -> pa.Array:
            step = 256  # pages whose trees are held at once
            return pa.array([text for at in range(0, len(pages), step) for text in model.extract(pages.slice(at, step).to_pylist())], pa.string())

        run.__annotations__ = {"pages": pa.Array, "return": pa.Array}
        return F.arrow_udf(run, "string")(html)


def consistent(parent: list[int], evidence: list[float]) -> list[bool]:
    """The nodes to keep: no node without its parent, and the greatest sum of evidence."""
    gain = evidence[:]
    for i in range(len(parent) - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    kept = [gain[0] > 0]
    for i in range(1, len(parent)):
        kept.append(kept[parent[i]] and gain[i] > 0)
    return kept


def fit_pages(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> PageModel:
    """Learn from new layouts of at most ``TRAINING_PAGES`` pages; without pages that hold prose nothing is extracted."""
    chosen = pages.select(F.col(id_column).alias("id")).dropna().distinct().orderBy(F.xxhash64("id"), "id").limit(TRAINING_PAGES)
    sample = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html")).join(F.broadcast(chosen), "id")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_id, html in zip(batch.column("id").to_pylist(), batch.column("html").to_pylist()):
                page, own = PageTree(html or ""), random.Random(str(page_id))
                texts = page.texts()
                for _ in range(LAYOUTS):
                    made = PageTree(lay_out(page, texts, own))
                    x, y = made.features(made.texts()), made.holds_main()
                    if y.any():
                        yield pa.RecordBatch.from_arrays([pa.array(x.astype(float).tolist()), pa.array(y.astype(float))], names=["x", "label"])

    rows = sample.mapInArrow(examples, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label").coalesce(4).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return PageModel(np.full((1, 1), -1), np.zeros((1, 1)), np.full((1, 1), -1.0))
        fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows)
    finally:
        rows.unpersist()
    shape = (TREES, 2 ** (DEPTH + 1) - 1)
    model = PageModel(np.full(shape, -1), np.zeros(shape), np.zeros(shape))
    for tree, (one, weight) in enumerate(zip(fitted.trees, fitted.treeWeights)):
        open_nodes = [(0, one._java_obj.rootNode())]
        while open_nodes:
            at, node = open_nodes.pop()
            if node.subtreeDepth():
                model.feature[tree, at], model.cut[tree, at] = node.split().featureIndex(), node.split().threshold()
                open_nodes += [(2 * at + 1, node.leftChild()), (2 * at + 2, node.rightChild())]
            else:
                model.value[tree, at] = weight * node.prediction()
    return model
