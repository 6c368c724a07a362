"""The main text of web pages, without what surrounds it.

Boosted trees tell from an element's shape, names, place and neighbours how
likely its text belongs to the article.  Single elements may contradict each
other, so a page is decoded as a whole: on the way from the page down to a text
one enters the article at most once and leaves it at most once, and each change
has a price.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.dom import Page
from podium.llm.frames import map_batches, one_by_one, whole_text
from podium.llm.layouts import MARK, Layout

# Made-up pages that the trees learn from.
LEARNT_PAGES = 1600
TREES = 20
DEPTH = 5
# Largest gain of one element, in log odds.
LIMIT = 6.0
# Prices, in units of log odds, of entering and leaving the article.
ENTER, LEAVE = 3.0, 2.0


@dataclass
class TextModel:
    """Log odds of tags and names, and boosted trees as arrays.

    Each tree is (feature, threshold, left, right, value) by node; leaves lead to
    themselves.
    """

    weights: dict[str, float]
    trees: list[tuple[np.ndarray, ...]]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """How much more likely each element belongs to the main text than not, as a logarithm."""
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(features), np.int64)
            for _ in range(DEPTH):
                at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
            total += value[at]
        return 2 * total


def page_features(page: Page, weights: dict[str, float]) -> np.ndarray:
    """One row of features per element."""
    size = len(page.tag)
    parent, end = np.array(page.parent), np.array(page.end)
    chars, linked, stops = np.zeros(size), np.zeros(size), np.zeros(size)
    for element, text, link in page.texts:
        if element < 0:
            continue
        length = len(text.strip())
        chars[element] += length
        linked[element] += length * link
        stops[element] += text.count(". ") + text.endswith(".")
    own_tag = np.array([weights.get(f"<{tag}>", 0.0) for tag in page.tag])
    own_name = np.array([sum(weights.get(name, 0.0) for name in names) for names in page.names])
    lowest, highest = (own_tag + own_name).tolist(), (own_tag + own_name).tolist()
    for i, above in enumerate(page.parent):
        if i:
            lowest[i], highest[i] = min(lowest[i], lowest[above]), max(highest[i], highest[above])
    sums = lambda values: (total := np.concatenate([[0.0], np.cumsum(values)]))[end] - total[:size]
    prose = np.isin(page.tag, ("p", "blockquote", "pre"))
    heading = np.isin(page.tag, ("h1", "h2", "h3", "h4"))
    start = np.cumsum(chars) - chars
    text, links, marks, inside = sums(chars), sums(linked), sums(stops), end - np.arange(size)
    above = np.maximum(parent, 0)
    whole = max(text[0], 1.0)
    siblings = np.bincount(above[1:], minlength=size)
    order = np.arange(size) - above
    rest_text, rest_links = text[above] - text, links[above] - links
    share = lambda part, total: part / np.maximum(total, 1.0)
    return np.stack(
        [
            own_tag, own_name, np.array(lowest), np.array(highest), np.array(page.depth, float),
            start / whole, text / whole, np.log1p(text), share(links, text), text / inside,
            share(marks * 100, text), share(sums(chars * prose), text), sums(heading * 1.0), siblings[above].astype(float),
            share(order, inside[above]), share(text, text[above]), share(rest_links, rest_text),
            rest_text / np.maximum(inside[above] - inside, 1), share(links[above], text[above]), np.log1p(chars),
        ],
        axis=1,
    )


def main_marks(page: Page) -> np.ndarray:
    """Whether each element of a made-up page belongs to the main text."""
    marks = []
    for i, mark in enumerate(page.marks):
        marks.append(mark == "1" if mark else i > 0 and marks[page.parent[i]])
    return np.array(marks)


def name_weights(pages: list[Page]) -> dict[str, float]:
    """Log odds that an element with a tag or name belongs to the main text, against all elements.

    Elements that every page has say nothing about what lies in them.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        for tag, names, main in zip(page.tag, page.names, main_marks(page)):
            (inside if main else outside).update([f"<{tag}>", *names])
    usual = math.log(sum(inside.values()) / sum(outside.values()))
    keys = {key for key, n in (inside + outside).items() if n >= 5} - {"<page>", "<html>", "<head>", "<body>"}
    return {key: math.log((inside[key] + 1) / (outside[key] + 1)) - usual for key in keys}


def fit_main_text(spark: SparkSession, pages: int = LEARNT_PAGES) -> TextModel:
    """Learn from ``pages`` made-up pages, whatever the size of the corpus."""
    learnt = [Page(Layout(seed).html(), MARK) for seed in range(pages)]
    weights = name_weights(learnt)
    features = np.concatenate([page_features(page, weights) for page in learnt])
    labels = np.concatenate([main_marks(page) for page in learnt])
    offsets = np.arange(0, features.size + 1, features.shape[1], dtype=np.int32)
    listed = pa.ListArray.from_arrays(offsets, features.reshape(-1))
    table = spark.createDataFrame(pa.table({"label": labels.astype(float), "listed": listed})).coalesce(4)
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.5, seed=1).fit(
        table.select("label", array_to_vector("listed").alias("features"))
    )
    return TextModel(weights, [tree_arrays(t, w) for t, w in zip(fitted.trees, fitted.treeWeights)])


def tree_arrays(tree, weight: float) -> tuple[np.ndarray, ...]:
    """A fitted tree's nodes as arrays."""
    nodes = []

    def add(node):
        at = len(nodes)
        nodes.append([0, math.inf, at, at, node.prediction() * weight])
        if node.subtreeDepth():
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            nodes[at][2], nodes[at][3] = add(node.leftChild()), add(node.rightChild())
        return at

    add(tree._call_java("rootNode"))
    feature, threshold, left, right, value = zip(*nodes)
    return np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(value)


def in_article(parent: list[int], gains: list[float]) -> list[bool]:
    """The best consistent choice of elements whose own text is main text.

    An element lies before the article, in it, or in something within it that
    does not belong.  From an element to those inside it the state can only move
    on, and moving has a price; each element in the article adds its gain.
    """
    size = len(parent)
    before, within = [0.0] * size, list(gains)
    for i in range(size - 1, 0, -1):
        before[parent[i]] += max(before[i], within[i] - ENTER)
        within[parent[i]] += max(within[i], -LEAVE)
    state = [0] * size
    for i in range(size):
        above = state[parent[i]] if i else 0
        if above == 0:
            state[i] = int(within[i] - ENTER > before[i])
        else:
            state[i] = 2 if above == 2 or within[i] < -LEAVE else 1
    return [s == 1 for s in state]


def page_text(html: str, model: TextModel) -> str:
    """The main text of one page, blocks joined by one space."""
    page = Page(html)
    if not page.texts:
        return ""
    gains = np.clip(model.log_odds(page_features(page, model.weights)), -LIMIT, LIMIT)
    kept = [*in_article(page.parent, gains.tolist()), True]
    return " ".join("".join(text for element, text, _ in page.texts if kept[element]).split())


def main_texts(pages: DataFrame, model: TextModel) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, read whole.

    Null or empty html, and pages without an article, have the empty text.  Rows
    that share an id are pages of their own.
    """

    def extract(batches):
        for batch in batches:
            texts = [page_text(html, model) for html in one_by_one(batch.column("text"))]
            yield {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": list(map(len, texts))}

    columns = pages.select("page_id", "url", whole_text("html").alias("text"))
    return map_batches(columns, extract, "page_id long, url string, text string, n_chars long")
