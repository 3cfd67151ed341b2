"""Main text of web pages by boosted trees over DOM nodes.

Trees judge every block node on its own.  A page is then decoded from the
leaves up: a node is kept whole, dropped whole or split among its children,
whichever is likeliest for the whole subtree, so a node is never kept inside
a dropped one.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelcast.llm.dom import Page
from panelcast.llm.text import text_column
from panelcast.session import ship_package

#: Pages of the training set; their layouts are drawn at random.
TRAINING_PAGES = 600
_SPLIT = np.log(0.3)


def example_page(draw: random.Random) -> str:
    """A made-up page for training; parts of the article carry ``data-main``."""
    def words(low: int, high: int) -> str:
        text = ["".join(draw.choices("aeinorstlu", k=draw.randint(2, 9)))
                for _ in range(draw.randint(low, high))]
        return " ".join(w + draw.choice(["", "", "", "", "", ",", "."]) for w in text)

    def links(count: int) -> str:
        return "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(count))

    def around() -> str:
        name = draw.choice(["ad", "advert", "sidebar", "cookie-notice", "related-posts", "share",
                            "newsletter", "widget", "comments", "site-footer", "banner", "promo"])
        filling = draw.choice([words(3, 40), f"<p>{words(5, 60)}</p>", f"<ul>{links(4)}</ul>",
                               f"<h3>{words(1, 4)}</h3><p>{words(5, 50)}</p><p>{words(5, 50)}</p>"])
        return draw.choice([
            f"<nav><ul>{links(draw.randint(3, 9))}</ul></nav>", f"<aside>{filling}</aside>",
            f'<ul class="menu">{links(draw.randint(3, 9))}</ul>', f"<footer>{words(3, 30)}</footer>",
            f"<header><p>{words(1, 6)}</p><ul>{links(3)}</ul></header>",
            f'<form action="/"><p>{words(2, 9)}</p><input></form>',
            f'<section class="comments"><h2>{words(1, 2)}</h2>' + "".join(
                f'<div class="comment"><p>{words(4, 60)}</p></div>' for _ in range(3)) + "</section>",
            *[f'<div {draw.choice(["class", "id"])}="{name}">{filling}</div>'] * 5])

    def block() -> str:
        return draw.choice([f"<p data-main>{words(1, 120)}</p>"] * 7 + [
            f"<h2 data-main>{words(1, 8)}</h2>", f"<blockquote data-main>{words(5, 40)}</blockquote>",
            "<ul data-main>" + "".join(f"<li data-main>{words(2, 25)}</li>" for _ in range(4)) + "</ul>",
            f"<table data-main><tr data-main><td data-main>{words(1, 5)}</td></tr></table>"])

    body = [block() for _ in range(draw.randint(1, 12))]
    clean = draw.random() < 0.7
    if not clean:
        body.insert(draw.randint(0, len(body)), around())
    mark = " data-main" if clean else ""
    heading = f"<h1 data-main>{words(2, 12)}</h1>" if draw.random() < 0.8 else ""
    opening, closing = draw.choice([
        (f"<article{mark}>", "</article>"), (f"<article{mark}>", "</article>"),
        (f"<main{mark}>", "</main>"), (f'<div id="content"{mark}>', "</div>"),
        (f'<div class="post-body"{mark}>', "</div>"), (f"<div{mark}>", "</div>"),
        (f'<section class="entry"{mark}>', "</section>"), ("", "")])
    article = opening + heading + "".join(body) + closing
    parts = [around() for _ in range(draw.randint(0, 4))] + [article]
    return "<html><body>" + "".join(parts + [around() for _ in range(draw.randint(0, 4))])


class _MarkedPage(Page):
    def handle_starttag(self, tag: str, attrs: list) -> None:
        before = len(self.tags)
        super().handle_starttag(tag, attrs)
        if len(self.tags) > before:
            self.__dict__.setdefault("main", {})[before] = ("data-main", None) in attrs


def training_nodes(pages: int = TRAINING_PAGES, seed: int = 3) -> tuple[list, list]:
    """Feature rows and labels of nodes that lie wholly inside or outside the article."""
    draw, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        page = _MarkedPage(example_page(draw))
        main = [False] + [page.main[n] for n in range(1, len(page.tags))]
        mixed = [False] * len(main)
        for node in range(len(main) - 1, 0, -1):
            mixed[page.parents[node]] |= main[node] or mixed[node]
        for node, row in enumerate(page.features()):
            if main[node] or not mixed[node]:
                rows.append(row)
                labels.append(float(main[node]))
    return rows, labels


@dataclass(frozen=True)
class NodeTrees:
    """Boosted trees as arrays: feature, threshold, children and value of each node."""

    roots: list[int]
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """The chance of each node to belong to the article."""
        margin = np.zeros(len(rows))
        every = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (self.feature[at] >= 0).any():
                goes_low = rows[every, self.feature[at]] <= self.threshold[at]
                at = np.where(self.feature[at] < 0, at, np.where(goes_low, self.low[at], self.high[at]))
            margin += self.value[at]
        return 1 / (1 + np.exp(-2 * margin))


def fit_trees(spark: SparkSession, trees: int = 10, depth: int = 4) -> NodeTrees:
    """Train the node classifier on example pages."""
    rows, labels = training_nodes()
    data = spark.createDataFrame(list(zip(rows, labels)), "row array<double>, label double")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(
        data.select(array_to_vector("row").alias("features"), "label").coalesce(1))
    table: list[list[float]] = []

    def read(lines: Iterator[str], weight: float) -> int:
        line, own = next(lines), len(table)
        table.append([-1, 0.0, 0, 0, 0.0])
        if match := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
            low = read(lines, weight)
            next(lines)  # the matching Else
            table[own] = [int(match[1]), float(match[2]), low, read(lines, weight), 0.0]
        else:
            table[own][4] = weight * float(line.split("Predict:")[1])
        return own

    roots = [read(iter(tree.toDebugString.splitlines()[1:]), weight)
             for tree, weight in zip(model.trees, model.treeWeights)]
    feature, threshold, low, high, value = map(np.array, zip(*table))
    return NodeTrees(roots, feature, threshold, low, high, value)


def decode(parents: list[int], chances: np.ndarray) -> list[bool]:
    """The likeliest choice of whole subtrees, given each node's chance."""
    chances = np.clip(chances, 0.001, 0.999)
    keep, drop = np.log(chances).tolist(), np.log(1 - chances).tolist()
    split = [_SPLIT] * len(parents)
    for node in range(len(parents) - 1, 0, -1):
        parent = parents[node]
        split[parent] += max(keep[node], drop[node], split[node])
        keep[parent] += keep[node]
        drop[parent] += drop[node]
    leaf = set(range(len(parents))) - set(parents)
    kept, fixed = [False] * len(parents), [False] * len(parents)
    for node, parent in enumerate(parents):
        if node and fixed[parent]:
            kept[node], fixed[node] = kept[parent], True
        else:
            fixed[node] = node in leaf or split[node] < max(keep[node], drop[node])
            kept[node] = keep[node] > drop[node] if fixed[node] else bool(chances[node] > 0.5)
    return kept


def extract_main_text(pages: DataFrame, trees: NodeTrees) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds in page order.  A null or empty
    page, or one without an article, has an empty text.  Repeated rows are
    returned as often as they occur; an empty table gives an empty result.
    Columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = text_column(batch, "html")
            for first in range(0, len(column), 64):
                parsed = [Page(html) for html in column.slice(first, 64).to_pylist()]
                features = [page.features() for page in parsed]
                chances = trees.chances(np.array([row for rows in features for row in rows]))
                edges = np.cumsum([0, *map(len, features)])
                texts = [page.text(decode(page.parents, chances[a:b]))
                         for page, a, b in zip(parsed, edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, 64), batch.column(1).slice(first, 64),
                     pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string")
