"""The main text of web pages.

A page is cut into a flat list of text blocks at its block elements.  Each block is described by its
number of words and the share of them inside links, the same two figures of the blocks before and after it,
and how much of the page's text lies beside it in the same container.  Elements made for menus, headers,
footers and the like count too, and so do class and id names, weakly: a name such as "comments" says
little about an element that holds most of the page.  A decision tree, trained on the blocks of
``training_pages.html``, tells main text from the rest.  It sees every page a second time without names, so it
can do without them.

Character references are decoded, white space within a block becomes one space, and the kept blocks are
joined by line breaks in page order.  NULL and empty pages, and pages with markup only, have an
empty text.  Broken markup and pages cut short are read as far as they go."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from html import unescape
from importlib import resources
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from adcredit.llm.frames import schema_with

#: Elements that run within a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never shown as text.
HIDDEN = set("script style title noscript template svg math iframe object select textarea button".split())
#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements made for other things than the main text.
ASIDE = set("aside dialog fieldset footer form header menu nav".split())
MAIN = set("article main".split())
#: Words in class and id names of elements that mostly hold other things than the main text.
BESIDE = set(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer discussion footer form gdpr header legal login masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe "
    "tags teaser toolbar widget".split()
)
#: Names of elements that mostly hold the main text.
CENTRAL = set("article body content entry main page post story text".split())
#: Elements that only divide the text of the container around them.
DIVIDERS = set(
    "blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Block elements that end an open paragraph.
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
NO_NAME = float("inf")
#: More words than these say nothing more about a block.
LONG_BLOCK = 20
#: Fewer blocks than these are no ground for a split.
LEAST_BLOCKS = 2
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


#: A comment, declaration or tag; one that the page's end cuts off runs to that end.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z)))""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|data-main)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+))?""", re.IGNORECASE)


class Element:
    """An open element.  ``words`` counts the words outside links in all of it, ``beside`` those of its own run of text, and
    ``named`` those of the smallest element from here outwards whose name speaks against main text."""

    __slots__ = ("parent", "tag", "aside", "article", "marked", "doubted", "divided", "run", "words", "beside", "named")

    def __init__(self, tag: str, attributes: str = "", parent: Element | None = None):
        self.parent, self.tag = parent, tag
        self.divided, self.words, self.beside, self.named = False, 0, 0, NO_NAME
        self.doubted, self.marked = _names(attributes)
        self.doubted &= tag not in ("html", "body")
        self.article, self.aside = tag in MAIN, tag in ASIDE
        self.run = self
        if parent:
            # An article's own header holds its title.
            self.aside = parent.aside or (self.aside and not (tag == "header" and parent.article))
            self.article |= parent.article
            self.marked |= parent.marked
            self.run = parent.run if tag in DIVIDERS else self

    def container(self) -> Element:
        """The element whose run of text a block in this one belongs to."""
        return self.run if self.divided or not self.parent else self.parent.run


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    element: Element
    container: Element


@lru_cache(10_000)
def _names(attributes: str) -> tuple[bool, bool]:
    """Whether an element is named like something beside the main text, and whether it is marked as main text."""
    beside = central = marked = False
    for key, value in ATTRIBUTE.findall(attributes):
        if key.lower() == "data-main":
            marked = True
            continue
        for name in value.strip("\"'").split():
            words = {word.lower() for word in NAME.findall(name)}
            beside |= bool(words & BESIDE)
            central |= bool(words & CENTRAL) and not words & BESIDE
    return beside and not central, marked


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page, in order."""
    html, found, at = html or "", [], 0
    opened = [Element("")]
    elements = opened[:]
    parts: list[str] = []
    linked: list[str] = []
    links = 0

    def end_block() -> None:
        words = "".join(parts).split()
        if words:
            count = min(len("".join(linked).split()), len(words))
            container = opened[-1].container()
            if not opened[-1].aside:
                container.beside += len(words) - count
            opened[-1].words += len(words) - count
            found.append(Block(" ".join(words), len(words), count, opened[-1], container))
        parts.clear()
        linked.clear()

    while at < len(html):
        markup = MARKUP.search(html, at)
        text = html[at : markup.start() if markup else len(html)]
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                linked += (text, " ")
        if not markup:
            break
        at = markup.end()
        closing, tag, attributes = markup.groups()
        tag = (tag or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            links = max(0, links - 1) if closing else links + 1
        elif tag in HIDDEN:
            if not closing and not (attributes.endswith("/>") and tag != "script"):
                end = re.compile(f"</{tag}\\b[^>]*(?:>|\\Z)", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif tag not in INLINE and (tag not in EMPTY or tag == "hr"):
            opened[-1].divided |= not closing
            end_block()
            if closing:
                depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i].tag == tag), None)
                if depth:
                    del opened[depth:]
            else:
                links = 0
                while tag in ENDS_PARAGRAPH and opened[-1].tag == "p":
                    opened.pop()
                if tag != "hr" and not attributes.endswith("/>"):
                    opened.append(Element(tag, attributes, opened[-1]))
                    elements.append(opened[-1])
    end_block()
    for element in reversed(elements[1:]):
        element.parent.words += element.words
    for element in elements[1:]:
        element.named = min(element.parent.named, element.words if element.doubted else NO_NAME)
    return found


def features(pages: list[list[Block]], names: bool = True) -> np.ndarray:
    """One row per block: how much text its container holds against the largest one, the share of the smallest element around
    it whose name speaks against it (1 without such a name), whether an article element holds it, and the words and link
    density of it and its neighbours.  On pages with an article element only the text in there counts."""
    rows = []
    for found in pages:
        own = [(0, 0.0), *((min(block.words, LONG_BLOCK), block.linked / block.words) for block in found), (0, 0.0)]
        article = any(block.element.article and not block.element.aside for block in found)
        counts = [not block.element.aside and block.element.article >= article for block in found]
        largest = max((block.container.beside for block, counted in zip(found, counts) if counted), default=0) or 1
        total = sum(block.words - block.linked for block, counted in zip(found, counts) if counted) or 1
        for i, (block, counted) in enumerate(zip(found, counts)):
            beside = block.container.beside / largest if counted else 0.0
            named = min(block.element.named, total) / total if names else 1.0
            rows.append((beside, named, counted and article, *own[i + 1], *own[i], *own[i + 2]))
    return np.array(rows, "f8").reshape(-1, 9)


class DecisionTree:
    """A small classification tree: splits that lower the Gini impurity most, until nodes are pure."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 6):
        self.label = bool(2 * labels.sum() >= len(labels))
        self.feature = -1
        if depth == 0 or labels.min() == labels.max():
            return
        best = labels.mean() * (1 - labels.mean()) - 1e-9
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for cut in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] < cut
                if min(low.sum(), (~low).sum()) < LEAST_BLOCKS:
                    continue
                shares = labels[low].mean(), labels[~low].mean()
                impurity = low.mean() * shares[0] * (1 - shares[0]) + (1 - low.mean()) * shares[1] * (1 - shares[1])
                if impurity < best:
                    best, self.feature, self.cut = impurity, feature, cut
        if self.feature >= 0:
            low = rows[:, self.feature] < self.cut
            self.low = DecisionTree(rows[low], labels[low], depth - 1)
            self.high = DecisionTree(rows[~low], labels[~low], depth - 1)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(rows), self.label)
        low = rows[:, self.feature] < self.cut
        found = np.empty(len(rows), bool)
        found[low], found[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return found


@cache
def block_classifier() -> DecisionTree:
    pages = resources.files(__package__).joinpath("training_pages.html").read_text(encoding="utf-8")
    found = [blocks(page) for page in re.split(r"\n=+\n", pages)]
    labels = np.array([block.element.marked for page in found for block in page])
    return DecisionTree(np.concatenate([features(found), features(found, names=False)]), np.tile(labels, 2))


def main_texts(pages: Iterable[str | None]) -> list[str]:
    """The main text of each page."""
    found = [blocks(page) for page in pages]
    kept = iter(block_classifier().predict(features(found)).tolist())
    return ["\n".join([block.text for block in page if next(kept)]) for page in found]


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with column ``html`` replaced by ``text``, the page's main text."""
    kept = pages.drop("text")

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="html").assign(text=main_texts(batch["html"]))

    return kept.mapInPandas(extracted, schema_with(kept.drop("html"), "text string"))
