"""Main text of web pages, told from all else by a model on the page's tree.

Every block and every run of text is in one of three states: a frame around the main text,
part of it, or something else, such as a menu. How a block looks (its tag, the words of its
attributes, the length and links of a text) speaks for some states, and potentials between
parent and child carry it through the tree. Messages passed up and then down the tree give
the exact probability of each state at every node. All potentials are counts in labelled
pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.page_samples import labelled_pages
from tablekit.llm.page_tree import Page
from tablekit.llm.words import row_slices
from tablekit.sources.tables import read_input

FRAME, MAIN, OTHER = range(3)
SMOOTHING = 0.01  # added to every count

_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def kind_of(block: tuple[str, str] | None) -> int:
    """Which potentials tie a node to its parent: those of texts, of plain blocks, or of
    blocks that stand out by a name or by their tag."""
    if block is None:
        return 0
    return 1 + (block[0] in ("aside", "footer", "form", "header", "nav") or bool(_ATTRIBUTE.search(block[1])))


def block_looks(tag: str, attributes: str, linked: bool) -> list[str]:
    """A block's tag, with whether its text is mostly links, and the different words of its
    describing attributes."""
    names = {x.lower() for value in _ATTRIBUTE.findall(attributes) for x in _NAME.findall(value)} if attributes else ()
    return [f"<{tag}{' linked' * linked}>", *sorted(names)]


TEXT_LOOKS = ("words ", "links ", "sentence ", "copyright ")


def text_looks(text: str, linked: int) -> list[str]:
    """Length class, share of linked characters and end of a run of text."""
    words = text.count(" ") + 1
    return [f"words {sum(words > x for x in (2, 7, 15, 40))}", f"links {sum(linked > x * len(text) for x in (0, .3, .8))}",
            f"sentence {text[-1] in '.!?:;…\"”»)'}", f"copyright {'©' in text}"]


def labels(page: Page) -> list[int]:
    """State of every node of a labelled page; a text in the frame is something else."""
    found = [OTHER] * len(page.parents)
    for i, (parent, block) in enumerate(zip(page.parents, page.blocks)):
        if block and "data-main" in block[1]:
            found[i] = MAIN
            while parent >= 0:
                found[parent], parent = FRAME, page.parents[parent]
        elif parent >= 0 and found[parent] == MAIN and not (block and "data-other" in block[1]):
            found[i] = MAIN
    return found


class Model:
    """Potentials learnt from labelled pages; see ``page_samples`` for the labels."""

    def __init__(self, pages: Iterable[str]):
        seen: Counter = Counter()
        states, first = np.zeros((2, 3)), np.zeros(3)
        moves = np.zeros((3, 3, 3))
        for page in map(Page, pages):
            found = labels(page)
            first[found[0]] += 1
            for parent, block, text, linked, state in zip(page.parents, page.blocks, page.texts, page.linked, found):
                states[int(block is None), state] += 1
                seen.update((look, state) for look in (text_looks(*text) if text else block_looks(*block, linked)))
                if parent >= 0:
                    moves[kind_of(block), found[parent], state] += 1
        self.first = np.log((first + SMOOTHING) / (first + SMOOTHING).sum())
        self.moves = np.log((moves + SMOOTHING) / (moves + SMOOTHING).sum(axis=2, keepdims=True))
        self._looks = {look: np.log([(seen[look, s] + SMOOTHING) / (states[int(look.startswith(TEXT_LOOKS)), s] + 2 * SMOOTHING) for s in range(3)])
                       for look, _ in seen}
        self._remember()

    def _remember(self) -> None:
        self._known = lru_cache(maxsize=100_000)(lambda looks: sum((self._looks[x] for x in looks if x in self._looks), np.zeros(3)))
        self._blocks = lru_cache(maxsize=100_000)(lambda *block: self._known(tuple(block_looks(*block))))
        self._kinds = lru_cache(maxsize=100_000)(kind_of)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_known", "_blocks", "_kinds")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._remember()

    def marginals(self, pages: list[Page]) -> np.ndarray:
        """Probability of each state at every node of the pages, one after another."""
        starts = np.cumsum([0] + [len(p.parents) for p in pages])
        parents = np.concatenate([np.where(np.array(p.parents) < 0, -1, np.array(p.parents) + s) for p, s in zip(pages, starts)])
        depths = np.concatenate([p.depths for p in pages])
        own = np.array([self._known(tuple(text_looks(*text))) if text else self._blocks(*block, linked)
                        for p in pages for block, text, linked in zip(p.blocks, p.texts, p.linked)])
        moves = self.moves[np.array([self._kinds(block) for p in pages for block in p.blocks])]
        order = np.argsort(depths, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depths))[:-1])
        below = own.copy()  # what a node and all below it say of its state
        up = np.zeros_like(own)
        for level in levels[:0:-1]:
            up[level] = _log_sum(moves[level] + below[level][:, None, :], axis=2)
            np.add.at(below, parents[level], up[level])
        total = below.copy()
        total[levels[0]] += self.first
        for level in levels[1:]:
            above = total[parents[level]] - up[level]
            total[level] += _log_sum(moves[level] + above[:, :, None], axis=1)
            total[level] -= total[level].max(axis=1, keepdims=True)
        return np.exp(total - _log_sum(total, axis=1)[:, None])


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    largest = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - largest).sum(axis=axis)) + largest.squeeze(axis)


def main_texts(html: Iterable[str | None], model: Model) -> list[str]:
    """Main text of each page: its runs of text that are likelier part of it than not, one
    a line."""
    pages = [Page(x or "") for x in html]
    if not pages:
        return []
    main = model.marginals(pages)[:, MAIN] > 0.5
    found, at = [], 0
    for page in pages:
        found.append("\n".join(text[0] for text, kept in zip(page.texts, main[at:]) if text and kept))
        at += len(page.parents)
    return found


def with_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``pages`` with the main text of the column ``html`` as ``text``.

    Character references are decoded, white space within a block becomes one space, and
    blocks are parted by a line feed. A null or empty page, and one without main text, has
    an empty text. All rows and other columns stay; a column named ``text`` gives way.
    Without a ``model``, one is trained on the library's labelled pages.
    """
    model = model or Model(labelled_pages())

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([text for first, last in row_slices(html)
                         for text in main_texts(html.slice(first, last - first).to_pylist(), model)], pa.string())

    return pages.withColumn("text", extract("html"))


def pages_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = with_main_text(read_input(spark, root, "pages", ["page_id", "url", "html"]))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
