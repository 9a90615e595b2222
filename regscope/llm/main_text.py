"""Main text of web pages by a linear-chain conditional random field.

A page is read as a sequence of leaf blocks: text without block-level markup
inside. Each block has features of its ancestors (tags and class words) and of
its text (length, share of links, punctuation). The field labels the sequence as
main text or not; Viterbi decoding finds the best labelling. It is trained on the
labelled pages of ``page_layouts``, or on others that the caller gives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .page_layouts import LABEL, LAYOUTS

INLINE = frozenset("""
a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is never text of the page.
SILENT = frozenset("script style template svg iframe object noscript select textarea button".split())
#: An open element of these ends where the next block-level element of the same list begins.
ENDED_BY_NEXT = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())


@dataclass
class Block:
    text: str
    features: tuple[str, ...]
    main: bool = False


class BlockReader(HTMLParser):
    """Splits a page into leaf blocks.

    Open elements are counted by tag and feature as they open and close, so the
    work for a block doesn't grow with their number. Only ``known`` features of ancestors are kept, if given.
    """

    def __init__(self, known: Container[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.known = known
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.tags: Counter[str] = Counter()
        self.inside: dict[str, int] = {}
        self.labelled = 0
        self.silent: list[str] = []
        self.parts: list[str] = []
        self.links = self.in_link = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed, and counting them takes time."""
        return j

    def end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            tag = self.open[-1][0] if self.open else "body"
            features = (*sorted(self.inside), f"leaf {tag}", *text_features(text, self.links / len(text)))
            self.blocks.append(Block(text, features, self.labelled > 0))
        self.parts, self.links = [], 0

    def open_element(self, tag: str, features: tuple[str, ...], main: bool) -> None:
        if self.known is not None:
            features = tuple(f for f in features if f in self.known)
        self.open.append((tag, features, main))
        self.tags[tag] += 1
        self.labelled += main
        for f in features:
            self.inside[f] = self.inside.get(f, 0) + 1

    def close_element(self) -> str:
        tag, features, main = self.open.pop()
        self.tags[tag] -= 1
        self.labelled -= main
        for f in features:
            self.inside[f] -= 1
            if not self.inside[f]:
                del self.inside[f]
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            # An end tag closes all since the first such element.
            if tag not in self.silent:
                self.silent.append(tag)
        elif tag == "br":
            self.parts.append("\n")
        elif tag == "a":
            self.in_link = 1
        elif tag not in INLINE:
            self.end_block()
            self.in_link = 0
            if self.open and self.open[-1][0] in ENDED_BY_NEXT and (tag in ENDED_BY_NEXT or self.open[-1][0] == "p"):
                self.close_element()
            if tag not in VOID:
                plain = tag in ("html", "body", "div")
                words = name_words(attrs) if attrs else ()
                self.open_element(tag, words if plain else (f"in {tag}", *words), (LABEL, None) in attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
        elif tag == "a":
            self.in_link = 0
        elif tag not in INLINE and tag not in VOID:
            self.end_block()
            if self.tags[tag]:
                while self.close_element() != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.links += self.in_link * len(data)


def name_words(attrs: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """A feature for each word in the class, id and role of an element."""
    names = re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
    return tuple(f"class {w}" for w in re.findall(r"[a-z]+", names.lower()))


def text_features(text: str, links: float) -> tuple[str, ...]:
    words = text.count(" ") + 1
    size = "one" if words == 1 else "few" if words < 6 else "some" if words < 20 else "many"
    return (f"words {size}", "links most" if links > 0.5 else "links some" if links else "links none",
            "ends sentence" if text.endswith((".", "!", "?", "…", ":", "”", '"')) else "ends open",
            *(("sign",) if re.search("[©®]|\\bcookies?\\b", text) else ()))


def page_blocks(html: str | None, known: Container[str] | None = None) -> list[Block]:
    """The leaf blocks of a page in order, white space folded and character references decoded."""
    reader = BlockReader(known)
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


@dataclass
class ChainField:
    """Weights of a feature for main text against the rest, and of label changes between neighbours."""

    weights: dict[str, float] = field(default_factory=dict)
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def _scores(self, blocks: list[Block]) -> np.ndarray:
        return np.array([sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks])

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels, by Viterbi."""
        (stay0, begin), (end, stay1) = self.moves.tolist()
        rest, main, back = 0.0, 0.0, []
        for k, score in enumerate(self._scores(blocks).tolist()):
            if k:
                back.append((main + end > rest + stay0, main + stay1 >= rest + begin))
                rest, main = max(rest + stay0, main + end), max(rest + begin, main + stay1)
            main += score
        labels = [main > rest] if blocks else []
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1]

    def marginals(self, blocks: list[Block]) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each block is main text, and expected numbers of label moves."""
        emit = np.stack([np.zeros(len(blocks)), self._scores(blocks)], axis=1)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for k in range(1, len(blocks)):
            ahead[k] += np.logaddexp.reduce(ahead[k - 1][:, None] + self.moves, axis=0)
        for k in range(len(blocks) - 2, -1, -1):
            behind[k] = np.logaddexp.reduce(self.moves + emit[k + 1] + behind[k + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        pairs = np.exp(ahead[:-1, :, None] + self.moves + (emit + behind)[1:, None, :] - total)
        return np.exp(ahead[:, 1] + behind[:, 1] - total), pairs.sum(axis=0)


def fit_field(pages: Iterable[list[Block]], rounds: int = 300, rate: float = 0.5, prior: float = 0.02) -> ChainField:
    """Maximum likelihood with a Gaussian prior, by gradient ascent over all pages."""
    pages = [blocks for blocks in pages if blocks]
    model = ChainField({f: 0.0 for blocks in pages for b in blocks for f in b.features})
    for _ in range(rounds):
        gain = {f: -prior * w for f, w in model.weights.items()}
        moved = -prior * model.moves
        for blocks in pages:
            chance, pairs = model.marginals(blocks)
            for b, p in zip(blocks, chance.tolist()):
                for f in b.features:
                    gain[f] += b.main - p
            for a, b in zip(blocks, blocks[1:]):
                moved[int(a.main), int(b.main)] += 1
            moved -= pairs
        model = ChainField({f: w + rate * gain[f] / len(pages) for f, w in model.weights.items()}, model.moves + rate * moved / len(pages))
    return model


@lru_cache(maxsize=1)
def default_field() -> ChainField:
    """The field trained on the labelled pages of this package."""
    return fit_field(page_blocks(page) for page in LAYOUTS)


def page_text(html: str | None, model: ChainField) -> str:
    """Blocks of main text, joined by line feeds."""
    blocks = page_blocks(html, model.weights)
    return "\n".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main)


def main_text(html: Column | str, model: ChainField | None = None) -> Column:
    """The main text of a column of whole pages; empty if a page is null or has none."""
    model = model or default_field()

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(p, model) for p in pages], dtype=object)
    return of(html)


def extract_pages(pages: DataFrame, model: ChainField | None = None, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of each page; repeated rows come as often as they are, other columns are ignored."""
    found = pages.select(F.col(id_col).alias(id_col), F.col(url_col).alias(url_col), main_text(F.col(html_col), model).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
