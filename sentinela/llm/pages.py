"""The main text of web pages: the best-scoring contiguous region of words and tags.

A page is read as a row of words and tags.  A word scores above zero, a tag
below; the region with the highest sum, found by one linear scan, runs from the
first to the last word of the main text, because menus and other small parts are
mostly tags.  The weights are learned from labelled pages, and so is which
elements (by tag name, class and id) hold something other than main text, such as
an advert between two paragraphs: such an element counts as one more tag, its words
count for nothing and are left out of the result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.blocks import cut
from sentinela.llm.labelled_pages import PAGES

BATCH = 4 << 20
#: Elements whose content is never text of the page.
UNSEEN = "script|style|title|noscript|template|textarea|select|button|iframe|object|svg|math"
#: Elements that can hold a part of a page; their names, classes and ids tell what kind of part.
PARTS = frozenset("article aside blockquote body dialog details div dl fieldset figure footer form header main menu nav ol "
                  "section table ul".split())
#: Elements that begin and end a line of their own.
BLOCKS = PARTS | frozenset("address caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr html li p pre summary tbody td tfoot "
                           "th thead tr".split())
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"<]*"|'[^'<]*'|["'])*+)>|<[!?/][^>]*>""", re.I | re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LABEL = re.compile(r"\s(main|other)\s*$")


@dataclass
class Item:
    """A tag (``text`` None) or the text up to the next tag."""

    text: str | None
    tag: str
    traits: frozenset[str]
    part: int
    block: int
    main: bool = False


def traits_of(name: str, attributes: str) -> frozenset[str]:
    """The tag's name and the words in its class, id and role, without a final s."""
    words = {w.lower().removesuffix("s") for value in _NAMED.findall(attributes) for w in _WORD.findall(value)} if "=" in attributes else set()
    return frozenset({f"<{name}>", *words})


def read_page(page: str, labelled: bool = False) -> Iterator[Item]:
    """The tags and texts of a page in order, each with the traits of the elements it lies in.

    A closing tag closes the last open element of its name; one that closes
    nothing changes nothing.  ``part`` numbers the innermost open part of the page.
    """
    open_parts: list[tuple[str, frozenset[str], int, bool]] = [("", frozenset(), 0, False)]
    open_names: Counter[str] = Counter()
    at = block = parts = 0
    for found in _MARKUP.finditer(page):
        _, traits, part, main = open_parts[-1]
        if at < found.start():
            yield Item(page[at:found.start()], "", traits, part, block, main)
        at = found.end()
        if not found[3]:
            continue
        name = found[3].lower()
        if name in PARTS:
            if not found[2]:
                parts += 1
                own = traits_of(name, found[4])
                if labelled and (label := _LABEL.search(found[4])):
                    main = label[1] == "main"
                open_parts.append((name, traits | own, parts, main))
                open_names[name] += 1
            elif open_names[name]:
                while True:
                    closed = open_parts.pop()[0]
                    open_names[closed] -= 1
                    if closed == name:
                        break
        block += name in BLOCKS
        _, traits, part, main = open_parts[-1]
        yield Item(" " if name == "br" else None, name, traits, part, block, main)
    if at < len(page):
        _, traits, part, main = open_parts[-1]
        yield Item(page[at:], "", traits, part, block, main)


@dataclass(frozen=True)
class Weights:
    """``word``: what a word scores; ``tags``: the score of each tag, ``other_tag`` that of unknown ones; ``traits`` and ``bias``:
    the log-odds that an element with these traits holds main text."""

    word: float
    tags: dict[str, float]
    other_tag: float
    traits: dict[str, float]
    bias: float

    def speaks_for(self, traits: frozenset[str]) -> bool:
        return self.bias + sum(self.traits.get(t, 0.0) for t in traits) > 0


def learn_weights(pages: Sequence[str] = PAGES, rounds: int = 2000) -> Weights:
    """Weights from pages that mark their main text (see :mod:`sentinela.llm.labelled_pages`).

    Traits are weighed by logistic regression over the texts of the pages.  A
    tag scores the logarithm of how much rarer it is in main text than
    elsewhere, relative to words, but always between a tenth of a word and
    one word below zero, so that no run of one-word lines is cut off.
    """
    items = [i for page in pages for i in read_page(page, labelled=True)]
    texts = [i for i in items if i.text and i.text.strip()]
    names = sorted({t for i in texts for t in i.traits})
    inside = np.array([[t in i.traits for t in names] for i in texts], float)
    target = np.array([i.main for i in texts], float)
    weight, bias = np.zeros(len(names)), 0.0
    for _ in range(rounds):
        wrong = 1 / (1 + np.exp(-(inside @ weight + bias))) - target
        weight -= 0.5 * (inside.T @ wrong / len(texts) + 0.0005 * weight)
        bias -= 0.5 * wrong.mean()
    words = [sum(len(i.text.split()) for i in texts if i.main == side) for side in (False, True)]
    seen = [Counter(i.tag for i in items if i.tag and i.main == side) for side in (False, True)]
    tags = {t: float(np.clip(np.log((seen[1][t] + 1) / (words[1] + 1)) - np.log((seen[0][t] + 1) / (words[0] + 1)), -1, -0.1)) / 4
            for t in seen[0] | seen[1]}
    return Weights(1.0, tags, min(tags.values()), dict(zip(names, weight.tolist(), strict=True)), float(bias))


def best_region(scores: Sequence[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum, the first and longest of equals; (0, 0) if none is above zero."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or (total == best > 0 and region[0] == start):
            best, region = total, (start, i + 1)
    return region


def extract(page: str, weights: Weights) -> str:
    """The main text of one page: its blocks, white space turned into single blanks, joined by empty lines."""
    items, scores, good = list(read_page(page)), [], {}
    for item in items:
        if item.part not in good:
            good[item.part] = weights.speaks_for(item.traits)
        if item.tag:
            scores.append(weights.tags.get(item.tag, weights.other_tag) if good[item.part] else 0.0)
        else:
            item.text = html.unescape(item.text)
            scores.append(weights.word * len(item.text.split()) if good[item.part] else 0.0)
    start, end = best_region(scores)
    blocks: dict[int, list[str]] = {}
    for item in items[start:end]:
        if item.text is not None and good[item.part]:
            blocks.setdefault(item.block, []).append(item.text)
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def main_texts(df: DataFrame, weights: Weights, page: str = "html") -> DataFrame:
    """Every row of ``df`` with ``text``, the main text, in place of the page.

    A null or empty page, and one without main text, gives ''.  Repeated rows
    give the same text each.  A column ``text`` is replaced, others are kept.
    A page of any length is read whole, by one task.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("text", page.lower())]
    rows = df.select(*others, F.coalesce(F.col(f"`{page}`"), F.lit("")).alias("__page"))
    schema = T.StructType(rows.schema.fields[:-1]).add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cut(batches, "__page", BATCH):
            found = [extract(p, weights) for p in table["__page"].to_pylist()]
            yield from table.drop_columns("__page").append_column("text", pa.array(found, pa.string())).to_batches()

    return rows.mapInArrow(run, schema)
