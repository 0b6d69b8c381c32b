"""Main text of web pages by a conditional random field over their blocks.

A page is read as a sequence of blocks: runs of text between tags that start a
new line. A linear-chain conditional random field with two labels says which
blocks are main text. Its features are the elements around a block with their
class and id names, and the form of the text. It is trained on pages in which
the elements that hold main text are marked, and decoded by Viterbi.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelstats.llm.common import map_texts

# Attribute that marks main text in training pages; extraction never reads it.
MARKER = "data-main"

# Elements that don't break a line, whose content isn't text, and that have no
# content.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output q "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("script style noscript template iframe object svg math canvas audio video select textarea title "
                   "head".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup up to their end tag.
RAW = frozenset("script style textarea title iframe noscript".split())
# A new element of the key's kind ends an open one of these.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
# Block elements that end an open paragraph.
BREAKS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                     "main nav ol p pre section table ul".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NAME_PART = re.compile(r"[a-z]+")

STEPS = 200
PENALTY = 1e-4


class Block(NamedTuple):
    """Text of a block, the names around it, its share of link text, and
    whether it is marked as main text."""

    text: str
    around: tuple[str, ...]
    links: float
    main: bool


class Element(NamedTuple):
    tag: str
    names: tuple[str, ...]
    main: bool


def _element(tag: str, attributes: str) -> Element:
    names, main = [tag], False
    for name, value in ATTRIBUTE.findall(attributes) if attributes.strip(" /") else ():
        name = name.lower()
        main |= name == MARKER
        if name in ("class", "id", "role"):
            names += [f".{part}" for part in NAME_PART.findall(value.lower())]
    return Element(tag, tuple(names), main)


class Opened:
    """The open elements, with running counts, so that no step walks them all."""

    def __init__(self) -> None:
        self.elements: list[Element] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.names: dict[str, int] = {}
        self.hidden = self.main = 0
        self.around: tuple[str, ...] | None = ()

    def push(self, element: Element) -> None:
        place = len(self.elements)
        self.elements.append(element)
        self.places[element.tag].append(place)
        self.hidden += element.tag in HIDDEN
        self.main += element.main
        if element.tag not in INLINE:
            self.blocks.append(place)
            for name in element.names:
                self.names[name] = self.names.get(name, 0) + 1
            self.around = None

    def cut(self, place: int) -> None:
        """End the element at ``place`` and all within it."""
        while len(self.elements) > place:
            element = self.elements.pop()
            self.places[element.tag].pop()
            self.hidden -= element.tag in HIDDEN
            self.main -= element.main
            if element.tag not in INLINE:
                self.blocks.pop()
                for name in element.names:
                    self.names[name] -= 1
                    if not self.names[name]:
                        del self.names[name]
                self.around = None

    def names_around(self) -> tuple[str, ...]:
        """Distinct names of the open block elements, outermost first."""
        if self.around is None:
            self.around = tuple(self.names)
        return self.around


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order, with white space made single.

    Character references are decoded. Comments, scripts, styles and other
    hidden elements give no text, nor does a tag that the page ends in. Elements
    left open end with those around them.
    """
    blocks: list[Block] = []
    opened = Opened()
    parts: list[str] = []
    links = 0

    def close_block() -> None:
        nonlocal links
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, opened.names_around(), min(1.0, links / len(text)), opened.main > 0))
            parts.clear()
            links = 0

    def add(text: str) -> None:
        nonlocal links
        if text and not opened.hidden:
            parts.append(text)
            if opened.places["a"]:
                links += len(text)

    at = 0
    while match := TAG.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        if match[1]:
            if opened.places[tag]:
                opened.cut(opened.places[tag][-1])
            continue
        ended = ENDS.get(tag, set()) | ({"p"} if tag in BREAKS_P else set())
        if opened.blocks and opened.elements[opened.blocks[-1]].tag in ended:
            opened.cut(opened.blocks[-1])
        if tag in VOID:
            continue
        opened.push(_element(tag, match[3]))
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\b", re.I).search(page, at)
            at = close.start() if close else len(page)
    add(page[at:])
    close_block()
    return blocks


def features(block: Block) -> list[str]:
    """Names of the features that hold for a block."""
    text = block.text
    words = text.count(" ") + 1
    return [*block.around, f"last {block.around[-1] if block.around else ''}",
            f"words {min(words.bit_length(), 7)}", f"links {round(block.links * 3)}",
            f"stop {text[-1] in '.!?:;'}", f"sign {text[0] in '©®™'}"]


class FieldModel(NamedTuple):
    """Weight of main text for each feature, and of each pair of labels."""

    weights: dict[str, float]
    pairs: np.ndarray


def train(pages: list[str], steps: int = STEPS, penalty: float = PENALTY) -> FieldModel:
    """Fit the field to marked pages by maximum likelihood, with an L2 penalty.

    All pages are handled at once, position by position. Pages without blocks
    are left out; without any, no block will count as main text.
    """
    sequences = [b for b in map(blocks_of, pages) if b]
    if not sequences:
        return FieldModel({}, np.zeros((2, 2)))
    numbers: dict[str, int] = {"any": 0}
    found = [[[0, *{numbers.setdefault(f, len(numbers)) for f in features(b)}] for b in s] for s in sequences]
    sizes = np.array([len(s) for s in sequences])
    longest = sizes.max()
    rows = np.zeros((sizes.sum(), len(numbers)))
    for row, holds in zip(rows, (h for s in found for h in s)):
        row[holds] = 1
    inside = np.arange(longest) < sizes[:, None]
    labels = np.zeros(inside.shape, int)
    labels[inside] = [b.main for s in sequences for b in s]
    both = inside[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[:, :-1][both], labels[:, 1:][both]), 1)

    weights, pairs = np.zeros(len(numbers)), np.zeros((2, 2))
    squares = [np.full(weights.shape, 1e-8), np.full(pairs.shape, 1e-8)]
    for _ in range(steps):
        scores = np.zeros((*inside.shape, 2))
        scores[inside, 1] = rows @ weights
        chance, expected = _expectations(scores, pairs, inside)
        slopes = (rows.T @ (labels[inside] - chance[inside]) / len(rows) - penalty * weights,
                  (seen - expected) / len(rows) - penalty * pairs)
        for value, slope, square in zip((weights, pairs), slopes, squares):
            square += slope ** 2
            value += 0.5 * slope / np.sqrt(square)
    return FieldModel({f: float(weights[i]) for f, i in numbers.items()}, pairs)


def _expectations(scores: np.ndarray, pairs: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of main text at each position, and expected counts of label pairs."""
    pages, longest, _ = scores.shape
    forward, backward = scores.copy(), np.zeros_like(scores)
    for t in range(1, longest):
        step = np.logaddexp(*np.moveaxis(forward[:, t - 1, :, None] + pairs, 1, 0))
        forward[:, t] += np.where(inside[:, t, None], step, 0)
    for t in range(longest - 2, -1, -1):
        after = scores[:, t + 1] + backward[:, t + 1]
        step = np.logaddexp(*np.moveaxis(after[:, None, :] + pairs, 2, 0))
        backward[:, t] = np.where(inside[:, t + 1, None], step, 0)
    both = forward + backward
    total = np.logaddexp(both[:, 0, 0], both[:, 0, 1])
    chance = np.exp(both[:, :, 1] - total[:, None])
    joint = forward[:, :-1, :, None] + pairs + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
    return chance, np.exp(joint[inside[:, 1:]]).sum(axis=0)


def decode(blocks: list[Block], model: FieldModel) -> list[bool]:
    """Most likely labels of a page's blocks, by Viterbi."""
    weigh = model.weights.get
    (same, enter), (leave, stay) = model.pairs.tolist()
    other, main, back = 0.0, 0.0, []
    for i, block in enumerate(blocks):
        score = weigh("any", 0.0) + sum([weigh(f, 0.0) for f in set(features(block))])
        if not i:
            main = score
            continue
        back.append((main + leave > other + same, main + stay > other + enter))
        other, main = max(other + same, main + leave), max(other + enter, main + stay) + score
    labels = [main > other] if blocks else []
    for from_main in reversed(back):
        labels.append(from_main[labels[-1]])
    return labels[::-1]


def main_text(page: str, model: FieldModel) -> str:
    """The main text of a page, its blocks joined by one blank."""
    blocks = blocks_of(page)
    return " ".join(b.text for b, main in zip(blocks, decode(blocks, model)) if main)


def with_main_text(pages: DataFrame, model: FieldModel, page: str = "html", keep_page: bool = True) -> DataFrame:
    """Each page as the struct ``row`` with its ``main_text``.

    Whole pages are read. Null and empty pages, and pages without main text,
    give an empty text.
    """
    return map_texts(pages, page, [T.StructField("main_text", T.StringType())],
                     lambda: lambda found: [[main_text((p or b"").decode("utf-8", "replace"), model) for p in found]],
                     keep_page)
