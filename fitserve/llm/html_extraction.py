"""Main text of web pages by a conditional random field over their blocks.

A page is cut into leaf blocks of text. Whether a block belongs to the article is decided for
all blocks of the page together: each block has features of the elements around it and of its
text, and neighbouring blocks influence each other. The weights are fitted on labelled pages;
the likeliest labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitserve.llm.markup import TAG, decode, end_tag

# Elements that stay within a line of text; all others end the block before them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi "
    "mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub "
    "msubsup msup mtable mtd mtext mtr munder munderover".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN = frozenset(
    "canvas iframe noscript object script select style svg template textarea title".split())
# Those that hold no elements: without an end tag they go on to the end of the page.
RAW = frozenset("script style textarea title".split())
# Elements that a new one of the same group ends, as their end tags may be left out.
SIBLINGS = {name: group for group in (
    frozenset(["p"]), frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["td", "th"]),
    frozenset(["tr"]), frozenset(["option"])) for name in group}
# Lists and tables hold their own items: an end tag left out is not looked for beyond them.
SCOPES = frozenset("ul ol dl table body article section div aside nav header footer main".split())

# Elements nested deeper than this lend their names to no block.
DEEPEST = 100

_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACES = re.compile(r"\s+")


@dataclass(frozen=True)
class Element:
    """An open element: its name, the words of its class, id and role, and what it lies within.

    ``marks`` are the features that it and the elements around it give to a block. Elements that
    add none share the set of the one around them.
    """

    name: str
    words: tuple[str, ...]
    marks: frozenset[str]


@dataclass
class Block:
    """A leaf block: its text, the innermost element around it, if any, and its linked part."""

    text: str
    element: Element | None
    linked: int


class _OpenElements:
    """The elements open at a place of the page, outermost first."""

    def __init__(self) -> None:
        self._stack: list[Element] = []
        self._blocks: list[Element] = []
        self.counts: Counter[str] = Counter()

    @property
    def block(self) -> Element | None:
        """The innermost element that isn't a part of a line."""
        return self._blocks[-1] if self._blocks else None

    def open(self, name: str, words: tuple[str, ...]) -> None:
        marks = self.block.marks if self.block else frozenset()
        if name in INLINE:
            self._stack.append(Element(name, words, marks))
        else:
            own = {f"in {name}", *(f"named {word}" for word in words)}
            if len(self._blocks) < DEEPEST and not own <= marks:
                marks |= own
            self._stack.append(Element(name, words, marks))
            self._blocks.append(self._stack[-1])
        self.counts[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost element ``name`` and all within it; without one, do nothing."""
        if self.counts[name]:
            while self._pop() != name:
                pass

    def close_siblings(self, opened: str) -> None:
        """End an open paragraph before any block, and an open item before the next one."""
        group = SIBLINGS.get(opened, frozenset()) | {"p"}
        if not any(self.counts[name] for name in group):
            return
        for element in reversed(self._stack):
            if element.name in group:
                self.close(element.name)
                return
            if element.name in SCOPES:
                return

    def _pop(self) -> str:
        name = self._stack.pop().name
        if name not in INLINE:
            self._blocks.pop()
        self.counts[name] -= 1
        return name


def blocks(html: str) -> list[Block]:
    """The non-empty leaf blocks of a page in page order.

    Character references are decoded and white space within a block becomes one space. Broken
    markup is read as browsers read it.
    """
    found: list[Block] = []
    around = _OpenElements()
    pieces: list[str] = []
    unended: set[str] = set()
    linked, at = 0, 0

    def add(text: str) -> None:
        nonlocal linked
        text = decode(text)
        pieces.append(text)
        if around.counts["a"]:
            linked += len(text.strip())

    def flush() -> None:
        nonlocal linked
        text = _SPACES.sub(" ", "".join(pieces)).strip()
        if text:
            found.append(Block(text, around.block, linked))
        pieces.clear()
        linked = 0

    while tag := TAG.search(html, at):
        if tag.start() > at:
            add(html[at:tag.start()])
        at = tag.end()
        opened, closed = (tag[1] or "").lower(), (tag[3] or "").lower()
        if opened in HIDDEN and not tag[2].endswith("/"):
            end = None if opened in unended else end_tag(opened).search(html, at)
            if end:
                at = end.end()
            elif opened in RAW:
                at = len(html)
            else:
                unended.add(opened)
        elif opened:
            if opened not in INLINE:
                flush()
                around.close_siblings(opened)
            elif opened == "br":
                pieces.append(" ")
            if opened not in VOID:
                around.open(opened, _names(tag[2]))
        elif closed:
            if closed not in INLINE:
                flush()
            around.close(closed)
    add(html[at:])
    flush()
    return found


def _names(attributes: str) -> tuple[str, ...]:
    """Words of an element's class, id and role."""
    return tuple(word.lower() for found in _NAMES.findall(attributes)
                 for word in _WORD.findall(" ".join(found)))


def features(page: list[Block]) -> list[set[str]]:
    """What the labels of a page's blocks depend on, besides each other."""
    listed = []
    for place, block in enumerate(page):
        found = set(block.element.marks) if block.element else set()
        if block.element:
            found.add(f"own {block.element.name}")
        size = len(block.text)
        found.add(f"size {min(size.bit_length(), 10)}")
        found.add(f"linked {round(4 * min(block.linked, size) / size)}")
        found.add(f"sentence {block.text[-1] in '.!?…'}")
        if "©" in block.text:
            found.add("copyright")
        if place == 0:
            found.add("first")
        listed.append(found)
    return listed


class BlockField:
    """A linear-chain conditional random field with the labels 0 (other) and 1 (main text)."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights = weights
        self.steps = steps

    def label(self, page: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        if not page:
            return []
        (same0, to1), (to0, same1) = self.steps.tolist()
        scores, choices = (0.0, 0.0), []
        for place, found in enumerate(features(page)):
            own = sum(self.weights.get(name, 0.0) for name in found)
            if place:
                from0 = (scores[0] + same0, scores[1] + to0)
                from1 = (scores[0] + to1, scores[1] + same1)
                choices.append((int(from0[1] > from0[0]), int(from1[1] > from1[0])))
                scores = (max(from0), max(from1) + own)
            else:
                scores = (0.0, own)
        labels = [int(scores[1] > scores[0])]
        for choice in reversed(choices):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def main_text(self, html: str) -> str:
        page = blocks(html)
        return "\n".join(block.text for block, label in zip(page, self.label(page)) if label)


def main_labels(page: list[Block], text: str) -> list[int]:
    """Labels of blocks from the page's known main text, whose lines are blocks in order."""
    lines, labels = text.split("\n"), []
    for block in page:
        labels.append(int(bool(lines) and block.text == lines[0]))
        if labels[-1]:
            lines.pop(0)
    return labels


def fit_field(pages: list[list[Block]], labels: list[list[int]], rounds: int = 300,
              penalty: float = 1.0, rate: float = 0.1) -> BlockField:
    """Maximise the labels' conditional likelihood less ``penalty`` times the squared weights.

    All pages are passed through the forward-backward recursions together, shorter ones padded.
    """
    listed = [features(page) for page in pages if page]
    labels = [own for own in labels if own]
    names = sorted({name for page in listed for found in page for name in found})
    place_of = {name: place for place, name in enumerate(names)}
    width = max(map(len, listed), default=0)
    cells, columns = [], []
    for row, page in enumerate(listed):
        for place, found in enumerate(page):
            columns += [place_of[name] for name in found]
            cells += [row * width + place] * len(found)
    cells, columns = np.array(cells, dtype=int), np.array(columns, dtype=int)
    truth = np.zeros((len(listed), width), dtype=int)
    present = np.zeros((len(listed), width), dtype=bool)
    for row, own in enumerate(labels):
        truth[row, :len(own)], present[row, :len(own)] = own, True
    paired = present[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][paired], truth[:, 1:][paired]), 1)

    weights = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        own = np.zeros((len(listed), width, 2))
        own[:, :, 1] = np.bincount(cells, weights[columns], minlength=truth.size).reshape(truth.shape)
        steps = weights[-4:].reshape(2, 2)
        marginal, pairs = _expectations(own, steps, present)
        gap = np.where(present, truth - marginal, 0.0).ravel()
        gradient = np.concatenate([np.bincount(columns, gap[cells], minlength=len(names)),
                                   (seen - pairs).ravel()]) - penalty * weights
        # Adam: steps of a size that fits each weight.
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return BlockField(dict(zip(names, weights.tolist())), weights[-4:].reshape(2, 2))


def _expectations(own: np.ndarray, steps: np.ndarray,
                  present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each block's chance of label 1, and the expected number of each pair of labels.

    The recursions run on shares that add up to 1 at every place, so nothing can overflow.
    """
    # By label, place and page: every step works on all pages, which lie side by side.
    own, there = np.ascontiguousarray(own.T), np.ascontiguousarray(present.T)
    local = np.exp(own - own.max(axis=0))
    moves = np.exp(steps - steps.max())
    forward, backward = local.copy(), np.ones_like(local)
    for place in range(len(there)):
        zero, one = forward[:, place]
        if place:
            last0, last1 = forward[:, place - 1]
            zero *= last0 * moves[0, 0] + last1 * moves[1, 0]
            one *= last0 * moves[0, 1] + last1 * moves[1, 1]
        total = zero + one
        zero /= total
        one /= total
    for place in range(len(there) - 2, -1, -1):
        next0, next1 = local[:, place + 1] * backward[:, place + 1]
        zero = next0 * moves[0, 0] + next1 * moves[0, 1]
        one = next0 * moves[1, 0] + next1 * moves[1, 1]
        total = zero + one
        backward[0, place] = np.where(there[place + 1], zero / total, 1.0)
        backward[1, place] = np.where(there[place + 1], one / total, 1.0)
    both = forward * backward
    marginal = (both[1] / (both[0] + both[1])).T
    first, second = forward[:, :-1], (local * backward)[:, 1:]
    joint = [[first[one] * moves[one, other] * second[other] for other in (0, 1)] for one in (0, 1)]
    share = there[1:] / sum(joint[0] + joint[1])
    return marginal, np.array([[(pair * share).sum() for pair in row] for row in joint])


def fit(labelled: DataFrame, most: int = 2000) -> BlockField:
    """Fit on ``labelled`` pages: ``html`` and ``text``, the main text with a line per block.

    At most ``most`` pages are used, those with the smallest hash. Pages without html are left
    out; a null text means that the page has no main text.
    """
    sample = (labelled.where("html is not null").select("html", F.coalesce("text", F.lit("")))
              .orderBy(F.xxhash64("html")).limit(most).collect())
    pages = [blocks(row[0]) for row in sample]
    return fit_field(pages, [main_labels(page, row[1]) for page, row in zip(pages, sample)])


def main_text(pages: DataFrame, field: BlockField) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (blocks joined by line feeds; empty where the page
    has none or its html is null) and ``n_chars``. Repeated rows are returned each, other
    columns are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [field.main_text(html.as_py() or "") for html in batch["html"]]
            yield pa.record_batch({
                "page_id": batch["page_id"], "url": batch["url"],
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(text) for text in texts], pa.int64())})

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
