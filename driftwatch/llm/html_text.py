"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

A page becomes a sequence of leaf blocks: stretches of text between the
starts and ends of block elements.  Each block has features from its
ancestors (tags, words of class, id and role) and from its text.  The field
scores every block as main text or not and every pair of neighbours; Viterbi
decoding picks the best labels for the page as a whole.  It is trained on a
few labelled pages that ship with the library.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache
from html import unescape
from pathlib import Path

from pyspark.sql import DataFrame

from driftwatch.llm.rows import add_fields

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup and no text of the page.
RAW = frozenset("script style title textarea noscript iframe".split())
#: Elements with markup in them whose text is no text of the page.
SILENT = frozenset("template svg select button".split())
#: Elements that end a silent one which has no end tag of its own.
FLOW = frozenset(
    "address article aside blockquote dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
#: Elements that end when the next of the same kind starts.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)""", re.S
)
SILENT_TAG = re.compile(rf"<(?P<end>/?)(?P<name>{'|'.join(sorted(SILENT))})(?=[\s/>])[^<>]*", re.I)
NAMES = re.compile(r"""\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")


def singular(name: str) -> str:
    return name.removesuffix("s")


@dataclass(slots=True)
class Block:
    text: str
    features: list[str]
    main: bool


def features(tags: Sequence[tuple[str, tuple[str, ...], str | None]], text: str, linked: int) -> list[str]:
    """What the field sees of a block: its ancestors' tags and names, and the kind of its text."""
    words = text.count(" ") + 1
    seen = {f"in {tag}" for tag, _, _ in tags} | {f"named {name}" for _, names, _ in tags for name in names}
    seen |= set() if any(names for _, names, _ in tags) else {"named nothing"}
    return [
        "any", *sorted(seen), f"words {min(4, words.bit_length())}",
        "sentence" if text[-1] in ".!?…\"”" else "no sentence", "links" if 2 * linked > len(text) else "few links", "mark" if "©" in text else "no mark",
    ]


def ended(html: str) -> set[int]:
    """Where the silent elements start that have an end tag of their own."""
    waiting, out = defaultdict(list), set()
    for m in SILENT_TAG.finditer(html):
        starts = waiting[m["name"].lower()]
        if not m["end"]:
            if not m[0].endswith("/"):
                starts.append(m.start())
        elif starts:
            out.add(starts.pop())
    return out


def blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order; white space inside a block is one space.

    Text of a silent element is left out up to its end tag.  Without one it
    ends where its parent does or the next paragraph or other block starts.
    """
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], str | None]] = []
    parts: list[str] = []
    at = linked = links = 0
    silent: int | None = None  # place of the outermost open silent element in the stack
    loose = False  # it has no end tag of its own
    whole: set[int] | None = None

    def add(piece: str) -> None:
        nonlocal linked
        if piece and silent is None:
            parts.append(unescape(piece) if "&" in piece else piece)
            linked += len(piece) if links else 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            marks = [mark for *_, mark in stack if mark]
            out.append(Block(text, features(stack, text, linked), marks[-1:] == ["yes"]))
        parts.clear()
        linked = 0

    while m := TAG.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        tag = (m["name"] or "").lower()
        if not tag:
            continue
        closed = m["rest"].endswith("/")
        if silent is not None:
            if m["end"]:
                links = 0 if tag == "a" else links
                i = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), len(stack))
                if i >= silent:
                    del stack[i:]
                    silent = silent if len(stack) > silent else None
                    continue
            elif not (loose and tag in FLOW):
                if tag not in RAW and tag not in INLINE and tag not in VOID and not closed:
                    stack.append((tag, (), None))
                if tag not in RAW or closed:
                    continue
            if tag not in RAW:
                del stack[silent:]
                silent = None
        if m["end"]:
            if tag == "a":
                links = 0
            elif tag not in INLINE:
                close()
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
        elif tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else at if closed else len(html)
        elif tag in SILENT:
            if not closed:
                whole = ended(html) if whole is None else whole
                silent, loose = len(stack), m.start() not in whole
                stack.append((tag, (), None))
        elif tag in INLINE:
            if tag == "a":
                links = 1
            elif tag == "br":
                parts.append(" ")
        else:
            close()
            links = 0
            if stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in SIBLINGS):
                stack.pop()
            if tag not in VOID:
                names = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(m["rest"])} if "=" in m["rest"] else {}
                mark = names.pop("data-main", None)
                stack.append((tag, tuple(w for value in names.values() for w in map(singular, WORD.findall(value.lower()))), mark))
    add(html[at:])
    del stack[len(stack) if silent is None else silent :]
    close()
    return out


@dataclass
class Field:
    """Weights for "this block is main text" by feature, and for each pair of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=lambda: defaultdict(float))
    pairs: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, page: Sequence[Block]) -> list[float]:
        known = self.weights
        return [sum([known[f] for f in b.features if f in known]) for b in page]

    def decode(self, page: Sequence[Block]) -> list[bool]:
        """The most likely labels of the page's blocks (Viterbi)."""
        (a, b), (c, d) = self.pairs
        off = on = 0.0
        back: list[tuple[bool, bool]] = []
        for i, score in enumerate(self.scores(page)):
            if i:
                back.append((on + c > off + a, on + d > off + b))
                off, on = max(off + a, on + c), max(off + b, on + d)
            on += score
        label = on > off
        labels = [label]
        for step in reversed(back if page else []):
            label = step[label]
            labels.append(label)
        return labels[::-1] if page else []

    def learn(self, page: Sequence[Block], rate: float, decay: float) -> None:
        """One step up the gradient of the page's log-likelihood (forward-backward)."""
        scores, n = self.scores(page), len(page)
        local = [(0.0, s) for s in scores]
        forward, backward = [local[0]], [(0.0, 0.0)]
        for i in range(1, n):
            forward.append(tuple(local[i][y] + _logsum(*(forward[-1][x] + self.pairs[x][y] for x in (0, 1))) for y in (0, 1)))
            last = local[n - i]
            backward.append(tuple(_logsum(*(self.pairs[x][y] + last[y] + backward[-1][y] for y in (0, 1))) for x in (0, 1)))
        backward.reverse()
        total = _logsum(*forward[-1])
        for i, block in enumerate(page):
            step = rate * (block.main - math.exp(forward[i][1] + backward[i][1] - total))
            for f in block.features:
                self.weights[f] += step - rate * decay * self.weights[f]
        old = [row[:] for row in self.pairs]
        for i in range(1, n):
            for x in (0, 1):
                for y in (0, 1):
                    expected = math.exp(forward[i - 1][x] + old[x][y] + local[i][y] + backward[i][y] - total)
                    true = page[i - 1].main == x and page[i].main == y
                    self.pairs[x][y] += rate * (true - expected)


def _logsum(a: float, b: float) -> float:
    top = max(a, b)
    return top + math.log(math.exp(a - top) + math.exp(b - top))


def train(pages: Sequence[str], rounds: int = 150, rate: float = 0.1, decay: float = 0.003) -> Field:
    """A field fitted to labelled pages: elements marked ``data-main="yes"`` hold main text."""
    parsed, out = [b for b in map(blocks, pages) if b], Field()
    for i in range(rounds):
        for page in parsed:
            out.learn(page, rate / (1 + i / 50), decay)
    out.weights = dict(out.weights)
    return out


def shipped_pages() -> list[str]:
    """The labelled pages of ``labelled_pages.html``."""
    return Path(__file__).with_name("labelled_pages.html").read_text(encoding="utf-8").split("<!-- page -->")[1:]


@cache
def shipped_field() -> Field:
    return train(shipped_pages())


def main_text(html: str | None, tagger: Field) -> str:
    """The page's main blocks in order, joined by line ends; empty when there is none."""
    page = blocks(html or "")
    return "\n".join(b.text for b, main in zip(page, tagger.decode(page)) if main)


def extract_text(pages: DataFrame, html: str = "html", tagger: Field | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its code points.

    Null and empty pages have an empty text.  Columns with these names are
    replaced; repeated rows are answered each, and no rows give no rows.
    """
    tagger = tagger or shipped_field()

    def row(value: str | None) -> tuple[str, int]:
        text = main_text(value, tagger)
        return text, len(text)

    return add_fields(pages, row, "text string, n_chars long", [html])
