"""Licence wording in texts, by templates compiled into token automata.

A template is licence wording with optional and replaceable regions.  It
compiles into a non-deterministic automaton over words: an optional region
can be skipped, a replaceable one accepts any words up to its limit or any
number, a choice accepts one of its wordings, and everything else must match
word for word.  A text has a licence's label when
some stretch of it takes the automaton from start to end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from driftwatch.llm.rows import add_fields

#: Words that name a licence when they stand side by side, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

FIELDS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

#: Every ASCII character but digits and letters separates words; letters become lower case.
TO_WORDS = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
MARKUP = re.compile(r"\[|\]|\^|<[^<>:]*:(\d+)>|\{([^{}]*)\}|[^\[\]^<>{}]+")
#: What the states of replaceable regions read: any word, or any number, for which "00" stands.
ANY, NUMBER, END = b"", b"00", -1


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(TO_WORDS).split()


@dataclass
class Automaton:
    """States in arrays: the word a state reads (``ANY`` reads all, ``NUMBER`` all digits) and the states that follow."""

    label: str
    reads: list[bytes] = field(default_factory=list)
    follow: list[tuple[int, ...]] = field(default_factory=list)
    start: tuple[int, ...] = ()
    required: frozenset[bytes] = frozenset()

    def state(self, word: bytes, after: tuple[int, ...]) -> tuple[int, ...]:
        self.reads.append(word)
        self.follow.append(after)
        return (len(self.reads) - 1,)

    def ends(self, words: Sequence[bytes], at: int) -> int | None:
        """Where the longest match that starts at word ``at`` ends; None without one."""
        states, end = set(self.start), None
        while states and at < len(words):
            word, at = words[at], at + 1
            read = (word, ANY, NUMBER) if word.isdigit() else (word, ANY)
            states = {n for s in states if self.reads[s] in read for n in self.follow[s]}
            if END in states:
                states.discard(END)
                end = at
        return end


def compiled(label: str, template: str) -> Automaton:
    """The automaton of one template, built from its last word to its first."""
    out = Automaton(label)
    levels: list[list] = [[]]
    for m in MARKUP.finditer(template):
        if m[0] == "[":
            levels.append([])
        elif m[0] == "]":
            levels[-2].append(levels.pop())
        elif m[1]:
            levels[-1].append(int(m[1]))
        elif m[2]:
            levels[-1].append(tuple(map(words_of, m[2].split("|"))))
        elif m[0] == "^":
            levels[-1].append(NUMBER)
        else:
            levels[-1] += words_of(m[0])

    def build(items: Iterable, after: tuple[int, ...]) -> tuple[int, ...]:
        for item in reversed(list(items)):
            if isinstance(item, bytes):
                after = out.state(item, after)
            elif isinstance(item, list):
                after = build(item, after) + after
            elif isinstance(item, tuple):
                after = tuple(s for choice in item for s in build(choice, after))
            else:
                entry = after
                for _ in range(item):
                    entry = out.state(ANY, entry) + after
                after = entry
        return after

    out.start = build(levels[0], (END,))
    out.required = frozenset(w for w in levels[0] if isinstance(w, bytes) and w != NUMBER)
    return out


@cache
def shipped_templates() -> tuple[Automaton, ...]:
    """The automata of ``license_templates.txt``."""
    text = re.sub(r"^#.*\n", "", Path(__file__).with_name("license_templates.txt").read_text(encoding="utf-8"), flags=re.M)
    return tuple(compiled(*part.split("\n", 1)) for part in re.split(r"^== ", text, flags=re.M)[1:])


def phrase_places(words: Sequence[bytes], phrases: dict[str, str]) -> list[tuple[int, int, str]]:
    """Start, length and label of every place where a phrase's words stand side by side."""
    out = []
    for phrase, label in phrases.items():
        first, *rest = phrase.encode().split()
        at = -1
        for _ in range(words.count(first)):
            at = words.index(first, at + 1)
            if words[at + 1 : at + 1 + len(rest)] == rest:
                out.append((at, 1 + len(rest), label))
    return sorted(out)


def scan(text: str | None, phrases: dict[str, str]) -> tuple:
    """The values of ``FIELDS`` for one text."""
    words = words_of(text or "")
    present = set(words)
    base = phrase_places(words, {p: label for p, label in phrases.items() if present.issuperset(p.encode().split())})
    covered = {i for at, size, _ in base for i in range(at, at + size)}
    labels = {label for *_, label in base}
    for automaton in shipped_templates():
        if automaton.required <= present:
            first = {automaton.reads[s] for s in automaton.start}
            end = 0
            for at in [i for i, w in enumerate(words) if w in first]:
                if at >= end and (stop := automaton.ends(words, at)):
                    labels.add(automaton.label)
                    covered.update(range(at, stop))
                    end = stop
    listed = ",".join(sorted({label for *_, label in base}))
    return len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None, listed, ",".join(sorted(labels)), len(covered) / max(1, len(words))


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` with licence labels per text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where
    the phrases stand; ``labels`` adds the labels of matching templates;
    ``score`` is the share of the text's words that belong to licence wording.
    Null and empty texts have no words and no label.  Columns with the names
    in ``FIELDS`` are replaced; repeated rows are answered each.
    """
    return add_fields(docs, lambda t: scan(t, phrases), FIELDS, [text])
