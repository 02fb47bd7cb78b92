"""Line-first cleaning: rules remove lines, then documents that lost too much text go.

Every line is judged by itself.  A line fails as

* ``navigation`` when a quarter of its words are menu separators;
* ``boilerplate`` when it is short and holds a stock phrase of web pages;
* ``symbols`` when runs of symbols or exclamation marks hang on many words;
* ``punctuation`` when it is short and ends without a sentence mark.

Lines without a word are no lines to judge; they stay between kept lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftwatch.llm.rows import add_fields

SEPARATORS = frozenset("| · • > » / - –".split())
#: Stock phrases of pages rather than of texts, in lower case.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "uses cookies",
    "enable javascript", "sign up for", "subscribe to our", "click here", "skip to content", "back to top", "share this",
)
BOILERPLATE_WORDS = 20
SHORT_LINE_WORDS = 5
SENTENCE_END = re.compile(r"""[.!?…:;。！？]["'”’»)\]]*$""")
SYMBOL_RUN = re.compile(r"[#*$%&|<>!?]{2,}(?=[ \t\r\x0b\x0c]|$)")
SYMBOLS = re.compile(r"[#*$%&|<>]")
WHITE_SPACE = " \t\n\x0b\x0c\r"

FIELDS = (
    "clean_text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_removed_lines long, removed_words long, base_failed boolean, kept boolean"
)


def failed_rule(line: str) -> str | None:
    """The first rule that ``line`` fails; None for a good line or one without words."""
    words = line.strip(WHITE_SPACE).split()
    if not words:
        return None
    if len(words) >= 3 and sum(w in SEPARATORS for w in words) * 4 >= len(words):
        return "navigation"
    if len(words) <= BOILERPLATE_WORDS and any(phrase in line.lower() for phrase in BOILERPLATE):
        return "boilerplate"
    if len(SYMBOL_RUN.findall(line)) * 4 > len(words):
        return "symbols"
    if len(words) < SHORT_LINE_WORDS and not SENTENCE_END.search(line.rstrip()):
        return "punctuation"
    return None


def repeated_words(words: Sequence[bytes], window: int = 3) -> int:
    """Words that stand in a window of ``window`` words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def judge(text: str | None, min_words: int, max_lost: float) -> tuple:
    """The values of ``FIELDS`` for one text."""
    text = text or ""
    words = text.encode().split()
    kept, seen, repeats, removed, lost = [], set(), 0, 0, 0
    for line in text.split("\n"):
        size = len(line.encode().split())
        if size:
            repeats += line in seen
            seen.add(line)
        if size and failed_rule(line):
            removed, lost = removed + 1, lost + size
        else:
            kept.append(line)
    repeated = repeated_words(words)
    base_failed = len(words) < min_words or 100 * repeated > 50 * len(words)
    return (
        "\n".join(kept), len(words), len(text) - sum(map(text.count, WHITE_SPACE)), len(SYMBOLS.findall(text)), repeats, repeated,
        removed, lost, base_failed, not base_failed and lost <= max_lost * len(words),
    )


def clean_lines(docs: DataFrame, text: str = "text", min_words: int = 50, max_lost: float = 0.3) -> DataFrame:
    """``docs`` with the cleaned text, the counts behind the verdict and ``kept``.

    A document is kept when it has ``min_words`` words, at most half of them
    in repeated three-word windows, and its failing lines hold at most
    ``max_lost`` of its words.  Words are runs of characters other than ASCII
    white space.  A null or empty text has no words, an empty clean text, and
    isn't kept.  Columns of ``docs`` with the names in ``FIELDS`` are
    replaced; repeated rows are judged each, and no rows give no rows.
    """
    return add_fields(docs, lambda t: judge(t, min_words, max_lost), FIELDS, [text])
