"""Personal data in texts, also where it is disguised, with positions in the original text.

Detection runs twice.  First the plain text is searched for e-mail
addresses, IPv4 addresses, card numbers and telephone numbers.  Then a chain
of transducers rewrites disguises (look-alike letters and digits, digits
spelled as words, "at" and "dot" in place of the signs) and records which
characters each rewritten piece came from.  The same detectors run on the
rewritten text, and what they find is mapped back to the original
characters.  Such spans are added where no plain one overlaps them, and where
an e-mail address goes on beyond the plain part of it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.rows import add_fields, small_batches

Span = tuple[int, int]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[Span]:
    """Addresses around each @: linear in the text, whatever its runs of letters."""
    end = 0
    at = text.find("@")
    while at >= 0:
        before = text[end:at]
        start = at - len(before) + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def ips(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        if m[1] and all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.span()


DETECTORS: dict[str, Callable[[str], Iterator[Span]]] = {"email": emails, "ip": ips, "card": cards, "phone": phones}

#: Letters and signs that look like ASCII ones; full-width forms follow by rule.
LOOKALIKES = str.maketrans(
    "авекмнорстухАВЕКМНОРСТУХіјѕІЈЅοαενιρτυχΟΑΕΝΙΡΤΥΧ․。·‐‑‒–",
    "abekmhopctyxABEKMHOPCTYXijsIJSoaevipruxOAENIPTYX...----",
) | {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
HAS_LOOKALIKE = re.compile("[" + "".join(map(chr, LOOKALIKES)) + "]")

#: Digits as words, in English, German, French and Spanish.
DIGIT_WORDS = {
    word: str(digit)
    for digit, words in enumerate([
        "zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres", "four vier quatre cuatro",
        "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve",
    ])
    for word in words.split()
} | {"plus": "+"}
_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + r"|\d++)"
#: Spelled digits and groups of digits in a row.
SPELLED = re.compile(rf"(?<!\w){_DIGIT}(?:[ ,.-]{{1,2}}{_DIGIT})+(?!\w)", re.I)
DIGIT_WORD = re.compile(r"[^\W\d_]+|\d+")

_WORD = r"(?:dot|punkt|point|punto)"
_OPEN, _CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
#: "[dot]", "(.)" and " dot "; the other words stand in ordinary prose too, so beside plain dots they count only in brackets.
_DOT = rf"(?:{_OPEN}(?:{_WORD}|\.){_CLOSE}|\s{_WORD}\s)"
_SURE_DOT = rf"(?:{_OPEN}(?:{_WORD}|\.){_CLOSE}|\sdot\s)"
_AT = rf"{_OPEN}(?:at|@|arroba){_CLOSE}"
_NAME, _HOST = r"[\w%+-]{1,64}", r"[\w-]{1,63}"
#: "name [at] host [dot] org" and "name at host dot org"; a bare "at" counts only before a disguised dot.
DISGUISED = re.compile(
    rf"(?<![\w.%+-]){_NAME}(?:(?:\.|{_DOT}){_NAME}){{0,8}}"
    rf"(?:{_AT}{_HOST}(?:(?:\.|{_DOT}){_HOST}){{1,8}}|\s(?:at|arroba)\s{_HOST}(?:\.{_HOST}){{0,8}}{_DOT}{_HOST}(?:(?:\.|{_DOT}){_HOST}){{0,8}})",
    re.I | re.A,
)
#: "name@host [dot] org" and "first[.]last@host.org".
DOTS_ONLY = re.compile(
    rf"(?<![\w.%+-]){_NAME}(?:(?:\.|{_SURE_DOT}){_NAME}){{0,8}}@{_HOST}(?:{_DOT}{_HOST}){{0,8}}(?:(?:\.|{_SURE_DOT}){_HOST}){{0,8}}", re.I | re.A
)
IP_DOTS = re.compile(rf"(?<![0-9])[0-9]++(?:(?:\.|{_DOT})[0-9]++){{3}}", re.I)
HINT = re.compile(r"[\[({<]\s?(?:at|@|arroba)\s?[\])}>]|\s(?:at|arroba)\s[\w.-]{1,130}\s?[\[({<\s]\s?(?:dot|punkt|point|punto|\.)", re.I)
DOT_HINT = re.compile(rf"[\[({{<\s]\s?(?:{_WORD}|\.)\s?[\])}}>\s]", re.I)
DOT, AT = re.compile(_DOT, re.I), re.compile(_AT + r"|\s(?:at|arroba)\s", re.I)
BRACKETED_AT = re.compile(_AT, re.I)

#: Endings of host names that count after a bare "at"; endings that are also common words are left out.
ENDINGS = frozenset("com org net edu gov mil info biz io co uk de fr es eu ch nl pl pt se dk fi cz ru jp cn br au ca mx example".split())
#: Words that stand before "at" in ordinary sentences.
NO_NAMES = frozenset(
    "a about all also and are arrive arrived available back be been book booked buy bought call called click contact download each find follow found free get go here him her hosted i is it join "
    "live located look looked looking looks me meet met more now offered on online only open or order ordered out page published read register registered released see seen shop sign site sold "
    "start started stay stop store that them there these they this those today tomorrow up us visit visited was watch we website were work worked working works write you".split()
)


def is_address(found: str) -> bool:
    """Whether a disguised address is one: with a bare "at", its name must not be an everyday word and its host must end like one."""
    if BRACKETED_AT.search(found):
        return True
    name, host = AT.split(found, maxsplit=1)
    return name.lower() not in NO_NAMES and re.split(r"\W+", found)[-1].lower() in ENDINGS and bool(host)


class Rewritten:
    """A text with replaced pieces that knows where each of its characters came from."""

    def __init__(self, text: str):
        self.text = text
        self.starts, self.sources = [0], [(0, 0)]  # pieces: start here; start in the source and its length there, 0 if copied

    def apply(self, replacements: list[tuple[int, int, str]]) -> Rewritten:
        """Replaces disjoint pieces (start, end, new), in order, of this text."""
        out, parts, length, last = Rewritten(""), [], 0, 0
        out.starts, out.sources = [], []
        for start, end, new in [*replacements, (len(self.text), len(self.text), "")]:
            if start > last:  # copied: keep this text's own pieces
                at = last
                while at < start:
                    i = bisect_right(self.starts, at) - 1
                    stop = min(start, self.starts[i + 1] if i + 1 < len(self.starts) else start)
                    source, size = self.sources[i]
                    out.starts.append(length + at - last)
                    out.sources.append((source, size) if size else (source + at - self.starts[i], 0))
                    at = stop
                parts.append(self.text[last:start])
                length += start - last
            if new:
                out.starts.append(length)
                first, final = self.source(start, end)
                out.sources.append((first, final - first))
                parts.append(new)
                length += len(new)
            last = end
        out.text = "".join(parts)
        return out

    def source(self, start: int, end: int) -> Span:
        """The source characters of ``text[start:end]``, whole pieces where they were replaced."""
        i, j = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        (first, size), (last, length) = self.sources[i], self.sources[j]
        return first if size else first + start - self.starts[i], last + length if length else last + end - self.starts[j]


def undisguise(text: str) -> Rewritten | None:
    """``text`` with disguises rewritten; None when it holds none."""
    out = Rewritten(text.translate(LOOKALIKES) if HAS_LOOKALIKE.search(text) else text)
    changed = out.text != text
    joined: list[tuple[int, int, str]] = []
    for m in SPELLED.finditer(out.text):
        digits = [(m.start() + w.start(), m.start() + w.end(), DIGIT_WORDS.get(w[0].lower(), w[0])) for w in DIGIT_WORD.finditer(m[0])]
        if sum(len(new) for *_, new in digits) >= 8 and any(new != "+" and new != out.text[a:b] for a, b, new in digits):
            joined += [digits[0], *((before[1], b, new) for before, (_, b, new) in zip(digits, digits[1:]))]  # what stands between two digits goes
    if joined:
        out, changed = out.apply(joined), True
    dotted = DOT_HINT.search(out.text)
    steps = [(IP_DOTS, bool, ((DOT, "."),))] if dotted else []  # first, so that "at 10 dot 0 dot 0 dot 7" is no e-mail address
    steps += [(DISGUISED, is_address, ((AT, "@"), (DOT, ".")))] if HINT.search(out.text) else []
    steps += [(DOTS_ONLY, bool, ((DOT, "."),))] if dotted and "@" in out.text else []
    for pattern, good, signs in steps:
        found = [(m.start() + s.start(), m.start() + s.end(), new) for m in pattern.finditer(out.text) if good(m[0]) for sign, new in signs for s in sign.finditer(m[0])]
        if found:
            out, changed = out.apply(sorted(found)), True
    return out if changed else None


def spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and all spans: (kind, start, end) in code points, by kind, then start."""
    text = text or ""
    plain = [(kind, *span) for kind, detect in DETECTORS.items() for span in detect(text)]
    clear = undisguise(text)
    if clear is None:
        return plain, plain
    taken = sorted((a, b, kind) for kind, a, b in plain)
    found = []
    for kind, detect in DETECTORS.items():
        for span in detect(clear.text):
            a, b = clear.source(*span)
            i = bisect_right(taken, (b,)) - 1
            if i < 0 or taken[i][1] <= a or kind == taken[i][2] == "email" and a <= taken[i][0] and taken[i][1] <= b:
                found.append((kind, a, b))
    order = list(DETECTORS)
    return plain, sorted({*plain, *found}, key=lambda s: (order.index(s[0]), s[1], s[2]))


def listed(found: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in found)


def redacted(text: str, found: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, last = [], 0
    for kind, a, b in sorted(found, key=lambda s: (s[1], -s[2])):
        if a >= last:
            parts += [text[last:a], f"[{kind.upper()}]"]
        last = max(last, b)
    return "".join([*parts, text[last:]])


def find_personal_data(docs: DataFrame, text: str | Column = "text") -> DataFrame:
    """``docs`` with ``plain_spans`` and ``spans`` ("kind:start:end,...") of every text.

    Positions count code points and ends are exclusive.  Null and empty texts
    have none.  Columns with these names are replaced; repeated rows are
    answered each, and no rows give no rows.
    """
    def row(value: str | None) -> tuple[str, str]:
        plain, every = spans(value)
        return listed(plain), listed(every)

    return add_fields(docs, row, "plain_spans string, spans string", [text])


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind.

    Null and empty texts stay as they are, repeated rows are treated each,
    other columns are kept, and no rows give no rows.
    """
    small_batches(docs.sparkSession)
    clean = F.pandas_udf(lambda texts: texts.map(lambda t: None if t is None else redacted(t, spans(t)[1])), "string")
    return docs.withColumn(text, clean(text))
