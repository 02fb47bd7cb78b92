"""Personal-data spans; all addresses, numbers and names here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from driftwatch.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def slow_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            good = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")), "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}
            if good[kind]:
                out.append((kind, *m.span()))
    return out


def test_plain_spans_match_the_patterns_on_random_texts():
    rnd = random.Random(1)
    pieces = ["a", "x.y", "@", "@", ".", "b-c", "_", " ", "-", "+", "+4", "12", "255", "256", "1.2.3.4", "4111111111111111", "(0)", "é", "\n", "7"]
    for _ in range(4000):
        text = "".join(rnd.choices(pieces, k=rnd.randrange(1, 25)))
        assert pii.spans(text)[0] == slow_spans(text), text


@pytest.mark.parametrize(("text", "kind", "source"), [
    ("Write to jane.doe [at] example [dot] com today.", "email", "jane.doe [at] example [dot] com"),
    ("mail jane at example dot co dot uk, please", "email", "jane at example dot co dot uk"),
    ("mail jаne@exаmple.com now", "email", "jаne@exаmple.com"),
    ("ask info at shop dot example dot de about it", "email", "info at shop dot example dot de"),
    ("look [at] example dot museum", "email", "look [at] example dot museum"),
    ("jane(at)example.com", "email", "jane(at)example.com"),
    ("call plus one five five five, zero one two three four five six now", "phone", "plus one five five five, zero one two three four five six"),
    ("host １０.0.0.７ is up", "ip", "１０.0.0.７"),
    ("write to jane@example[dot]com now", "email", "jane@example[dot]com"),
    ("write to jane@example dot com now", "email", "jane@example dot com"),
    ("jane [at] example[.]com", "email", "jane [at] example[.]com"),
    ("mail jane at mail.example[.]com", "email", "jane at mail.example[.]com"),
    ("mail jane[.]doe@example.co[.]uk now", "email", "jane[.]doe@example.co[.]uk"),
    ("host 10[.]0[.]0[.]7 is up", "ip", "10[.]0[.]0[.]7"),
    ("the host at 10 dot 0 dot 0 dot 7 is up", "ip", "10 dot 0 dot 0 dot 7"),
    ("call plus four nine 171 two three four five six seven now", "phone", "plus four nine 171 two three four five six seven"),
    ("call +49 171 two three four five six seven now", "phone", "+49 171 two three four five six seven"),
])
def test_disguised_data_maps_back_to_the_source(text, kind, source):
    plain, every = pii.spans(text)
    assert (kind, text.index(source), text.index(source) + len(source)) in every
    assert set(plain) <= set(every)
    assert pii.redacted(text, every) == text.replace(source, f"[{kind.upper()}]")


@pytest.mark.parametrize("text", ["We met at noon. Look at example.com for more.", "one or two of the three, four at most", "the point at issue", "Preis – 5 · 6", "in 1990, 1991 or one, two", "plus 12 000 000 dot 5",
    "Look at example dot com for more.", "We met at noon dot matrix printers", "Visit us at example dot org today", "They arrived at the dot and left", "Stop at every red dot on the map",
    "She works at home dot by dot", "the cat sat at dawn point by point", "Find it at shop dot example dot com"])
def test_ordinary_prose_has_none(text):
    assert pii.spans(text) == ([], [])


def test_prose_after_an_address_stays():
    for text in ("jane@example.com point taken", "+4912345678 two times"):
        assert pii.redacted(text, pii.spans(text)[1]) in ("[EMAIL] point taken", "[PHONE] two times")


def test_frames_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a@b.co", "x"), (3, "a@b.co", "x"), (4, "1" * 100_000 + " " + "a" * 100_000 + "@ " + "0" * 9000 + "1.2.3.0", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    assert [r.spans for r in pii.find_personal_data(docs).orderBy("doc_id").collect()] == ["", "", "email:0:6", "email:0:6", "ip:200003:209010"]
    assert [r.text for r in pii.redact(docs).orderBy("doc_id").collect()][:4] == [None, "", "[EMAIL]", "[EMAIL]"]
    assert pii.find_personal_data(docs.limit(0)).count() == pii.redact(docs.limit(0)).count() == 0
