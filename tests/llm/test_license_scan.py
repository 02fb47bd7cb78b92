from __future__ import annotations

import re

import pytest

from driftwatch.llm import license_scan as scan

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_words_match_the_pattern():
    text = "".join(map(chr, range(1, 400))) + " MIT-License v2.0 Ünïcode x"
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert scan.words_of(text) == [w.encode() for w in WORDS.findall(lower)]


def test_optional_and_replaceable_regions():
    a = scan.compiled("x", "Made by <who:3> under [the [old]] rules")
    for text, fits in [
        ("made by Ann under rules", True), ("Made by A B C under the old rules!", True), ("made by under the rules", True),
        ("made by A B C D under rules", False), ("made by Ann under old rules", False), ("made by Ann under the rule", False),
    ]:
        assert (a.ends(scan.words_of(text), 0) is not None) == fits, text


def test_shipped_templates_accept_filled_wording_and_reject_changed_wording():
    for automaton in scan.shipped_templates():
        words, states = [], automaton.start
        while scan.END not in states:  # the last alternative skips what may be skipped
            words.append(automaton.reads[states[-1]] or b"someone")
            states = automaton.follow[states[-1]]
        text = b" ".join(words).decode()
        assert automaton.label in scan.scan(f"Hello. {text}. Bye", {})[5].split(",")
        if len(words) > 20:
            changed = text.replace(words[9].decode(), "never", 1)
            assert automaton.label not in scan.scan(changed, {})[5].split(",")


@pytest.mark.parametrize(("text", "label"), [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License", "cc-by-sa"),
    ("is licensed under Creative Commons Attribution-NoDerivatives 4.0 International", "cc-by-nd"),
    ("licensed under a Creative Commons Attribution-Noncommercial 3.0 United States License", "cc-by-nc"),
    ("licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 2.5 License.", "cc-by-nc-sa"),
    ("licensed under a Creative Commons Attribution-Noncommercial-No Derivative Works 2.5 License.", "cc-by-nc-nd"),
    ("available under the Creative Commons Attribution-ShareAlike License 4.0;", "cc-by-sa"),
    *[(f"Licensed under CC {name} {version}.", "cc-" + name.lower()) for name in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("2.5", "4.0")],
])
def test_creative_commons_notices(text, label):
    assert scan.scan(f"Hello. {text} Bye", {})[5] == label


def test_long_notice_is_covered_whole():
    text = (
        "This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy of this license, "
        "visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."
    )
    assert scan.scan(text, {})[6] == 1 - 3 / len(scan.words_of(text))


def test_rows(spark):
    rows = [(1, None), (2, ""), (3, "Released under the MIT License. Not the MIT license license"), (4, "The MIT  LICENSE, or Apache-License"), (4, "x " * 50_000 + "general public license")]
    out = scan.scan_licenses(spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, labels string")).orderBy("doc_id", "n_words").collect()
    got = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in out]
    assert got == [(0, 0, None, None, ""), (0, 0, None, None, ""), (10, 2, 3, 7, "mit"), (6, 2, 1, 4, "apache,mit"), (50_003, 1, 50_000, 50_000, "gpl")]
    assert out[2].labels == "mit" and 0 < out[2].score < 1 and out[0].score == 0
    assert scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
