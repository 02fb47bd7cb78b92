from __future__ import annotations

from itertools import product

import pytest

from driftwatch.llm import html_text


def test_blocks_of_broken_markup():
    page = """<title>no</title><p><b>One &amp;<br>two<p>three <i>f</i>our<script>var t="</p>";</script><ul><li>a<li>b</ul><!-- x --><div title="1>0">c&nbsp; d</div> e &am <a"""
    assert [b.text for b in html_text.blocks(page)] == ["One & two", "three four", "a", "b", "c d", "e &am"]


@pytest.mark.parametrize(("page", "texts"), [
    ('<article><p>One <svg class="icon"/>two</p><p>three</p></article>', ["One two", "three"]),
    ("<article><div><button>Share</div><p>One</p><p>two</p></article>", ["One", "two"]),
    ("<article><select><option>A<option>B<p>One</p><p>two</p></article><button>x</button> three", ["One", "two", "three"]),
    ("<p>One <svg><title/><g><path/><text>no</text></g></svg>two <button><div>no</div><p>no</p></button>three</p>", ["One two three"]),
    ("<template><p>no</p><template><p>no</p></template><p>no</p></template><p>One", ["One"]),
    ("<div>One <button>no</div>two<script>no", ["One", "two"]),
])
def test_only_the_text_of_icons_and_controls_is_left_out(page, texts):
    assert [b.text for b in html_text.blocks(page)] == texts


def test_decoding_finds_the_best_labels():
    field, page = html_text.shipped_field(), html_text.blocks(html_text.shipped_pages()[2])[:9]
    scores = field.scores(page)

    def total(labels):
        return sum(s for s, y in zip(scores, labels) if y) + sum(field.pairs[a][b] for a, b in zip(labels, labels[1:]))

    best = max(product((0, 1), repeat=len(page)), key=total)
    assert [int(y) for y in field.decode(page)] == list(best)


def test_accuracy_on_held_out_pages():
    pages = html_text.shipped_pages()
    right = total = 0
    for fold in range(4):
        field = html_text.train([p for i, p in enumerate(pages) if i % 4 != fold])
        for page in map(html_text.blocks, pages[fold::4]):
            labels = field.decode(page)
            right += sum(b.main == y for b, y in zip(page, labels))
            total += len(page)
    assert right >= 0.8 * total, (right, total)


PARAGRAPHS = ["The lake froze early this year.", "Skaters came from all three villages, and the old ferry lay still.", "Nobody fell in.", "By March it was over."]


@pytest.mark.parametrize("frame", [
    "{}", "<html><body>{}</body></html>", "<html><body><h1>The lake</h1>{}</body></html>", "<body><div>{}</div></body>", "<body><div><div>{}</div></div><footer>Made at home</footer></body>",
    "<body><nav><a>Home</a><a>About</a></nav>{}</body>", "<body><table><tr><td>{}</td></tr></table></body>", "<body><section>{}</section></body>",
])
def test_pages_without_article_or_names_keep_all_paragraphs(frame):
    """None of these pages is among the labelled ones."""
    for texts in (PARAGRAPHS, PARAGRAPHS[:2], PARAGRAPHS[1:] * 5):
        found = html_text.main_text(frame.format("".join(f"<p>{t}</p>" for t in texts)), html_text.shipped_field()).split("\n")
        assert [t for t in found if t != "The lake"] == texts
        assert ("The lake" in found) == ("<h1>" in frame)


def test_rows(spark):
    article = "<nav><a>Home</a></nav><article><h1>T</h1><p>It rained all day &amp; night.</p></article><footer>&copy; x</footer>"
    long = "<article>" + "<p>It rained again.</p>" * 20_000 + "</article>"
    pages = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, article, 5), (3, article, 5), (4, long, 5)], "page_id long, html string, text int")
    out = html_text.extract_text(pages).orderBy("page_id").collect()
    assert [r.text for r in out][:4] == ["", "", "T\nIt rained all day & night.", "T\nIt rained all day & night."]
    assert out[4].n_chars == len(out[4].text) == 17 * 20_000 - 1
    assert html_text.extract_text(pages.limit(0)).count() == 0
