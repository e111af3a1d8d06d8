"""Test main text extraction on handwritten pages and synthetic pages held out from training."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest

from tenderlens.llm.dom import Forest
from tenderlens.llm.main_text import (
    decode,
    default_trees,
    extract_main_text,
    main_texts,
)
from tenderlens.llm.page_layouts import ARTICLE_MARKER, generate_synthetic_pages
from tests.llm import support

TITLE = "The bridge reopens"
FIRST_PARAGRAPH = "After two years of repairs, the old bridge carries traffic again, to the relief of many."
SECOND_PARAGRAPH = "The council paid less than planned. A footpath will follow in spring, the mayor said."
BODY = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"{TITLE} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">Local news</a><li><a href="/s">Sport</a></ul>'
READER_COMMENT = (
    "<p>I have crossed it daily for years, and I say that it was about time, too.</p>"
    * 4
)

PAGE_BOILERPLATE = [
    f"<nav>{LINKS}</nav>",
    f"<div>{LINKS}</div>",
    "<header><h1>The Valley Post</h1><p>All the news of the valley, every day.</p></header>",
    "<footer><p>Copyright The Valley Post. All rights reserved.</p></footer>",
    '<div id="cookieBanner">We use cookies to improve your visit. <a>Accept</a></div>',
    f'<div class="sidebar"><h3>About us</h3>{READER_COMMENT}</div>',
    f'<section id="comments"><h2>Comments</h2><article>{READER_COMMENT}</article></section>',
]
INLINE_BOILERPLATE = [
    '<div class="ad">Buy two umbrellas today, and get a third one free.</div>',
    "<aside><p>Read also how the ferry was sold, and who bought it.</p></aside>",
    "<form><label>Your address</label><input><button>Subscribe</button></form>",
    f'<div class="comments">{READER_COMMENT}</div>',
    '<script>if (a < b) document.write("</p><p>no")</script><style>p {}</style><!-- <p>no -->',
    '<p hidden>Unseen.</p><div style="display: none">Unseen.</div><noscript>Enable it</noscript>',
]
CONTENT_WRAPPERS = [
    "<article>{}</article>",
    "<main>{}</main>",
    '<div class="post-body">{}</div>',
    '<div id="content"><div>{}</div></div>',
]


def extract_texts(*pages: str | None) -> list[str]:
    return main_texts(default_trees(), pa.array(pages, pa.string())).to_pylist()


@pytest.mark.parametrize("frame", [*CONTENT_WRAPPERS, "<div>{}</div>"])
def test_removes_boilerplate_around_article(frame):
    article = frame.format(BODY)
    pages = [
        before + article + after
        for before, after in product(PAGE_BOILERPLATE[:-1], PAGE_BOILERPLATE)
    ]
    assert set(extract_texts(*pages)) == {ARTICLE}


@pytest.mark.parametrize("frame", CONTENT_WRAPPERS)
def test_removes_boilerplate_inside_article(frame):
    bodies = [
        BODY.replace("</p>", f"</p>{boilerplate}", 1)
        for boilerplate in INLINE_BOILERPLATE
    ]
    assert set(
        extract_texts(*(PAGE_BOILERPLATE[0] + frame.format(body) for body in bodies))
    ) == {ARTICLE}


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>Fish &amp; chips &lt;b&gt; caf&eacute; &#x1F600;",
            "Fish & chips <b> café 😀",
        ),
        (
            "<P>un<B>bro</B>ken \n\t words<br>next<p>unclosed",
            "unbroken words next unclosed",
        ),
        (
            '<p title="a > b">See <a href="/x">the plan</a>, 1 < 2.</p>',
            "See the plan, 1 < 2.",
        ),
        (
            "<h2>Costs</h2><ul><li>Steel<li>Paint</ul><p>Ok.</p>",
            "Costs Steel Paint Ok.",
        ),
        (
            "<table><tr><td>Year<td>Cars</table><blockquote>Well.</blockquote>",
            "Year Cars Well.",
        ),
        (f"<p>{SECOND_PARAGRAPH}</p>", SECOND_PARAGRAPH),
    ],
)
def test_preserves_all_article_blocks(markup, text):
    page = f"<title>No</title>{PAGE_BOILERPLATE[0]}<article>{BODY}{markup}</article>{PAGE_BOILERPLATE[3]}"
    assert extract_texts(page) == [f"{ARTICLE} {text}"]


def test_precision_and_recall_on_held_out_layouts():
    pages = list(generate_synthetic_pages(300, seed=1))
    extracted_words = " ".join(extract_texts(*pages)).split()
    expected_words = [
        word
        for text_run in Forest(pages).runs.values()
        for word in text_run.split()
        if ARTICLE_MARKER in word
    ]
    true_positives = sum(ARTICLE_MARKER in word for word in extracted_words)
    assert (
        true_positives / len(extracted_words) > 0.95
        and true_positives / len(expected_words) > 0.95
    )


def test_decode_finds_optimal_consistent_selection():
    rng = Random(4)
    for _ in range(100):
        parents = [rng.randrange(max(node, 1)) for node in range(8)]
        scores = [rng.gauss() for _ in parents]
        masks = product([False, True], repeat=8)
        valid_masks = (
            mask
            for mask in masks
            if all(
                mask[parent] or not mask[node] for node, parent in enumerate(parents)
            )
        )
        best_mask = max(
            valid_masks,
            key=lambda mask: sum(
                score for score, selected in zip(scores, mask) if selected
            ),
        )
        assert decode(parents, scores) == list(best_mask)


def test_handles_long_deeply_nested_and_malformed_pages():
    long_page = f"<article><h1>{TITLE}</h1>{f'<p>{FIRST_PARAGRAPH}' * 5_000}</article>"
    nested_page = "<div>" * 5_000 + f"<article>{BODY}"
    texts = extract_texts(
        long_page, nested_page, "<a " * 50_000, '<p a="' * 20_000, "<!--" * 50_000
    )
    assert texts == [" ".join([TITLE, *[FIRST_PARAGRAPH] * 5_000]), ARTICLE, "", "", ""]


def test_handles_null_empty_and_duplicate_pages_conflicting_columns_and_empty_input(
    spark,
):
    page = f"<article>{BODY}</article>"
    rows = [(html, None) for html in (None, "", PAGE_BOILERPLATE[0], page, page)]
    pages_df = support.with_conflicting_columns(
        support.table(spark, rows, "html string, text int")
    )
    actual = extract_main_text(pages_df).collect()
    support.assert_input_columns_preserved(actual)
    assert sorted(row.text for row in actual) == ["", "", "", ARTICLE, ARTICLE]
    assert extract_main_text(pages_df.limit(0)).collect() == []
