"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitledger.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.compare import rows

BLOCKS = ["A title", generate_text(90, 1), "Short.", generate_text(120, 2), "The end."]
ARTICLE = "\n\n".join(BLOCKS)

TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
BODY = "\n".join(PARAGRAPHS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(2, n)}</a></li>' for n in range(6))
    + "</ul>"
)
BOILERPLATE_TEXT = generate_text(25, 3)
COMMENT = f"<div><b>Kim</b><p>{generate_text(900, 4)}</p></div>"


def wrap_paragraphs(wrapper: str) -> str:
    """Wrap each paragraph in the ``wrapper`` template, passing its index as ``{number}``."""
    return "".join(
        wrapper.format(text, number=index) for index, text in enumerate(PARAGRAPHS)
    )


LAYOUTS = {
    "semantic tags": f"""<head><title>t</title><script>var t = "</p>";</script></head><body>
        <header><h1>Site</h1></header><nav>{MENU}</nav>
        <main><article><header>{TITLE}<p>Posted today</p></header>{BODY}
        <footer>Tags</footer></article>
        <section id="comments"><article><p>{generate_text(900, 4)}</p></article></section></main>
        <aside>{BOILERPLATE_TEXT}</aside><form><label>Mail</label><input></form><footer>{BOILERPLATE_TEXT}</footer>""",
    "named divisions": f"""<body class="has-sidebar"><div class="cookieNotice">{BOILERPLATE_TEXT}</div>
        <div class="page with-sidebar"><div class="post">{TITLE}{PARAGRAPHS[0]}
        <div class="ad-slot">{BOILERPLATE_TEXT}</div>{"".join(PARAGRAPHS[1:])}<p hidden>unseen</p></div>
        <div id="sidebar">{BOILERPLATE_TEXT}</div></div>""",
    "nameless divisions": f"""<div><div>{MENU}</div><div>{BOILERPLATE_TEXT}</div>
        <div>{TITLE}{BODY}{MENU}</div><div><div><b>Kim</b><p>{BOILERPLATE_TEXT}</p></div></div>
        <div>&copy; <a href="/">home</a></div></div>""",
    "divisions as paragraphs": f"""<div>{MENU}</div>
        <div>{"".join(f"<div>{block}</div>" for block in BLOCKS)}</div><div>Imprint</div>""",
    "a table and line breaks": f"""<table><tr><td>{MENU}<td>{"<br><br>".join(BLOCKS)}
        <td>{generate_text(5, 5)}</table>""",
    "two parts": f"""<div><div class="text">{TITLE}{"".join(PARAGRAPHS[:2])}</div><div>Buy now</div>
        <div class="text">{"".join(PARAGRAPHS[2:])}</div></div>""",
    "a title outside": f"<form><div>{MENU}</div>{TITLE}<div>{BODY}</div><div>Imprint</div></form>",
    "no container": f"{MENU}{TITLE}{BODY}<div>Imprint</div>",
    "unclosed tags": f"<article>{TITLE}<p><b>{'<br><p>'.join(BLOCKS[1:])}</article><footer>x",
    "a lead above the body": f"""<div>{MENU}</div><div>{TITLE}{PARAGRAPHS[0]}{PARAGRAPHS[1]}
        <div>{"".join(PARAGRAPHS[2:])}</div></div><div>Imprint</div>""",
    "nameless parts": f"""<main><div><p>{generate_text(90, 6)}</p></div>{TITLE}
        <div>{"".join(PARAGRAPHS[:2])}</div><div>{"".join(PARAGRAPHS[2:])}</div></main>""",
    "comments under a heading": f"<div>{TITLE}{BODY}</div><div><h3>1 comment</h3>{COMMENT}</div>",
    "comments in the article": f"<article>{TITLE}{BODY}<h2>Comments</h2><h3>Kim</h3>{COMMENT}",
    "labels and properties": f"""<article aria-label="An ad for salt">{TITLE}{BODY}
        <div aria-label="Advertisement">{BOILERPLATE_TEXT}</div><p itemprop="comment">{BOILERPLATE_TEXT}""",
    "layout options": f"""<div class="content has-sidebar">{TITLE}{BODY}</div>
        <div id="comments">{COMMENT}</div>""",
    "a form around all": f"<form><div>{MENU}</div><div><h2>{BLOCKS[0]}</h2>{BODY}</div></form>",
    "a named header": f"""<div class="header"><h1>Site</h1></div>
        <div><div class="entry-header">{TITLE}</div><div class="entry-text">{BODY}</div></div>""",
    "a site name in the main part": f"<main><header><h1>Site</h1></header><article>{TITLE}{BODY}",
    "a header in the main part": f"<header>Site</header><main><header>{TITLE}</header>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    "wrapper",
    [
        "<div>{}</div>",
        '<div class="block">{}</div>',
        '<div class="c-{number}">{}</div>',
    ],
)
def test_merges_paragraphs_from_separate_containers(wrapper):
    paragraphs = wrap_paragraphs(wrapper) + wrapper.format(PARAGRAPHS[0], number=9)
    actual = main_text(
        f"<div>{MENU}</div><div>{TITLE}{paragraphs}</div><div>Imprint</div>"
    )
    assert actual == f"{ARTICLE}\n\n{BLOCKS[1]}"


def test_boilerplate_section_ends_at_next_heading_of_same_level():
    html = f"<article>{TITLE}{BODY}<h2>Related posts</h2><p>{BOILERPLATE_TEXT}<h2>More</h2><p>Text."
    assert main_text(html) == f"{ARTICLE}\n\nMore\n\nText."


def test_heading_and_syntax_highlighting_classes_are_not_boilerplate():
    section = '<h2 class="section-header">Use</h2><pre>x = 1 <span class="comment"># one</span></pre>'
    assert (
        main_text(f"<div>{TITLE}{BODY}{section}</div>")
        == f"{ARTICLE}\n\nUse\n\nx = 1 # one"
    )


def test_prefers_short_article_over_longer_boilerplate():
    assert (
        main_text(
            f'<div class="ad">{BOILERPLATE_TEXT}</div><article>Hi</article><nav>{MENU}'
        )
        == "Hi"
    )


def test_decodes_entities_once_and_collapses_whitespace():
    html = "<p> a&amp;lt;b &#x1D4B5;\n\t&lt;p&gt; <i>c</i>d<br><a href=x>e</a><!-- f --></p>"
    assert main_text(html) == "a&lt;b 𝒵 <p> cd e"


def test_smoothing_preserves_constant_input_and_spreads_peaks():
    assert smooth(np.full(3, 7.0), 2) == pytest.approx([7, 7, 7])
    smoothed = smooth(np.array([0.0, 0, 0, 0, 1, 0, 0, 0, 0]), 1)
    assert smoothed[3:6] == pytest.approx([0.242, 0.399, 0.242], abs=0.001)


def test_threshold_is_half_the_dense_cluster_centroid():
    assert cluster_threshold(np.array([0, 1, 2, 45, 75, 120.0])) == 97.5 / 2
    assert cluster_threshold(np.array([0, 1, 2, 51, 75, 120.0])) == 82 / 2


FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a <![ <!-- <script> </html> <section> <h1> <br> &#x"
FRAGMENTS += (
    " <header> <article> <main> </main> <p/> <nav> word > ]]> &#99999999999; \0"
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS.split())).map("".join))
def test_handles_malformed_html(html):
    text = main_text(html)
    assert text == text.strip()


@pytest.mark.parametrize(
    "rest", ["<a " * 100_000, "<!--" * 100_000], ids=["tag", "comment"]
)
def test_drops_unterminated_markup(rest):
    assert main_text(f"<p>kept{rest}") == "kept"


def test_decodes_arbitrarily_long_numeric_character_references():
    assert main_text(f"&#{'9' * 5000};&#{'0' * 5000}65; <") == "\ufffdA <"


def test_returns_one_row_per_edge_case_page(spark):
    long_html = "<div>" + PARAGRAPHS[0] * 3000
    nested_html = "<div>" * 20_000 + "bottom"
    data = [
        (1, None),
        (2, ""),
        (3, MENU),
        (4, long_html),
        (5, nested_html),
        (None, "plain"),
        (None, "plain"),
    ]
    pages_df = spark.createDataFrame(data, "page_id bigint, html string")
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "n_chars")
    )

    expected_texts = [
        "",
        "",
        "",
        "\n\n".join([BLOCKS[1]] * 3000),
        "bottom",
        "plain",
        "plain",
    ]
    assert rows(extracted_df, "page_id", "text", "n_chars", "page") == [
        (page_id, text, len(text), "mine")
        for (page_id, _), text in zip(data, expected_texts)
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
