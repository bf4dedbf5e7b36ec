"""Test the min-cut solver against brute force, and main-content extraction on synthetic HTML pages."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtable.llm.html_blocks import Page
from flowtable.llm.html_extraction import (
    PRIOR_WEIGHTS,
    fit_block_weights,
    extract_page_text,
)
from flowtable.llm.min_cut import solve_min_cut
from flowtable.llm.queries import page_main_texts, read_table
from tests.helpers import to_multiset, read_rows
from tests.llm.corpus import generate_text

ARTICLE = [
    "A headline",
    generate_text(1),
    "Short",
    generate_text(2),
    "All rights reserved.",
]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
BODY = "".join(f"<p>{line}</p>" for line in ARTICLE[1:])
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{seed}">{generate_text(seed, 3)}</a>' for seed in range(5)
    )
    + "</ul>"
)
COMMENTS = "".join(
    f'<div class="c"><a href="/u">User</a><p>{generate_text(seed, 70)}</p></div>'
    for seed in range(10, 16)
)
COOKIE_NOTICE = "We use cookies to improve this site. By going on you accept that."
BODY_HALVES = BODY.replace("<p>Short", "|<p>Short").split("|")
HTML_FRAGMENTS = '< > </ /> <p> </p> <a href= " <nav> <article> <h1> <td> <tr> </div> <div & x.'.split()

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{TITLE}{BODY}</article>"
    f"<aside><p>{generate_text(3)}</aside></main><footer>{generate_text(4)}</footer>",
    "named divs": f'<div id="topNav">{LINKS}</div><div class="layout has-sidebar"><div class="post">{TITLE}{BODY}</div>'
    f'<div class="sidebar"><p>{generate_text(3)}</div></div><div class="cookie-bar">{COOKIE_NOTICE}</div>',
    "nameless divs": f"<div>{COOKIE_NOTICE}</div><div>{LINKS}</div><div><div>{TITLE}{BODY}</div><div>{COMMENTS}</div></div>"
    f"<div><h3>About</h3><p>{generate_text(3, 30)}</p>{LINKS}</div><div>© Someone</div>",
    "title beside the body": f"<div>{LINKS}</div><div>{TITLE}<div>{BODY}</div><div>{COMMENTS}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td>© Someone</table>",
    "line breaks": f"<div>{LINKS}</div><div><div>{TITLE}{'<br><br>'.join(ARTICLE[1:])}</div>"
    f"<div>{generate_text(3, 20)}</div></div>",
    "insertions": f'<article><header>{TITLE}</header>{BODY_HALVES[0]}<div class="ad">{generate_text(3)}</div>{LINKS}'
    f'<form><p>{generate_text(4)}<button>Go</button></form>{BODY_HALVES[1]}<section id="comments">{COMMENTS}</section></article>',
    "sections": f'<div>{LINKS}</div><div>{TITLE}<div class="a">{BODY_HALVES[0]}</div><div class="a">{BODY_HALVES[1]}</div></div>',
    "teasers": f"<article>{TITLE}{BODY}</article>"
    f"<div><article><h2><a href=x>Next</a></h2><p>{generate_text(3, 30)}</article></div>",
    "one big form": f'<body class="nav-open"><form><div>{LINKS}</div><div>{TITLE}{BODY}</div></form>',
    "comments inside": f"<div>{LINKS}</div><article>{TITLE}{BODY}<div>{COMMENTS}</div></article>",
    "headline by title": f"<title>{ARTICLE[0]} | Site</title><div><div>{ARTICLE[0]}</div>{BODY}</div>"
    f"<div>{COMMENTS * 2}</div>",
    "named header": f'<title>{ARTICLE[0]}</title><div><div class="post-header">{TITLE}<p>By Someone</div>'
    f'<div class="post-body">{BODY}</div></div>',
    "bare": f"{TITLE}{BODY}",
}


@pytest.fixture(scope="module")
def fitted(spark, sample):
    return fit_block_weights(read_table(spark, sample, "pages"))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_lowest_cost_labelling_with_fewest_content_nodes(
    node_scores, edges
):
    def cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(solve_min_cut(node_scores, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, fitted):
    assert fitted != PRIOR_WEIGHTS
    for weights in (PRIOR_WEIGHTS, fitted):
        assert extract_page_text(LAYOUTS[layout], weights).split("\n") == ARTICLE


def test_preserves_lists_tables_quotes_and_inline_links_in_article():
    inner_html = "<h2>Part</h2><ul><li>one<li>two</ul><table><tr><td>a<td>1<tr><td>b<td>2</table>"
    inner_html += "<blockquote>Said</blockquote>"
    page = f'<div>{LINKS}</div><div>{TITLE}{BODY}{inner_html}<p>As <a href="/">this source</a> has it</p></div>'
    lines = ["Part", "one", "two", "a", "1", "b", "2", "Said", "As this source has it"]
    assert extract_page_text(page).split("\n") == ARTICLE + lines


def test_borderline_block_is_dropped_alone_but_kept_between_content_blocks():
    borderline_block = '<p>See <a href="/">the list</a></p>'
    assert extract_page_text(f"<div>{borderline_block}</div>") == ""
    assert "See the list" in extract_page_text(
        f"<div>{BODY_HALVES[0]}{borderline_block}{BODY_HALVES[1]}</div>"
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a&amp;lt;\n&#x1F33F;&nbsp; <b>b</b>c &lt;p&gt;", ["a&lt; 🌿 bc <p>"]),
        (
            '<SCRIPT>x="</p>"</script ><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            '<p hidden>no<p style="display: none">no</p><svg><text>no</text></svg><svg/>yes',
            ["yes"],
        ),
        ("</div><b><p>a</b>b<li>c<li>d</ul><p>cut <a href=", ["ab", "c", "d", "cut"]),
        ("<p>a<script>never closed", ["a"]),
        (f"<p>&#{'9' * 5_000};", ["�"]),
        ("<div>" * 30_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_parser_recovers_text_from_malformed_html(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_text_without_raising(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_extracted_text_matches_article_element_on_sample_pages(spark, corpus):
    expected = []
    for page_id, url, source in read_rows(corpus, "pages", "page_id", "url", "html"):
        article = (source or "").partition("<article>")[2].partition("</article>")[0]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_main_texts(spark, corpus)) == to_multiset(expected)
