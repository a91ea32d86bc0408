"""Tests for main text extraction on synthetic pages, many with deliberately malformed HTML."""

from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabcarbon.llm.html_blocks import Page
from cabcarbon.llm.main_text import extract_main_text
from cabcarbon.operators.joins import join_lookup
from tests.compare import assert_same_rows
from tests.llm.made_up import create_pages_df, generate_text, with_conflicting_columns

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>A <b>title</title><style>p{margin:0}</style>
<script>var t = "</p><article>";</script></head><body class="sidebar-left">
<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div id="cookieBanner">Agree</div>
<ul><li><a href="/a">First</a><li><a href="/b">Second</a></ul>"""
FRAGMENTS = "<div> </div> <p> </p> <td> <li> <b> </b> </body> <nav> <main> < x".split()


def collect_main_texts(spark, rows):
    df = with_conflicting_columns(create_pages_df(spark, rows), "text", "content")
    return extract_main_text(df).select("page_id", "text").collect()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (BOILERPLATE_HTML, []),
        (
            "<P>in<B>line</b> \n a<br>b<p><i>open<div>next</div>",
            ["inline a b", "open", "next"],
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &eacute;&#233;&#xE9;&nbsp;1 < 2",
            ["<b> &amp; ééé 1 < 2"],
        ),
        ('<p title="a > b">kept<!-- <p>not --></p></span><!-- never closed', ["kept"]),
        (
            "a<aside><div>b</div></aside>c<form><p>d</form><span hidden>e</span>",
            ["a", "c"],
        ),
        (
            '<div class="ad-slot"><div>a</div>b</div><div class="lead has-sidebar">c',
            ["c"],
        ),
        ('<p class="advert">a<p>b<ul><li class="share">c<li>d</ul>', ["b", "d"]),
        (
            '<p><a href="/">a whole link</a></p><svg/><img alt="x">b',
            ["a whole link", "b"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<p>a<script>never closed<p>b", ["a"]),
    ],
)
def test_extracts_text_blocks(markup, blocks):
    assert Page(markup).blocks == blocks


def test_decodes_numeric_character_references_of_any_length():
    markup = f"&#{'9' * 5000}; &#{'0' * 5000}233; &#000; &#x{'f' * 5000}; &#128512;"
    assert Page(markup).blocks == ["\ufffd é \ufffd \ufffd 😀"]


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_container_ranges_are_nested_for_arbitrary_markup(fragments):
    for node in Page("".join(fragments)).containers[1:]:
        assert (
            node.parent.first_block
            <= node.first_block
            <= node.end_block
            <= node.parent.end_block
        )


def test_extracts_short_article_using_host_template(spark):
    def make_page(page_id, host, n_words):
        article = f'<div class="story-{page_id} wide"><h2>News</h2><p>{generate_text(page_id, n_words)}</div>'
        markup = f'{BOILERPLATE_HTML}{article}<div class="extra"><p>{generate_text(99, 40)}</div>'
        return page_id, f"https://{host}/{page_id}", markup

    rows = [
        *(make_page(i, "A.example", 300) for i in range(4)),
        make_page(4, "a.example", 2),
    ]
    actual = dict(collect_main_texts(spark, [*rows, make_page(5, "alone.example", 2)]))
    assert (
        actual[0] == f"News {generate_text(0, 300)}"
        and actual[4] == f"News {generate_text(4, 2)}"
    )
    assert actual[5] == generate_text(99, 40)


def test_supports_multiple_templates_per_host(spark):
    templates = [
        "<main><article><h1>{}</h1><section><p>{}</section></article><div>Tags</div></main>",
        '<div class="post"><h1>{}</h1><div class="body"><p>{}</div><p id="comments">No</div>',
        "<table><tr><td><a href=/>Home</a><td><h1>{}</h1>{}<td>Hi</table>",
        '<form id="page"><div class="sidebar-layout"><article><h1>{}</h1>{}</article></div></form>',
        "<article><header><h1>{}</h1></header>{}<footer>Filed</footer></article>"
        '<section class="comments"><article>No</article></section>',
    ]
    rows = [
        (
            page_id,
            "http://a.example",
            BOILERPLATE_HTML + templates[page_id % 5].format(page_id, text),
        )
        for page_id in range(15)
        for text in [generate_text(page_id, 80)]
    ]
    assert dict(collect_main_texts(spark, rows)) == {
        i: f"{i} {generate_text(i, 80)}" for i in range(15)
    }


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_applies_every_host_template(spark, monkeypatch, broadcast_rows):
    patched_join = partial(join_lookup, max_rows=broadcast_rows)
    monkeypatch.setattr("cabcarbon.llm.main_text.join_lookup", patched_join)
    long_text = generate_text(1, 300)
    short_text = generate_text(2, 2)
    filler = generate_text(99, 40)

    def make_html(**texts):
        return "".join(
            f'<div class="kind-{kind}"><p>{text}</div>' for kind, text in texts.items()
        )

    cases = [
        *(
            (host, make_html(**{kind: text}, z=filler), text)
            for host, kinds in {"many": "abcdefghijkl", "few": "ab"}.items()
            for kind in kinds
            for text in [long_text] * (9 if kind == "c" else 3) + [short_text]
        ),
        ("many", make_html(a=filler, c=short_text, z=long_text), short_text),
        ("many", make_html(x=short_text, y=filler), filler),
        ("few", make_html(c=short_text, z=filler), filler),
        ("many", None, ""),
    ]
    rows = [
        (i, f"http://{host}.example", markup)
        for i, (host, markup, _) in enumerate(cases)
    ]
    assert_same_rows(
        collect_main_texts(spark, rows), [(i, case[2]) for i, case in enumerate(cases)]
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        *[
            (1, "http://a.example", None),
            (2, None, ""),
            (None, "no host", "plain text"),
        ],
        *[(3, "http://a.example", "<p>twice")] * 2,
        (4, "http://b.example", "<div>" * 5000 + "deep" + "</b>" * 5000),
        (5, "http://c.example", "<article><p>" + long_text.replace(" ", "<b> <p>")),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "plain text"),
        (3, "twice"),
        (3, "twice"),
        (4, "deep"),
    ]
    assert_same_rows(collect_main_texts(spark, rows), [*expected, (5, long_text)])
    assert collect_main_texts(spark, []) == []
