"""Test text extraction on synthetic HTML pages, both well-formed and malformed."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, read_sample_rows, with_colliding_columns
from tests.support import collect_as_dict
from turnstile.llm import plans
from turnstile.llm.html_text import extract_text, render

CASES = [
    ("<head><title>T</title><style>p{}</style>text", "text"),
    ('<script>var t="</p>"</script><!-- <p>no --><!DOCTYPE x>a<?php b ?>', "a"),
    (
        "<h1>Title</h2><p>one\n  two<p>three<div>four</div><div>five",
        "Title\n\none two\n\nthree\n\nfour\nfive",
    ),
    ("in<b>line</b> <i> kept </i> apart", "inline kept apart"),
    ("a<br>b<br><br>c</br>d", "a\nb\n\nc\nd"),
    (
        "1 < 2 &amp; &copy; &#x41;&nbsp;&nbsp;b <a title='x > y'>link",
        "1 < 2 & © A  b link",
    ),
    ("<pre>\n  x = 1\n\n    y</pre>after", "  x = 1\n\n    y\n\nafter"),
    (
        "<p hidden>no<p style='color: red; DISPLAY : none'>no<p aria-hidden=true>yes",
        "yes",
    ),
    (
        "<div style=visibility:hidden>no <b style=visibility:visible>yes</b></div>",
        "yes",
    ),
    (
        "<details><summary>more</summary>no</details><dialog>no</dialog><template><p>no</template>",
        "more",
    ),
    ("<b hidden>no<p>no</b>yes</p>", "yes"),
    ("<svg><title/><text>drawn</text></svg>", "drawn"),
    (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>",
        "* a\n  9. b\n     c\n  10. d\n* e",
    ),
    ("<ol reversed><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n6. c"),
    (
        "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said",
        "term\n  meaning\nnext\n\n  said",
    ),
    (
        "<table><caption>Sizes<th>name<th>n<tr><td>a<td>1000</table>",
        "Sizes\nname  n\na     1000",
    ),
    (
        "<table><tr><td rowspan=2>aa<td>b<td>c<tr><td colspan=2>d<td>e</table>",
        "aa  b  c\n    d     e",
    ),
    (
        "<table><tr><td>漢字<td>x<tr><td>a<br>b<td>y<tr hidden><td>no</table>",
        "漢字  x\na     y\nb",
    ),
    (
        "<table>stray<tr><td><table><td>in<td>side</table><td>out</table>",
        "stray\nin  side  out",
    ),
    ("kept <a href='never closed", "kept"),
]
TAGS = "p div b a span ul ol li dl dd table tbody tr td th caption form pre h1 h2 br select option blockquote".split()


@pytest.mark.parametrize(("page", "text"), CASES)
def test_renders_visible_text_with_layout(page, text):
    assert render(page) == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_arbitrary_nesting_does_not_drop_or_duplicate_visible_text(tags):
    page = "".join(f"{tag} w{i}w " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)w", render(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<ul><li>x", "<table><td>x", "<b><p>x</b>", "<b><div>x</b>", "x<td>"],
)
def test_deep_nesting_preserves_all_text(piece):
    assert render(piece * 3000).count("x") == 3000


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<p>long " * 50_000),
        (5, f"&#{'9' * 5000};"),
    ]
    pages_df = with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, html string").selectExpr(
            "*", "1 AS text"
        )
    )
    expected_texts = [
        "",
        "",
        "a",
        "b",
        "b",
        "\n\n".join(["long"] * 50_000),
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert to_multiset(extract_text(pages_df), "page_id", "text") == Counter(
        zip((row[0] for row in rows), expected_texts)
    )
    assert extract_text(pages_df.limit(0)).collect() == []


def test_plan_preserves_visible_characters_in_order(spark, small_dir):
    text_by_page_id = collect_as_dict(
        plans.page_texts(spark, small_dir), "page_id", "text"
    )
    for page in read_sample_rows(small_dir, "pages"):
        visible_text = html.unescape(
            re.sub(r"<head>.*?</head>|<[^>]*>", "", page["html"], flags=re.DOTALL)
        )
        assert re.findall(r"\w", text_by_page_id[page["page_id"]]) == re.findall(
            r"\w", visible_text
        )
