"""Tests for main text extraction, using synthetic HTML pages with known article text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockwatt.llm.html_extraction import extract_main_text, main_text
from tests.llm.support import colliding_columns_preserved, table, with_colliding_columns
from tests.support import rows

FIRST_PARAGRAPH = "The river rose overnight, flooded the lower town, and left mud in every cellar by dawn."
SECOND_PARAGRAPH = "By noon, however, the pumps were running, and the bakery had opened its doors once more."
SPAM_COMMENT = "Great post, really, thanks, and by the way, do visit my own page, which has more of this."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINK = "<li><a href='/x'>Another story, with a long, tempting title</a></li>"
LINKS = f"<ul>{LINK * 9}</ul>"
HTML_FRAGMENTS = '< > </ <p> </p> <li> <td> <a href=" <!-- &# <br> <div> x'.split()


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{LINKS}</nav><div class=ad>{SPAM_COMMENT}</div><article>{BODY}</article><footer>{SPAM_COMMENT}",
        f"<div>{LINKS}</div><div>{BODY}</div><div>Copyright, all rights reserved</div>",
        f"<header><h1>Site</h1></header><main>{BODY}<aside>{SPAM_COMMENT}</aside></main>",
        f"<div class='post'>{BODY}</div><div id='userComments'>{f'<p>{SPAM_COMMENT}</p>' * 30}</div>",
        f"<article>{BODY}<form><p>{SPAM_COMMENT}</p></form><div class='share-bar'>Share</div>{LINKS}",
        f"<div class='page has-sidebar'><div>{BODY}</div><div role=complementary>{SPAM_COMMENT}</div>",
        f"<div><div class=part><p>{FIRST_PARAGRAPH}</div>{LINKS}<div class=part><p>{SECOND_PARAGRAPH}</div></div>",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><section><div><p>{SECOND_PARAGRAPH}</section></article>",
        f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f"<title>T</title><script>x = '</p><p>{SPAM_COMMENT}'</script><!-- <p>{SPAM_COMMENT} -->{BODY}<style>p{{",
        f"<div>{BODY}<p hidden>{SPAM_COMMENT}</p><p style='DISPLAY: none'>{SPAM_COMMENT}</p></div></span></i>",
    ],
)
def test_extracts_article_without_boilerplate(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_all_article_text_in_document_order():
    page = f"""<form id=page><ARTICLE><h1> Fish &amp;\n chips </h1><p><b>{FIRST_PARAGRAPH}<br><p>Ok.</p>
        <ul><li>1 < 2<li title='a > b'>caf&eacute;&#33; &amp;lt;</ul>
        un<i>bro</i>ken <a href=x>link</a>
        <blockquote>said<br>twice</blockquote><p>Ok.</p></ARTICLE></form>"""
    lines = [
        "Fish & chips",
        FIRST_PARAGRAPH,
        "Ok.",
        "1 < 2",
        "café! &lt;",
        "unbroken link",
        "said twice",
    ]
    assert main_text(page) == "\n".join([*lines, "Ok."])


def test_selects_first_of_tied_non_sibling_containers():
    first, second = (
        f"<div>x<div><p>{name} {FIRST_PARAGRAPH}</p></div></div>" for name in "AB"
    )
    assert main_text(first + second) == f"A {FIRST_PARAGRAPH}"


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert (
        main_text("<div>" * 20_000 + BODY) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert main_text(BODY * 10_000).count("\n") == 19_999
    assert main_text("<a " * 100_000) == ""


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_handles_malformed_markup(fragments):
    assert all(
        line == line.strip() != ""
        for line in main_text("".join(fragments)).splitlines()
    )


def test_populates_text_column_for_every_row(spark):
    pages = [
        (1, BODY),
        (1, BODY),
        (2, None),
        (3, ""),
        (None, f"<nav>{SPAM_COMMENT}</nav>"),
    ]
    df = with_colliding_columns(table(spark, "page_id long, html string", pages))
    extracted = extract_main_text(df.withColumn("text", df["page_id"]))
    article = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    assert [text for _, text in rows(extracted, "page_id", "text")] == [
        article,
        article,
        "",
        "",
        "",
    ]
    assert colliding_columns_preserved(extracted)
    assert extract_main_text(df.limit(0)).count() == 0
