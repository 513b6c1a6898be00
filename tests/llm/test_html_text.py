"""Test main-text extraction. The inline pages are synthetic, and some are malformed on purpose."""

from __future__ import annotations

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormstock.llm.html_text import extract_main_text, main_text
from stormstock.llm.queries import page_main_texts
from tests.llm.corpora import PAGES_SCHEMA, generate_text, with_conflicting_columns
from tests.support.frames import assert_same_rows, create_df, read_table_rows

FIRST, SECOND, THIRD, CHATTER = (generate_text(Random(seed), 60) for seed in range(4))
ARTICLE_HTML = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"{FIRST} Short. {SECOND}"
LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href=/{n}>Section {n}</a>" for n in range(8)) + "</ul>"
)


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_main_texts(spark, sample_dir), expected)


def test_text_density_identifies_article_among_unlabelled_blocks():
    page = f"<div>{LINKS_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div><a href=/>Home</a> ©</div>"
    assert main_text(page) == ARTICLE_TEXT


def test_includes_second_block_above_density_threshold():
    page = f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div><div><p>{THIRD}</div>"
    assert main_text(page) == f"{ARTICLE_TEXT} {THIRD}"


def test_extracts_densest_cell_from_layout_table():
    assert (
        main_text(
            f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "clutter",
    [
        f"<aside><p>{CHATTER}</p></aside>",
        f"<section id=userComments><article><p>{CHATTER * 5}</article></section>",
        f"<div class='cookie-bar top'>{CHATTER}</div>",
        f"<div role=contentinfo>{CHATTER}</div>",
        f"<form><label>{CHATTER}</label><input><textarea>text</textarea></form>",
        f"<div style='display: none'>{CHATTER}</div><p hidden>{CHATTER}</p>",
        f"<script>x = '</p>{CHATTER}'</script><style>p {{}}</style><!-- {CHATTER} -->",
        f"<div>{LINKS_HTML}</div>",
    ],
    ids=["aside", "comments", "notice", "role", "form", "hidden", "code", "links"],
)
def test_removes_boilerplate_around_and_within_article(clutter):
    assert (
        main_text(f"{clutter}<article>{ARTICLE_HTML}{clutter}</article>{clutter}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("label", ["with-sidebar", "sidebar-left"])
def test_page_wrapper_with_sidebar_class_is_not_boilerplate(label):
    page = f"<form><div class={label}><div><h1>Title</h1>{ARTICLE_HTML}</div><nav>{LINKS_HTML}</nav></div>"
    assert main_text(page) == f"Title {ARTICLE_TEXT}"


@pytest.mark.parametrize(
    "label",
    [
        "post has-comments",
        "content-with-sidebar",
        "post category-social",
        "tag-cookies",
    ],
)
def test_article_with_layout_or_topic_class_is_not_boilerplate(label):
    sidebar = f"<div class=sidebar-with-ads><p>{CHATTER * 5}</div>"
    assert (
        main_text(f"<article class='{label}'>{ARTICLE_HTML}</article>{sidebar}")
        == ARTICLE_TEXT
    )


def test_ignores_boilerplate_labels_on_headings_and_in_code_blocks():
    page = f"<article>{ARTICLE_HTML}<h2 id=related-work>More</h2><pre><span class=comment># why</span>"
    assert main_text(page) == f"{ARTICLE_TEXT} More # why"


def test_block_tags_add_whitespace_and_inline_tags_do_not():
    page = (
        "<title>No</title><article><h1>A &amp; B</h1><p>un<b>bro</b>ken\n <a href=/>link</a>&#33;"
        "<br>next<ul><li>one<li>two</ul><table><tr><td>1<td>2</table>&lt;end&gt;"
    )
    assert main_text(page) == "A & B unbroken link! next one two 1 2 <end>"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert (
        main_text("<div><span>" * 20_000 + ARTICLE_HTML + "</i>" * 20_000)
        == ARTICLE_TEXT
    )
    assert main_text(f"<article>{ARTICLE_HTML * 3000}") == " ".join(
        [ARTICLE_TEXT] * 3000
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([*'<>/!&#;-[]=" x9\0', "<p>", "<a>", "</a>", "<div", "<li>"])
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_out_of_range_character_reference_becomes_replacement_character():
    assert main_text(f"<p>a&#{'9' * 5000};b") == "a\N{REPLACEMENT CHARACTER}b"


def test_handles_null_empty_and_duplicate_pages(spark, empty_corpus):
    duplicate_row = (3, "u", "<p>😀 hi")
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{LINKS_HTML}</nav>"),
        duplicate_row,
        duplicate_row,
    ]
    pages = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)).selectExpr(
        "*", "1 AS text"
    )
    assert_same_rows(
        extract_main_text(pages).select("page_id", "text", "n_chars"),
        [(1, "", 0), (None, "", 0), (2, "", 0), (3, "😀 hi", 4), (3, "😀 hi", 4)],
    )
    assert page_main_texts(spark, empty_corpus).isEmpty()
