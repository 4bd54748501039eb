"""Tests for main text extraction and boilerplate removal. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from meterhouse.llm import queries
from meterhouse.llm.html_text import main_text

FIRST_PARAGRAPH = "The harbour, which froze in May, opened again on Monday, and the ferries left at once."
SECOND_PARAGRAPH = "Traders, pilots and crews had waited for nine days, with little to do but mend nets."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
BOILERPLATE = (
    "Buy now, pay later, and, if you like, tell your friends, neighbours and colleagues. "
    * 3
)
LINKS = "".join(
    f'<li><a href="/{n}">Section number {n}, with news</a></li>' for n in range(12)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><p>{BOILERPLATE}</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE}",
        f"<div class='cookie-notice'>{BOILERPLATE}</div><div>{ARTICLE_HTML}</div><div id=sideBar_ad>{BOILERPLATE}",
        f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>© The Daily Tide</div>",
        f"<article>{ARTICLE_HTML}<section id=comments><article><p>{BOILERPLATE}</article></section></article>",
        f"<article><p>{FIRST_PARAGRAPH}<aside>{BOILERPLATE}</aside><form>{BOILERPLATE}</form><p>{SECOND_PARAGRAPH}</article>",
        f"<form><div class='page has-sidebar'><main>{ARTICLE_HTML}</main><aside>{BOILERPLATE}</aside></div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<td>Weather: fog</table>",
        f"<div class=part><p>{FIRST_PARAGRAPH}</div><div role=banner>{BOILERPLATE}</div><div class=part>{SECOND_PARAGRAPH}",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><ul>{LINKS}</ul><section><div><p>{SECOND_PARAGRAPH}",
        f"<title>Tide</title><script>x='</p>{BOILERPLATE}'</script><!-- {BOILERPLATE} -->{ARTICLE_HTML}<style>p{{}}",
        f"<div>{ARTICLE_HTML}<p hidden>{BOILERPLATE}<p style='display: none'>{BOILERPLATE}</div></span></div><a hr",
        f"<div class='page with-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>{BOILERPLATE}</div></div>",
        f"<ARTICLE CLASS='tag-social'><![odd>{ARTICLE_HTML}<LABEL>Name</LABEL><svg/><p title='a>b' id='",
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_keeps_headline_and_short_blocks_inside_article():
    page = f"""<article><header><h1> Thaw </h1></header><p>No.<h2>Later</h2><ul><li>a<li>b</ul>
        <p>See <a href=/x>the map</a>.<table><tr><td>1<td>2</table></article><div>{BOILERPLATE}</div>"""
    assert main_text(page) == "Thaw No. Later a b See the map. 1 2"


def test_keeps_sibling_headline_and_content_with_boilerplate_like_attributes():
    code = "<pre>x <span class=comment># note</span></pre>"
    page = f"<main><h1>Thaw</h1><article><h2 id=social-life>Social life</h2>{code}</article></main>"
    assert main_text(page) == "Thaw Social life x # note"


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<![x", "<a b='", "</p>", "<script>"]
)
def test_drops_long_malformed_markup_without_rescanning(opening):
    assert main_text(f"<p>{FIRST_PARAGRAPH}" + opening * 200_000) == FIRST_PARAGRAPH


def test_oversized_numeric_entity_decodes_to_replacement_character():
    assert main_text(f"a &#{'9' * 5000}; b") == "a \ufffd b"


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<p>  caf&eacute;&nbsp;&#x26;amp;\n\t<b>un</b><i>usual</i> &lt;p&gt; 1 < 2<br>end </p>"
    assert main_text(page) == "café &amp; unusual <p> 1 < 2 end"


@pytest.mark.parametrize(
    "page", ["", " ", "<html></html>", f"<nav>{LINKS}</nav>", LINKS]
)
def test_page_without_article_returns_empty_text(page):
    assert main_text(page) == ""


def test_keeps_siblings_with_equal_scores():
    assert (
        main_text(f"<div><p>{FIRST_PARAGRAPH}</div><div><p>{FIRST_PARAGRAPH}</div>")
        == f"{FIRST_PARAGRAPH} {FIRST_PARAGRAPH}"
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><b>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert main_text(f"<p>{FIRST_PARAGRAPH}" * 20_000) == " ".join(
        [FIRST_PARAGRAPH] * 20_000
    )


def test_query_extracts_article_from_each_stored_page(spark, medium_dir):
    expected = {}
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    result = queries.page_main_texts(spark, medium_dir).collect()
    assert {row[0]: row[1:] for row in result} == expected
