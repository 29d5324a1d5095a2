"""Tests for main-text extraction on synthetic pages with known article text."""

from __future__ import annotations

import html
import re

import pytest

from playtrail.llm.html_blocks import extract_text_blocks
from playtrail.llm.queries import main_texts
from playtrail.llm.tag_paths import extract_main_text
from tests.builders import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

FIRST_PARAGRAPH = "The river rose in the night, and by morning the lower town, the mill and the bridge were cut off."
SECOND_PARAGRAPH = "Nobody was hurt. Boats, blankets and bread came from the hills; the school took in forty families."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Help</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Boats<li>Bread</ul><p>More soon."
ARTICLE_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nHelp\n\n{SECOND_PARAGRAPH}\n\nBoats\n\nBread\n\nMore soon."
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a></li><li><a href='/a?x>1'>All our stories, new and old.</a></li></ul>"
BOILERPLATE_HTML = (
    "<p>Well, I never! This is, if you ask me, a long remark; it goes on, and on, and on, and on.</p>"
    * 9
)

PAGES = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}<aside>{BOILERPLATE_HTML}</aside>"
        f"<div class='ad-slot'>Buy now, pay later.</div><footer>Filed under news.</footer></article>"
        f"<section id='comments'><article>{BOILERPLATE_HTML}</article></section></main>"
        f"<div role='dialog'>{BOILERPLATE_HTML}</div><form><p>Your name, please.</p></form>",
        ARTICLE_TEXT,
    ),
    "classes": (
        f"<div class='page has-sidebar'><div id='header'>Site, daily.</div><div class='post'>{ARTICLE_HTML}</div>"
        f"<div class='rightSidebar'>{BOILERPLATE_HTML}</div><div class='cookie_notice'>{FIRST_PARAGRAPH}</div></div>",
        ARTICLE_TEXT,
    ),
    "ratios alone": (
        f"<div class='x1'>{NAV_LINKS_HTML}</div><div class='k'><div class='q'>{ARTICLE_HTML}</div>"
        f"<div class='z'><p>Weather: fine.</p>{NAV_LINKS_HTML}</div></div><div class='w'>All rights reserved, 2020.</div>",
        ARTICLE_TEXT,
    ),
    "numbered classes": (
        f"<div class='c1'>{NAV_LINKS_HTML}</div><div class='c2'>{ARTICLE_HTML}</div><div class='c3'><p>Weather: fine.</p></div>",
        ARTICLE_TEXT,
    ),
    "table layout": (
        f"<table><tr><td class='l'>{NAV_LINKS_HTML}<td class='m'>{ARTICLE_HTML}<tr><td>Imprint</table>",
        ARTICLE_TEXT,
    ),
    "wrapped in a form": (
        f"<form><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}</main></form>",
        ARTICLE_TEXT,
    ),
    "form around the whole page": (
        f"<form id='f'><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><div class='comments'>{BOILERPLATE_HTML}</div></form>",
        ARTICLE_TEXT,
    ),
    "layout named after its sidebar": (
        f"<header><h1>Site</h1></header><div class='content-sidebar-wrap'><div class='post'>{ARTICLE_HTML}</div>"
        f"<div class='sidebar'>{BOILERPLATE_HTML}</div></div><div class='w'>All rights reserved.</div>",
        ARTICLE_TEXT,
    ),
    "article open for comments": (
        f"<article class='post comments-open'>{ARTICLE_HTML}<div class='share'>Tell a friend.</div></article>",
        ARTICLE_TEXT,
    ),
    "surroundings named in one word": (
        f"<div class='topbar'>{BOILERPLATE_HTML}</div><div class='post'>{ARTICLE_HTML}<div class='signup'><p>Join us, now.</div></div>"
        f"<ol class='commentlist'><li>{BOILERPLATE_HTML}</ol><div id='gdpr'>{BOILERPLATE_HTML}</div><div id='sidenav'>{BOILERPLATE_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "custom elements": (
        f"<site-header>{BOILERPLATE_HTML}</site-header><story-body>{ARTICLE_HTML}</p><ad-slot><p>Buy now, pay later.</ad-slot>"
        f"</story-body><comment-list>{BOILERPLATE_HTML}</comment-list><x-box class='cookie'>{BOILERPLATE_HTML}</x-box>",
        ARTICLE_TEXT,
    ),
    "custom element in a sentence": (
        f"<p><local-time>At noon</local-time>, it rained.<p>{FIRST_PARAGRAPH}",
        f"At noon, it rained.\n\n{FIRST_PARAGRAPH}",
    ),
    "notice with a title": (
        f"<div class='consent'><h1>Cookies</h1>{BOILERPLATE_HTML}</div><div>{ARTICLE_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "only a masthead": (
        f"<div class='masthead'><h1>Site</h1><p>All the news, daily.</p></div>{NAV_LINKS_HTML}",
        "",
    ),
    "header of the article": (
        f"<article><header><h1>Flood</h1></header><div><p>{FIRST_PARAGRAPH}</div>",
        f"Flood\n\n{FIRST_PARAGRAPH}",
    ),
    "inline markup": (
        "<p> a&amp;b &lt;i&gt;\n<b>bo</b>ld<br>caf&eacute;&#33; <a href=x>link</a><!-- <p>no --> 1 < 2"
        "<script>'</p>'</script><span hidden>no<span>no</span>no</span><button>no</button>. </p>",
        "a&b <i> bold café! link 1 < 2.",
    ),
    "no article": (
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{FIRST_PARAGRAPH}</footer>",
        "",
    ),
    "only links": (NAV_LINKS_HTML, ""),
    "plain text": ("Just\twords", "Just words"),
    "long": (f"<p>{FIRST_PARAGRAPH}" * 20_000, "\n\n".join([FIRST_PARAGRAPH] * 20_000)),
    "deep": ("<div class='a b'>" * 50_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages_df = spark.createDataFrame(
        [(name, page) for name, (page, _) in PAGES.items()], "name string, html string"
    )
    return dict(extract_main_text(pages_df, ["name"]).collect())


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_main_texts_returns_article_for_each_sample_page(spark, sample_folder):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        spark.read.parquet(f"{sample_folder}/pages.parquet")
    ):
        parts = re.split(
            r"<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(main_texts(spark, sample_folder)) == expected


def test_handles_duplicate_rows_nulls_conflicting_columns_and_empty_input(spark):
    pages_df = spark.createDataFrame(
        [(None, None, ARTICLE_HTML)] * 2, "page_id long, url string, html string"
    )
    pages_df = with_conflicting_columns(pages_df, "text", "paths", "lead")
    assert (
        collect_sorted_rows(extract_main_text(pages_df, ["page_id", "text", "paths"]))
        == [(None, "clash", ARTICLE_TEXT)] * 2
    )
    assert collect_sorted_rows(extract_main_text(pages_df, [])) == [(ARTICLE_TEXT,)] * 2
    assert extract_main_text(pages_df.limit(0)).collect() == []


# Synthetic malformed HTML, long enough to expose superlinear parsing time.
@pytest.mark.parametrize(
    "fragment",
    ["<", "<a b='", '<a b="x', "<!--", "</p>", "<script>", "<b>", "&#999999999", "9"],
)
def test_parses_malformed_html_without_error(fragment):
    assert next(extract_text_blocks(f"<p>kept</p>&#{fragment * 100_000}"))[1] == "kept"
