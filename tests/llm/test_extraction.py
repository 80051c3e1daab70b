import re
from html import unescape

import pytest

from playrank.llm import extraction, jobs
from tests.helpers import sort_rows, read_table, to_sorted_tuples
from tests.llm.corpora import documents

FIRST_PARAGRAPH = (
    "The river rose in the night, covered the meadows, and reached the mill by dawn."
)
SECOND_PARAGRAPH = "Nobody was hurt, the miller said, although the sacks, the cart and the hens got wet."
BOILERPLATE_TEXT = "This sentence is long, has commas, plenty of them, and still does not belong to the story."
STORY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = f"<article><p>{BOILERPLATE_TEXT}</p></article>" * 30
AUTHORED_COMMENTS_HTML = "".join(
    f'<div class=k4 id="c{n}"><a href="/u{n}">Reader {n}</a><p>{BOILERPLATE_TEXT * 2}</p></div>'
    for n in range(30)
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another page with a long title, number {n}</a>'
    for n in range(9)
)

LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE_TEXT}</header><nav>{LINKS_HTML}</nav><main>{STORY_HTML}</main><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f'<div id="siteHeader">{BOILERPLATE_TEXT}</div><div class="post">{STORY_HTML}</div><div id=left-sidebar><p>{BOILERPLATE_TEXT}',
    "unnamed": f"<div><ul>{LINKS_HTML}</ul></div><div><div>{STORY_HTML}</div></div><div>All rights reserved</div>",
    "meaningless names": (
        f"<div class=k1>{BOILERPLATE_TEXT}</div><div class=k2>{STORY_HTML}</div><p>Imprint</p>"
        f"<div class=k3>{'<div class=k4><p>Nice, thanks, well done.</p></div>' * 3}</div>"
    ),
    "joined names": f'<div id="cookiebar">{BOILERPLATE_TEXT * 5}</div><div>{STORY_HTML}</div><div class="commentbox">{BOILERPLATE_TEXT * 5}</div>',
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{STORY_HTML}<tr><td>Imprint</table>",
    "line breaks": f"<div>{FIRST_PARAGRAPH.replace(', ', ',<br>')}<br> <br/>{SECOND_PARAGRAPH}</div>",
    "longer comments": f'<article>{STORY_HTML}</article><section id="comments">{COMMENTS_HTML}</section>',
    "longer unnamed comments": f"<div><div class=k2>{STORY_HTML}</div><div class=k3><h3>30 voices</h3>{AUTHORED_COMMENTS_HTML}</div></div>",
    "comments as a list": f"<div>{STORY_HTML}</div><ol>{f'<li><b>A reader</b><p>{BOILERPLATE_TEXT}</p></li>' * 9}</ol>",
    "main in a misnamed wrapper": (
        f'<div class="content-sidebar-wrap"><main>{STORY_HTML}</main><div class="sidebar">{BOILERPLATE_TEXT}</div></div>'
        f'<div class="footer">{BOILERPLATE_TEXT * 5}</div>'
    ),
    "furniture inside": (
        f'<article><p>{FIRST_PARAGRAPH}<span class="ad">{BOILERPLATE_TEXT}</span></p><aside>{BOILERPLATE_TEXT}</aside>'
        f'<div class="cookie-notice">{BOILERPLATE_TEXT}</div>'
        f"<form><p>{BOILERPLATE_TEXT}</p><input></form><p hidden>{BOILERPLATE_TEXT}</p><p>{SECOND_PARAGRAPH}</p><ul>{LINKS_HTML}</ul></article>"
    ),
    "split by an advert": f'<div><div><p>{FIRST_PARAGRAPH}</p></div><div class="advert">{BOILERPLATE_TEXT}</div><div><p>{SECOND_PARAGRAPH}</p></div></div>',
    "sections": f"<article><section><div><p>{FIRST_PARAGRAPH}</p></div></section><section><p>{SECOND_PARAGRAPH}</section></article><p>{BOILERPLATE_TEXT}",
    "scripts": f'<title>{BOILERPLATE_TEXT}</title><SCRIPT>a<b; "</p>{BOILERPLATE_TEXT}"</SCRIPT><!-- <p>{BOILERPLATE_TEXT} -->{STORY_HTML}',
    "styles": f"<style>p>a{{}}</style>{STORY_HTML}",
    "unclosed tags": f'<div class=content title="a > b"><p><b>{FIRST_PARAGRAPH}<br><p><i>{SECOND_PARAGRAPH}</div></span></p>',
    "page in a form": f'<form><div class="has-sidebar"><nav>{LINKS_HTML}</nav><div id="content">{STORY_HTML}</div></div></form>',
    "deep": "<div>" * 20_000 + STORY_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_main_content(layout):
    assert (
        extraction._extract_main_text(
            f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>"
        )
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_keeps_all_article_blocks():
    page = (
        '<article><header><h1>Flood</h1><p class="byline">By A. Writer</p></header><p>Oh.</p>'
        '<h2 id="related-work">Why</h2><ul><li>rain<li>more <a href="/r">rain</a></ul>'
        "<blockquote>Wet &amp;\n <em>co</em>ld&#33; 1 &lt; 2</blockquote>"
        "<pre>a\n\tb</pre><table><tr><td>3<td>4</table>x < y</article>"
    )
    expected_blocks = [
        "Flood",
        "Oh.",
        "Why",
        "rain",
        "more rain",
        "Wet & cold! 1 < 2",
        "a b",
        "3",
        "4",
        "x < y",
    ]
    assert extraction._extract_main_text(page).split("\n\n") == expected_blocks


@pytest.mark.parametrize(
    "outer, part", [("<div>", '<div class="part">'), ("<main>", "<div>")]
)
def test_keeps_short_final_section_after_long_section(outer, part):
    page = f'{outer}{part}{STORY_HTML * 20}</div><div class="ad">{BOILERPLATE_TEXT}</div>{part}<p>The end.</p></div>'
    assert extraction._extract_main_text(page).split("\n\n") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ] * 20 + ["The end."]


def test_keeps_article_inside_wrapper_with_misleading_class():
    header = '<div class="entry-header"><h1>Flood</h1>by me</div>'
    body = f'<div class="entry-content">{STORY_HTML}</div>'
    page = f'<div class="page sidebar-right"><div class="post">{header}{body}</div></div><div>Imprint and terms</div>'
    assert extraction._extract_main_text(page).split("\n\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_keeps_article_with_headline_regardless_of_class():
    article = f'<article class="comments-open"><header><h1>Flood</h1>by me</header>{STORY_HTML}</article>'
    assert extraction._extract_main_text(
        f'{article}<div id="comments">{COMMENTS_HTML}</div>'
    ).split("\n\n") == ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_keeps_timestamped_entries_under_headline():
    entries = f"<div class=k4><time>10:15</time>{STORY_HTML}</div>" * 9
    page = f"<div class=k1>{BOILERPLATE_TEXT}</div><div class=k2><h1>Flood</h1>{entries}</div>"
    assert extraction._extract_main_text(page).split("\n\n") == [
        "Flood",
        *["10:15", FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 9,
    ]


def test_handles_edge_case_rows(spark):
    cases = {
        None: "",
        "": "",
        "plain 😀": "plain 😀",
        f"<ul>{LINKS_HTML}</ul>": "",
        "<a " * 50_000: "",
        "<!--" * 50_000: "",
    }
    cases[STORY_HTML * 5000] = "\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5000)
    rows = [
        (page_id, "https://example.org/", html) for page_id, html in enumerate(cases)
    ] + [(None, None, "plain 😀")] * 2
    schema = "page_id long, url string, html string"
    pages_df = documents(spark, rows, schema).withColumnsRenamed(
        {"kept": "text", "count": "n_chars"}
    )
    assert to_sorted_tuples(extraction.extract_articles(pages_df)) == sort_rows(
        (*row[:2], cases[row[2]], len(cases[row[2]])) for row in rows
    )
    assert extraction.extract_articles(documents(spark, [], schema)).collect() == []


def test_html_extraction_job_on_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, html in to_sorted_tuples(read_table(sample_dir, "pages")):
        blocks = re.split(
            "</h1>|<p>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", " ", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(jobs.html_extraction(spark, sample_dir)) == expected
