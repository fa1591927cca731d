"""Test main-text extraction on synthetic pages, including deliberately malformed HTML."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlake.llm import html_text, queries
from loanlake.llm.corpus import read_table
from loanlake.llm.html_text import Label, classify_by_neighbours, extract_main_text
from tests.llm.samples import make_prose
from tests.rows import collect_sorted, table

LONG = make_prose(80, seed=1)
OTHER = make_prose(80, seed=2)
LINKS = '<div><a href="/">Home</a> <a href="/news">News</a></div>'
HTML_FRAGMENTS = [
    *"<>/&;#\"'= \n!-[]?x1",
    "<article>",
    "</p>",
    "<p",
    "<li>",
    "<![",
    "<!--",
    "<script>",
]
LABELS = {"G": Label.GOOD, "N": Label.NEAR_GOOD, "?": Label.UNDECIDED, "B": Label.BAD}


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ("G??G", "++++"),
        ("B?NB", "----"),
        ("G??B", "+---"),
        ("G?N?B", "+++--"),
        ("B?N?G", "--+++"),
        ("?NG?", "-++-"),
    ],
)
def test_undecided_blocks_are_classified_by_nearest_decided_neighbours(labels, kept):
    assert classify_by_neighbours([LABELS[label] for label in labels], Label.BAD) == [
        sign == "+" for sign in kept
    ]


def test_falls_back_to_block_classification_without_semantic_markup():
    keywords = " ".join(f"keyword{i}" for i in range(40))
    page = f"{LINKS}<div>Sign in</div><h1>Title</h1><p>{LONG}<p>Short.<p>{OTHER}</p><div>{keywords}</div><p>Imprint"
    assert extract_main_text(page).split("\n") == ["Title", LONG, "Short.", OTHER]


def test_removes_boilerplate_and_keeps_article_regardless_of_text_quality():
    page = f"""<html><head><title>Site</title><style>p{{}}</style><script>x="</p>"</script></head>
        <body class="has-sidebar"><header>{OTHER}</header><div class="cookie-notice">{OTHER}</div><p>{OTHER}</p>
        <main><article><header><h1>Title</h1></header><p>{LONG}<div class="ad">{OTHER}</div><p>1 | 2 | 3
        <p class="share">Share<p>See <a href="/">this</a>.{LINKS}<form>{OTHER}</form><p hidden>Gone</p></article>
        <section id="comments"><article>{OTHER}</article></section></main><aside>{OTHER}</aside><footer>{OTHER}"""
    assert extract_main_text(page).split("\n") == [
        "Title",
        LONG,
        "1 | 2 | 3",
        "See this.",
    ]


def test_extracts_article_from_boilerplate_wrapper_but_not_from_comments():
    wrapped = f'<form><div class="content-sidebar">{OTHER}<article>{LONG}<div class="ad">{OTHER}</div></article></div>'
    assert extract_main_text(wrapped) == LONG
    assert (
        extract_main_text(f'<div id="comments"><article>{OTHER}</article></div>') == ""
    )


def test_teaser_article_does_not_replace_surrounding_text():
    assert extract_main_text(
        f"<p>{LONG}</p><p>{OTHER}</p><article>More</article>"
    ).split("\n")[:2] == [LONG, OTHER]


def test_decodes_entities_and_collapses_whitespace():
    page = "<article><p> a&amp;b&nbsp;&lt;c&gt;\n\t&#x1F600; un<b>broken</b><!-- no --><br>line<br> <br>next</article>"
    assert extract_main_text(page) == "a&b <c> 😀 unbroken line\nnext"


@pytest.mark.parametrize(
    "insert",
    [
        "<button><div>Click</div></button>",
        "<noscript><p>Enable<br><br>scripts</p></noscript>",
        "<video><p>No player</video>",
        "<A CLASS=Share href=/>Share</A>",
        "<textarea></article><p></TEXTAREA >",
        "<img alt='a > b'><svg/><!--><![endif]><?php ?>",
    ],
)
def test_removes_non_content_elements_without_splitting_paragraph(insert):
    assert (
        extract_main_text(f"<article><p>1 < 2 {insert} end</p></article>")
        == "1 < 2 end"
    )


def test_ad_element_without_end_tag_is_closed_implicitly():
    list_html = "<dl><dt class=ad>Buy<dd>term</dl>"
    table_html = "<table><tr><td class=ad>Buy<tr><th class=ad>Buy<td>cell"
    assert extract_main_text(f"<article>{list_html}{table_html}") == "term\ncell"


@pytest.mark.parametrize(
    "scrap", ["<a ", '<a b=">" ', "<a b='", "<!--x", "</", "<?", "<script>", "<a =    "]
)
def test_unclosed_markup_is_parsed_within_time_limit(scrap):
    start_time = time.process_time()
    assert extract_main_text(f"<p>{LONG}</p>" + scrap * 200_000) == LONG
    assert time.process_time() - start_time < 5


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_extracts_text_from_edge_case_rows(spark):
    nested_html = "<article>" + "<div><b>" * 30_000 + "deep &#" + "9" * 5_000 + ";"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", nested_html),
        (4, "u", f"<p>{LONG}" * 2_000),
        *[(None, "u", LONG)] * 2,
    ]
    pages = table(spark, "page_id long, url string, html string", rows).selectExpr(
        "*", "1 AS text"
    )
    expected = ["", "", "deep \ufffd", "\n".join([LONG] * 2_000), LONG, LONG]
    assert collect_sorted(html_text.extract_page_texts(pages)) == [
        (page_id, url, text) for (page_id, url, _), text in zip(rows, expected)
    ]
    assert html_text.extract_page_texts(pages.limit(0)).collect() == []


def test_query_extracts_articles_from_sample_pages(spark, data_root):
    def extract_article(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_table(spark, f"{data_root}/sf0.1", "pages").collect()
    expected = sorted(
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    )
    assert collect_sorted(queries.main_texts(spark, f"{data_root}/sf0.1")) == expected
