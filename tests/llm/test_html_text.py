"""Tests for main-text extraction. The pages are synthetic and are not in the decision tree's training set."""

import html
import re
import statistics
import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulstats.llm import jobs
from haulstats.llm.html_blocks import FEATURES, compute_block_features, extract_blocks
from haulstats.llm.html_text import extract_main_text, extract_page_text, train_tree
from haulstats.llm.labelled_pages import generate_labelled_pages
from tests.llm.support import random_words, read_stored_rows, table
from tests.support import get_query_plan, to_sorted_tuples

FIRST, SECOND, NOISE = (
    " ".join(random_words(seed, num_words))
    for seed, num_words in ((1, 55), (2, 34), (3, 70))
)
ARTICLE_HTML = f"<h1>A fine day out</h1><p>{FIRST}<p>Quite so.<p>{SECOND}"
ARTICLE_TEXT = f"A fine day out {FIRST} Quite so. {SECOND}"
LINKS_HTML = "<ul>" + "<li><a href='/x'>Another page</a></li>" * 6 + "</ul>"


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    "layout",
    [
        f"<header><h1>Site</h1>{NOISE}</header><article>%s</article><aside>{NOISE}</aside><footer>{NOISE}",
        f"<article>%s<section class='comment-list'><article><p>{NOISE}</article></section></article>",
        f"<body class=sidebar-left><div class='has-sidebar'><main>%s</main><div class=sidebar>{NOISE}</div></div>",
        f"<form id=page><div id=header>{NOISE}</div><div class=post-body>%s</div><label>{NOISE}</label></form>",
        f"<div role=dialog>{NOISE}<button>Accept</button></div><article>%s<form><p>{NOISE}</form></article><p>{NOISE}",
        f"<article><div class='ad-slot'>{NOISE}</div>%s<p hidden>{NOISE}<p style='display: none'>{NOISE}</article>",
        f"<div id=a>{LINKS_HTML}</div><div id=b>%s</div><div id=c>{LINKS_HTML}</div><div id=d>All rights reserved 2031</div>",
        f"<TABLE><TR><TD>{LINKS_HTML}<TD>%s</TD></TR></TABLE><DIV CLASS=Comments><P>{NOISE}</DIV>",
        "<div class=story>%s</div><article><a href=/>Read this next</a></article><article>And this</article>",
    ],
)
def test_extracts_article_without_boilerplate(tree, layout):
    assert extract_page_text(layout % ARTICLE_HTML, tree) == ARTICLE_TEXT


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<p>%s", "<h2>%s</h2>", "<li><a href=/>%s</a>"]),
            st.integers(1, 99),
        )
    )
)
def test_keeps_all_blocks_in_article_element(tree, blocks):
    body = "".join(markup % ("word " * num_words) for markup, num_words in blocks)
    page = f"<nav>{body}</nav><article><p>word{body}</article><footer>{body}</footer>"
    assert len(extract_page_text(page, tree).split()) == 1 + sum(
        num_words for _, num_words in blocks
    )


def test_extracts_articles_without_semantic_markup(tree, data_root):
    f1_scores = []
    for page in read_stored_rows(data_root / "sf0.1", "pages"):
        expected = Counter(extract_page_text(page["html"], tree).split())
        generic_html = re.sub(
            r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", page["html"]
        )
        actual = Counter(extract_page_text(generic_html, tree).split())
        f1_scores.append(
            2 * (actual & expected).total() / (actual.total() + expected.total())
        )
    assert statistics.mean(f1_scores) > 0.97


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("un<b>bro</b>ken<br>line\n\t end&nbsp;", ["unbroken line end"]),
        (
            "&amp;lt; &lt;p&gt; &eacute;&#233;&#xE9; &bogus; 1 < 2",
            ["&lt; <p> ééé &bogus; 1 < 2"],
        ),
        (
            "a<script>x = '</p><p>'</SCRIPT >b<style>p {}</style><!-- <p>c --><title>t</title>",
            ["ab"],
        ),
        (
            "<p title='a > b' class=\"it's\">a<p>b</div></span>c<![odd]><?php ?>",
            ["a", "bc"],
        ),
        (
            "<select><option>x</select><svg/>a<svg><text>y</text></svg><p>b<a href='",
            ["a", "b"],
        ),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_block_text_matches_browser_rendering(markup, blocks):
    assert [block.text for block in extract_blocks(markup)] == blocks


def test_block_features_include_adjacent_blocks():
    features = dict(
        zip(
            FEATURES,
            compute_block_features(
                extract_blocks("<p><a href=/>ab</a><p>cd <a href=/>ef</a><p>g h i")
            )[1],
        )
    )
    assert [features[name] for name in FEATURES[:6]] == [2, 0.5, 1, 1, 3, 0]


@pytest.mark.parametrize(
    "unit", ["<a ", "<div>", "</b>", "<!--", "<p><b>x", "<a b='", "<script ", "<", "&"]
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_blocks(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_tree_learns_from_training_labels(spark):
    pages = [(f"<p>{FIRST}</p>{LINKS_HTML}", ["Another page"]), (None, None)]
    links_only_tree = train_tree(
        table(spark, "html string, main_blocks array<string>", pages)
    )
    assert (
        extract_page_text(f"<p>{NOISE}<p><a href=/>Kept link</a>", links_only_tree)
        == "Kept link"
    )


def test_extraction_preserves_edge_case_rows_without_shuffle(spark, tree, output):
    long_html = "<article>" + f"<p>{FIRST}" * 10_000
    rows = [
        (None, None, "x", 1),
        (1, "", "x", 2),
        (2, LINKS_HTML, None, None),
        (3, long_html, "x", 3),
    ]
    rows += [(4, ARTICLE_HTML, "x", 4)] * 2
    pages = output.write_table(
        table(spark, "page_id bigint, html string, text string, n int", rows)
    )
    texts = extract_main_text(pages, tree)
    long_text = " ".join([FIRST] * 10_000)
    assert to_sorted_tuples(texts) == [
        (None, 1, ""),
        (1, 2, ""),
        (2, None, ""),
        (3, 3, long_text),
        (4, 4, ARTICLE_TEXT),
        (4, 4, ARTICLE_TEXT),
    ]
    assert "Exchange" not in get_query_plan(texts)
    assert extract_main_text(pages.limit(0), tree).count() == 0


def test_job_extracts_article_text_from_every_sample_page(spark, data_root):
    def build_expected_row(page):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    data_dir = data_root / "sf0.1"
    assert to_sorted_tuples(jobs.page_texts(spark, str(data_dir))) == sorted(
        map(build_expected_row, read_stored_rows(data_dir, "pages"))
    )
