"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapehouse.llm.article import select_main_blocks
from tapehouse.llm.host_repeats import RepeatRules
from tapehouse.llm.html_blocks import parse_page_blocks
from tapehouse.llm.main_text import ExtractionRules, extract_main_text
from tapehouse.llm.plans import page_texts, read_table
from tapehouse.llm.suffix_array import count_ngram_owners, build_suffix_array
from tapehouse.session import create_literal_df
from tests.builders import get_physical_plan
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, simulate_cluster, generate_text

MENU = "".join(
    f'<a href="/{word}">{word}</a> ' for word in generate_text("menu", 8).split()
)
NOTICE = generate_text("notice", 150)
PLEA = generate_text("plea", 20)
IMPRINT = generate_text("imprint", 30)

# In all but the first layout, the boilerplate (NOTICE, PLEA, IMPRINT) is only detectable by repetition across pages.
LAYOUTS = {
    "named": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><div class="cookie-bar">{NOTICE}</div>
        <div class="has-sidebar"><article><header><h1>{{0}}</h1></header><p>{{1}}<div class="ad">{{4}}</div><p>{{2}}
        <p>{PLEA}</p><section id="comments"><p>{{3}}</section></article><aside>{{4}}</aside></div><footer>{IMPRINT}""",
    "boxes": f"""<div class=k>{MENU}</div><div class=l><p>{NOTICE}</div><div class=m><h1>{{0}}</h1><div class=n>
        <p>{{1}}</p><div class=o>{PLEA}</div><p>{{2}}</div></div><div class=q><div class=r>{{3}}</div></div>
        {IMPRINT}""",
    "table": f"""<form><table><tr><td>{MENU}<td>{NOTICE}<td><h1>{{0}}</h1>{{1}}<br><br>{{2}}<br>{PLEA}
        <tr><td>{IMPRINT}</table></form>""",
    "numbered": f"""<div class=c1><h1>Site</h1>{MENU}</div><article><h2>{{0}}</h2><div class=c2><p>{{1}}<p>{{2}}</div>
        <div class=c3><p>{PLEA}<div><p>{{3}}</div></div></article><div class=c4><p>{{4}}</div>{IMPRINT}""",
    "bare": f"<div><p>{NOTICE}</div><div><h1>{{0}}</h1><p>{{1}}<p>{{2}}</div><div><p>{{3}}</div><div><p>{IMPRINT}",
    "flat": f"<p>{MENU}<p>{NOTICE}<h1>{{0}}</h1><p>{{1}}<p>{PLEA}<p>{{2}}<p>{IMPRINT}",
}


def make_pages(spark, rows):
    return create_literal_df(spark, rows, "page_id long, url string, html string")


def extract_texts_by_page(pages_df, *rules) -> dict:
    return {
        row.page_id: row.text for row in extract_main_text(pages_df, *rules).collect()
    }


def extract_single_page_blocks(html: str) -> list[str]:
    blocks = parse_page_blocks(html)
    return select_main_blocks(blocks, [0] * len(blocks))


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_suffix_sort(tokens):
    assert build_suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=6), st.integers(1, 4)
)
def test_ngram_page_counts_match_brute_force(pages, ngram_size):
    ngram_sets = [
        {
            tuple(page[start : start + ngram_size])
            for start in range(len(page) - ngram_size + 1)
        }
        for page in pages
    ]
    expected = Counter(ngram for page_ngrams in ngram_sets for ngram in page_ngrams)
    tokens = np.array([token for page in pages for token in page], int)
    starts, counts = count_ngram_owners(
        tokens, np.repeat(np.arange(len(pages)), list(map(len, pages))), ngram_size
    )
    assert sorted(
        zip((tuple(tokens[start : start + ngram_size]) for start in starts), counts)
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a  <b>b</b>c\n\t d&nbsp;&amp;&#233;&#x4e2d; </p><p> </p>e<br>f",
            ["a bc d &é中", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><P title="a>b">d',
            ["d"],
        ),
        (
            "1 < 2 > 0 &lt;p&gt;</div></p><svg/>a<svg><text>b</text></svg>",
            ["1 < 2 > 0 <p>", "a"],
        ),
        ("<p>a<script>never closed<p>b", ["a"]),
        ("<p>a<!-- never closed<p>b", ["a"]),
        ("<p>a<div class='never closed", ["a"]),
        ("<p>a<p hidden>b<p style='display: none'>c<form><p>d</form>", ["a"]),
        pytest.param("&#" + "9" * 5000 + ";", ["�"], id="huge reference"),
        pytest.param(
            "<div>" * 50_000 + "deep" + "</span></li>" * 50_000,
            ["deep"],
            id="deep nesting",
        ),
    ],
)
def test_html_parsing_matches_browser_behaviour(html, blocks):
    assert extract_single_page_blocks(html) == blocks


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<div class=a>first</div><div class=b>later</div>", ["first"]),
        (
            "<div><div>one paragraph</div><div>another</div></div>",
            ["one paragraph", "another"],
        ),
        (
            "<div id=text><p>the article</div><div id=more><p>teaser</div><div>plug</div>",
            ["the article"],
        ),
        (
            "<table><tr><td>teaser<td>the article<tr><td><td>goes on</table>",
            ["the article", "goes on"],
        ),
        (
            "<div class=a><h1>T</h1><p>short story</div><div class=b><p>a longer reader's remark",
            ["T", "short story"],
        ),
        (
            "<h1>Site</h1><p><a href=/>a</a> | <a href=/>b</a><div class=no-ads><p>see <a href=/>this</a>",
            ["see this"],
        ),
    ],
)
def test_single_page_extraction_uses_dom_structure(html, blocks):
    assert extract_single_page_blocks(html) == blocks


def test_extracts_articles_from_all_layouts_and_keeps_duplicates(spark):
    rows, expected = [], {}
    for layout, template in LAYOUTS.items():
        for i in range(12):
            article_seed = layout, max(i, 3)
            parts = (
                generate_text((article_seed, 0), 7),
                generate_text((article_seed, 1), 50),
                generate_text((article_seed, 2), 30),
            )
            html = template.format(
                *parts,
                generate_text((layout, i, 3), 20),
                generate_text((layout, i, 4), 9),
            )
            rows.append((len(rows), f"https://{layout}.example:80/{i}", html))
            expected[rows[-1][0]] = "\n".join(parts)
    assert extract_texts_by_page(make_pages(spark, rows)) == expected


def test_repeats_are_counted_per_host(spark):
    render_html = LAYOUTS["flat"].format
    rows = [
        (
            page_id,
            f"http://host{page_id}.example/",
            render_html("Title", generate_text(page_id), "End"),
        )
        for page_id in range(6)
    ]
    assert all(
        NOTICE in text
        for text in extract_texts_by_page(make_pages(spark, rows)).values()
    )


@pytest.mark.parametrize(
    "sizes", [{"bin_pages": 3}, {"bin_pages": 20, "max_broadcast_hosts": 0}, {}]
)
def test_host_repeat_counts_are_independent_of_binning(spark, sizes):
    def render_html(page_id: int) -> str:
        shared_texts = [
            generate_text(("shared", page_count), 12)
            for page_count in (5, 6)
            if page_id < page_count
        ]
        return "".join(
            f"<p>{text}" for text in (generate_text(page_id), *shared_texts, IMPRINT)
        )

    pages_df = make_pages(
        spark,
        [
            (page_id, "http://one.example/", render_html(page_id))
            for page_id in range(60)
        ],
    )
    with simulate_cluster(spark):
        actual = extract_main_text(
            pages_df, ExtractionRules(RepeatRules(min_share=0.1, **sizes))
        ).collect()
    assert {row.page_id: row.n_repeated_blocks for row in actual} == {
        page_id: 1 + (page_id < 6) for page_id in range(60)
    }


def test_returns_one_result_per_edge_case_row(spark):
    long_text = generate_text("long", 300_000)
    duplicate_html = f"<p>{generate_text('copied')}"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "<p>é 🙂"),
        (3, "http://a/", f"<p>{long_text}"),
    ]
    rows += [(4, "http://b/", "<p>the same row five times over")] * 5 + [
        (n, "http://c/", duplicate_html) for n in range(5, 11)
    ]
    pages_df = make_pages(spark, rows).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "host", "bin", "text"], F.lit("mine"))
    )
    actual = extract_main_text(pages_df).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*row[:2], (row[2] or "")[3:]) for row in rows
    )
    assert all(row.n_chars == len(row.text) for row in actual)
    assert {row.n_repeated_blocks for row in actual if row.page_id == 4} == {0}
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_sample_articles_with_single_text_shuffle(spark, sample):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", html, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub(r"</?b>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    result_df = page_texts(spark, sample)
    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_table(spark, sample, "pages").collect()
    }
    assert {row.page_id: row.text for row in result_df.collect()} == expected
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("MapInArrow")
        == 1
    )
