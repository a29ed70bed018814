"""Tests for main text extraction on synthetic pages, and for the suffix array against a plain sort."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from eventlake.llm import queries
from eventlake.llm.html_blocks import extract_blocks
from eventlake.llm.main_text import BoilerplateRules, _shard_pages, extract_main_text
from eventlake.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_id,
    replace_random_words,
    random_text,
    make_table,
    with_clashing_columns,
)


def pages(spark, rows):
    return make_table(spark, rows, page_id="int64", url="string", html="string")


def extract_single_host_texts(spark, sources, rules=BoilerplateRules()) -> list[str]:
    rows = [
        (n, f"https://site.example/{n}", source) for n, source in enumerate(sources)
    ]
    text_by_id = collect_by_id(
        extract_main_text(pages(spark, rows), rules), "text", "page_id"
    )
    return [text_by_id[n] for n in range(len(sources))]


def unmarked_page(number: int, article: str) -> str:
    """Build an HTML page with rotating ads and no semantic markup."""
    advert = random_text(-1 - number % 9 if number else -100, 12)
    return (
        f"<div class=k1><div>Home</div><div>About us</div></div><div class=zz>{advert}</div>"
        f"<div class=q><p>{article} {random_text(-50, 10)}</p></div><div class=e>{random_text(-51, 20)}</div>"
    )


@pytest.mark.parametrize("depth", [1, 3, 8, 500])
def test_suffix_array_is_sorted_up_to_depth(depth):
    stream = np.random.default_rng(1).integers(0, 3, 400)
    suffixes, intervals = build_suffix_array(stream, depth)
    prefixes = [tuple(stream[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(range(400)) and prefixes == sorted(prefixes)
    assert np.diff(intervals).tolist() == [
        a != b for a, b in zip(prefixes, prefixes[1:])
    ]


@pytest.mark.parametrize("shard_pages", [1024, 200])
def test_detects_boilerplate_by_repetition_regardless_of_shard_size(spark, shard_pages):
    articles = [
        f"{random_text(1000 + n, 80)} {random_text(5000 + n % 4, 10)} end{n}"
        for n in range(700)
    ]
    rules = BoilerplateRules(trust_markup=False, shard_pages=shard_pages)
    sources = list(map(unmarked_page, range(700), articles))
    assert extract_single_host_texts(spark, sources, rules) == articles


def test_detects_boilerplate_repeated_only_across_shards(spark):
    articles = [random_text(1000 + n, 40) for n in range(60)]
    sources = [
        f"<div class=zz>{random_text(n // 2, 12)}</div><p>{a}"
        for n, a in enumerate(articles)
    ]
    rules = BoilerplateRules(trust_markup=False, shard_pages=4)
    assert extract_single_host_texts(spark, sources, rules) == articles


@pytest.mark.parametrize("shard_pages", [2000, 100])
def test_removes_small_section_boilerplate_and_rotating_ads_on_large_host(
    spark, shard_pages
):
    articles = [random_text(1000 + n, 30) for n in range(1800)]
    sources = [
        f"<div class=k>{random_text(n // 12, 10)}</div><div class=zz>{random_text(500 + n % 150, 12)}</div>"
        + ("<div class=v>Only in the archive</div>" if n < 3 else "")
        + f"<p>{article}"
        for n, article in enumerate(articles)
    ]
    assert (
        extract_single_host_texts(
            spark, sources, BoilerplateRules(shard_pages=shard_pages)
        )
        == articles
    )


def test_duplicates_across_shards_do_not_count_as_distinct_pages(spark):
    articles = [f"{random_text(n // 12, 40)} version{n % 2}" for n in range(1800)]
    sources = [f"<p>{article}" for article in articles]
    rules = BoilerplateRules(shard_pages=100)
    assert extract_single_host_texts(spark, sources, rules) == articles


def test_heavily_duplicated_page_keeps_shards_bounded_and_text_intact(spark):
    text = random_text(1, 30)
    rules = BoilerplateRules(shard_pages=100)
    duplicates = pages(spark, [(1, "http://a.example/", f"<p>{text}")] * 1000)
    shard_sizes = Counter(
        row.shard for row in _shard_pages(duplicates, rules).select("shard").collect()
    )
    assert max(shard_sizes.values()) < 150
    assert [row.text for row in extract_main_text(duplicates, rules).collect()] == [
        text
    ] * 1000


def test_duplicate_pages_and_cross_host_repeats_are_not_boilerplate(spark):
    text = random_text(1, 50)
    urls = ["http://a.example/"] * 20 + ["http://b.example/", None, "no host"]
    rows = [(n, url, f"<script>{n}</script><p>{text}") for n, url in enumerate(urls)]
    rows.append((99, None, f"<p>{text}<p>more"))
    text_counts = Counter(
        row.text for row in extract_main_text(pages(spark, rows)).collect()
    )
    assert text_counts == {text: 23, f"{text} more": 1}


def test_removes_sitewide_notice_and_keeps_shared_quote(spark):
    articles = [
        random_text(n, 30) + (f" {random_text(-100, 20)}" if n < 4 else "")
        for n in range(10)
    ]
    sources = [
        f"<article><p>{text}<p>Subscribe to read on</article>" for text in articles
    ]
    assert extract_single_host_texts(spark, sources) == articles


def test_preserves_articles_when_host_has_only_near_duplicates(spark):
    articles = [
        replace_random_words(random_text(1, 200), seed, 2) for seed in range(30)
    ]
    assert (
        extract_single_host_texts(spark, [f"<article>{text}" for text in articles])
        == articles
    )


def test_removes_boilerplate_by_markup_on_single_page_host(spark):
    # The page and its reader comment are synthetic test data.
    source = """<html><head><title>Site</title><style>p{}</style><script>a="</p>"</script>
        <body class="has-sidebar"><header>Logo</header><nav><li>Menu</nav><!-- <p>no</p> -->
        <div class="cookie-banner">We use cookies</div><main><div>Trending now</div>
        <article><header><h1>Caf&eacute; &amp;  bar</h1></header><p>One <b>bo</b>ld\n word.<br>Two
        <div class="ad-slot">Buy</div><p hidden>No<p>&lt;three&#62; <a href="/a>b">link</a></p>
        <form>Mail <button>Go</button></form><section id="comments"><article>First!</article>
        </section><footer>Tags</footer></article><aside>More</aside></main><footer>&copy; us"""
    assert extract_single_host_texts(spark, [source]) == [
        "Café & bar One bold word. Two <three> link"
    ]


@pytest.mark.parametrize(
    "source, expected",
    [
        ("a < b &amp c &", ["a < b & c &"]),
        ("<p>kept<![if x]><![odd]>too<a href='cut", ["kepttoo"]),
        ("one</div></p>two<!-- never closed", ["one", "two"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("&#" + "1" * 5000 + ";&#xD800;&#0;", ["\ufffd" * 3]),
    ],
    ids=range(6),
)
def test_extracts_blocks_from_malformed_html(source, expected):
    assert [block.text for block in extract_blocks(source)] == expected


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    cases = [
        (None, None, None, ""),
        (1, "http://a.example", "", ""),
        (2, "http://b.example", "<nav>Menu</nav>", ""),
        (3, "http://c.example", "bare", "bare"),
        (3, "http://c.example", "bare", "bare"),
        (4, "http://c.example", f"<p>{LONG_TEXT}", LONG_TEXT),
    ]
    result = extract_main_text(
        with_clashing_columns(pages(spark, [case[:3] for case in cases]))
    )
    assert Counter(row[:3] for row in result.collect()) == Counter(
        (*c[:2], c[3]) for c in cases
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_preserves_full_articles_and_shuffles_pages_once(spark, large_snapshot):
    def extract_article(source: str) -> str:
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    sources = collect_by_id(
        queries.read_table(spark, large_snapshot, "pages"), "html", "page_id"
    )
    result = queries.page_texts(spark, large_snapshot)
    rows = result.collect()
    assert {row.page_id: row.text for row in rows} == {
        n: extract_article(s) for n, s in sources.items()
    }
    assert sum(row.n_repeated for row in rows) > 0
    executed_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert executed_plan.count("ArrowEvalPython") == 1
