"""Tests for URL filtering against brute-force matching of every rule on every URL."""

import random
from fnmatch import fnmatchcase

import pytest

from eventlake.llm import queries
from eventlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    drop_blocked,
    classify_urls,
    build_rule_index,
    create_rule_table,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    collect_by_id,
    get_preserved_columns,
    has_python_stage,
    make_table,
    with_clashing_columns,
)


def pages(spark, urls):
    return make_table(spark, list(enumerate(urls)), page_id="int64", url="string")


def test_verdicts_match_brute_force(spark):
    rng = random.Random(1)

    def join_random_parts(parts: list[str], separator: str) -> str:
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    words = ["a", "ab", "ad", "ads", "b-c", "x1", "a+b"]
    patterns = [*words, "*", "a*", "*s", ""]
    rules = [
        (
            join_random_parts(patterns[:-1], "."),
            "/" + join_random_parts(patterns, "/"),
            rng.choice([ALLOW, BLOCK]),
        )
        for _ in range(300)
    ]
    addresses = [
        (join_random_parts(words, "."), "/" + join_random_parts(words, "/"))
        for _ in range(1000)
    ]

    def classify_brute_force(host: str, path: str) -> tuple:
        matches = [
            (len(h + p), verdict, h + p)
            for h, p, verdict in rules
            if (fnmatchcase(host, h) or fnmatchcase(host, f"*.{h}"))
            and fnmatchcase(path, f"{p}*")
        ]
        return max(matches, default=(0, ALLOW, None))[1:]

    urls = [f"https://{host}{path}?ads=/a" for host, path in addresses]
    rules_df = make_table(spark, rules, host="string", path="string", verdict="string")
    classified = (
        classify_urls(pages(spark, urls), rules_df).orderBy("page_id").collect()
    )
    assert [(row.verdict, row.rule) for row in classified] == [
        classify_brute_force(*address) for address in addresses
    ]


def test_handles_edge_case_urls(spark):
    expected = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.net/de/": ("", "", None, ALLOW),
        "http://EXAMPLE.Net/en/1#x": ("example.net", "/en/1", "example.net/en/", ALLOW),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?x=/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://Ä.org/x.net/?u=http://a.net/": ("Ä.org", "/x.net/", None, ALLOW),
        "http://a\n.net/\n": ("a\n.net", "/\n", "net/", BLOCK),
        "://net/" + "a/" * 100_000: ("net", "/" + "a/" * 100_000, "net/", BLOCK),
    }
    classified = classify_urls(
        pages(spark, [*expected] * 2), create_rule_table(spark, queries.URL_RULES)
    )
    assert [row[2:] for row in classified.orderBy("page_id").collect()] == [
        *expected.values()
    ] * 2


def test_handles_edge_case_rules_and_ties(spark):
    rules = [
        ("A.org", None, ALLOW),
        ("a.org", "", BLOCK),
        (None, "/*.exe", BLOCK),
        ("b.org", "/", None),
        ("c.org", "/", ALLOW),
    ]
    urls = [
        "x://a.org",
        "x://d.com/get/it.exe",
        "x://b.org/",
        "x://a.organ/",
        "x://c.org/",
    ]
    classified = classify_urls(pages(spark, urls), create_rule_table(spark, rules))
    assert collect_by_id(classified, "verdict", "page_id") == {
        0: BLOCK,
        1: BLOCK,
        2: ALLOW,
        3: ALLOW,
        4: ALLOW,
    }
    allowed = drop_blocked(
        pages(spark, urls), create_rule_table(spark, rules), default=BLOCK
    )
    assert allowed.collect() == [(4, "x://c.org/")]


def test_rule_is_indexed_by_rarest_complete_token(spark):
    url_counts = [("shop.com/en/", 90), ("blog.com/ads/", 5), ("shop.com/", 1)]
    rules = [
        ("shop.com", "/ads/", BLOCK),
        ("shop.com", "/rare", BLOCK),
        ("*", "/x*", BLOCK),
    ]
    index = build_rule_index(
        create_rule_table(spark, rules),
        make_table(spark, url_counts, address="string", urls="int64"),
    )
    expected = {"shop.com/ads/": "ads", "shop.com/rare": "shop", "*/x*": ""}
    assert collect_by_id(index, "token", "rule") == expected


def test_handles_extra_columns_empty_input_and_invalid_default(spark):
    rules = create_rule_table(spark, queries.URL_RULES)
    pages_df = pages(spark, ["http://a.net/"])
    classified = classify_urls(
        with_clashing_columns(pages_df), rules.withColumn("token", rules["host"])
    )
    assert get_preserved_columns(classified) == set(CLASHING_COLUMNS) - {"host", "rule"}
    assert classify_urls(pages(spark, []), rules).collect() == []
    assert (
        classify_urls(pages_df, create_rule_table(spark, [])).first().verdict == ALLOW
    )
    with pytest.raises(ValueError):
        classify_urls(pages_df, rules, default="maybe")


def test_plan_has_no_python_stage(spark, usual_snapshot):
    assert not has_python_stage(queries.url_verdicts(spark, usual_snapshot))
