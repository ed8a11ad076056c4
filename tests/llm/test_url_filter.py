"""Tests for indexed URL filtering against brute-force evaluation of every rule on every URL."""

from __future__ import annotations

import re
from collections import Counter
from fnmatch import fnmatchcase
from itertools import product

from tests.llm.corpus import without_broadcasts
from tests.support import create_df, get_query_plan, collect_rows
from tidelake.llm.url_filter import _index, filter_urls
from tidelake.scratch import Scratch

PAGE_SCHEMA = "url string, address string, pattern string, verdict string, page string"
RULE_SCHEMA = "pattern string, verdict string"
RULES = [
    ("test/", "allow"),
    ("shop.test/en/", "block"),
    ("shop.test/en/", "block"),
    ("WWW.shop.test/en/", "allow"),
    ("shop.test/e", "allow"),
    ("shop.test/e", "block"),
    ("ads*.invalid", "block"),
    ("/*.exe$", "block"),
    ("/a+b(c)", "block"),
    ("*x*", "allow"),
]


def decide(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = []
    for pattern, verdict in RULES:
        host_glob, path_glob = re.fullmatch(r"([^/]*)(.*)", pattern).groups()
        path_glob = path_glob[:-1] if path_glob.endswith("$") else path_glob + "*"
        if fnmatchcase("." + host, "*." + (host_glob.lower() or "*")) and fnmatchcase(
            path, path_glob
        ):
            matching_rules.append((len(pattern), verdict == "block", pattern, verdict))
    return url, host, path, *max(matching_rules, default=(0, 0, None, "review"))[2:]


def test_verdicts_match_brute_force(spark):
    hosts = [
        "shop.test",
        "WWW.Shop.TEST",
        "myshop.test",
        "shop.test.invalid",
        "shop.test:80",
        "",
    ]
    hosts += [
        "ads1.invalid",
        "a.ads.b.invalid",
        "loads.invalid",
        "shopxtest",
        "É.test",
        "test",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/a",
        "/es/en/",
        "/a/b.exe",
        "/b.exe.txt",
        "/b.exe\n",
    ]
    paths += [
        "/a+b(c)d",
        "/aab",
        "?to=/en/",
        "#/en/",
        "/en/?u=ftp://ads.invalid",
        "/shop.test/en/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [None, "", "shop.test/en/", "://", "ftp://shop.test/en/" + "a/" * 20_000]
    urls += ["https://shop.test/en/"] * 90
    pages_df = create_df(spark, PAGE_SCHEMA, [(url, "extra") for url in urls])
    rules_df = create_df(
        spark, RULE_SCHEMA, [*RULES, (None, "block"), ("test/en/", None)]
    )

    with without_broadcasts(spark):
        result_df = filter_urls(pages_df, rules_df, default="review")
        actual = collect_rows(
            result_df.where("address = 'extra'"),
            "url",
            "host",
            "path",
            "rule",
            "verdict",
        )

    assert Counter(actual) == Counter(map(decide, urls))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(result_df)
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = create_df(
        spark, "token string", zip(["test"] * 5 + ["shop"] * 3 + ["en"] * 2)
    )
    patterns = ["shop.test/en/", "shop.test/en", "sh*.test", "*x*"]
    with Scratch(spark, "test") as scratch:
        index = _index(
            create_df(spark, RULE_SCHEMA, product(patterns, ["block"])),
            tokens_df,
            scratch,
        )
        token_by_pattern = dict(collect_rows(index.rows, "pattern", "token"))
    assert [token_by_pattern[pattern] for pattern in patterns] == [
        "en",
        "shop",
        "test",
        "",
    ]


def test_empty_rule_set_allows_all_urls(spark):
    result_df = filter_urls(
        create_df(spark, PAGE_SCHEMA, [("http://a.test/",)]),
        create_df(spark, RULE_SCHEMA, []),
    )
    assert collect_rows(result_df, "rule", "verdict") == [(None, "allow")]
