"""Tests for the URL filter against a pure-Python reference implementation. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from shelfmark import settings
from shelfmark.llm.urls import canonical_url, filter_urls
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows, create_df

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/e", "block"),
    ("example.org", "", "block"),
]


def run_url_filter(spark, urls, rules=RULES, blocklist=(), **options):
    return filter_urls(
        create_df(spark, "url STRING", [(url,) for url in urls]),
        create_df(spark, "host STRING, path STRING, verdict STRING", rules),
        create_df(spark, "url STRING", [(url,) for url in blocklist]),
        **options,
    )


def by_hand(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2])
        if match
        else ("", "")
    )
    matching_rules = [
        (h + p, verdict)
        for h, p, verdict in RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        url,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_longest_matching_rule_takes_precedence(
    spark, configure, tiny_thresholds, broadcast_bytes
):
    configure({settings.BROADCAST_BYTES.key: broadcast_bytes})
    hosts = [
        "com",
        "example.com",
        "A.WWW.Example.COM",
        "xexample.com",
        "É.net",
        "example.org",
        ".com",
        "com.",
    ]
    hosts += ["example.com:80", "", "a.b.c.d.e.example.com"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/es/1?u=http://net/e",
        "?/en/",
        "#/en/",
        "/en/\nx",
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [
        None,
        "",
        "example.com/en/",
        "a?b://net/e",
        "http://com/" + "x" * 200_000,
    ] * 2
    assert_rows(
        run_url_filter(spark, urls).select("url", "host", "path", "rule", "verdict"),
        map(by_hand, urls),
    )


def test_canonical_url_normalises_variants(spark):
    cases = {
        "HTTP://user@WWW.Shop.test:80//a//index.html?utm_source=x&b=2&a=1#top": "shop.test/a?a=1&b=2",
        "https://shop.test./a/?ref=x": "shop.test/a",
        "https://shop.test": "shop.test",
        "https://shop.test:8080/A?reference=1": "shop.test:8080/A?reference=1",
        "shop.test/a": None,
        None: None,
    }
    urls_df = create_df(spark, "url STRING", [(url,) for url in cases])
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == cases


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_filter_false_positives_do_not_block_urls(spark, filter_bytes):
    blocked_ids = set(random.Random(1).sample(range(3000), 1000))
    blocklist = [f"http://www.shop.test/{n}/" for n in blocked_ids] * 2 + [
        None,
        "nonsense",
    ]
    result_df = run_url_filter(
        spark,
        [f"https://shop.test/{n}#x" for n in range(3000)],
        [],
        blocklist,
        filter_bytes=filter_bytes,
    )
    expected = [
        (f"/{n}", "block" if n in blocked_ids else "allow") for n in range(3000)
    ]
    assert_rows(result_df.select("path", "verdict"), expected)


def test_rules_override_blocklist_and_ties_break_deterministically(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/xy", "block"),
        ("b.test", "/", "allow"),
    ]
    rules += [("B.test", "/", "block"), (None, "/", "block"), ("a.test", None, "block")]
    result_df = run_url_filter(
        spark, ["http://a.test/xy", "http://b.test/"], rules, ["http://a.test/xy"]
    )
    assert_rows(
        result_df.select("rule", "verdict", "listed"),
        [("a.test/", "allow", True), ("b.test/", "block", False)],
    )


def test_handles_empty_inputs_and_preserves_extra_columns(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert_rows(
        run_url_filter(spark, ["http://a.test/"], []).select("rule", "verdict"),
        [(None, "allow")],
    )
    pages_df = with_clashing_columns(
        create_df(spark, "url STRING", [("http://x.com/",)])
    )
    rules_df = create_df(spark, "host STRING, path STRING, verdict STRING", RULES)
    row = filter_urls(pages_df, rules_df, pages_df).first()
    assert (row.host, row.hits, row.page, row["a.b"], row.rule) == (
        "x.com",
        "hits",
        "page",
        {1: 2},
        "com/",
    )
