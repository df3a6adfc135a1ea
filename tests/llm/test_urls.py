"""Test URL rule matching against a brute-force check of every rule on every URL."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from kerbside.llm.urls import apply_url_rules
from kerbside.sources.tables import literal_df
from tests.llm import support
from tests.llm.support import make_documents_df

RULES_SCHEMA = dict.fromkeys(("host", "path", "verdict"), "string")

# All hosts and URLs are fictitious.
RULES = [
    ("test", "/", "block"),
    ("Shop.test", "/", "allow"),
    ("shop.test", "/ad", "block"),
    ("shop.test", "/ad", "allow"),
    ("a.shop.test", "/", "allow"),
    ("ads.example", None, "block"),
    (None, "/", "block"),
    ("example", "/", None),
]
HOSTS = [
    "test",
    "SHOP.test",
    "myshop.test",
    "a.shop.test",
    "x.ads.example",
    "test:80",
    "É.test",
]
PATHS = [
    "",
    "/",
    "/ad",
    "/advice/x",
    "/AD",
    "?q=/ad",
    "/a#d",
    "/r?to=http://shop.test/ad",
]
URLS = [f"https://{host}{path}" for host, path in product([*HOSTS, ""], PATHS)]
URLS += [
    None,
    "",
    "shop.test/ad",
    f"http://{'x.' * 20_000}shop.test/ad{'/y' * 200_000}",
]


def expected_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    rules = [
        (domain.lower(), prefix or "", verdict)
        for domain, prefix, verdict in RULES
        if domain and verdict
    ]
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "unlisted"))[-2:]


@pytest.mark.parametrize("prefix_bytes", [4, 0])
def test_applies_longest_matching_rule_despite_prefix_collisions(spark, prefix_bytes):
    pages_df = make_documents_df(
        spark, [(None, url) for url in URLS * 2], clashing=True
    )
    pages_df = pages_df.withColumnRenamed("text", "url").withColumn("host", F.lit(1))
    rules_df = literal_df(spark, RULES_SCHEMA, RULES)
    actual = apply_url_rules(pages_df, rules_df, "unlisted", prefix_bytes).collect()
    assert len(actual) == 2 * len(URLS)
    for row in actual:
        assert (row.host, row.path, row.rule, row.verdict) == expected_verdict(row.url)
    support.assert_input_columns_preserved(actual)


def test_allows_urls_when_rules_are_empty(spark):
    pages_df = spark.sql("SELECT 'http://shop.test/' AS url")
    assert apply_url_rules(pages_df, literal_df(spark, RULES_SCHEMA, [])).first()[
        -2:
    ] == (None, "allow")
