"""Test URL classification against a reference implementation of the rules. All URLs are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.conditions import recording_plans
from tests.llm.samples import collect_checked_columns, documents, text_table
from trailmart.llm.bloom import BlockedBloomFilter
from trailmart.llm.queries import SITE_RULES
from trailmart.llm.urls import canonical_url, classify_urls

RULE_SCHEMA = "host string, path string, verdict string"
LONG_PATH = "/" + "x" * 200_000
# Each case is (url, host, path, rule, verdict).
VERDICT_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("http://Example.COM/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://Example.COM/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/?q=/x#y",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://example.com?next=http://a.net/es/", "example.com", "", None, "allow"),
    ("http://a.net:8080/es/1", "a.net:8080", "/es/1", None, "allow"),
    ("x://ÄB.net/fr/é\n", "Äb.net", "/fr/é\n", "net/fr/", "block"),
    ("http://a.net/es", "a.net", "/es", None, "allow"),
    (
        "https://www.listed.org/a/?utm_source=x#top",
        "www.listed.org",
        "/a/",
        None,
        "block",
    ),
    ("https://listed.org/a/b", "listed.org", "/a/b", None, "allow"),
    ("https://listed.com/a", "listed.com", "/a", "com/", "allow"),
    (f"http://long.org{LONG_PATH}", "long.org", LONG_PATH, None, "block"),
]
BLOCKLIST_URLS = [
    "http://listed.org/a",
    "http://listed.org/a",
    "http://listed.com/a",
    f"ftp://long.org{LONG_PATH}/",
    None,
    "",
]


def make_url_df(spark, urls):
    return (
        documents(spark, urls)
        .withColumnRenamed("text", "url")
        .withColumn("Verdict", F.lit(7))
    )


@pytest.mark.parametrize("filter_bytes", [64, 2**20])
def test_verdicts_are_independent_of_bloom_filter_false_positive_rate(
    spark, as_if_huge, filter_bytes
):
    blocklist_df = make_url_df(
        spark, BLOCKLIST_URLS + [f"http://filler.org/{n}" for n in range(2000)]
    )
    pages_df = make_url_df(spark, [row[0] for row in VERDICT_CASES])
    rules_df = spark.createDataFrame(SITE_RULES, RULE_SCHEMA)
    with recording_plans() as plans:
        classified_df = classify_urls(
            pages_df, rules_df, blocklist_df, filter_bytes=filter_bytes
        )
    assert_same_rows(
        collect_checked_columns(
            classified_df, "url", "host", "path", "rule", "verdict"
        ),
        VERDICT_CASES,
    )
    assert any("ShuffledHashJoin" in plan for plan in plans)


def test_rule_precedence_is_total_length_then_host_length_then_block(spark):
    hosts = ["c", "b.c", "a.b.c", "ab.c"]
    paths = ["", "/", "/x", "/xy", "/x/y"]
    rules = [
        (*host_path, "block" if n % 3 else "allow")
        for n, host_path in enumerate(product(hosts, paths))
        if n % 4 != 1
    ]
    rules += [("c", "", "block")]

    def get_expected_row(host: str, path: str) -> tuple:
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in host_rules
            if path.startswith(p)
        ]
        return host, path, *(max(matches)[2:] if matches else ("allow", None))

    host_paths = list(product([*hosts, "z.a.b.c", "d"], [*paths, "/xyz", "/q"]))
    invalid_rules = [
        (None, "/", "block"),
        ("d", "/", None),
        ("d", "/", "maybe"),
        ("e", None, "block"),
    ]
    pages_df = make_url_df(spark, [f"http://{host}{path}" for host, path in host_paths])
    classified_df = classify_urls(
        pages_df,
        spark.createDataFrame(rules + invalid_rules, RULE_SCHEMA),
        make_url_df(spark, []),
    )
    assert_same_rows(
        collect_checked_columns(classified_df, "host", "path", "verdict", "rule"),
        [get_expected_row(*host_path) for host_path in host_paths],
    )


def test_handles_empty_inputs(spark):
    empty_urls_df = make_url_df(spark, [])
    empty_rules_df = spark.createDataFrame([], RULE_SCHEMA)
    assert (
        collect_checked_columns(
            classify_urls(empty_urls_df, empty_rules_df, empty_urls_df), "verdict"
        )
        == []
    )
    assert collect_checked_columns(
        classify_urls(
            make_url_df(spark, ["http://a.b/"]), empty_rules_df, empty_urls_df
        ),
        "verdict",
    ) == [("allow",)]


def test_url_canonicalization(spark):
    expected = {
        "HTTPS://user:pw@WWW.Site.org.:443/a//b/./c/../index.html?z=1&utm_medium=m&a=2#top": "site.org/a/b?a=2&z=1",
        "http://site.org": "site.org/",
        "http://site.org:8080/../%7Eme/a+b/?": "site.org:8080/~me/a+b",
        "http://site.org/100%/Case": "site.org/100%/Case",
        "no address": None,
    }
    urls_df = spark.createDataFrame(text_table(list(expected)))
    assert (
        dict(collect_rows(urls_df.select("text", canonical_url(F.col("text")))))
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000, numPartitions=2).select(
        "id", F.col("id").cast("string").alias("key")
    )
    bloom_filter = BlockedBloomFilter(keys_df.filter("id < 20000"), 20_000)
    matched_df = keys_df.withColumn(
        "passes", bloom_filter.might_contain(F.array("key"))[0]
    ).filter("passes")
    true_pos, false_pos = matched_df.agg(
        F.count_if(F.col("id") < 20_000), F.count_if(F.col("id") >= 20_000)
    ).first()
    assert true_pos == 20_000 and false_pos < 60
