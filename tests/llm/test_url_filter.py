"""Tests for URL rule matching with a Bloom filter cascade. All hosts are synthetic."""

import random

import pytest
from pyspark.sql.functions import array, col

from tests.helpers import executed_plan, create_df, collect_sorted_rows
from tests.llm.made_up_corpus import with_conflicting_columns
from wordtide.llm.bloom_cascade import build_cascade, fingerprint
from wordtide.llm.queries import URL_RULES
from wordtide.llm.url_filter import classify_urls


def run_url_filter(spark, urls, rules, **options):
    pages_df = create_df(spark, "page_id long, url string", list(enumerate(urls)))
    rules_df = create_df(spark, "verdict string, host string, path string", rules)
    input_df = with_conflicting_columns(
        pages_df, "host", "verdict", "fitting", "listed"
    )
    result_df = classify_urls(input_df, rules_df, **options)
    assert set(result_df.columns) == {*input_df.columns, "path", "rule"}
    assert not any(node in executed_plan(result_df) for node in ("Join", "Exchange"))
    return [
        row[1:]
        for row in collect_sorted_rows(
            result_df.select("page_id", "host", "path", "rule", "verdict")
        )
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "x" * 100_000
    cases = {
        "https://a.example.com/en/1": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "ws://X.WWW.Example.com/en/": (
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/?q=/en/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/#a?b": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.net?to=http://net/es/": ("example.net", "", None, "allow"),
        "x://net/fr/\nline": ("net", "/fr/\nline", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        f"://..net{long_path}": ("..net", long_path, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, [*cases] * 2, URL_RULES) == [*cases.values()] * 2


def test_handles_tied_duplicate_and_malformed_rules(spark):
    rules = [("allow", "A.org", None), ("block", "a.org", ""), ("block", "a.org", "")]
    rules += [("block", "org", "/xy"), ("allow", "b.org", "/")]
    rules += [("block", None, "/"), (None, "c.org", "/"), ("block", "c.or", "g")]
    actual = run_url_filter(
        spark, ["x://a.org", "x://b.org/xy", "x://c.org/"], rules, default="block"
    )
    assert [row[2:] for row in actual] == [
        ("a.org", "block"),
        ("b.org/", "allow"),
        (None, "block"),
    ]


def test_empty_tables(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert run_url_filter(spark, ["x://net/es/"], []) == [
        ("net", "/es/", None, "allow")
    ]


@pytest.mark.parametrize(
    "options", [{"first_error_rate": 0.5}, {"max_cascade_bytes": 3000}]
)
def test_verdicts_are_exact_with_high_false_positive_rate_or_multiple_passes(
    spark, options
):
    rng = random.Random(5)
    hosts = [f"site{i}.example" for i in range(3000)]
    blocked = set(rng.sample(hosts, 500))
    rules = [("block", host, "/") for host in blocked]
    actual = run_url_filter(
        spark, [f"http://www.{host}/" for host in hosts], rules, **options
    )
    assert [row[3] == "block" for row in actual] == [host in blocked for host in hosts]


def test_cascade_is_exact_compact_and_enforces_size_limit(spark):
    keys_df = spark.range(50_000).withColumn(
        "fingerprint", fingerprint(col("id").cast("string"))
    )
    members_df = keys_df.filter("id < 2000").drop("id")
    universe_df = keys_df.drop("id")
    cascade = build_cascade(members_df, universe_df)
    assert cascade.n_levels > 2 and cascade.n_bytes < 3 * 2000
    matched_df = keys_df.filter(cascade.contains(array("fingerprint"))[0]).select("id")
    assert collect_sorted_rows(matched_df) == [(i,) for i in range(2000)]
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(members_df, universe_df, max_bytes=100)
