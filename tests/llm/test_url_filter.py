"""Tests for URL parsing and rule precedence. All URLs are synthetic."""

import random

import pytest

from meterhouse.llm.queries import URL_RULES_SQL
from meterhouse.llm.url_filter import judge_urls
from tests.llm.samples import documents, collect_by_doc_id

CASES = {
    "https://M.Example.ORG/es/a?x=/1#y": (
        "m.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?next=/es/": ("example.org", "", None, "allow"),
    "ftp://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://É.com/de": ("É.com", "/de", None, "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "x://a.net/r/http://b.com/de/": ("a.net", "/r/http://b.com/de/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def collect_verdicts(spark, urls, rules, **options):
    rules_df = spark.createDataFrame(rules, "action string, host string, path string")
    result = judge_urls(documents(spark, urls), rules_df, url_col="text", **options)
    return collect_by_doc_id(result, "rule", "verdict")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    result = judge_urls(
        documents(spark, list(CASES)), spark.sql(URL_RULES_SQL), url_col="text"
    )
    assert collect_by_doc_id(result, "host", "path", "rule", "verdict") == list(
        CASES.values()
    )


def test_tie_breaking_prefers_longer_host_then_block(spark):
    rules = [("allow", "a.io", "/x"), ("block", "io", "/xyz"), ("allow", "B.io", None)]
    rules += [("block", "b.io", ""), ("block", None, "/"), (None, "c.io", "/")]
    assert collect_verdicts(
        spark, ["x://a.io/xyz", "x://b.io", "x://c.io/"], rules
    ) == [
        ("a.io/x", "allow"),
        ("b.io", "block"),
        (None, "allow"),
    ]


def test_hash_prefix_collisions_do_not_cause_false_positives(spark):
    rules = [("block", f"site{n}.test", "/") for n in range(2000)]
    site_ids = random.Random(1).sample(range(4000), 300)
    verdicts = collect_verdicts(
        spark, [f"x://www.site{n}.test/" for n in site_ids], rules, prefix_bytes=1
    )
    assert [verdict == "block" for _, verdict in verdicts] == [
        n < 2000 for n in site_ids
    ]


def test_uses_default_action_without_rules(spark):
    assert collect_verdicts(spark, ["x://a.io/"], [], default="block") == [
        (None, "block")
    ]


def test_unknown_action_raises_value_error(spark):
    with pytest.raises(ValueError, match="deny"):
        collect_verdicts(spark, ["x://a.io/"], [("deny", "a.io", "/")])
