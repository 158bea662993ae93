"""Tests for URL rules and path templates. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paceline.llm import queries
from paceline.llm.settings import URL_RULES
from paceline.llm.tables import PAGES
from paceline.llm.urls import classify_urls
from tests.llm.corpus import to_multiset, lower, prose, with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, bad boolean"


def make_slug(seed: object) -> str:
    return prose(seed, 4).replace(" ", "-")


def test_classifies_urls_with_skewed_host_and_path_shape(strained_spark):
    rows = [(f"http://a.net/news/{i}", False) for i in range(40)]
    rows += [
        (f"http://a.net/casino/{make_slug(i)}", True if i else None) for i in range(20)
    ]
    classified_df = classify_urls(
        strained_spark.createDataFrame(rows, LABELLED_URL_SCHEMA), F.col("bad")
    )
    assert to_multiset(classified_df, "url", "verdict") == Counter(
        (url, "block" if "casino" in url else "allow") for url, _ in rows
    )


def test_parses_host_and_path_and_matches_longest_rule(spark):
    deep_path = "/x" * 20_000
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "example.org/es/1": ("", "", None),
        "://": ("", "", None),
        "HTTP://WWW.Example.ORG/es/X?to=http://a.com/de/": (
            "www.example.org",
            "/es/X",
            "example.org/es/",
        ),
        "http://example.org/en/12#/es/": ("example.org", "/en/12", "example.org/en/1"),
        "http://example.org/en/21": ("example.org", "/en/21", "org/"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://example.org?x=/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "http://com/de/\n": ("com", "/de/\n", "com/de/"),
        "http://É.com/DE/": ("É.com", "/DE/", None),
        f"http://a.net{deep_path}": ("a.net", deep_path, None),
    }
    urls = [*cases, None, "http://example.org/en/21"]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url, None) for url in urls], LABELLED_URL_SCHEMA),
        "host",
        "shape",
    )
    classified_df = classify_urls(pages_df, F.col("bad"), URL_RULES)
    assert to_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "shape"
    ) == Counter(
        (url, *cases[url], URL_RULES.get(cases[url][2], "allow"), "mine")
        for url in urls
    )


def test_templates_generalise_merge_and_classify_unlabelled_urls(strained_spark):
    rows = []
    for i in range(60):
        language = ("en", "fr", "nl")[i % 3]
        rows += [
            (f"http://a.test/{language}/news/{make_slug(i)}", i == 0),
            (f"http://a.test/{language}/tag/{make_slug(-i)}", i > 1),
            (f"http://b.test/{language}/tag/{i}", False),
            (f"http://c.test/item/{i * 7919:08x}1/print", True),
            (f"http://c.test/item/{i}", False),
        ]
    rows += [("http://lonely.test/page", True)]
    expected = {
        "http://a.test/de/tag/never-seen": ("/*/tag/*", "block"),
        "http://a.test/de/news/never-seen": ("/*/news/*", "allow"),
        "http://b.test/de/tag/999": ("/*/*/*", "allow"),
        "http://c.test/item/999/print": ("/*/*/print", "block"),
        "http://c.test/item/999": ("/*/*", "allow"),
        "http://lonely.test/other": ("/*", "allow"),
        "http://unknown.test/en/tag/x": ("/*/*/*", "allow"),
    }
    pages_df = strained_spark.createDataFrame(
        [*rows, *((url, None) for url in expected)], LABELLED_URL_SCHEMA
    )
    classified_rows = (
        classify_urls(pages_df, F.col("bad")).filter("bad IS NULL").collect()
    )
    assert {row.url: (row.template, row.verdict) for row in classified_rows} == expected


def test_rule_length_ties_are_broken_by_sort_order(spark):
    pages_df = spark.createDataFrame([("http://ab.org/xy/", None)], LABELLED_URL_SCHEMA)
    classified_df = classify_urls(
        pages_df, F.col("bad"), {"org/xy/": "allow", "ab.org/": "block"}
    )
    assert to_multiset(classified_df, "rule", "verdict") == {("ab.org/", "block"): 1}


def differ_significantly(left: list[bool], right: list[bool]) -> bool:
    pooled_rate = sum(left + right) / len(left + right)
    deviations = (
        (sum(group) - pooled_rate * len(group)) ** 2 / len(group)
        for group in (left, right)
    )
    return (
        bool(right)
        and 0 < pooled_rate < 1
        and sum(deviations) / (pooled_rate * (1 - pooled_rate)) >= 6.63
    )


def reference_templates(
    labels: dict[tuple, bool], prefix: tuple = (), depth: int = 0
) -> dict:
    """Map each path of a single host to its template by building the tree depth-first."""
    if all(len(path) <= depth for path in labels):
        return {
            path: "/".join(["", *prefix, *"*" * (len(path) - len(prefix))])
            for path in labels
        }
    buckets = defaultdict(dict)
    branches = []
    bad_rate = sum(labels.values()) / len(labels)
    for segment in {path[depth] for path in labels}:
        segment_labels = {
            path: is_bad for path, is_bad in labels.items() if path[depth] == segment
        }
        other_labels = [
            is_bad for path, is_bad in labels.items() if path not in segment_labels
        ]
        if len(segment_labels) >= 5 and differ_significantly(
            [*segment_labels.values()], other_labels
        ):
            n_bad = sum(segment_labels.values())
            buckets[
                n_bad / len(segment_labels) > bad_rate,
                n_bad * 20 // len(segment_labels),
            ] |= segment_labels
    for prev_key, key in zip([None, *sorted(buckets)], sorted(buckets)):
        is_same_side = prev_key and prev_key[0] == key[0]
        if not is_same_side or differ_significantly(
            [*buckets[prev_key].values()], [*buckets[key].values()]
        ):
            branches.append({})
        branches[-1] |= buckets[key]
    templates = {}
    for branch in branches:
        first, *others = sorted({path[depth] for path in branch})
        name = f"{{{first}+{len(others)}}}" if others else first
        templates |= reference_templates(
            branch, (*prefix, *"*" * (depth - len(prefix)), name), depth + 1
        )
    unmatched = {
        path: is_bad for path, is_bad in labels.items() if path not in templates
    }
    return templates | reference_templates(unmatched, prefix, depth + 1)


def test_templates_and_purities_match_reference_implementation(spark):
    rng = random.Random(0)
    bad_rates = {
        "bets": 0.95,
        "pills": 0.93,
        "tag": 0.6,
        "misc": 0.4,
        "news": 0.03,
        "blog": 0.05,
    }
    labels = {}
    for i in range(1500):
        section = rng.choice([*bad_rates])
        view = rng.choice(["full", "print"])
        bad_rate = bad_rates[section] + 0.3 * (
            section in ("news", "blog") and view == "print"
        )
        labels[section, view, make_slug(i)] = rng.random() < bad_rate
    templates = reference_templates(labels)
    n_bad = sum(labels.values())
    assert {"/{bets+1}/*/*", "/{blog+1}/print/*"} <= set(templates.values())
    host_purity = (n_bad + 4 * n_bad / (len(labels) + 1)) / (len(labels) + 4)
    url_counts = Counter(templates.values())
    bad_counts = Counter(templates[path] for path, is_bad in labels.items() if is_bad)

    rows = [
        ("http://a.test/" + "/".join(path), is_bad) for path, is_bad in labels.items()
    ]
    for row in classify_urls(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA), F.col("bad")
    ).collect():
        template = templates[*row.path.split("/")[1:]]
        purity = (bad_counts[template] + 4 * host_purity) / (url_counts[template] + 4)
        assert (row.template, row.purity) == (template, pytest.approx(purity))
        assert row.verdict == ("block" if purity >= 0.7 else "allow")


def test_query_blocks_url_with_low_quality_template_when_no_rule_matches(
    spark, tmp_path
):
    pages = [
        (f"http://a.test/news/{make_slug(i)}", f"<p>{prose(i)}") for i in range(30)
    ]
    pages += [(f"http://a.test/tag/{make_slug(i)}", "<p>buy now") for i in range(30)]
    pages += [("http://a.test/news/unread", None), ("http://a.test/tag/unread", None)]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    spark.createDataFrame(rows, PAGES.ddl).write.parquet(PAGES.path_in(str(tmp_path)))
    unlabelled_df = queries.url_verdicts(spark, str(tmp_path)).filter("page_id >= 60")
    assert to_multiset(unlabelled_df, "template", "rule", "verdict") == {
        ("/news/*", None, "allow"): 1,
        ("/tag/*", None, "block"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            spark.createDataFrame([], LABELLED_URL_SCHEMA), F.col("bad")
        ).count()
        == 0
    )


def test_query_applies_rules_to_every_page(spark, sample_dir):
    rows_by_id = {
        row.page_id: row for row in queries.url_verdicts(spark, sample_dir).collect()
    }
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert len(rows_by_id) == len(pages)
    for page in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        host_labels = lower(host).split(".")
        suffixes = [".".join(host_labels[i:]) + path for i in range(len(host_labels))]
        matching_rules = [
            rule
            for rule in URL_RULES
            if any(suffix.startswith(rule) for suffix in suffixes)
        ]
        row, rule = rows_by_id[page["page_id"]], max(
            matching_rules, key=len, default=None
        )
        assert (row.host, row.path, row.rule) == (lower(host), path, rule)
        assert row.verdict == URL_RULES.get(
            rule, "block" if row.purity >= 0.7 else "allow"
        )
