"""Tests for URL rules and path templates on synthetic sites."""

import math
import random
import re
from collections import defaultdict
from unittest.mock import patch

import pytest

from reelkin.llm import urls
from reelkin.llm.urls import Rule, TemplateTree, classify_urls
from tests.llm.samples import to_sorted_tuples, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, unwanted boolean"


def make_slug(number):
    return "".join("ghijklmnop"[int(digit)] for digit in str(number))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [
        Rule("block", "net"),
        Rule("allow", "example.net", "/en/"),
        Rule("block", "example.com", "/de/"),
    ]
    deep_path = "/x" * 50_000
    cases = [
        (
            "https://A.Example.NET/en/1?q=/#x",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("https://example.net?next=/en/", "example.net", "", None, "allow"),
        ("https://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "x://É.Com/go/http://example.com/de/\n",
            "É.com",
            "/go/http://example.com/de/\n",
            None,
            "allow",
        ),
        (f"http://internet{deep_path}", "internet", deep_path, None, "allow"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(None, url, None) for url, *_ in cases], PAGES_SCHEMA)
    )
    classified_df = classify_urls(pages_df, rules)
    assert to_sorted_tuples(
        classified_df.select("host", "path", "rule", "verdict").collect()
    ) == to_sorted_tuples(case[1:] for case in cases)
    assert classify_urls(pages_df.limit(0)).collect() == []


def test_templates_learned_from_sparse_labels_classify_unlabelled_pages(
    spark, split_everything
):
    sections = {
        "https://big.example/news/{n}.html": (False, "/{blog|…}/{n}.html"),
        "https://big.example/blog/{slug}": (False, "/{blog|…}/*"),
        "https://big.example/tag/{slug}": (True, "/{search|…}/*"),
        "https://big.example/search/{slug}x": (True, "/{search|…}/*"),
        "https://big.example/user/{slug}/posts": (False, "/user/*/posts"),
        "https://big.example/user/{slug}/friends": (True, "/user/*/friends"),
        "https://other.example/tag/{n:032x}": (False, "/tag/{id}"),
        "https://spam.example/a/b/c/{slug}": (True, "/a/b/c/*"),
    }
    pages = [
        (pattern.format(n=n, slug=make_slug(n)), n % 5 == 0, *expected)
        for pattern, expected in sections.items()
        for n in range(100)
    ]
    rows = [
        (page_id, url, is_unwanted if is_labelled else None)
        for page_id, (url, is_labelled, is_unwanted, _) in enumerate(pages)
    ]
    classified_rows = (
        classify_urls(table(spark, rows, PAGES_SCHEMA)).orderBy("page_id").collect()
    )
    assert [(row.verdict == "block", row.template) for row in classified_rows] == [
        page[2:] for page in pages
    ]


def test_single_unwanted_label_is_smoothed_and_rule_overrides_template(spark):
    rows = [(n, f"https://spam.example/{n}", True) for n in range(30)] + [
        (30, "https://once.example/page", True)
    ]
    classified_df = classify_urls(
        table(spark, rows, PAGES_SCHEMA), [Rule("allow", "spam.example", "/29")]
    )
    assert sorted(
        row.page_id for row in classified_df.filter("verdict = 'allow'").collect()
    ) == [29, 30]


def test_label_is_counted_once_regardless_of_path_depth(spark):
    rows = [
        (depth, f"https://depth{depth}.example{'/folder' * depth}/page", True)
        for depth in range(6)
    ]
    classified_rows = classify_urls(
        table(spark, rows, PAGES_SCHEMA), tree=TemplateTree(prior=0.25, smoothing=4)
    ).collect()
    assert [(row.verdict, row.purity) for row in classified_rows] == [
        ("allow", pytest.approx(2 / 5))
    ] * 6


def test_index_pages_are_classified_separately_from_child_pages(spark):
    labels_by_path = {
        "": False,
        "/": False,
        "/forum": False,
        "/forum/": False,
        "/forum/7/": True,
        "/forum//": True,
    }
    rows = [
        (n, f"https://site.example{path}", is_unwanted)
        for path, is_unwanted in labels_by_path.items()
        for n in range(30)
    ]
    classified_df = classify_urls(table(spark, rows, PAGES_SCHEMA)).selectExpr(
        "path", "verdict = 'block'"
    )
    assert to_sorted_tuples(classified_df.collect()) == to_sorted_tuples(
        list(labels_by_path.items()) * 30
    )


def test_separates_sections_at_any_depth_with_passes_only_at_branch_points(spark):
    templates_by_prefix = {
        "/en/news/2024/05/17": "/en/news/{n}/{n}/{n}",
        "/x" * 300: "/x" * 300,
    }
    rows, expected = [], []
    for site, (prefix, template) in enumerate(templates_by_prefix.items()):
        for section, is_unwanted in (("spam", True), ("story", False)):
            rows += [
                (
                    n,
                    f"https://s{site}.example{prefix}/{section}/{n}",
                    is_unwanted if n % 2 else None,
                )
                for n in range(60)
            ]
            expected += [
                (f"{template}/{section}/{{n}}", "block" if is_unwanted else "allow")
            ] * 60
    rows += [(n, f"https://trap.example{'/again' * n}/page", False) for n in range(100)]
    with patch.object(urls, "_descend", wraps=urls._descend) as descend_spy:
        classified_rows = classify_urls(table(spark, rows, PAGES_SCHEMA)).collect()
    assert to_sorted_tuples(
        (row.template, row.verdict)
        for row in classified_rows
        if row.host != "trap.example"
    ) == to_sorted_tuples(expected)
    assert len(classified_rows) == len(rows) and descend_spy.call_count == 2


def test_unlabelled_crawler_trap_with_many_branches_takes_one_pass(spark):
    paths = [f"{'/again' * depth}/{make_slug(depth)}/page" for depth in range(200)]
    with patch.object(urls, "_descend", wraps=urls._descend) as descend_spy:
        classified_df = classify_urls(
            table(
                spark,
                [(0, f"https://trap.example{path}", None) for path in paths],
                PAGES_SCHEMA,
            )
        )
    assert (
        to_sorted_tuples(classified_df.select("verdict").collect())
        == [("allow",)] * 200
        and descend_spy.call_count == 1
    )


def compute_expected_purities(pages, prior, tree):
    """Recursively yield (page ID, purity) for the pages under a node, each given as (ID, remaining segments, label)."""

    def count_labels(subset):
        return sum(label is True for *_, label in subset), sum(
            label is not None for *_, label in subset
        )

    def smooth_rate(n_unwanted, n_labelled, prior_rate):
        return (n_unwanted + tree.smoothing * prior_rate) / (
            n_labelled + tree.smoothing
        )

    (total_unwanted, total_labelled), children, branches = (
        count_labels(pages),
        defaultdict(list),
        defaultdict(list),
    )
    for page_id, (segment, *remaining_segments), label in pages:
        children[segment].append((page_id, remaining_segments, label))
    for segment, subtree_pages in children.items():
        (n_unwanted, n_labelled), bucket = count_labels(subtree_pages), "typical"
        if total_labelled and len(subtree_pages) < tree.min_support:
            bucket = "rare"
        elif 0 < n_labelled < total_labelled:
            rate = n_unwanted / n_labelled
            pooled_rate = total_unwanted / total_labelled
            n_sibling_labels = total_labelled - n_labelled
            std_error = math.sqrt(
                pooled_rate
                * (1 - pooled_rate)
                * (1 / n_labelled + 1 / n_sibling_labels)
            )
            if (
                abs(rate - (total_unwanted - n_unwanted) / n_sibling_labels)
                > tree.critical_z * std_error
            ):
                bucket = math.floor(rate / tree.rate_step + 0.5)
        branches[segment.endswith("/"), bucket] += subtree_pages
    for (is_directory, _), subtree_pages in branches.items():
        n_unwanted, n_labelled = count_labels(subtree_pages)
        branch_prior = smooth_rate(
            total_unwanted - n_unwanted, total_labelled - n_labelled, prior
        )
        if is_directory:
            yield from compute_expected_purities(subtree_pages, branch_prior, tree)
        else:
            yield from (
                (page_id, smooth_rate(n_unwanted, n_labelled, branch_prior))
                for page_id, *_ in subtree_pages
            )


def test_template_tree_matches_recursive_reference_on_random_sites(spark):
    rng = random.Random(3)
    pages_by_host = defaultdict(list)
    for page_id in range(4_000):
        host, segment_names = f"{rng.choice('abc')}.example", [
            "tag",
            "news",
            "user",
            make_slug(page_id),
        ]
        path = "/".join(
            rng.choices(segment_names, [5, 3, 2, 1], k=rng.randint(1, 4))
        ) + rng.choice(["", "", "/"])
        unwanted_rate = random.Random(host + path[:8]).choice([0.02, 0.4, 0.95])
        label = (
            rng.random() < unwanted_rate
            if rng.random() < 0.4 and not path.startswith("user/")
            else None
        )
        pages_by_host[host].append((page_id, re.split("(?<=/)", path), label))
    rows = [
        (n, f"https://{host}/{''.join(path)}", label)
        for host in pages_by_host
        for n, path, label in pages_by_host[host]
    ]
    expected = dict(
        entry
        for pages in pages_by_host.values()
        for entry in compute_expected_purities(pages, 0.25, TemplateTree())
    )
    classified_rows = classify_urls(table(spark, rows, PAGES_SCHEMA)).collect()
    assert {row.page_id: row.purity for row in classified_rows} == pytest.approx(
        expected
    )
    assert len({(row.host, row.verdict) for row in classified_rows}) == 6
