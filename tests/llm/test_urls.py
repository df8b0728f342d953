"""URL rule matching and block propagation to aliases. All URLs are synthetic."""

import random

import pytest

from revtrail.llm.queries import page_verdicts
from revtrail.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_declared_links,
    classify_pages,
    build_rule_table,
)
from revtrail.specifications import get_specification
from tests.llm.support import reference_connected_components, with_clashing_columns
from tests.support import assert_matches_sql, to_multiset, get_sample_folder

RULES = [
    UrlRule(BLOCK, "bad.test"),
    UrlRule(ALLOW, "bad.test", "/fine"),
    UrlRule(ALLOW, "Good.test"),
    UrlRule(BLOCK, "good.test"),
]


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def canonical(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_sample_matches_sql(spark):
    verdicts_df = page_verdicts(spark, get_sample_folder("sf0.01")).drop("blocked_by")
    assert_matches_sql(
        verdicts_df, get_sample_folder("sf0.01"), get_specification("page_rules")
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://A.Bad.TEST/X?y=/fine": ("a.bad.test", "/X", "bad.test/", BLOCK),
        "http://bad.test/finer#top": ("bad.test", "/finer", "bad.test/fine", ALLOW),
        "http://good.test/": ("good.test", "/", "good.test/", ALLOW),
        "http://notbad.test/?to=http://bad.test/": ("notbad.test", "/", None, ALLOW),
        "http://É.bad.test?x": ("É.bad.test", "", None, ALLOW),
        "bad.test/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(None, url, None) for url in expected] * 2
    classified_df = classify_pages(pages(spark, rows), build_rule_table(spark, RULES))
    assert sorted(
        to_multiset(classified_df, "host", "path", "rule", "verdict").elements(),
        key=str,
    ) == sorted([*expected.values()] * 2, key=str)


def test_classifies_host_with_many_rules_and_pages(spark):
    rules = {
        f"/{number}": BLOCK if number % 2 else ALLOW for number in range(0, 30_000, 3)
    }
    paths = [f"/{number}" for number in range(30_000)]
    expected = {}
    for path in paths:
        longest_prefix = next(
            (path[:end] for end in range(len(path), 0, -1) if path[:end] in rules), None
        )
        expected[
            path,
            longest_prefix and f"big.test{longest_prefix}",
            rules.get(longest_prefix, ALLOW),
        ] = 1
    rules_df = build_rule_table(
        spark,
        [UrlRule(verdict, "big.test", path) for path, verdict in rules.items()] * 2,
    )
    classified_df = classify_pages(
        pages(spark, [(0, f"http://a.big.test{path}", None) for path in paths]),
        rules_df,
    )
    assert to_multiset(classified_df, "path", "rule", "verdict") == expected


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rows = [
        (1, "http://mirror.test/a", canonical("https://bad.test/uncrawled")),
        (2, "https://www.mirror.test/a/?utm_source=feed#top", ""),
        (3, "http://good.test/copy", canonical("//mirror.test/a")),
        (
            4,
            "http://far.test/",
            '<meta http-equiv="Refresh" content="0; URL=http://good.test/copy">',
        ),
        (5, "http://short.test/0", None),
        (6, "http://mirror.test/a?page=2", f"<!-- {canonical('http://bad.test/')} -->"),
        (7, "http://loop.test/", canonical("/")),
        *(
            (page_id, f"http://many.test/{page_id}", canonical("http://far.test"))
            for page_id in range(10, 200)
        ),
    ]
    hops = [
        (f"http://short.test/{hop}", f"http://short.test/{hop + 1}") for hop in range(9)
    ]
    redirects_df = spark.createDataFrame(
        [*hops, (hops[-1][1], "http://far.test/"), (None, "x")], ["url", "target"]
    )
    results = classify_pages(
        pages(spark, rows), build_rule_table(spark, RULES), redirects_df
    ).collect()
    assert len(results) == len(rows)
    assert {row.page_id for row in results if row.verdict == ALLOW} == {3, 6, 7}
    assert {(row.verdict, row.blocked_by) for row in results} == {
        (ALLOW, None),
        (BLOCK, "https://bad.test/uncrawled"),
    }


def test_random_alias_graph_verdicts_match_reference(spark):
    rng = random.Random(0)
    urls = [
        f"http://{rng.choice(['bad', 'good', 'good', *['plain'] * 12])}.test/{n}"
        for n in range(600)
    ]
    edges = [(url, rng.choice(urls)) for url in rng.sample(urls, 280)]
    canonicals = dict(edges[:200])
    redirects_df = spark.createDataFrame(edges[200:], ["url", "target"])
    components = reference_connected_components(urls, edges)
    expected = {}
    for page_id, url in enumerate(urls):
        blocker = min(
            (
                other
                for other in urls
                if "bad" in other and components[other] == components[url]
            ),
            default=None,
        )
        verdict = ALLOW if "good" in url or not blocker else BLOCK
        expected[page_id, verdict, blocker if "plain" in url else None] = 1
    rows = [
        (page_id, url, canonical(canonicals[url]) if url in canonicals else "")
        for page_id, url in enumerate(urls)
    ]
    classified_df = classify_pages(
        pages(spark, rows), build_rule_table(spark, RULES), redirects_df
    )
    assert to_multiset(classified_df, "page_id", "verdict", "blocked_by") == expected


@pytest.mark.parametrize(
    ("markup", "targets"),
    [
        ("<LINK HREF='../b?x=1&amp;y=2' REL=canonical>", ["http://a.test/b?x=1&y=2"]),
        ("<link rel=canonical href=c?x=1&copy=2>", ["http://a.test/dir/c?x=1&copy=2"]),
        (
            "<meta content=\"5;url='/d'\" http-equiv=refresh>" + "<link " * 50_000,
            ["http://a.test/d"],
        ),
        (
            f"<link rel=stylesheet href=e><script>{canonical('f')}</script><meta http-equiv=refresh content=5>",
            [],
        ),
        (canonical("http://[broken"), [None]),
        (
            '<link rel="alternate Canonical" href=/g><link rel="canonical-x" href=/no>',
            ["http://a.test/g"],
        ),
        (
            '<meta http-equiv="refresh" content="0; http://b.test/h">',
            ["http://b.test/h"],
        ),
        (
            f'{canonical("i")}<base target=_top><BASE href="//b.test/x/"><base href=/no/>',
            ["http://b.test/x/i"],
        ),
        (canonical("/it's"), ["http://a.test/it's"]),
        (
            '<link title="a > rel=canonical" href=/no><link title="href=/no" rel=canonical href=/j>',
            ["http://a.test/j"],
        ),
    ],
    ids=[
        "relative",
        "unquoted",
        "refresh",
        "inert",
        "malformed",
        "tokens",
        "bare",
        "base",
        "apostrophe",
        "quoted",
    ],
)
def test_extracts_links_from_markup(spark, markup, targets):
    links_df = extract_declared_links(
        pages(spark, [(1, "http://a.test/dir/page", markup)])
    )
    assert [row.target for row in links_df.collect()] == targets


def test_accepts_empty_inputs_and_rejects_invalid_verdict(spark):
    assert classify_pages(pages(spark, []), build_rule_table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        build_rule_table(spark, [UrlRule("maybe", "a.test")])
