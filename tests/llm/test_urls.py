import re
from collections import Counter

import pytest

from tallystar.llm.queries import URL_RULES, read_table, url_verdicts
from tallystar.llm.urls import TemplateSettings, classify_urls
from tallystar.operators import joins
from tallystar.operators.frames import literal_frame
from tests.llm.corpus import get_physical_plan, with_conflicting_columns, make_words
from tests.support import settings


def _make_rules(spark, rules=()):
    return literal_frame(spark, rules, "host string, path string, verdict string")


def _match_rule(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda letter: letter[0].lower(), match[1]), match[2])
        if match
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    longest_rule = max(
        matching_rules, key=lambda rule: len(rule[0] + rule[1]), default=None
    )
    return (
        host,
        path,
        longest_rule and longest_rule[0] + longest_rule[1],
        longest_rule and longest_rule[2],
    )


def _assert_matches_url_rules(row, url):
    host, path, rule, verdict = _match_rule(url)
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == (verdict or ("block" if row.purity >= 0.8 else "allow"))


def test_applies_url_rules_with_template_tree_fallback(spark, large_dir):
    url_by_id = dict(
        read_table(spark, large_dir, "pages").select("page_id", "url").collect()
    )
    verdicts_df = url_verdicts(spark, large_dir)
    rows = verdicts_df.collect()
    assert sorted(row.page_id for row in rows) == sorted(url_by_id)
    for row in rows:
        _assert_matches_url_rules(row, url_by_id[row.page_id])
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    assert not re.search("Python|Arrow|Pandas|html", get_physical_plan(verdicts_df))


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, -1], ids=["broadcast", "salted"]
)
def test_templates_generalize_merge_and_classify_unlabeled_urls(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    slugs = sorted(set(make_words("slugs", 60)))
    sections = {
        "tag": (True, 40),
        "search": (True, 6),
        "news": (False, 40),
        "blog": (False, 20),
    }
    rows = [
        (
            f"https://site.test/{section}/{slug}/page{i}",
            is_spam if i < num_labeled else None,
        )
        for section, (is_spam, num_labeled) in sections.items()
        for i, slug in enumerate(slugs)
    ]
    rows += [(f"https://other.test/tag/{slug}/page1", False) for slug in slugs]
    rows += [
        ("https://site.test/about", True),
        ("https://site.test/f/0a1b2c3d-4e5f-6a7b-8c9d-0e1f2a3b4c5d.pdf", None),
    ]
    classified_df = classify_urls(
        literal_frame(spark, rows, "url string, spam boolean"),
        _make_rules(spark),
        label="spam",
    )
    assert {
        (row.host, row.path.split("/")[1], row.template, row.verdict)
        for row in classified_df.collect()
    } == {
        ("site.test", "tag", "/{~tag}/*/page{n}", "block"),
        ("site.test", "search", "/{~tag}/*/page{n}", "block"),
        ("site.test", "news", "/{~news}/*/page{n}", "allow"),
        ("site.test", "blog", "/{~news}/*/page{n}", "allow"),
        ("other.test", "tag", "/tag/*/page{n}", "allow"),
        ("site.test", "about", "/about", "allow"),
        ("site.test", "f", "/f/{id}.pdf", "allow"),
    }


def test_skewed_url_is_spread_across_partitions_when_verdicts_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    pages_df = spark.range(4000).selectExpr("id", "'http://a.com/de/' AS url")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        classified_df = classify_urls(pages_df, _make_rules(spark, URL_RULES))
        partition_sizes = Counter(
            classified_df.selectExpr("verdict", "spark_partition_id()").collect()
        )
    assert {verdict for verdict, _ in partition_sizes} == {"block"}
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 2000


def test_handles_edge_case_urls(spark):
    urls = [
        None,
        "",
        "no scheme/x",
        "://",
        "http://org",
        "http://org/",
        "x://EXAMPLE.Org/es/É?q=/#",
        "http://É.org/",
    ]
    urls += [
        "http://badexample.org/es/",
        "http://a.example.org/en/12",
        "http://example.org:80/es/",
        "a?b://com/de/",
    ]
    urls += [
        "http://a.com#/de/",
        "http://a.com/de/\n://x",
        "http://a.com/de/" + "x/" * 20_000,
        "http://org/",
    ]
    pages_df = with_conflicting_columns(
        literal_frame(spark, [(url,) for url in urls], "url string")
    )
    rows = classify_urls(
        pages_df, _make_rules(spark, URL_RULES), settings=TemplateSettings(levels=2)
    ).collect()
    assert sorted(repr(row.url) for row in rows) == sorted(map(repr, urls))
    for row in rows:
        _assert_matches_url_rules(row, row.url)
        assert row["a.b"] == row["row"] == "extra"


def test_handles_tied_rules_and_empty_input(spark):
    rules_df = _make_rules(
        spark,
        [
            ("a.b", "/", "allow"),
            ("b", "/xy", "block"),
            ("C", "", "allow"),
            ("c", "", "block"),
        ],
    )
    pages_df = literal_frame(spark, [("s://a.b/xy",), ("s://c",)], "url string")
    assert {
        row.rule: row.verdict for row in classify_urls(pages_df, rules_df).collect()
    } == {"a.b/": "allow", "c": "block"}
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []
