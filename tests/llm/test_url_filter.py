from itertools import product
from random import Random

import pytest

from tallyhouse.llm.url_filter import classify_urls, create_rule_table
from tallyhouse.operators.frames import create_local_df
from tests.comparing import assert_same_rows, executed_plan, rows_of
from tests.llm.corpora import ascii_lower, with_edge_case_columns

RULES_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    None,
    "",
    "org/",
    "://",
    "http://org",
    "http://org?x=/",
    "x://A.ORG/b#/c",
    "://a..org./",
]
EDGE_CASE_URLS += [
    "http://É.org/ab",
    "http://xorg/",
    "http://u@a.org:80/a",
    "a://b.org/c://d.com/\n",
]


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(h + p), len(h), verdict == "block", h + p, verdict)
        for verdict, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_rule_search(spark, prefix_bytes):
    rng = Random(2)
    hosts = [
        f"{a}{b}{c}"
        for a, b, c in product(["", "a.", "b."], ["", "a.", "ab."], ["org", "com"])
    ]
    paths = [
        "",
        "/",
        *(f"/{a}{b}" for a, b in product(["a", "b", "é"], ["", "b", "/", "/a"])),
    ]
    rules = [
        (rng.choice(["allow", "block"]), *map(rng.choice, (hosts, paths)))
        for _ in range(70)
    ]
    urls = [f"https://{w}{h}{p}?q" for w, h, p in product(["", "WWW."], hosts, paths)]
    urls += EDGE_CASE_URLS * 2
    pages_df = create_local_df(spark, [(url,) for url in urls], "url string")
    classified_df = classify_urls(
        pages_df, create_local_df(spark, rules, RULES_SCHEMA), prefix_bytes=prefix_bytes
    )
    assert_same_rows(
        classified_df.collect(),
        [(url, *reference_url_verdict(url, rules)) for url in urls],
    )


def test_handles_null_rule_fields_and_edge_case_column_names(spark):
    rules = [("allow", "A.org", None), ("allow", None, "/"), (None, "b.org", "/")]
    urls_df = create_local_df(
        spark, [("http://a.org",), ("http://b.org/",)], "url string"
    )
    pages_df = with_edge_case_columns(urls_df, "Host", "best", "host_tail")
    classified_df = classify_urls(
        pages_df, create_local_df(spark, rules, RULES_SCHEMA), default="block"
    )
    assert rows_of(classified_df, "host", "rule", "verdict", "best", "`a.b`") == [
        ("a.org", "a.org", "allow", "best", "a.b"),
        ("b.org", None, "block", "best", "a.b"),
    ]
    assert "Python" not in executed_plan(classified_df)


def test_empty_rules_use_default_and_unknown_verdict_raises(spark):
    pages_df = create_local_df(spark, [("http://a.org/",)], "url string")
    assert rows_of(
        classify_urls(pages_df, create_rule_table(spark, [])), "rule", "verdict"
    ) == [(None, "allow")]
    with pytest.raises(Exception, match="must allow or block, not deny"):
        classify_urls(
            pages_df, create_rule_table(spark, [("deny", "org", "/")])
        ).collect()
