import random

import pytest
from pyspark.sql import functions as F

from closebell.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    drop_blocked,
    index_rules,
    classify_urls,
    create_rules_df,
)
from tests.llm.corpus import get_executed_plan

PAGE_SCHEMA = "page_id long, url string"


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(list(enumerate(urls)), PAGE_SCHEMA)
    return sorted(
        classify_urls(pages_df, create_rules_df(spark, rules), **options).collect()
    )


def test_parses_host_and_path(spark):
    cases = {
        None: ("", ""),
        "": ("", ""),
        "example.org/en/": ("", ""),
        "://": ("", ""),
        "HTTP://WWW.Éx.ORG/En/1?q=/a#b": ("www.Éx.org", "/En/1"),
        "http://user@a.org:80?x/y": ("user@a.org:80", ""),
        "http://a.org#x/y": ("a.org", ""),
        "x?y://a.org/b://c/\n": ("a.org", "/b://c/\n"),
        "http://a.org/" + "p/" * 200_000: ("a.org", "/" + "p/" * 200_000),
    }
    assert [(row.host, row.path) for row in run_url_filter(spark, cases, [])] == list(
        cases.values()
    )


def test_patterns_match_expected_urls(spark):
    patterns = [
        "Shop.test",
        "a.test/en/1",
        "*^bets^",
        "b.test/*.(exe)",
        "*tra*ck",
        "c.test/p?id=",
    ]
    cases = {
        "http://m.SHOP.test?x": "Shop.test",
        "http://workshop.test/": None,
        "http://shop.test.evil.test/": None,
        "http://x.test/m.shop.test": None,
        "http://a.test/en/17": "a.test/en/1",
        "http://a.test/EN/17": None,
        "http://aXtest/en/17": None,
        "http://free-bets.test": "*^bets^",
        "http://alphabets.test/betsy#bets": None,
        "http://b.test/x/y.(exe)": "b.test/*.(exe)",
        "http://b.test/y.exe": None,
        "http://x.test/extra/\nlocks": "*tra*ck",
        "http://c.test/p?id=4": "c.test/p?id=",
    }
    rows = run_url_filter(spark, cases, [Rule(BLOCK, pattern) for pattern in patterns])
    assert [row.pattern for row in rows] == list(cases.values())
    assert all(row.verdict == (BLOCK if row.pattern else ALLOW) for row in rows)


def test_rule_precedence_is_priority_then_length_then_block(spark):
    rules = [
        Rule(ALLOW, "a.test/", 1),
        Rule(BLOCK, "a.test/long/"),
        Rule(BLOCK, "b.test/"),
        Rule(ALLOW, "b.test/x"),
        Rule(ALLOW, "c.test/"),
        Rule(BLOCK, "c.test/", None),
        Rule("unknown", "d.test/"),
        Rule(ALLOW, None),
        Rule(ALLOW, ""),
    ]
    urls = ["x://a.test/long/", "x://b.test/x", "x://c.test/", "x://d.test/"]
    rows = run_url_filter(spark, urls, rules * 2, default="review")
    assert [row.verdict for row in rows] == [ALLOW, ALLOW, BLOCK, "review"]


def test_rules_are_indexed_by_rarest_delimited_token(spark):
    tokens = ["org"] * 9 + ["example"] * 5 + ["en"] * 7 + ["es"]
    probes_df = spark.createDataFrame([(token,) for token in tokens], "token string")
    expected = {
        "example.org/es/": "es",
        "example.org/en/1": "example",
        "*ample*": "",
        "new.org": "new",
    }
    index_df = index_rules(
        create_rules_df(spark, [Rule(BLOCK, pattern) for pattern in expected]),
        probes_df,
    )
    assert dict(index_df.select("rule.pattern", "token").collect()) == expected


@pytest.mark.parametrize("options", [{}, {"max_broadcast_bytes": 0}])
def test_large_rule_set_matches_brute_force(spark, small_tasks, options):
    rng = random.Random(8)

    def generate_url_parts(num_labels):
        host = ".".join(rng.choices(["a", "b", "ab", "a-b", "org"], k=num_labels))
        return host, "/" + "".join(
            rng.choices(["x", "1", "/", "."], k=rng.randint(0, 4))
        )

    rule_parts = sorted({generate_url_parts(rng.randint(2, 3)) for _ in range(400)})
    urls = [generate_url_parts(rng.randint(1, 4)) for _ in range(600)] + [
        ("hot.a.org", "/x")
    ] * 300
    rules = [Rule(BLOCK, domain + prefix) for domain, prefix in rule_parts]
    rows = run_url_filter(
        spark, [f"http://{host}{path}" for host, path in urls], rules, **options
    )
    for row, (host, path) in zip(rows, urls, strict=True):
        matches = [
            d + p
            for d, p in rule_parts
            if f".{host}".endswith(f".{d}") and path.startswith(p)
        ]
        assert row.pattern == max(
            matches, key=lambda pattern: (len(pattern), pattern), default=None
        )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    rules_df = create_rules_df(spark, [Rule(BLOCK, "a.test")])
    pages_df = spark.createDataFrame(
        [(1, "x://a.test"), (1, "x://a.test"), (None, None)], PAGE_SCHEMA
    )
    pages_df = pages_df.withColumns(
        {name: F.lit("clash") for name in ("token", "host", "rule")}
    )
    rows = classify_urls(pages_df, rules_df).select("verdict", "page_id").collect()
    assert sorted(rows) == [(ALLOW, None), (BLOCK, 1)]
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []


def test_drop_blocked_leaves_allowed_rows_unchanged(spark):
    rules_df = create_rules_df(spark, [Rule(BLOCK, "a.test"), Rule(ALLOW, "b.test")])
    allowed = [(2, "x://b.test")] * 2 + [(1, "x://b.test")]
    unmatched = [(None, None)]
    pages_df = spark.createDataFrame(
        [(1, "x://a.test"), (None, "x://a.test"), *allowed, *unmatched], PAGE_SCHEMA
    ).withColumn("verdict", F.lit("own"))
    for default, expected in {ALLOW: allowed + unmatched, BLOCK: allowed}.items():
        filtered_df = drop_blocked(pages_df, rules_df, default)
        assert filtered_df.collect() == [(*row, "own") for row in expected]
        assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert drop_blocked(pages_df.limit(0), rules_df).collect() == []
