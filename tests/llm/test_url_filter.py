"""Tests for Bloom filter cascades and URL rule matching. All URLs are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from offerlens.llm.bloom import BloomCascade, BloomFilter
from offerlens.llm.url_filter import apply_url_rules
from tests.llm.corpora import to_sorted_rows, make_df, with_conflicting_columns

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
RULES_SCHEMA = pa.schema(
    {"host": pa.string(), "path": pa.string(), "verdict": pa.string()}
)


def test_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(60_000).selectExpr(
        "concat('key', id) AS key", "id % 40 = 0 AS listed"
    )
    cascade = BloomCascade.of(
        universe.filter("listed").select("key"), universe.select("key")
    )
    assert (
        universe.filter(
            cascade.levels[0].might_contain(col("key")) != col("listed")
        ).count()
        > 500
    )
    assert universe.filter(cascade.contains(col("key")) != col("listed")).count() == 0
    assert len(cascade.levels) > 3
    assert sum(len(level.bits) for level in cascade.levels) < 3 * 1500


def test_rejects_oversized_bloom_filter(spark):
    with pytest.raises(ValueError, match="Bloom filter"):
        BloomFilter.of(spark.range(1), 10**9, 0.01)


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("test", "/", "allow"),
        ("Shop.Test", "/en/", "block"),
        ("www.shop.test", "/en/", "allow"),
        ("ads.invalid", None, "block"),
        ("ads.invalid", "", "allow"),
        ("a.tie", "/", "block"),
        ("tie", "/ab", "allow"),
        (None, "/", "block"),
        ("other", "/", "unsure"),
        ("ot", "her", "allow"),
    ]
    cases = [
        ("http://SHOP.test/en/a?x=/#y", "shop.test", "/en/a", "shop.test/en/", "block"),
        (
            "http://m.www.shop.test/en/",
            "m.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            "allow",
        ),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "allow"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "allow"),
        ("http://shop.test/en", "shop.test", "/en", "test/", "allow"),
        ("http://shop.test?/en/", "shop.test", "", None, "block"),
        ("http://shop.test:80/en/", "shop.test:80", "/en/", None, "block"),
        ("://É.test/x\ny://z", "É.test", "/x\ny://z", "test/", "allow"),
        ("http://x.ads.invalid", "x.ads.invalid", "", "ads.invalid", "block"),
        ("http://a.tie/abc", "a.tie", "/abc", "a.tie/", "block"),
        ("http://other/", "other", "/", None, "block"),
        (
            "http://" + "a." * 50_000 + "test" + "/b" * 50_000,
            "a." * 50_000 + "test",
            "/b" * 50_000,
            "test/",
            "allow",
        ),
        ("shop.test/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = with_conflicting_columns(
        make_df(
            spark,
            [(page_id, case[0]) for page_id, case in cases_with_ids],
            PAGES_SCHEMA,
        )
    )
    verdicts = apply_url_rules(
        pages.withColumn("host", lit("x")),
        make_df(spark, rules, RULES_SCHEMA),
        unlisted="block",
    )
    assert to_sorted_rows(verdicts) == to_sorted_rows(
        (page_id, *case[1:]) for page_id, case in cases_with_ids
    )


def test_random_rules_match_brute_force_without_joins_or_python_udfs(spark):
    rng = random.Random(0)

    def generate_host_and_path(num_labels: int, num_segments: int) -> tuple[str, str]:
        return ".".join(rng.choices("abcdefgh", k=num_labels)), "/" + "".join(
            rng.choices(["x/", "y/", "zz/"], k=num_segments)
        )

    rules = {
        generate_host_and_path(rng.randint(2, 3), rng.randint(1, 2)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(300)
    }
    urls = [
        generate_host_and_path(rng.randint(1, 4), rng.randint(0, 3))
        for _ in range(2000)
    ]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (page_id, host, path, rule and "".join(rule), rules.get(rule, "allow"))
        )

    pages = make_df(
        spark,
        [
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
        PAGES_SCHEMA,
    )
    verdicts = apply_url_rules(
        pages,
        make_df(
            spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
        ),
    )
    assert to_sorted_rows(verdicts) == to_sorted_rows(expected)
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Python" not in plan


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            make_df(spark, [], PAGES_SCHEMA),
            make_df(spark, [("test", "/", "block")], RULES_SCHEMA),
        ).collect()
        == []
    )
    verdicts = apply_url_rules(
        make_df(spark, [(1, "http://a.test/")], PAGES_SCHEMA),
        make_df(spark, [], RULES_SCHEMA),
    )
    assert to_sorted_rows(verdicts) == [(1, "a.test", "/", None, "allow")]
