"""Tests for the URL-to-rule range join against brute-force matching. All URLs are synthetic."""

import random

from pyspark.sql.functions import spark_partition_id

from kerbline.llm.queries import URL_RULES
from kerbline.llm.url_filter import classify_urls, prefix_join, rule_table
from kerbline.session import temporary_settings
from tests.building import make_df
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://Example.COM/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://É.example.com/en/a#b/": (
            "É.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://net/fr/?to=http://a.com/": ("net", "/fr/", "net/fr/", "block"),
        "http://a.net/fr": ("a.net", "/fr", None, "allow"),
    }
    rows = [*enumerate(cases), (None, "http://a.net/es/"), (None, "http://a.net/es/")]
    pages_df = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows))
    classified_df = classify_urls(pages_df, rule_table(spark, URL_RULES))
    assert [row[1:] for row in classified_df.orderBy("page_id").collect()] == [
        *[("a.net", "/es/", "net/es/", "block")] * 2,
        *cases.values(),
    ]


def test_nested_rules_match_brute_force_across_partitions_and_batches(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xé"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    url_parts = [generate_host_and_path() for _ in range(1200)]

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matches, default=(0, 0, None, "block"))[2:]

    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://{h}{p}") for n, (h, p) in enumerate(url_parts)],
    )
    rules_df = rule_table(
        spark, [(verdict, host + path) for verdict, host, path in rules]
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        classified_df = classify_urls(pages_df, rules_df, default="block")
    assert [row[3:] for row in sorted(classified_df.collect())] == [
        find_longest_match(*parts) for parts in url_parts
    ]


def test_prefix_join_spreads_skewed_key_across_partitions(spark):
    points_df = spark.range(8000).selectExpr("'com.hot.' AS key", "id AS point")
    prefixes_df = make_df(
        spark, "key STRING, prefix INT", [("com.", 1), ("com.hot.", 2), ("org.", 3)]
    )
    joined_df = prefix_join(points_df, prefixes_df).filter("prefixes = array(1, 2)")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1600
