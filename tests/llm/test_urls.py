import random
import re

from orderloom.llm.urls import apply_url_rules
from tests.llm.corpus import sort_rows, collect_rows

RULES_SCHEMA = "host string, path string, verdict string"
COLUMNS = "page_id", "host", "path", "rule", "verdict"


def pages(spark, urls):
    rows = [
        (i % 50 or None, url, "clash", "clash", "kept") for i, url in enumerate(urls, 1)
    ]
    return spark.createDataFrame(
        rows, "page_id long, url string, host string, rule string, key string"
    )


def brute_force(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return host, path, rule, verdict


def test_nested_rules_across_many_partitions_match_brute_force(spark, many_partitions):
    rng = random.Random(0)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_chars):
        return "/" + "".join(rng.choices("x/!é", k=rng.randint(0, max_chars)))

    rules = [
        (random_host(3), random_path(3), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    urls = [f"http://{random_host(4)}{random_path(5)}" for _ in range(1500)] + [
        "http://a.b/x"
    ] * 700
    result_df = apply_url_rules(
        pages(spark, urls), spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    )
    assert collect_rows(result_df, *COLUMNS[1:]) == sort_rows(
        brute_force(url, rules) for url in urls
    )


def test_edge_case_urls_and_rules(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("net", None, "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
        ("org", "/#", "block"),
    ]
    long_path = "/es/" + "x" * 200_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WÄW.Example.ORG/es/A?b#c": (
            "wÄw.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/": ("example.org", "/", "org/", "allow"),
        "http://example.org?to=http://x.net/": ("example.org", "", None, "allow"),
        "http://example.net": ("example.net", "", "net", "block"),
        "http://example.com/": ("example.com", "/", None, "allow"),
        f"x://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    }
    result_df = apply_url_rules(
        pages(spark, expected), spark.createDataFrame(rules, RULES_SCHEMA)
    )
    assert result_df.columns == ["page_id", "url", "key", *COLUMNS[1:]]
    assert {row.url: row[3:] for row in result_df.collect()} == expected


def test_empty_tables(spark):
    empty_rules_df = spark.createDataFrame([], RULES_SCHEMA)
    result_df = apply_url_rules(pages(spark, ["http://a.org/"]), empty_rules_df)
    assert collect_rows(result_df, *COLUMNS) == [(1, "a.org", "/", None, "allow")]
    assert apply_url_rules(pages(spark, []), empty_rules_df).collect() == []
