import random
import re

import duckdb

from gaugeloom.llm import queries
from gaugeloom.llm.queries_sql import URL_VERDICTS
from gaugeloom.llm.url_filters import apply_url_rules
from tests.llm.corpus import (
    create_dataframe,
    get_executed_plan,
    sort_rows,
    with_conflicting_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def reference_verdict(url, rules, default):
    without_scheme = url.partition("://")[2] if url else ""
    host = re.split("[/?#]", without_scheme)[0]
    path, host = (
        re.split("[?#]", without_scheme[len(host) :])[0],
        host.encode().lower().decode(),
    )
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return url, host, path, *max(matching_rules, default=(None, default))[-2:]


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_dataframe(spark, list(zip(urls)), "url string")
    )
    rows = apply_url_rules(
        pages_df, create_dataframe(spark, rules, RULES_SCHEMA), **options
    ).collect()
    assert all(row.key == row.stack == {"kept": 1} for row in rows)
    return sort_rows(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    )


def test_nested_rules_match_brute_force(any_spark):
    rng = random.Random(3)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_segments):
        return "".join(
            rng.choices(["/", "/x", "/xy", "/😀"], k=rng.randint(0, max_segments))
        )

    rules = [
        (generate_host(3), generate_path(3), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"http://{generate_host(4)}{generate_path(4)}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(1500)
    ]
    expected = [reference_verdict(url, rules, "block") for url in urls]
    assert collect_url_verdicts(any_spark, urls, rules, default="block") == sort_rows(
        expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    # Synthetic URLs.
    urls = [
        None,
        None,
        "",
        "example.net/en/",
        "://",
        "a://EXAMPLE.Net/en/",
        "a://example.net/EN/",
        "a://example.net",
    ]
    urls += [
        "a://example.net:80/",
        "a://É.net/",
        "a://planet/",
        "a://x.org?u=b://net/",
        "a://org/fr/" + "z" * 200_000,
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
        ("org", "/", "?"),
        ("org", "#", "block"),
    ]
    actual = collect_url_verdicts(
        spark,
        urls,
        [
            *queries.URL_RULES,
            *invalid_rules,
            ("PLANET", None, "block"),
            ("planet", "", "allow"),
        ],
    )
    effective_rules = [*queries.URL_RULES, ("planet", "", "block")]
    assert actual == sort_rows(
        reference_verdict(url, effective_rules, "allow") for url in urls
    )


def test_handles_empty_input(spark):
    assert collect_url_verdicts(spark, [], queries.URL_RULES) == []
    assert collect_url_verdicts(spark, ["a://net/"], []) == [
        ("a://net/", "net", "/", None, "allow")
    ]


def test_query_matches_reference_sql_and_prunes_html_column(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW pages AS SELECT * FROM '{sample_dir}/pages.parquet'"
    )
    verdicts_df = queries.url_filters(spark, sample_dir)
    assert not re.search("html|Python", get_executed_plan(verdicts_df))
    assert sort_rows(verdicts_df.collect()) == sort_rows(
        connection.sql(URL_VERDICTS).fetchall()
    )
