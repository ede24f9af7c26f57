"""Tests that URL rule lookups in the memory-mapped digest index match a linear scan of all rules."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import added, run_sql, with_conflicting_columns
from tillwright.llm import queries, url_filter


@pytest.fixture
def judge(spark, tmp_path):
    def get_verdicts(
        rules: list[tuple], urls: list[str | None], **options
    ) -> list[tuple]:
        rules_df = spark.createDataFrame(
            rules, "host string, path string, verdict string"
        )
        url_filter.build_rule_index(rules_df, f"{tmp_path}/index")
        pages_df = with_conflicting_columns(
            spark.createDataFrame(enumerate(urls), "page_id long, url string")
        )
        verdicts_df = url_filter.with_url_verdict(
            pages_df, f"{tmp_path}/index", **options
        )
        return [
            tuple(row.values()) for row in added(verdicts_df, "url_verdict", "page_id")
        ]

    return get_verdicts


def test_query_matches_reference_sql_without_a_shuffle(spark, medium_data):
    result = queries.page_verdicts(spark, medium_data)
    plan = get_query_plan(result)
    assert "Exchange" not in plan and "html" not in plan and plan.count("probe(") == 1
    assert_same_rows(
        result,
        run_sql(queries.load_reference_sql("page_verdicts"), medium_data, "pages"),
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(judge):
    long_host = "a." * 200_000 + "example.com"
    cases = {
        "HTTP://WWW.Example.COM/en/x?y=/#z": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://xwww.example.com/en/": (
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "go?to=x://Éa.NET/fr/é\n://b.com/": (
            "Éa.net",
            "/fr/é\n://b.com/",
            "net/fr/",
            "block",
        ),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        f"http://{long_host}/en/": (long_host, "/en/", "example.com/en/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judge(queries.URL_RULES, [*cases, *cases]) == [*cases.values()] * 2


def test_random_rules_match_linear_scan_across_batches(judge, settings, as_if_large):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(5)

    def generate_host_path(max_length: int) -> tuple[str, str]:
        path = "/" + "".join(rng.choices("ab/é", k=rng.randint(0, max_length)))
        return ".".join(rng.choices("wxyz", k=rng.randint(1, max_length))), rng.choice(
            ["", path, path, path]
        )

    rules = {
        generate_host_path(4): rng.choice(url_filter.VERDICTS) for _ in range(1500)
    }
    host_paths = [generate_host_path(6) for _ in range(800)]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                best_match and "".join(best_match),
                rules.get(best_match, "block"),
            )
        )
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert (
        judge(
            rule_rows,
            [f"https://{host}{path}" for host, path in host_paths],
            default="block",
        )
        == expected
    )


def test_edge_case_rules_with_bare_hosts(judge):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "BLOCK"),
        ("b.org", "x", "block"),
        ("b.org", "x", "block"),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("c.org", "/", None),
        ("c.org", "/", "maybe"),
    ]
    urls = ["http://me@a.org.:8080", "http://b.org/xy", "http://c.org/"]
    actual = judge(rules + invalid_rules, urls, bare_hosts=True)
    assert [row[2:] for row in actual] == [
        ("a.org", "block"),
        ("b.org/x", "block"),
        (None, "allow"),
    ]


def test_no_rules(judge):
    assert judge([], ["http://a.org/"]) == [("a.org", "/", None, "allow")]


def test_no_pages(judge):
    assert judge(queries.URL_RULES, []) == []


def test_hash_collisions_are_resolved_by_string_comparison():
    # Simulate collisions by storing other strings under the digests of the lookup keys.
    entries = [
        (b"here", b"decoy"),
        (b"here", b"another decoy"),
        (b"here", b"here"),
        (b"absent", b"decoy"),
    ]
    digests = np.array(
        [xxhash.xxh64_intdigest(key, 42) for key, _ in entries], np.uint64
    ).view(np.int64)
    order = np.argsort(digests, kind="stable")
    index = url_filter.DigestArray(
        digests[order], pa.array([key for _, key in entries]).take(order)
    )
    assert index.find([b"absent", b"here", b"other"]).tolist() == [
        -1,
        order.tolist().index(2),
        -1,
    ]
