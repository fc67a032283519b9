import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_sorted, make_df
from tests.rows import get_physical_plan
from tidegauge.llm.url_filter import (
    RULE_SCHEMA,
    URL_RULES,
    build_cascade,
    apply_url_rules,
    key_hash,
)

SCHEMA = "page_id long, url string"


def run_url_filter(session, urls, rules):
    return apply_url_rules(
        make_df(session, list(enumerate(urls)), SCHEMA),
        session.createDataFrame(rules, RULE_SCHEMA),
    )


def test_cascade_membership_is_exact_for_known_keys(spark):
    keys = spark.range(200_000).select("id", F.inline(F.array(key_hash(F.col("id")))))
    cascade = build_cascade(
        keys.where("id % 10 = 0").drop("id"), keys.drop("id"), 200_000
    )
    table = keys.toArrow()
    is_member = cascade.contains(table["high"].to_numpy(), table["low"].to_numpy())
    assert np.array_equal(is_member, table["id"].to_numpy() % 10 == 0)
    assert len(cascade.levels) >= 3 and sum(map(len, cascade.levels)) < 2 * 20_000


def test_parses_urls_and_applies_longest_matching_rule(spark, capsys):
    cases = {
        "http://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net:80/x": ("example.net:80", "/x", None, "allow"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.com?to=http://b.net/": ("a.com", "", None, "allow"),
        "https://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        f"ftp://{'a.' * 50_000}org/fr/": (
            f"{'a.' * 50_000}org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = run_url_filter(spark, cases, URL_RULES)
    assert collect_sorted(result, "*") == [
        (n, *expected) for n, expected in enumerate(cases.values())
    ]
    assert "Join" not in get_physical_plan(
        result, capsys
    ) and "Exchange" not in get_physical_plan(result, capsys)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_large_rule_list_matches_brute_force(request, session):
    rng = random.Random(0)

    def random_host_and_path(num_labels, path_length):
        return ".".join(rng.choices("abcdef", k=num_labels)), "/" + "".join(
            rng.choices("xy/", k=path_length)
        )

    rules = [
        (*random_host_and_path(rng.randint(2, 3), rng.randint(0, 3)), verdict)
        for verdict in ["allow", "block"] * 125
    ]
    url_parts = [
        random_host_and_path(rng.randint(1, 4), rng.randint(0, 5)) for _ in range(3000)
    ]
    expected = []
    for n, (host, path) in enumerate(url_parts):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        ranked = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in matches
        ]
        expected.append((n, *max(ranked, default=(0, 0, None, "allow"))[2:]))
    result = run_url_filter(
        request.getfixturevalue(session),
        [f"http://{host}{path}" for host, path in url_parts],
        rules,
    )
    assert collect_sorted(result, "page_id", "rule", "verdict") == expected


def test_handles_malformed_rules_duplicate_rows_and_empty_tables(spark):
    rules = [
        (None, "/", "block"),
        ("a", "b", "block"),
        ("ab", "/", None),
        ("C", None, "block"),
    ]
    pages = make_df(spark, [(1, "x://ab/"), (None, "x://c"), (None, "x://c")], SCHEMA)
    result = apply_url_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA))
    assert collect_sorted(result, "page_id", "rule") == [
        (None, "c"),
        (None, "c"),
        (1, None),
    ]
    assert collect_sorted(run_url_filter(spark, ["x://a/"], []), "rule", "verdict") == [
        (None, "allow")
    ]
    assert run_url_filter(spark, [], URL_RULES).count() == 0
