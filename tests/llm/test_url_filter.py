"""Tests for URL rules and host reputation on synthetic URLs."""

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, rows
from watchlist_spark.llm import queries, queries_sql
from watchlist_spark.llm.beta_prior import MAX_STRENGTH, estimate_prior_strength
from watchlist_spark.llm.url_filter import (
    compute_host_reputation,
    classify_urls,
    build_url_rules,
)
from watchlist_spark.operators.frames import create_local_df


def pages(spark, *urls):
    return create_local_df(spark, enumerate(urls), "page_id bigint, url string")


def make_outcomes_df(spark, counts_by_host: dict[str, tuple[int, int]]):
    """Build page outcomes from each host's (bad, good) page counts, plus two unlabelled rows."""
    records = [
        (f"http://{host}/", i < bad)
        for host, (bad, good) in counts_by_host.items()
        for i in range(bad + good)
    ]
    return create_local_df(
        spark,
        [*records, (None, None), ("http://spam.biz/", None)],
        "url string, is_bad boolean",
    )


def test_sample_pages_match_sql(spark, data_root, capsys):
    result_df = queries.url_filter(spark, str(data_root / "sf0.01"))
    rule_verdicts_df = result_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(
        rule_verdicts_df,
        queries_sql.URL_VERDICTS_BY_RULE,
        data_root / "sf0.01",
        ["pages"],
    )
    result_df.explain("formatted")
    assert "Python" not in capsys.readouterr().out


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.ORG/es/1?q=/x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a://com/de/b://org/\n": ("com", "/de/b://org/\n", "com/de/", "block"),
        "http://ÉCOLE.net/": ("École.net", "/", "net/", "block"),
        "://"
        + "a." * 20_000
        + "com/fr/": ("a." * 20_000 + "com", "/fr/", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = build_url_rules(
        spark, [*queries.ALLOWED_URLS, "net/"], [*queries.BLOCKED_URLS, "NET/"]
    )
    pages_df = with_conflicting_columns(pages(spark, *expected))
    actual = rows(
        classify_urls(pages_df.union(pages_df), make_outcomes_df(spark, {}), rules)
    )
    assert [row[1:5] for row in actual] == [
        verdict for verdict in expected.values() for _ in range(2)
    ]


def test_hosts_inherit_domain_reputation_and_blocking_requires_enough_samples(spark):
    counts_by_host = {
        f"{subdomain}.site{i}.com": (i % 3, 18)
        for i in range(12)
        for subdomain in ("www", "m")
    }
    counts_by_host |= {f"{subdomain}.spam.co.uk": (19, 1) for subdomain in "abc"} | {
        "once.com": (1, 0),
        "bad.site1.com": (60, 0),
    }
    query_hosts = (
        "a.spam.co.uk",
        "user@new.spam.co.uk.:8080",
        "other.co.uk",
        "once.com",
        "bad.site1.com",
        "m.site1.com",
    )
    pages_df = pages(spark, *(f"http://{host}/" for host in query_hosts))
    classified_df = classify_urls(
        pages_df, make_outcomes_df(spark, counts_by_host), build_url_rules(spark)
    )
    _, verdicts, rates = zip(*rows(classified_df, "page_id", "verdict", "bad_rate"))
    assert [verdicts[i] for i in (0, 3, 4, 5)] == ["block", "allow", "block", "allow"]
    assert rates[0] > rates[1] > 0.85 and rates[1] > rates[2] and rates[3] < 0.6


def test_hosts_map_to_registered_domain_and_suffix(spark):
    hosts_df = create_local_df(
        spark,
        [("a.b.co.uk",), ("co.uk",), ("10.0.0.1:80",), ("x.y.z.org",)],
        "host string",
    )
    assert rows(
        compute_host_reputation(make_outcomes_df(spark, {}).limit(0), hosts_df),
        "host",
        "domain",
        "suffix",
        "rate",
    ) == [
        ("10.0.0.1:80", "10.0.0.1", "", 0.5),
        ("a.b.co.uk", "b.co.uk", "co.uk", 0.5),
        ("co.uk", "co.uk", "co.uk", 0.5),
        ("x.y.z.org", "z.org", "org", 0.5),
    ]


def test_estimate_prior_strength_recovers_true_value(spark):
    rng = np.random.default_rng(1)
    schema = "trials bigint, failures bigint, prior_rate double"
    failures = rng.binomial(50, rng.beta(4, 16, 5000)).tolist()
    groups_df = create_local_df(spark, [(50, count, 0.2) for count in failures], schema)
    assert estimate_prior_strength(groups_df) == pytest.approx(20, 0.1)
    assert (
        estimate_prior_strength(create_local_df(spark, [(50, 10, 0.2)] * 9, schema))
        == MAX_STRENGTH
    )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        rows(
            classify_urls(
                pages(spark),
                make_outcomes_df(spark, {}).limit(0),
                build_url_rules(spark, ["org/"]),
            )
        )
        == []
    )
