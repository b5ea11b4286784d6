"""URL filtering based on explicit rules and host reputation. Everything here runs as SQL in the JVM."""

import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from watchlist_spark.functions.sql import to_columns, is_in, string_array
from watchlist_spark.llm.beta_prior import estimate_global_rate, with_posterior_rate
from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.storage import checkpoint

# Common two-label public suffixes. Callers may pass a complete list, with suffixes of any length.
PUBLIC_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.id",
        "co.il",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
    ),
    *(
        "com.br",
        "com.cn",
        "com.hk",
        "com.mx",
        "com.sg",
        "com.tr",
        "com.tw",
        "gov.uk",
        "net.au",
        "org.au",
        "org.uk",
    ),
)


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_HOST_EXPR = (
    _ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)')") + " AS host"
)
_PATH_EXPR = "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)') AS path"


def build_url_rules(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Rules written like ``example.org/es/`` as rows of ``host``, ``path`` and ``verdict``."""
    raw_rules = spark.sql(
        f"SELECT explode({string_array(allow)}) AS rule, 'allow' AS verdict "
        f"UNION ALL SELECT explode({string_array(block)}), 'block'"
    )
    host_expr = _ascii_lower("substring_index(rule, '/', 1)")
    return raw_rules.selectExpr(
        f"{host_expr} AS host", "regexp_extract(rule, '(?s)(/.*)') AS path", "verdict"
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    max_bad_rate: float = 0.5,
    z_score: float = 1.645,
    public_suffixes: Iterable[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return the host, path, rule, verdict, ``bad_rate`` and ``bad_rate_low`` for each (``page_id``, ``url``) row.

    A rule matches its host and all subdomains by path prefix. The longest matching rule takes precedence,
    with ties going to ``block``. If no rule matches, a page is blocked when the lower bound of its host's
    bad-page rate (see ``compute_host_reputation``) exceeds ``max_bad_rate``.

    A URL that is null or lacks ``://`` has an empty host and path. Every row is classified, including
    duplicates and rows with a null id. Other columns are ignored, and empty input gives an empty result.
    """
    parsed_urls = pages.selectExpr("page_id", _HOST_EXPR, _PATH_EXPR)
    reputation = checkpoint(
        compute_host_reputation(outcomes, parsed_urls, z_score, public_suffixes)
    )
    hosts = reputation.select("host", "rate", "rate_low").join(
        _rules_by_host(reputation, rules), "host", "left"
    )
    best_rule_expr = (
        "array_max(filter(rules, rule -> startswith(path, rule.path))) AS fitting"
    )
    reputation_verdict_expr = (
        f"IF(rate_low > {float(max_bad_rate)!r}D, 'block', 'allow')"
    )
    return (
        parsed_urls.join(broadcast_if_small(hosts), "host", "left")
        .selectExpr("*", best_rule_expr)
        .selectExpr(
            *parsed_urls.columns,
            "fitting.name AS rule",
            f"coalesce(fitting.verdict, {reputation_verdict_expr}) AS verdict",
            "rate AS bad_rate",
            "rate_low AS bad_rate_low",
        )
    )


def compute_host_reputation(
    outcomes: DataFrame,
    hosts: DataFrame,
    z_score: float = 1.645,
    public_suffixes: Iterable[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute the posterior bad-page ``rate`` and its lower bound ``rate_low`` for each ``host`` in either input.

    ``outcomes`` holds labelled pages: a ``url`` and a boolean ``is_bad``, where null means unlabelled. Each
    suffix is shrunk towards the global rate, each registered domain towards its suffix, and each host towards
    its domain, using a beta prior whose strength is fitted per level. A child's prior is its parent's
    rate excluding the child's own pages, which avoids double-counting labels. A host without labels
    therefore falls back to the rate of its domain, then to that of its suffix.
    """
    pages = outcomes.selectExpr(_HOST_EXPR, "is_bad").union(
        hosts.selectExpr("host", "boolean(NULL)")
    )
    host_counts = pages.groupBy("host").agg(
        *to_columns("count(is_bad) AS trials", "count_if(is_bad) AS failures")
    )
    host_counts = checkpoint(_with_domain_and_suffix(host_counts, public_suffixes))
    sum_columns = to_columns("sum(trials) AS trials", "sum(failures) AS failures")

    suffix_counts = checkpoint(host_counts.groupBy("suffix").agg(*sum_columns))
    posteriors = with_posterior_rate(
        suffix_counts.withColumn(
            "prior_rate", lit(estimate_global_rate(suffix_counts))
        ),
        z_score,
    )
    domain_counts = host_counts.groupBy("suffix", "domain").agg(*sum_columns)
    for join_keys, children in (
        (["suffix"], domain_counts),
        (["suffix", "domain"], host_counts),
    ):
        parents = posteriors.selectExpr(
            *join_keys, "rate * weight AS parent_failures", "weight AS parent_trials"
        )
        prior_expr = "least(greatest((parent_failures - failures) / (parent_trials - trials), 0D), 1D) AS prior_rate"
        with_prior = children.join(broadcast_if_small(parents), join_keys).selectExpr(
            *children.columns, prior_expr
        )
        posteriors = with_posterior_rate(checkpoint(with_prior), z_score)
    return posteriors.select(
        "host", "domain", "suffix", "trials", "failures", "rate", "rate_low"
    )


def _with_domain_and_suffix(
    hosts: DataFrame, public_suffixes: Iterable[str]
) -> DataFrame:
    """Add each host's registered ``domain`` and public ``suffix``. An IP address is its own domain."""
    suffixes_by_label_count: dict[int, list[str]] = {}
    for suffix in public_suffixes:
        suffixes_by_label_count.setdefault(suffix.count(".") + 1, []).append(suffix)
    label_count_expr = "1"
    for label_count, suffixes in sorted(suffixes_by_label_count.items()):
        is_public_suffix = is_in(
            f"substring_index(name, '.', -{label_count})", suffixes
        )
        label_count_expr = f"IF({is_public_suffix}, {label_count}, {label_count_expr})"
    # Strip credentials, the port and any trailing dot, which aren't part of the hostname.
    normalized_hosts = hosts.selectExpr(
        "*",
        "regexp_replace(substring_index(host, '@', -1), '[.]?(:[0-9]*)?$', '') AS name",
    )
    is_ip_address = "(startswith(name, '[') OR name RLIKE '^[0-9.]+$')"
    return normalized_hosts.selectExpr(
        *hosts.columns,
        f"IF({is_ip_address}, name, substring_index(name, '.', -{label_count_expr} - 1)) AS domain",
        f"IF({is_ip_address}, '', substring_index(name, '.', -{label_count_expr})) AS suffix",
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, as structs where the maximum takes precedence."""
    rules = rules.dropna(subset=["host", "path", "verdict"]).selectExpr(
        "host AS scope",
        "struct(length(host || path) AS size, verdict, host || path AS name, path) AS rule",
    )
    max_labels = rules.selectExpr("max(size(split(scope, '[.]')))").first()[0] or 1
    scopes_expr = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    matched_rules = hosts.selectExpr("host", f"explode({scopes_expr}) AS scope").join(
        broadcast_if_small(rules), "scope"
    )
    return matched_rules.groupBy("host").agg(collect_set("rule").alias("rules"))
