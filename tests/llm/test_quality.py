"""Test document quality rules and host blocking. The low-quality texts are synthetic."""

from tests.llm.corpora import documents, generate_text
from tests.support import rows
from watchlist_spark.llm import queries
from watchlist_spark.llm.corpus import read_corpus_table
from watchlist_spark.llm.quality import evaluate_quality, filter_by_quality


def test_each_violation_fails_only_its_rule(spark):
    words = generate_text(1, 40).split()
    failing_text_by_rule = {
        "too_short": generate_text(1, 19),
        "repeated_passages": f"{generate_text(2, 16)} {generate_text(3, 68)} {generate_text(2, 16)}",
        "symbols": "### ".join(words),
        "repeated_lines": "".join(f"{word}\nhome\nmenu\n" for word in words),
        "shouting": generate_text(1, 40).upper(),
        "stutter": " ".join(word for word in words for _ in range(2)),
        "word_length": " ".join(word * 9 for word in words),
    }
    boundary_texts = [
        generate_text(1, 20),
        f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}",
    ]
    evaluated_df = evaluate_quality(
        documents(
            spark,
            enumerate([*failing_text_by_rule.values(), *boundary_texts]),
            source=None,
        )
    )
    assert [
        row[1:] for row in rows(evaluated_df, "doc_id", "failed_rules", "kept")
    ] == [
        *(([rule], False) for rule in failing_text_by_rule),
        *[([], True)] * 2,
    ]


def test_drops_passing_documents_only_from_hosts_with_enough_failures(spark):
    counts_by_host = {"farm": (90, 10), "tiny": (2, 1), None: (90, 10)} | {
        f"site{i}": (i % 4, 20) for i in range(12)
    }
    doc_specs = [
        (host, i >= n_bad)
        for host, (n_bad, n_good) in counts_by_host.items()
        for i in range(n_bad + n_good)
    ]
    docs_df = documents(
        spark,
        [
            (i, generate_text(i, 30 if is_good else 3), host)
            for i, (host, is_good) in enumerate(doc_specs)
        ],
    )

    evaluated_df = evaluate_quality(docs_df)
    assert rows(evaluated_df.filter("host_blocked").select("host").distinct()) == [
        ("farm",)
    ]
    rates = dict(rows(evaluated_df, "host", "host_rate"))
    assert (
        0.8 < rates["farm"] < 0.9
        and 0.3 < rates["tiny"] < 0.6
        and rates["site0"] > 0
        and rates[None] is None
    )
    retained_counts = dict(rows(filter_by_quality(docs_df).groupBy("source").count()))
    assert retained_counts == {
        host: n_good for host, (_, n_good) in counts_by_host.items() if host != "farm"
    }


def test_rows_with_duplicate_ids_are_evaluated_independently(spark):
    docs_df = documents(
        spark, [(1, generate_text(1, 30)), (1, "short"), (1, None)], source=None
    )
    assert rows(filter_by_quality(docs_df), "text") == [(generate_text(1, 30),)]


def test_quality_results_match_sample_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_df = queries.quality_rules(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    result_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    retention_rates = dict(rows(result_df.groupBy("quality").avg("kept")))
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.02
