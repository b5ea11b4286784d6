"""Test the Markov models on held-out strings, secret scanning and redaction. All keys and passwords are fake."""

import argparse
import base64
import hashlib
import http.server
import logging
import ssl
import unittest

import numpy as np
import pytest

from tests.llm.corpora import documents, generate_text
from tests.support import rows
from watchlist_spark.llm.corpus import read_documents
from watchlist_spark.llm.randomness import generate_labelled_samples, train
from watchlist_spark.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from watchlist_spark.operators.frames import create_local_df

SAMPLE_SECRET = "q7Xk2Vz9RbT4mWj8Lp3Yc6Hd"


@pytest.fixture(scope="module")
def scanner(spark, data_root) -> SecretScanner:
    return SecretScanner(
        train(
            generate_labelled_samples(read_documents(spark, str(data_root / "sf0.01")))
        )
    )


def detection_rate(spark, scanner: SecretScanner, strings: list[str]) -> float:
    return rows(
        find_secrets(documents(spark, enumerate(strings)), scanner),
        "avg(sign(size(findings)))",
    )[0][0]


def test_detects_held_out_keys_but_not_real_identifiers(spark, scanner):
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(300)]
    keys = [
        encode(digest).decode()[:28]
        for digest in digests
        for encode in (base64.b64encode, base64.b32encode)
    ]
    assert (
        detection_rate(
            spark, scanner, keys + [digest.hex().upper()[:20] for digest in digests]
        )
        > 0.98
    )

    sources = (
        argparse,
        argparse.ArgumentParser,
        http.server,
        logging,
        ssl,
        unittest.TestCase,
        np,
    )
    identifiers = [
        name for source in sources for name in dir(source) if len(name) >= 16
    ]
    assert len(identifiers) > 150 and detection_rate(spark, scanner, identifiers) < 0.02


def test_unseen_documents_have_few_false_positives(spark, data_root, scanner):
    docs_df = read_documents(spark, str(data_root / "sf0.1"))
    flagged_df = find_secrets(docs_df, scanner).filter(
        "array_contains(findings.kind, 'random')"
    )
    assert flagged_df.count() <= 2


def test_model_learns_randomness_from_labels(spark):
    samples = [("ab" * 9, True), ("aabb" * 5, False)] * 50 + [
        (None, True),
        ("é", None),
        ("", False),
        ("a é", False),
    ]
    model = train(create_local_df(spark, samples, "sample string, is_random boolean"))
    assert list(np.sign(model.log_ratios([b"abababab", b"aabbaabb"]))) == [1, -1]


def test_spans_use_code_point_offsets_and_pattern_matches_are_reported_once(
    spark, scanner
):
    findings_df = find_secrets(
        documents(
            spark, {1: "é", 2: f"é🙂 {SAMPLE_SECRET} token='{SAMPLE_SECRET}'"}
        ).coalesce(1),
        scanner,
    )
    assert rows(findings_df.selectExpr("inline(findings)")) == [
        ("assign", 28, 59, 35),
        ("random", 3, 27, 3),
    ]


def test_redaction_preserves_key_names_and_clean_text(spark, scanner):
    texts = {
        1: f'a token = "{"0123456789abcdef" * 2}" é {SAMPLE_SECRET}.',
        2: generate_text(1, 50),
        3: None,
        4: "",
        5: "passwd:hunter22",
    }
    redacted_df = redact_secrets(documents(spark, texts), scanner)
    expected = texts | {
        1: 'a token = "[REDACTED]" é [REDACTED].',
        5: "passwd:[REDACTED]",
    }
    assert rows(redacted_df) == rows(documents(spark, expected))
    assert rows(find_secrets(redacted_df, scanner), "sum(size(findings))") == [(0,)]
