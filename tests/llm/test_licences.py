"""Test licence notice detection on synthetic documents."""

import pytest

from tests.llm.corpora import documents, generate_text
from tests.support import rows
from watchlist_spark.llm.licence_templates import BASE_TEMPLATES, TEMPLATES, Template
from watchlist_spark.llm.licences import find_licences, compute_idf

MIT_TEMPLATE_TEXT = next(
    template.text for template in TEMPLATES if "hereby granted, free" in template.text
)


def matches(spark, texts, *args) -> list[list[tuple]]:
    result_rows = rows(
        find_licences(documents(spark, enumerate(texts)).coalesce(1), *args),
        "doc_id",
        "matches",
    )
    return [list(map(tuple, doc_matches)) for _, doc_matches in result_rows]


def test_detects_every_template_in_comments_without_false_matches(spark):
    texts = [
        f"{generate_text(seed, 30)}\n# {text.upper().replace(', ', ',\n# ')}"
        for seed, (_, text) in enumerate(TEMPLATES)
    ]
    base_labels = {template.label for template in BASE_TEMPLATES}
    for template, doc_matches in zip(TEMPLATES, matches(spark, texts), strict=True):
        assert {
            (label, score)
            for label, _, score in doc_matches
            if label not in base_labels - {template.label}
        } == {(template.label, 1.0)}


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    reworded = MIT_TEMPLATE_TEXT.replace(
        "to any person", "to each and every person"
    ).replace("merge, ", "")
    exact, fuzzy, restricted, truncated = matches(
        spark,
        [
            MIT_TEMPLATE_TEXT,
            reworded,
            MIT_TEMPLATE_TEXT.replace("without r", "with r"),
            MIT_TEMPLATE_TEXT[:60],
        ],
    )
    assert exact == [("mit", 0, 1.0)] and restricted == truncated == []
    assert fuzzy == [("mit", 0, pytest.approx(0.9, abs=0.05))]


def test_matches_do_not_cross_document_boundaries(spark):
    assert matches(spark, ["all rights", "reserved cc", "", "by"]) == [[]] * 4


def test_custom_templates_match_every_occurrence(spark):
    templates = [Template("twice", "{{no no}}"), Template("word", "{{Vertraulich}}")]
    (actual,) = matches(spark, ["no no no vertraulich"], templates)
    assert actual == [("twice", 0, 1.0), ("twice", 1, 1.0), ("word", 3, 1.0)]
    with pytest.raises(ValueError, match="lacks a key phrase"):
        matches(spark, ["text"], [Template("loose", "any words")])


def test_idf_uses_document_frequency(spark):
    docs_df = documents(
        spark,
        enumerate(
            ["The the the", "the license", "the, mit mit mit mit", "license", None]
        ),
    )
    the_idf, license_idf, mit_idf, unseen_idf = compute_idf(
        docs_df, [b"the", b"license", b"mit", b"unseen"]
    )
    assert the_idf < license_idf < mit_idf < unseen_idf
