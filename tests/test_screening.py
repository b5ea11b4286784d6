"""Test similarity joins against brute-force pairwise comparison, and check candidate ranking."""

import random
from datetime import datetime
from itertools import combinations, product

import pytest

from tests import plain
from tests.support import loaded, rows, stored_plans, stored_shuffles, table
from watchlist_spark.operators import similarity
from watchlist_spark.operators.candidates import rank_candidates
from watchlist_spark.operators.frames import create_local_df
from watchlist_spark.operators.screening import (
    alerts,
    count_hits_per_table,
    screen_exact,
    screen_fuzzy,
)
from watchlist_spark.operators.similarity import (
    match_by_trigrams,
    match_within_two_edits,
)
from watchlist_spark.sources.tables import read_table


def generate_misspellings(seed: int) -> set[str]:
    """Generate names with up to three typos, many of which share a long suffix."""
    rng = random.Random(seed)
    names = {"aaa", "aaaa", "abc", "abab", "baba"}
    base_names = [
        "anna lee",
        "aaaaaaaaa",
        "иван петров",
        "𠮷田 holding",
        "kor trading company",
        "tol trading company",
    ]
    for base_name in [*base_names, " ".join(map(str, range(30)))]:
        for _ in range(25):
            name = base_name
            for _ in range(rng.randint(0, 3)):
                pos = rng.randint(0, len(name))
                name = (
                    name[:pos]
                    + rng.choice(["", "a", "я", " "])
                    + name[pos + rng.randint(0, 1) :]
                )
            names.add(name)
    return names


def make_name_forms_df(spark, names):
    return create_local_df(spark, zip(names), "form string")


def make_requests_df(spark, *requests):
    records = [
        dict(zip(("subject_name", "birth_date", "country"), request, strict=False))
        for request in requests
    ]
    records_with_ids = [
        record | {"request_id": i, "requested_at": datetime(2025, 6, 1)}
        for i, record in enumerate(records, 1)
    ]
    return table(spark, "screening_requests", records_with_ids * 2)


@pytest.mark.parametrize("crowded", [1, 1000])
def test_finds_all_pairs_within_two_edits(spark, crowded):
    query_names = generate_misspellings(1)
    listed_names = generate_misspellings(2)
    candidate_pairs = (
        pair
        for pair in product(query_names, listed_names)
        if abs(len(pair[0]) - len(pair[1])) <= 2
    )
    expected = [
        (*pair, distance)
        for pair in candidate_pairs
        if (distance := plain.edit_distance(*pair)) <= 2
    ]
    assert rows(
        match_within_two_edits(
            make_name_forms_df(spark, query_names),
            make_name_forms_df(spark, listed_names),
            crowded,
        )
    ) == sorted(expected)


def single_edit_variants(names: set[str]) -> set[str]:
    return {
        name[:pos] + inserted + name[pos + num_deleted :]
        for name in names
        for pos, inserted, num_deleted in product(
            range(len(name) + 1), ("", "𠮷"), (0, 1)
        )
    }


@pytest.mark.parametrize("crowded", [1, 1000])
def test_matches_two_edits_at_every_position_and_length(spark, crowded):
    listed_names = {"aпcdéfg田ijklmn"[:length] for length in range(15)}
    query_names = single_edit_variants(single_edit_variants(listed_names))
    expected = [
        (*pair, distance)
        for pair in product(query_names, listed_names)
        if (distance := plain.edit_distance(*pair)) <= 2
    ]
    # Duplicate names share every blocking key, so no amount of key refinement can split their blocks.
    pairs_df = match_within_two_edits(
        make_name_forms_df(spark, [*query_names, None]),
        make_name_forms_df(spark, [*listed_names, *listed_names, None]),
        crowded,
    )
    assert rows(pairs_df) == sorted(expected)


def test_edit_distance_join_shuffles_about_ten_rows_per_name(spark):
    rng = random.Random(1)
    names = {
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(8, 30)))
        for _ in range(300)
    }
    with stored_shuffles() as shuffles:
        assert match_within_two_edits(
            make_name_forms_df(spark, names), make_name_forms_df(spark, names)
        ).count() == len(names)
    assert len(names) < max(shuffles) <= 11 * len(names)


def test_listed_names_are_shuffled_once_per_pass(spark):
    listed_names = [f"{number} trading" for number in range(100)]
    with stored_shuffles() as shuffles:
        pairs_df = match_within_two_edits(
            make_name_forms_df(spark, ["42 tradi"]),
            make_name_forms_df(spark, listed_names),
        )
    assert rows(pairs_df) == [("42 tradi", "42 trading", 2)]
    assert shuffles.count(len(listed_names)) == 1


def test_fuzzy_screening_handles_null_short_and_duplicate_names(spark):
    names = ["Anna Leigh", "ANNA, Leigh", "Ana Leigh", "Ann Lee", "", None]
    entities_df = loaded(
        spark,
        *({"name": name} for name in names),
        {"name": "Ana Leigh", "object_key": 3},
    )
    requests_df = make_requests_df(
        spark, *zip(["Hanna Leigh", "Ana Leig", "Ann Lee", "?", "", None])
    )
    assert rows(screen_fuzzy(requests_df, entities_df)) == [
        (1, 1, "Anna Leigh", 1, 4),
        (2, 3, "Ana Leigh", 1, 4),
    ]
    assert (
        rows(screen_fuzzy(requests_df, loaded(spark)))
        == rows(screen_fuzzy(make_requests_df(spark), entities_df))
        == []
    )


def test_refined_blocking_key_keeps_target_length_of_initial_key(spark):
    key_scheme = similarity._keys_around_gaps(similarity._enumerate_gap_choices())
    name_df = make_name_forms_df(spark, ["kor trading company"]).selectExpr(
        "*", "0L AS key", "form AS rest", "int(NULL) AS growth"
    )
    initial_keys_df = key_scheme.taken(key_scheme.choices(name_df))
    assert initial_keys_df.count() == 42
    assert set(
        rows(key_scheme.choices(initial_keys_df).groupBy("key").count(), "count")
    ) == {(6,), (9,), (12,)}


def test_name_index_uses_shuffled_hash_join_instead_of_broadcast(spark, monkeypatch):
    monkeypatch.setattr(similarity, "INDEX_BYTES_PER_TASK", 100, raising=False)
    with stored_plans() as plans:
        pairs_df = match_within_two_edits(
            make_name_forms_df(spark, ["anna lee", "kor trade"]),
            make_name_forms_df(spark, ["ann lea", "tol trade"]),
        )
    assert rows(pairs_df) == [("anna lee", "ann lea", 2), ("kor trade", "tol trade", 2)]
    (join_plan,) = (plan for plan in plans if "levenshtein" in plan)
    assert "ShuffledHashJoin" in join_plan


@pytest.mark.parametrize(
    ("threshold", "crowded"), [(0.7, 1), (0.7, 1000), (0.45, 3), (1.0, 3)]
)
def test_finds_all_pairs_meeting_trigram_similarity_threshold(
    spark, threshold, crowded
):
    names = sorted(generate_misspellings(3) | generate_misspellings(4))
    expected = [
        (*pair, score)
        for pair in combinations(names, 2)
        if (score := plain.trigram_similarity(*pair)) >= threshold
    ]
    assert (
        rows(match_by_trigrams(make_name_forms_df(spark, names), threshold, crowded))
        == expected
    )


def test_exact_screening_counts_each_row_once(spark):
    entities_df = loaded(
        spark,
        {"name": "Ann Lee", "alias": "LEE, Ann; ;?", "birth_date": "1970; 1970 ;1971"},
        {"alias": "ann-lee", "table_name": "other"},
        {"name": "Ánn Lee"},
    )
    assert rows(
        screen_exact(
            make_requests_df(
                spark, ("lee ann", " 1970"), ("Ann Ann Lee",), ("?",), (None,)
            ),
            entities_df,
        )
    ) == [
        (1, 2, 1, ["other", "watch_pep"], 1),
        *((request_id, 0, 0, [], None) for request_id in (2, 3, 4)),
    ]


def test_finds_candidates_by_transliteration_phonetics_and_initials(spark):
    names = [
        "Михаил Петров",
        "José Müller",
        "Kor Trading Company",
        "A. Lindqvist",
        "Mohammed Yusuf",
        "Li Wang",
    ]
    expected_matches = {
        "Петров, Михаил": (1, "exact"),
        "Mihail Petrov": (1, "romanised"),
        "Mikhail Petroff": (1, "sound"),
        "Mihail Petorv": (1, "typo"),
        "M. Petrov": (1, "initials"),
        "MULLER Jose": (2, "romanised"),
        "K. T. Company": (3, "initials"),
        "Astrid Lindqvist": (4, "initials"),
        "Muhamad Youssef": (5, "sound"),
        "Li Wamg": (6, "typo"),
    }
    unmatched_names = ["Ivan Petrov", "B. Petrov", "Bi Wamg", "", None]
    ranking_df, _ = rank_candidates(
        make_requests_df(spark, *zip([*expected_matches, *unmatched_names])),
        loaded(spark, *({"name": name} for name in names)),
    )
    assert rows(ranking_df, "request_id", "object_key", "match_kind") == [
        (request_id, *hit)
        for request_id, hit in enumerate(expected_matches.values(), 1)
    ]


def test_birth_date_and_country_boost_rank_among_same_name_candidates(spark):
    name_only_records = [{"name": "Ann Lee"}] * 500
    detailed_records = [
        {"name": "Ann Lee", "nationality": "XA"},
        {"name": "Анн Лее", "birth_date": "1950; 1970-01-02", "country": "xa"},
    ]
    ranking_df, members_df = rank_candidates(
        make_requests_df(spark, ("Ann Lee", "1970", "xa")),
        loaded(spark, *name_only_records, *detailed_records),
    )
    assert rows(ranking_df, "candidate_rank", "object_key", "row_count", "score") == [
        (1, 502, 1, 95),
        (2, 501, 1, 80),
        (3, 501, 2, 75),
        (4, 1, 501, 70),
        (5, 1, 502, 65),
    ]
    scores_df = (
        ranking_df.select("group_key", "score")
        .join(members_df, "group_key")
        .groupBy("object_key")
        .max("score")
    )
    assert rows(scores_df) == [
        *((key, 70) for key in range(1, 501)),
        (501, 80),
        (502, 95),
    ]


def test_candidates_are_grouped_and_ranked_in_one_shuffle(spark, capsys):
    ranking_df, _ = rank_candidates(
        make_requests_df(spark, ("Ann Lee",)), loaded(spark, {"name": "Ann Lea"})
    )
    ranking_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(request_id") == 1
    assert rows(ranking_df, "request_id", "candidate_rank", "match_kind") == [
        (1, 1, "typo")
    ]


def test_candidates_include_all_exact_hits_and_most_confirmed_matches(spark, data_root):
    reviews_df, entities_df = (
        read_table(spark, str(data_root / "sf0.1"), n)
        for n in ("match_reviews", "loaded_entities")
    )
    confirmed_df = reviews_df.filter("is_match").selectExpr(
        "-review_id - 1 AS request_id", "*"
    )
    requests_df = read_table(
        spark, str(data_root / "sf0.1"), "screening_requests"
    ).unionByName(confirmed_df, True)
    ranking_df, members_df = rank_candidates(requests_df, entities_df)
    hits_df = ranking_df.select("request_id", "group_key").join(members_df, "group_key")

    expected = set(
        rows(
            confirmed_df.join(entities_df.filter("name IS NOT NULL"), "object_key"),
            "request_id",
            "object_key",
        )
    )
    actual = set(rows(hits_df.select("request_id", "object_key").distinct()))
    assert len(expected & actual) / len(expected) >= 0.9
    hits_per_row_df = count_hits_per_table(
        entities_df.withColumn("table_name", entities_df.object_key)
    )
    assert (
        set(
            rows(alerts(requests_df, hits_per_row_df), "request_id", "first_object_key")
        )
        <= actual
    )
