"""Tests for the scalar functions."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from watchlist_spark.functions import csv, entity_names, naming, text, values
from watchlist_spark.functions.json_lines import parse_json_fields
from watchlist_spark.functions.sql import string_array
from watchlist_spark.operators.frames import evaluate_constant, create_local_df


@pytest.fixture(scope="module")
def apply(spark):
    """Return a function that evaluates a SQL expression over column ``x`` and maps each input to its result."""

    def evaluate(expression: str, inputs) -> dict:
        df = create_local_df(
            spark, [(value,) for value in inputs], "x string"
        ).repartition(1)
        return dict(df.selectExpr("x", expression).collect())

    return evaluate


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(["${env:HOME}", "\\'", "\\%", "\\u0041", "--", "/*", "''"])
    )
)
def test_sql_literals_round_trip_arbitrary_text(spark, texts):
    assert evaluate_constant(spark, string_array(texts)) == texts


def test_text_cleaning_trims_whitespace_and_normalizes_nulls(apply):
    expected = {
        "\t\u00a0a b\u2003\u3000\n": "a b",
        " \r\nascii\v": "ascii",
        "\ufeffmark": "\ufeffmark",
        "nullable": "nullable",
        **dict.fromkeys([None, "", "\u3000", " N/A ", "NULL", "None", "nAn"]),
    }
    assert apply(text.clean_text("x"), expected) == expected
    assert apply(f"{text.trim_each('array(x)')}[0]", expected) == expected


def test_items_splits_on_semicolons_and_drops_blanks(apply):
    expected = {None: [], " ; ": [], "b;\u00a0a ;;b": ["b", "a"], "N/A": ["N/A"]}
    assert apply(text.items("x"), expected) == expected


@pytest.mark.parametrize("separator", csv.SEPARATORS)
def test_csv_split_matches_reference_implementation_on_all_short_records(
    apply, separator
):
    records = [
        "".join(chars)
        for size in range(7)
        for chars in product(['"', separator, "a", "\n"], repeat=size)
    ]
    dialect = csv.Dialect(separator)
    actual = apply(
        f"struct({csv.cells('x', dialect)}, {csv.ends_in_quotes('x', dialect)})",
        records,
    )
    for record, (cells, has_unclosed_quote) in actual.items():
        assert cells == plain.cells(record, separator), record
        assert has_unclosed_quote == (
            plain.scan_record(record, separator)[0] == "open"
        ), record


def test_csv_split_handles_large_cells_and_wide_records(apply):
    records = ['"' + 'é""' * 200_000 + '",\\', '"q",' * 50_000]
    assert apply(csv.cells("x"), records) == {
        record: plain.cells(record) for record in records
    }


def test_detects_most_frequent_separator(apply):
    expected = {"a": ",", "a;b,c": ",", "a;b|c": ";", "a|b\tc": "|", "a\tb\tc,d": "\t"}
    assert apply(csv.detect_separator("x"), expected) == expected


def test_derives_table_names_from_file_paths(apply):
    expected = {
        "in/a.b/XA-Asset_Freezes.csv": "xa_asset_freezes",
        "odd-name_with.special@chars#.csv": "odd_name_with_special_chars",
        "7 Days.v2.CSV": "tbl_7_days_v2",
        "a.b/no_extension": "no_extension",
        "_.csv": "tbl_",
        "a" * 62 + "-b.csv": "a" * 62,
    }
    assert apply(naming.table_name("x"), expected) == expected


def test_normalizes_field_and_column_names(apply):
    expected = {
        "\ufeffEntity-ID": ["entity_id", "entity_id"],
        "uid": ["entity_id", "uid"],
        "identifiers": ["identifiers", "identifiers"],
        "birthDate": ["birthdate", "birthdate"],
        " First  Name ": ["first_name", "first_name"],
        "1st": ["1st", "col_1st"],
        "***": ["", "col_"],
        "": ["", "unnamed_column"],
    }
    assert (
        apply(
            f"array({naming.normalize_field_name('x')}, {naming.column_name('x')})",
            expected,
        )
        == expected
    )


def test_duplicate_names_get_numeric_suffixes(spark):
    assert evaluate_constant(
        spark, naming.suffix_duplicate_names(string_array("abaab"))
    ) == ["a", "b", "a_2", "a_3", "b_2"]


def test_classifies_value_formats(apply):
    examples = {
        "integer": ["0", "-2", "007", "9" * 30],
        "decimal": ["1.", ".5", "+7.25", "1e5", "-1.5E-3"],
        "date": ["2024-13-45", "2024/01/01", "01-02-2024", "01/02/2024"],
        "boolean": ["TRUE", "no", "t"],
        "wordy": ["inf", "y", "1 000", "Имя", "#7", "5'", "1e"],
        "other": ["+5", "1,250.00", "-", ".", "٣", "2024-01/01", "5\n6"],
    }
    expected = {
        value: value_format
        for value_format, samples in examples.items()
        for value in samples
    }
    assert apply(values.shape("x"), expected) == expected


@pytest.mark.parametrize(
    ("kind", "fit", "unfit"),
    [
        (
            "int",
            {"+5": 5, "\u00a0007 ": 7, "-2147483648": -(2**31), "n/a": None},
            ["2147483648", "1.5", "1e3", "٣"],
        ),
        (
            "bigint",
            {"9007199254740993": 2**53 + 1, "0" * 40 + "1": 1, "": None},
            [str(2**63), "9" * 400],
        ),
        (
            "double",
            {"5": 5.0, ".5": 0.5, "-1.e2": -100.0, "NaN": None},
            ["inf", "1e999", "1,250.00", "1d", "0x1p3"],
        ),
        (
            "boolean",
            {" Yes": True, "1": True, "T": True, "y": False, "2": False, "none": None},
            [],
        ),
        (
            "string",
            {
                "é" * 65_535: "é" * 65_535,
                "é" * 65_536: "é" * 65_532 + "...",
                " null ": None,
            },
            [],
        ),
    ],
)
def test_casts_valid_cells_and_flags_invalid_cells(apply, kind, fit, unfit):
    expected = {
        cell: (value, False) for cell, value in (fit | {None: None}).items()
    } | dict.fromkeys(unfit, (None, True))
    assert (
        apply(
            f"struct({values.cast_cell('x', kind)}, {values.is_unfit('x', kind)})",
            expected,
        )
        == expected
    )


def test_integer_keys_compare_by_value(apply):
    keys = [
        "".join(chars) for size in range(1, 6) for chars in product("-07a", repeat=size)
    ]
    expected = {
        key: str(int(key)) if key.removeprefix("-").isdigit() else key for key in keys
    }
    assert apply(values.normalize_key("x"), keys) == expected


def test_name_keys_and_romanisation(apply):
    assert apply(entity_names.name_key("x"), ["Zed, ANN-Élise 2", "?!"]) == {
        "Zed, ANN-Élise 2": "2 ann zed élise",
        "?!": "",
    }
    expected = {
        "Щукин Юрий": "shchukin yurii",
        "Σοφία": "sofia",
        "Łódź O'Neil": "lodz oneil",
        "Gro\u0308ße": "grosse",
    }
    assert apply(entity_names.romanised("x"), expected) == expected


def test_parses_json_lines(spark):
    expected = {
        '{"id": "x", "schema": "Person", "properties": {"name": ["A", " B ", "", null, "A"]}}': [
            ("entity_id", "x"),
            ("entity_type", "Person"),
            ("name", "A; B; A"),
        ],
        '{"properties": {"n": [1.50, 1e5, -0, true, [1], {"a": 1}], "s": "[1]"}}': [
            ("n", "1.50; 1e5; -0; true"),
            ("s", "[1]"),
        ],
        '{"properties": {"uid": "b", "Name": "1", "name": "2", "name": " ", "***": "x"}, "id": 7}': [
            ("entity_id", "b"),
            ("name", "2"),
        ],
        '{"properties": {"name": "\\u00a0\\ud83d\\udcc4 \\ud800"}}': [("name", "📄 ?")],
        ' {"properties": ["name"]}\r': [],
        # Synthetic malformed lines.
        **dict.fromkeys(
            [
                "",
                "null",
                "[{}]",
                "{} {}",
                '{"id": "x"',
                "{'id': 'x'}",
                '{"id": NaN}',
                '{"a": 1,}',
                "[" * 99_999,
            ]
        ),
    }
    lines_df = create_local_df(spark, [(line,) for line in expected], "line string")
    parsed_df = lines_df.withColumn("fields", parse_json_fields("line")).selectExpr(
        "line", "map_entries(fields)"
    )
    assert dict(parsed_df.collect()) == expected


def test_json_and_csv_normalize_field_names_identically(spark, apply):
    rng = random.Random(1)
    keys = {
        "".join(rng.choices("aZ9 _-.İKßé", k=rng.randint(1, 6))) for _ in range(300)
    } | {"Target ID"}
    lines_df = create_local_df(
        spark,
        [(key, f'{{"properties": {{"{key}": "v"}}}}') for key in keys],
        "key string, line string",
    )
    json_fields_df = lines_df.withColumn(
        "fields", parse_json_fields("line")
    ).selectExpr("key", "array_join(map_keys(fields), '')")
    assert dict(json_fields_df.collect()) == apply(
        naming.normalize_field_name("x"), keys
    )
