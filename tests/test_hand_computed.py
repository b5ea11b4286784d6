"""Test report queries against hand-computed results on small inputs with ties, nulls and duplicates."""

from datetime import date, datetime

import pytest

from tests.support import LOADED_AT, drop_rows, loaded, rows, save, statements, table
from watchlist_spark import queries, storage
from watchlist_spark.model import CATEGORY_SCHEMA

MAY = "20250501"
JUNE = "20250601"
JULY = "20250701"


@pytest.fixture
def run(spark, tmp_path):
    """Run a built-in query on the given tables. Two files are routed to watch_pep."""

    def run_query(name: str, **tables):
        routes = [
            ("pep", [], "pep.csv", "watch_pep"),
            ("mayors", [], "mayors.csv", "watch_pep"),
        ]
        for table_name, df in (
            tables | {"list_categories": table(spark, "list_categories", routes)}
        ).items():
            save(df, tmp_path / f"{table_name}.parquet")
        return queries.get_queries()[name](spark, str(tmp_path))

    return run_query


def listed(
    folder: str, entity_id: str | None, name: str | None = None, **fields
) -> dict:
    return {"folder": folder, "entity_id": entity_id, "name": name} | fields


@pytest.fixture
def editions(spark):
    return drop_rows(
        spark,
        listed(JULY, "same", " Ann ", country="N/A", last_updated="new"),
        listed(JULY, "twice", "Bo"),
        listed(JULY, "twice", "bo", phone="1"),
        listed(JULY, " back", "Cy"),
        listed(JULY, "null", "No id"),
        listed(MAY, "back", "Cy"),
        listed(MAY, "same", "Ann"),
        listed(JUNE, "same", "Ann", country="", last_updated="old"),
        listed(JUNE, "twice", "Bo"),
        listed(JUNE, "gone", "Di"),
        listed(MAY, "mayor", None, file_name="mayors.csv", list_number="unfit"),
        listed("stray", "gone", "Di"),
        listed(JULY, "gone", "Di", file_name="unrouted.csv"),
    )


def test_drop_delta(run, editions):
    assert rows(run("drop_delta", drop_rows=editions)) == [
        ("mayors.csv", "mayor", None, MAY, "added", None, []),
        ("pep.csv", "back", JUNE, JULY, "added", "Cy", []),
        ("pep.csv", "gone", JUNE, JULY, "removed", "Di", []),
        ("pep.csv", "twice", JUNE, JULY, "changed", "bo", ["name", "phone"]),
    ]


def test_entity_history(run, editions):
    assert [row[:6] for row in rows(run("entity_history", drop_rows=editions))] == [
        ("mayors.csv", "mayor", 1, MAY, None, None),
        ("pep.csv", "back", 1, MAY, JUNE, "Cy"),
        ("pep.csv", "back", 2, JULY, None, "Cy"),
        ("pep.csv", "gone", 1, JUNE, JULY, "Di"),
        ("pep.csv", "same", 1, MAY, None, "Ann"),
        ("pep.csv", "twice", 1, JUNE, JULY, "Bo"),
        ("pep.csv", "twice", 2, JULY, None, "bo"),
    ]


def test_entity_history_handles_empty_and_duplicate_rows(spark, run):
    records = [
        *(listed(folder, "blank") for folder in (MAY, JUNE, JULY)),
        *(
            listed(folder, "undone", name)
            for folder, name in [(MAY, "Ann"), (JUNE, None), (JULY, "Ann")]
        ),
        *(
            listed(folder, "late", name)
            for folder, name in [(MAY, "Bo"), (JUNE, "Cy"), (JULY, "Cy")]
        ),
        listed(MAY, None, "No id"),
    ]
    input_df = drop_rows(spark, *records)
    assert [
        row[1:6]
        for row in rows(run("entity_history", drop_rows=input_df.union(input_df)))
    ] == [
        ("blank", 1, MAY, None, None),
        ("late", 1, MAY, JUNE, "Bo"),
        ("late", 2, JUNE, None, "Cy"),
        ("undone", 1, MAY, JUNE, "Ann"),
        ("undone", 2, JUNE, JULY, None),
        ("undone", 3, JULY, None, "Ann"),
    ]
    assert rows(run("entity_history", drop_rows=drop_rows(spark))) == []


def test_delisted_entities(spark, run, editions):
    ids = ["same", "gone", "gone", "mayor", "SAME", None, "back"]
    entities_df = loaded(
        spark,
        *({"entity_id": key} for key in ids),
        {"entity_id": "gone", "table_name": "other"},
    )
    assert rows(
        run("delisted_entities", drop_rows=editions, loaded_entities=entities_df)
    ) == [
        (2, "watch_pep", "gone", None, JUNE),
        (3, "watch_pep", "gone", None, JUNE),
        (5, "watch_pep", "SAME", None, None),
    ]


def test_drop_schema_drift(spark, run):
    input_df = drop_rows(
        spark,
        listed(JULY, "a", remarks=""),
        listed(JULY, None, phone="1"),
        listed(MAY, "a", "Ann"),
        listed(JUNE, "a", file_name="unrouted.csv"),
    )
    assert rows(run("drop_schema_drift", drop_rows=input_df)) == [
        (
            MAY,
            "pep.csv",
            None,
            2,
            [],
            [],
            [],
            sorted(CATEGORY_SCHEMA.keys() - {"entity_id", "name"}),
        ),
        (
            *(JULY, "pep.csv", MAY, 3, ["phone", "remarks"], ["name"], ["remarks"]),
            sorted(CATEGORY_SCHEMA.keys() - {"entity_id", "phone"}),
        ),
    ]


def test_drop_column_profile(spark, run):
    names = [None, "", "\u3000", " NaN", "Ann", "Ann", f" {'é' * 65_535}", "x" * 65_536]
    profile_df = run(
        "drop_column_profile",
        drop_rows=drop_rows(spark, *(listed("stray", None, name) for name in names)),
    )
    assert rows(profile_df.filter("column_name IN ('name', 'phone')")) == [
        ("stray", "pep.csv", "name", 1, 2, 1, 4, 50.0, 1, 1, 65_536),
        ("stray", "pep.csv", "phone", 8, 0, 0, 0, 0.0, 0, 0, None),
    ]


def test_statement_conflicts(spark, run):
    statements_df = statements(
        spark,
        *(
            ("names", "Person", "name", name)
            for name in (" ", "Zed", " Zed ", "zed", "Amy", "Bo")
        ),
        ("names", None, "weakAlias", "Bo"),
        ("types", "Person ", "name", "Cy"),
        ("types", "Person", "country", None),
        ("agreed", "Person", "name", "Di"),
        ("agreed", "", "name", "Di "),
        ("nameless", "Person", "alias", "Ed"),
        ("nameless", "Company", "alias", "Eddy"),
        *(("", "Person", "name", name) for name in "ab"),
    )
    assert rows(run("statement_conflicts", entity_statements=statements_df)) == [
        ("names", "Zed", 4, ["Amy", "zed"], ["Person"]),
        ("types", "Cy", 1, [], ["Person", "Person "]),
    ]


@pytest.fixture
def citations(spark):
    records = [
        ("e1", "a", datetime(2025, 3, 1)),
        ("e1", "a", datetime(2025, 1, 31, 23, 59)),
        ("e1", "B", datetime(2025, 2, 1)),
        ("e1", "c", None),
        *[("e2", "a", datetime(2025, 3, 9))] * 2,
        ("e2", "B", datetime(2025, 2, 2)),
        ("E2", "a", datetime(2025, 3, 9)),
        ("E2", None, datetime(2025, 1, 1)),
        *(("", dataset, datetime(2025, 1, 1)) for dataset in "ac"),
    ]
    columns = ("line_no", "entity_id", "dataset", "first_seen")
    return table(
        spark,
        "entity_statements",
        [dict(zip(columns, (i, *row))) for i, row in enumerate(records)],
    )


def test_report_dataset_overlap(run, citations):
    assert rows(run("report_dataset_overlap", entity_statements=citations)) == [
        ("B", "a", 2, 2, 3, 2 / 3),
        ("B", "c", 1, 2, 1, 1 / 2),
        ("a", "c", 1, 3, 1, 1 / 3),
    ]


def test_report_listing_trend(run, citations):
    assert rows(run("report_listing_trend", entity_statements=citations)) == [
        ("B", date(2025, 2, 1), 2, 2),
        ("a", date(2025, 1, 1), 1, 1),
        ("a", date(2025, 3, 1), 2, 3),
    ]


@pytest.fixture
def copies(spark):
    return loaded(
        spark,
        {"entity_id": "a", "topics": "pep; ;Pep"},
        {
            "entity_id": "a",
            "name": "Zed",
            "topics": "pep",
            "table_name": "other",
            "created_at": datetime(2024, 1, 1),
        },
        {"entity_id": "a", "name": "", "topics": "pep; ;Pep", "phone": "1"},
        {"entity_id": "b", "last_updated": "x", "list_number": 1},
        {"entity_id": "b", "last_updated": "y", "list_number": 2},
        *({"entity_id": "c", "table_name": name} for name in ("other", "watch_pep")),
        *({"table_name": name} for name in ("other", "watch_pep", "watch_pep")),
    )


def test_report_cross_listed(run, copies):
    assert rows(run("report_cross_listed", loaded_entities=copies)) == [
        ("a", "Zed", ["other", "watch_pep"], ["Pep", "pep"], 3, datetime(2024, 1, 1)),
        ("c", None, ["other", "watch_pep"], [], 2, LOADED_AT),
    ]


def test_audit_duplicate_keys(run, copies):
    assert rows(run("audit_duplicate_keys", loaded_entities=copies)) == [
        ("watch_pep", "a", 2, 1, 3, 2, ["name", "phone"]),
        ("watch_pep", "b", 2, 4, 5, 1, []),
    ]


def test_header_name_mapping(spark, run):
    header = ' ID,"uid",identifiers,*,*'
    csv_lines = ["1,1,x,y,z", "1,1,x,y,z", "2, ", ",3", '"broken']
    records_df = table(
        spark,
        "list_records",
        [(i, "u", header, line) for i, line in enumerate(csv_lines)],
    )
    assert [
        row[2:] for row in rows(run("header_name_mapping", list_records=records_df))
    ] == [
        (1, " ID", "entity_id", 3, 2),
        (2, "uid", "entity_id", 3, 0),
        (3, "identifiers", "identifiers", 2, 0),
        (4, "*", "", 2, 0),
        (5, "*", "", 2, 0),
    ]


def test_preview_lists(spark, run):
    csv_lines = [" ", '"broken', "Ann,Person", "Ann,Person", ","]
    records_df = table(
        spark,
        "list_records",
        [(i, "u", "name,schema", line) for i, line in enumerate(csv_lines)],
    )
    # Valid JSON lines are sparse in the first list: only every 50th line parses.
    json_lines = [("u", "{cut" if i % 50 else f'{{"id": {i}}}') for i in range(400)] + [
        ("v", "[]"),
        ("v", "{}"),
    ]
    json_lines_df = table(
        spark, "entity_lines", [(i, *line) for i, line in enumerate(json_lines)]
    )
    assert [
        row[:7]
        for row in rows(
            run("preview_lists", list_records=records_df, entity_lines=json_lines_df)
        )
    ] == [
        *(
            ("entity_lines", "u", i + 1, 50 * i, "N/A", str(50 * i), "N/A")
            for i in range(5)
        ),
        ("entity_lines", "v", 1, 401, "N/A", "N/A", "N/A"),
        ("list_records", "u", 1, 2, "Ann", "N/A", "Person"),
        ("list_records", "u", 2, 3, "Ann", "N/A", "Person"),
        ("list_records", "u", 3, 4, "N/A", "N/A", "N/A"),
    ]


def test_incremental_database_load_supports_scratch_folder_uri(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        storage, "scratch_folder", lambda _: f"file://{tmp_path}/scratch"
    )
    result_df = run(
        "load_database_incremental",
        loaded_entities=loaded(
            spark, {"object_key": 40, "entity_id": "old", "name": "Ann"}
        ),
        drop_rows=drop_rows(
            spark,
            listed(JUNE, "old", "Anne"),
            listed(JUNE, "new", "Bo"),
            listed(JUNE, None, "Cy"),
        ),
    )
    assert rows(result_df, "object_key", "entity_id", "name") == [
        (40, "old", "Ann"),
        (41, "new", "Bo"),
        (42, None, "Cy"),
    ]
