"""Tests for file extraction and the nightly fetch job."""

import gzip
import json
import random
from datetime import date

import pytest

from tests import plain
from tests.support import read_csv_parts, rows, statements, table, write
from watchlist_spark.model import CORE_COLUMNS
from watchlist_spark.operators import statement_reports
from watchlist_spark.operators.catalog import select_datasets, with_resource
from watchlist_spark.operators.records import parse_csv
from watchlist_spark.operators.statements import consolidate
from watchlist_spark.plans.extract import extract_statements
from watchlist_spark.plans.from_files import Publisher, extract, publish
from watchlist_spark.plans.refresh import ConsolidatedTable, filter_changed_entities
from watchlist_spark.sources.catalog import read_catalog
from watchlist_spark.sources.tables import read_table

SAMPLE_STATEMENTS = (
    ("e1", "Person", "alias", " Zed "),
    ("e1", "Person", "name", "Ann"),
    ("e1", "Company", "name", "Anna"),
    ("e1", "Person", "weakAlias", "Amy"),
    ("e1", "Company", "previousName", "Zed"),
    ("e1", "Person", "unknown", "q"),
    ("e2", "Company", "country", "xa"),
    ("", "Person", "name", "Nobody"),
    (None, "Person", "name", "Nobody"),
    ("e3", "Vessel", "topics", ""),
    ("e3", "Company", "name", "\u3000"),
    ("e3", "Company", "name", "Ship"),
    ("E3 ", None, "name", "N/A"),
)


def entry(name: str, *files: str, targets: int = 1, **overrides) -> dict:
    resources = [
        {"name": file.rpartition("/")[2], "url": f"https://lists.example/{name}/{file}"}
        for file in files
    ]
    counts = {"entity_count": 5, "target_count": targets}
    return {
        "name": name,
        "title": name.title(),
        "type": "source",
        **counts,
        "resources": resources,
    } | overrides


@pytest.fixture(scope="module")
def publisher(spark, tmp_path_factory):
    """Create a synthetic mirror with valid, partially malformed, compressed, corrupt and missing lists."""
    root = tmp_path_factory.mktemp("mirror")
    catalog = [
        entry(
            "wide",
            "entities.ftm.json",
            "targets.simple.csv",
            targets=9,
            updated_at="2025-06-01",
        ),
        entry("nested", "entities.ftm.json", targets=8),
        *(
            entry(name, "targets.simple.csv")
            for name in ("packed", "damaged", "missing")
        ),
    ]
    write(root / "index.json", json.dumps({"datasets": catalog}))
    write(
        root / "wide/targets.simple.csv",
        'UID,Name,Zone,Note\n1,"Lee,\nAnn",z,\n2,"Bo"x\n3,,z\n4,Cy,z,hi\n',
    )
    write(
        root / "nested/entities.ftm.json",
        '{"id":"5","schema":"Vessel","properties":{"name":["Di"],"flag":"xa"}}\n{bad\n\n',
    )
    write(
        root / "packed/targets.simple.csv.gz", gzip.compress(b"name,dataset\nEd,own\n")
    )
    write(root / "damaged/targets.simple.csv.gz", gzip.compress(b"name\nFay\n")[:-6])
    write(
        root / "statements.csv",
        "entity_id,schema,prop,value\ne1,Person,name,Zoe\ne1,Person,name,Ann\n",
    )
    return Publisher(spark, str(root))


def test_consolidates_statements_into_entities(spark):
    assert rows(
        consolidate(statements(spark, *SAMPLE_STATEMENTS)),
        "entity_id",
        "entity_type",
        "name",
        "alias",
        "topics",
    ) == [
        ("E3 ", "", "N/A", "", ""),
        ("e1", "Person", "Ann", "Amy; Zed", ""),
        ("e3", "Vessel", "Ship", "", ""),
    ]


def test_out_of_order_merge_matches_full_rebuild_and_is_idempotent(spark, warehouse):
    statements_df = statements(spark, *SAMPLE_STATEMENTS)
    consolidated_table = ConsolidatedTable(warehouse)
    late_df = statements_df.filter("line_no IN (1, 2, 12)")
    consolidated_table.merge(statements_df.exceptAll(late_df))
    changes_df = filter_changed_entities(consolidated_table.merge(late_df), ["alias"])
    assert rows(changes_df) == [
        ("e1", "changed", "Ann", "Amy; Zed"),
        ("e3", "added", "Ship", ""),
    ]
    assert consolidated_table.merge(late_df).isEmpty()
    assert rows(
        consolidated_table.entities().drop("first_line", "statement_count")
    ) == rows(consolidate(statements_df))


def test_no_file_is_written_without_entities(spark, publisher, tmp_path):
    output = tmp_path / "entities.csv"
    assert (
        extract_statements(
            statements(spark, ("e2", "Company", "country", "xa")), str(output)
        ).path
        is None
    )
    assert extract(publisher, "specific", str(output), "missing, unknown").path is None
    assert not output.exists()


def test_consolidated_mode_reads_statement_files_in_order(publisher, tmp_path):
    result = extract(publisher, "consolidated", str(tmp_path / "out"))
    header, records = read_csv_parts(result.path)
    assert (tuple(header[:6]), records[0][3:6]) == (
        CORE_COLUMNS,
        ["Zoe", "e1", "Person"],
    )
    assert (result.entity_count, result.commonest_types) == (1, {"Person": 1})


def test_extract_unions_lists_by_column_name_and_isolates_failures(
    spark, publisher, tmp_path, caplog
):
    result = extract(publisher, "all", str(tmp_path / "out"), single_file=True)
    assert (tmp_path / "out").is_file()
    assert read_csv_parts(result.path) == (
        [*CORE_COLUMNS, "last_updated", "zone", "note", "flag"],
        [
            ["watchlist", "nested", "Nested", "Di", "5", "Vessel", "", "", "", "xa"],
            ["watchlist", "own", "Packed", "Ed", "", "", "", "", "", ""],
            ["watchlist", "wide", "Wide", "Cy", "4", "", "2025-06-01", "z", "hi", ""],
            [
                "watchlist",
                "wide",
                "Wide",
                "Lee,\nAnn",
                "1",
                "",
                "2025-06-01",
                "z",
                "",
                "",
            ],
        ],
    )
    assert (result.entity_count, result.dataset_count, result.commonest_types) == (
        4,
        5,
        {"Unknown": 3, "Vessel": 1},
    )
    assert rows(spark.read.parquet(f"{result.path}.quarantine"), "raw") == [
        ('2,"Bo"x',),
        ("{bad",),
    ]
    assert "damaged/targets.simple.csv: corrupt" in caplog.text
    assert "missing/targets.simple.csv: missing" in caplog.text


@pytest.mark.parametrize(
    ("mode", "names"), [("some", "wide"), ("specific", None), ("specific", " , ")]
)
def test_extract_rejects_invalid_arguments(publisher, tmp_path, mode, names):
    with pytest.raises(ValueError, match="mode"):
        extract(publisher, mode, str(tmp_path / "out"), names)


def test_catalog_selection(spark, tmp_path):
    entries = [
        entry(
            "tied_first",
            "old/targets.simple.csv",
            "entities.ftm.json",
            "new/targets.simple.csv",
        ),
        entry("tied_second", "names.txt"),
        entry("largest", "entities.ftm.json", targets=7),
        entry("too_big", entity_count=100_000),
        entry("collection", type="collection"),
        entry("no_targets", targets=0),
    ]
    catalog_df = read_catalog(
        spark, write(tmp_path / "index.json", json.dumps({"datasets": entries}))
    )
    selected = (
        with_resource(select_datasets(catalog_df, "all"))
        .select("resource_format", "url")
        .collect()
    )
    assert selected == [
        ("json", "https://lists.example/largest/entities.ftm.json"),
        ("csv", "https://lists.example/tied_first/new/targets.simple.csv"),
        ("none", None),
    ]
    assert rows(select_datasets(catalog_df, "all", max_datasets=1), "name") == [
        ("largest",)
    ]
    assert rows(
        select_datasets(catalog_df, "specific", ["no_targets", "too_big"], 1), "name"
    ) == [("too_big",)]
    assert read_catalog(
        spark, write(tmp_path / "bare.json", '{"version": 1}')
    ).isEmpty()


def test_publish_overwrites_only_target_date(spark, publisher, tmp_path):
    category_configs = [
        ("main", ["wide", "nested", "wide"], "main.csv", "t"),
        ("dead", ["missing"], "dead.csv", "t"),
        ("astray", ["wide"], "../astray.csv", "t"),
    ]
    categories_df = table(spark, "list_categories", category_configs)
    previous_drop_path = write(tmp_path / "20250629/main.csv", "name\nOld\n")
    write(tmp_path / "20250630/main.csv/part-stale", "name\nStale\n")

    files = publish(
        publisher,
        categories_df,
        str(tmp_path),
        date(2025, 6, 30),
        ["main", "dead", "astray", "packed"],
    )
    assert [
        (file.category, file.status, file.file_path, file.entity_count)
        for file in files
    ] == [
        ("astray", "failed", None, 0),
        ("dead", "failed", None, 0),
        ("main", "success", "20250630/main.csv", 3),
        ("packed", "success", "20250630/packed_entities.csv", 1),
    ]
    assert len(read_csv_parts(tmp_path / "20250630/main.csv")[1]) == 3
    assert read_csv_parts(tmp_path / "20250630/packed_entities.csv")[0] == [
        *CORE_COLUMNS[:4],
        "last_updated",
    ]
    assert spark.read.text(previous_drop_path).count() == 2


@pytest.mark.parametrize(
    ("encoding", "name"), [("iso-8859-1", "José"), ("cp1252", "Šárka")]
)
def test_uncompressed_and_compressed_lists_use_configured_encoding(
    spark, tmp_path, encoding, name
):
    write(
        tmp_path / "index.json",
        json.dumps(
            {"datasets": [entry(dataset, "targets.simple.csv") for dataset in "ab"]}
        ),
    )
    write(tmp_path / "a/targets.simple.csv", f"name\n{name}\n".encode(encoding))
    write(
        tmp_path / "b/targets.simple.csv.gz",
        gzip.compress(f"name\n{name}\n".encode(encoding)),
    )
    result = extract(
        Publisher(spark, str(tmp_path), encoding), "all", str(tmp_path / "out")
    )
    assert rows(result.entities, "fields['name']") == [(name,), (name,)]


def test_malformed_statement_is_counted_and_quarantined(spark, tmp_path):
    write(
        tmp_path / "statements.csv",
        'entity_id,prop,value\ne1,name,"Ann"x\ne2,name,Bo\n',
    )
    result = extract(
        Publisher(spark, str(tmp_path)), "consolidated", str(tmp_path / "out")
    )
    assert (result.entity_count, result.malformed_count) == (1, 1)
    assert rows(
        spark.read.parquet(str(tmp_path / "out.quarantine")), "record_no", "raw"
    ) == [(2, 'e1,name,"Ann"x')]


def test_parse_csv_matches_reference_implementation_on_random_records(spark):
    rng = random.Random(3)
    sample_columns = [
        "id",
        "UID",
        " Name",
        "name",
        '"a,b"',
        "***",
        "",
        '"broken',
        "birthDate",
    ]
    sample_values = [
        "",
        " ",
        "x",
        "\u00a0y ",
        '"p,q"',
        '" "',
        '"a""b"',
        'c"d',
        '"broken',
        "N/A",
    ]
    raw_records = [
        (
            record_no,
            "url",
            ",".join(rng.choices(sample_columns, k=rng.randint(1, 5))),
            ",".join(rng.choices(sample_values, k=rng.randint(1, 6))),
        )
        for record_no in range(2000)
    ]
    actual = dict(
        parse_csv(table(spark, "list_records", raw_records))
        .selectExpr("record_no", "map_entries(fields)")
        .collect()
    )
    for record_no, _, header, record in raw_records:
        names = plain.cells(header)
        cells = plain.cells(record)
        assert actual[record_no] == (
            names and cells and list(plain.fields(names, cells).items())
        ), (header, record)


def test_cardinality_estimates_are_within_five_percent(spark, data_root):
    statements_df = read_table(spark, str(data_root / "sf0.1"), "entity_statements")
    values_by_group = {}
    for row in (
        statements_df.filter("entity_id != ''")
        .select("dataset", "entity_id", "prop", "value")
        .toArrow()
        .to_pylist()
    ):
        for key in (
            ("total", ""),
            ("dataset", "unknown" if row["dataset"] is None else row["dataset"]),
        ):
            ids, names = values_by_group.setdefault(key, ([], set()))
            ids.append(row["entity_id"])
            names.update(
                {(row["value"] or "").strip()} - {""} if row["prop"] == "name" else ()
            )

    estimates = statement_reports.estimate_cardinalities(statements_df).collect()
    assert {row[:2] for row in estimates} == values_by_group.keys()
    for row in estimates:
        ids, names = values_by_group[row[:2]]
        assert row.statement_count == len(ids)
        assert row[3:] == pytest.approx((len(set(ids)), len(names)), rel=0.05, abs=2)
    assert rows(
        statement_reports.estimate_cardinalities(statements_df.filter("false"))
    ) == [("total", "", 0, 0, 0)]
