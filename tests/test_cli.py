"""End-to-end tests that chain CLI commands into typical workflows."""

import json

import pytest

from tests.support import assert_matches_sql, read_csv_parts, rows, write
from watchlist_spark.cli import main
from watchlist_spark.queries.screening_sql import SCREEN_NAMES_EXACT
from watchlist_spark.sinks.warehouse import Warehouse


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces @ with the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_nightly_jobs_then_reports_and_maintenance(spark, run, tmp_path, capsys):
    resources = [
        {
            "name": "targets.simple.csv",
            "url": "https://lists.example/mayors/targets.simple.csv",
        }
    ]
    write(
        tmp_path / "in/index.json",
        json.dumps({"datasets": [{"name": "mayors", "resources": resources}]}),
    )
    write(
        tmp_path / "in/mayors/targets.simple.csv",
        "id,name,country\n1,Ann Lee,xa\n2,Bo Ek,xb\n",
    )
    write(
        tmp_path / "categories.json",
        json.dumps([{"category": "pep", "datasets": ["mayors"]}]),
    )
    load_args = "--drop-root @/drops --categories @/categories.json --warehouse @/w"

    assert run(f"load-drop {load_args}") == 1
    assert (
        run("publish --source @/in --categories @/categories.json --drop-root @/drops")
        == 0
    )
    for command in (
        "load-drop",
        "backfill",
        "load-drop --mode upsert",
        "load-drop --mode append",
    ):
        assert run(f"{command} {load_args}") == 0
    assert run(f"nightly --source @/in {load_args}") == 0
    assert Warehouse(spark, str(tmp_path / "w")).row_count("watch_pep") == 4

    assert run("compact --warehouse @/w") == 0
    assert run("export --warehouse @/w --output @/export") == 0
    assert [
        record[1]
        for record in read_csv_parts(tmp_path / "export/table_name=watch_pep")[1]
    ] == ["Ann Lee", "Bo Ek"]
    capsys.readouterr()
    assert run("report search --pattern %LEE --warehouse @/w") == 0
    stdout = capsys.readouterr().out
    assert "Ann Lee" in stdout and "Bo Ek" not in stdout


def test_load_csv_fails_without_header(run, tmp_path):
    write(tmp_path / "empty.csv", "")
    assert run("load-csv @/empty.csv --warehouse @/w") == 1


def test_query_unpack_and_stream(spark, run, tmp_path, data_root):
    assert (
        run(
            f"query statement_entity_count --source {data_root}/sf0.001 --output @/totals"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "totals")).count() == 1

    write(tmp_path / "downloads/mayors/list.csv", "name\nAnn\n")
    assert run("unpack --source @/downloads --output @/entities") == 0
    assert rows(spark.read.parquet(str(tmp_path / "entities")), "name") == [("Ann",)]

    write(
        tmp_path / "landing/1.json",
        json.dumps({"line_no": 1, "entity_id": "e", "prop": "name", "value": "Ann"}),
    )
    assert (
        run(
            "stream statements --source @/landing --format json --checkpoint @/checkpoint --warehouse @/w"
        )
        == 0
    )
    assert rows(
        Warehouse(spark, str(tmp_path / "w")).read("current_entities"), "name"
    ) == [("Ann",)]


def test_adopt_and_screen(spark, run, tmp_path, data_root):
    assert (
        run(
            f"adopt --source {data_root}/sf0.001/loaded_entities.parquet --warehouse @/w"
        )
        == 0
    )
    requests_path = f"{data_root}/sf0.001/screening_requests.parquet"
    assert (
        run(f"screen exact --source {requests_path} --warehouse @/w --output @/hits")
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "hits")),
        SCREEN_NAMES_EXACT,
        data_root / "sf0.001",
    )
