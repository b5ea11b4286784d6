"""Tests for the generic CSV loader, vote-based type inference and dialect detection."""

import pytest

from tests.support import rows, stored_shuffles, table, write
from watchlist_spark.functions.csv import Dialect
from watchlist_spark.model import data_columns
from watchlist_spark.operators import uploads
from watchlist_spark.operators.dialects import sniff_dialects
from watchlist_spark.operators.frames import METADATA_LIMIT_CONF, create_local_df
from watchlist_spark.operators.type_votes import infer_types_by_vote
from watchlist_spark.plans.from_files import load_csv_files
from watchlist_spark.plans.load_uploads import load_uploads
from watchlist_spark.session import session_settings
from watchlist_spark.sources.detected_csv import read_detected_csv
from watchlist_spark.storage import checkpoint


def records(spark, files: dict[str, list[str]]):
    lines = [(path, line) for path, content in files.items() for line in content]
    return table(
        spark, "upload_records", [(3 * i, *line) for i, line in enumerate(lines)]
    )


def make_uploads(spark, files: dict[str, list[str]]):
    return uploads.Uploads(records(spark, files))


def test_infers_types_by_vote(spark):
    cases = [
        ([None], "TEXT"),
        (["1", "-2", "007", "02147483647"], "INTEGER"),
        (["1", "-2147483648"], "BIGINT"),
        (["1.5", "2.0", "3"], "NUMERIC"),
        (["1e5", ".5", "1.", "2.", "+5"], "NUMERIC"),
        (["true", "no", "T"], "BOOLEAN"),
        (["1", "0"], "INTEGER"),
        (["true", "1"], "TEXT"),
        (["2024-01-01"], "TEXT"),
        (["5"] * 19 + ["1.5"], "INTEGER"),
        (["5"] * 18 + ["+5"], "TEXT"),
        (["5"] * 99 + ["abc"], "TEXT"),
    ]
    cells = create_local_df(
        spark,
        [(i, v) for i, (values, _) in enumerate(cases) for v in values],
        "no int, value string",
    )
    assert rows(infer_types_by_vote(cells, ["no"]), "no", "column_type") == [
        (i, expected) for i, (_, expected) in enumerate(cases)
    ]
    leading_zero_types = dict(
        rows(
            infer_types_by_vote(cells, ["no"], keep_leading_zeros=True),
            "no",
            "column_type",
        )
    )
    assert (leading_zero_types[1], leading_zero_types[6]) == ("TEXT", "INTEGER")


def test_sample_is_limited_to_500_values_or_2000_records(spark):
    dense = ["1"] * 500 + ["late"] * 1502
    sparse = ["n/a"] * 1999 + ["1", "late", "late"]
    body = map(",".join, zip(dense, sparse, strict=True))
    files = make_uploads(
        spark, {"a.csv": ["dense,sparse,unfilled", "", '"broken', *body]}
    )
    types = uploads.infer_sample_types(files)
    assert rows(types, "header_pos", "sample_count", "column_type") == [
        (1, 500, "INTEGER"),
        (2, 1, "INTEGER"),
        (3, 0, "TEXT"),
    ]
    assert rows(
        uploads.find_type_conflicts(files, types).groupBy("column_name").count()
    ) == [("dense", 1502), ("sparse", 2)]


def test_sampling_shuffles_records_instead_of_cells(spark):
    files = make_uploads(spark, {"a.csv": ["a,b,c,d,e", *["1,2,3,4,5"] * 100]})
    with stored_shuffles() as shuffles:
        types = checkpoint(uploads.infer_sample_types(files))
    assert shuffles == [101]
    assert rows(types, "column_name", "sample_count") == [
        (name, 100) for name in "abcde"
    ]


def test_only_very_wide_files_are_repartitioned_by_column(spark):
    wide_lines = [",".join(f"c{i}" for i in range(200)), *[",".join("1" * 200)] * 2]
    files = make_uploads(spark, {"narrow.csv": ["a,b", "x,y"], "wide.csv": wide_lines})
    with stored_shuffles() as shuffles:
        types = checkpoint(uploads.infer_sample_types(files))
    assert sorted(shuffles) == [2, 3, 600]
    assert rows(types.groupBy("path", "sample_count", "column_type").count()) == [
        ("narrow.csv", 1, "TEXT", 2),
        ("wide.csv", 2, "INTEGER", 200),
    ]


@pytest.mark.parametrize("sample", [10, uploads.SAMPLE_RECORDS])
def test_infers_types_for_irregular_files_with_duplicate_record_numbers(spark, sample):
    files = {
        "ragged.csv": ["id,id,note", None, "", "1", ",", "2,2.5, ,beyond"],
        "twin.csv": ["id", "yes"],
        "bare.csv": ["id"],
        "headless.csv": ["", "1"],
    }
    lines = [
        (record_no, path, line)
        for path, content in files.items()
        for record_no, line in enumerate(content)
    ]
    raw_records = table(
        spark, "upload_records", [*lines, (1, "twin.csv", "yes"), (0, None, "id")]
    )
    assert rows(uploads.infer_sample_types(uploads.Uploads(raw_records), sample)) == [
        ("bare.csv", 1, "id", 0, "TEXT"),
        ("ragged.csv", 1, "id", 2, "INTEGER"),
        ("ragged.csv", 2, "id_2", 1, "NUMERIC"),
        ("ragged.csv", 3, "note", 0, "TEXT"),
        ("twin.csv", 1, "id", 2, "BOOLEAN"),
    ]


def test_loads_files_into_typed_tables(warehouse, tmp_path):
    write(
        tmp_path / "in/a/Fines 2025.csv",
        'ID;Fine;Paid;created_at\n1;2.5;yes;x\n2;"broken"x\n' + "3;4.0;no;\n" * 20,
    )
    write(
        tmp_path / "in/b/fines-2025.txt",
        'Note\tid\n"two\nlines"\t9007199254740993\nunfit\t1.5\n',
    )
    write(tmp_path / "in/empty.csv", "")
    write(tmp_path / "in/headless.csv", "\n1,2\n")
    result = load_csv_files([str(tmp_path / "in")], warehouse, "replace")

    assert [(t.table_name, t.inserted_count, t.error_count) for t in result.tables] == [
        ("fines_2025", 22, 2)
    ]
    assert rows(result.files.filter("status = 'refused'"), "table_name") == [
        ("empty",),
        ("headless",),
    ]
    columns = {
        "id": "bigint",
        "fine": "double",
        "paid": "boolean",
        "created_at_": "string",
        "note": "string",
    }
    assert list(data_columns(warehouse.layout("fines_2025")).items()) == list(
        columns.items()
    )
    assert rows(warehouse.read("fines_2025").select(*columns).distinct()) == [
        (1, 2.5, True, "x", None),
        (3, 4.0, False, None, None),
        (2**53 + 1, None, None, None, "two\nlines"),
    ]
    assert rows(warehouse.quarantine(), "reason", "raw") == [
        ("malformed", '2;"broken"x'),
        ("unfit", "unfit\t1.5"),
    ]


def test_subsequent_loads_use_existing_table_schema(spark, warehouse):
    load_uploads(
        make_uploads(spark, {"t.csv": ["name,uid", "Ann,7"]}), warehouse, "append"
    )
    file_versions = {
        "1/t.csv": ["uid,extra", "007,x", "+7,x", "8,x", "8,y", "null,x", "z,x"],
        "2/T.csv": ["UID", "8", "9"],
    }
    result = load_uploads(make_uploads(spark, file_versions), warehouse, "incremental")

    assert rows(result.files.drop("table_name")) == [
        ("1/t.csv", "uid", 3, 2, 1, 1, ["extra"], ["name"], "loaded"),
        ("2/T.csv", "uid", 1, 1, 0, 0, [], ["name"], "loaded"),
    ]
    assert [uid for _, uid in rows(warehouse.read("t"), "object_key", "uid")] == [
        7,
        8,
        8,
        None,
        9,
    ]


def test_key_defaults_to_first_column_with_warning_and_name_collisions_keep_last_value(
    spark, warehouse, caplog
):
    load_uploads(
        make_uploads(
            spark, {"1/t.csv": ["a,a,a_2", "k,lost,kept"], "2/t.csv": ["a", "k", "K"]}
        ),
        warehouse,
        "incremental",
    )
    assert rows(warehouse.read("t"), "a", "a_2") == [("K", None), ("k", "kept")]
    assert "first column, a, serves as key" in caplog.text


def test_loads_each_file_with_its_detected_dialect(warehouse, tmp_path, caplog):
    files = {
        "spaced": 'id, name, country\n1, "Lee, Ann", xa\n',
        "single": "id,name,country\r\n1,'O''Neil,\r\n\"Al\"',xa\r\n",
        "escaped": 'id;name;country\n1;"say \\"hi\\"; C:\\\\";xa\n',
        "returns": 'id|name|country\r1|"two\rlines"|xa\r',
        "late": "id,name,country\n" + "0,,xa\n" * 2000 + "1,'Lee, Ann',xa\n",
        "windows": "id,name,country\n1,José €,xa\n",
        "bare": "id\n0\n",
    }
    for name, content in files.items():
        write(tmp_path / f"in/{name}/list.csv", content.encode("cp1252"))
    result = load_csv_files([str(tmp_path / "in")], warehouse, "replace", "cp1252")

    loaded_df = warehouse.read(
        "list",
        {"_source": "string", "id": "int", "name": "string", "country": "string"},
    )
    assert dict(
        rows(
            loaded_df.filter("id = 1 AND country = 'xa'"),
            "split_part(_source, '/', -2)",
            "name",
        )
    ) == {
        "spaced": "Lee, Ann",
        "single": 'O\'Neil,\r\n"Al"',
        "escaped": 'say "hi"; C:\\',
        "returns": "two\rlines",
        "late": "Lee, Ann",
        "windows": "José €",
    }
    assert rows(
        result.files,
        "split_part(path, '/', -2)",
        "dialect",
        "line_end",
        "is_fallback",
        "error_count",
    ) == [
        ("bare", ",", "\n", True, 0),
        ("escaped", ";\\", "\n", False, 0),
        ("late", ",'", "\n", False, 0),
        ("returns", "|", "\r", False, 0),
        ("single", ",'", "\r\n", False, 0),
        ("spaced", ", ", "\n", False, 0),
        ("windows", ",", "\n", False, 0),
    ]
    assert "found no dialect in 1 files" in caplog.text


def test_leading_and_trailing_apostrophes_are_not_detected_as_quotes(spark, tmp_path):
    names = "1,'t Hart\n2,Bo\n3,James'\n"
    filler = "0,Ann\n" * 2000
    files = {
        "early": names,
        "late": filler + names,
        "nickname": filler + "4,'Al'\n" + '5,"Lee, Ann"\n' * 5,
    }
    for name, content in files.items():
        write(tmp_path / f"{name}.csv", f"id,name\n{content}")
    assert read_detected_csv(spark, [str(tmp_path)]).dialects == [Dialect()]


def test_part_files_in_a_directory_load_as_one_file(warehouse, tmp_path):
    write(tmp_path / "in/whole.csv", "id,dataset\n1,a\n1,b\n")
    for part_no, dataset in enumerate("ab"):
        write(
            tmp_path / f"in/parts.csv/part-0000{part_no}.csv",
            f"id,dataset\n1,{dataset}\n",
        )
    load_csv_files([str(tmp_path / "in")], warehouse, "incremental")
    assert (
        rows(warehouse.read("parts"), "dataset")
        == rows(warehouse.read("whole"), "dataset")
        == [("a",), ("b",)]
    )


@pytest.mark.parametrize(
    ("mode", "limit"),
    [("replace", 9), ("append", 9), ("incremental", 9), ("replace", 3)],
)
def test_keys_are_unique_across_tables_regardless_of_grouping(
    spark, warehouse, mode, limit
):
    files = make_uploads(
        spark, {f"{name}.csv": ["id,name", f"1,{name}"] for name in "abc"}
    )
    with session_settings(spark, {METADATA_LIMIT_CONF: limit}):
        result = load_uploads(files, warehouse, mode)
    assert rows(result.files, "table_name", "inserted_count") == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]
    assert rows(
        warehouse.stacked("abc"),
        "count(DISTINCT object_key)",
        "count_if(name = table_name)",
    ) == [(3, 3)]


def test_tables_with_the_same_schema_are_written_by_one_job(spark, warehouse):
    files = {
        f"day{day}.csv": ["id,name", *(f"{row},Day {day}" for row in range(day))]
        for day in (1, 2, 3)
    }
    result = load_uploads(
        make_uploads(spark, files | {"other.csv": ["id,name", "x,Bo"]}),
        warehouse,
        "replace",
    )
    assert [t.inserted_count for t in result.tables] == [1, 2, 3, 1]
    assert rows(warehouse.read("day2"), "id", "name") == [(0, "Day 2"), (1, "Day 2")]
    assert rows(warehouse.read("other"), "id", "name") == [("x", "Bo")]
    output_dirs = [
        segment.path.partition("/_part=")[0]
        for name in warehouse.tables
        for segment in warehouse.segments(name)
    ]
    assert output_dirs[0] == output_dirs[1] == output_dirs[2] != output_dirs[3]


def test_type_widening_preserves_existing_row_keys(spark, warehouse):
    def load_and_get_types(files: dict[str, list[str]]) -> list[tuple]:
        types = load_uploads(
            make_uploads(spark, files), warehouse, "incremental", infer_types=True
        ).votes
        return rows(
            types.filter("column_name != 'id'"),
            "path",
            "column_name",
            "previous_type",
            "column_type",
        )

    assert load_and_get_types(
        {"1/t.csv": ["id,fine,code,paid", "1,2,1234567890123456,yes"]}
    ) == [
        ("1/t.csv", "code", None, "BIGINT"),
        ("1/t.csv", "fine", None, "INTEGER"),
        ("1/t.csv", "paid", None, "BOOLEAN"),
    ]
    ((first_key,),) = rows(warehouse.read("t"), "object_key")
    assert load_and_get_types(
        {
            "2/t.csv": ["id,fine", "1,3000000000"],
            "3/t.csv": ["id,fine,code,paid,extra", "2,2.5,0.5,?,x"],
        }
    ) == [
        ("2/t.csv", "code", "BIGINT", "BIGINT"),
        ("2/t.csv", "fine", "INTEGER", "BIGINT"),
        ("2/t.csv", "paid", "BOOLEAN", "BOOLEAN"),
        ("3/t.csv", "code", "BIGINT", "TEXT"),
        ("3/t.csv", "fine", "BIGINT", "NUMERIC"),
        ("3/t.csv", "paid", "BOOLEAN", "BOOLEAN"),
    ]
    assert rows(
        warehouse.read("t"), "id", f"object_key = {first_key}", "fine", "code", "paid"
    ) == [
        (1, True, 2.0, "1234567890123456", True),
        (2, False, 2.5, "0.5", False),
    ]
    assert warehouse.quarantine().isEmpty()


def test_detects_csv_dialects(spark):
    files = {
        "plain": ["name", "O'Neil"],
        "commas inside": ["name, full;score", '"Lee, Ann";1', "Bo;2,5", "Cy;3"],
        "doubled": ["a|b", '"say ""hi"""|"C:\\"'],
        "escaped": ["a\tb", '"say \\"hi\\""\t2'],
        "single": ["'a','b'", "'x,y','it''s'"],
        "spaced": ["a, b", '1, "x,y"'],
        "changes late": ["a;b", *["1;2"] * 2047, *["'x';'y'"] * 50],
    }
    dialects = sniff_dialects(records(spark, files))
    columns = (
        "path",
        "separator",
        "quote_char",
        "double_quote",
        "escape_char",
        "skip_initial_space",
        "column_count",
        "agreement",
    )
    assert rows(dialects, *columns) == [
        ("changes late", ";", '"', True, None, False, 2, 1.0),
        ("commas inside", ";", '"', True, None, False, 2, 1.0),
        ("doubled", "|", '"', True, None, False, 2, 1.0),
        ("escaped", "\t", '"', False, "\\", False, 2, 1.0),
        ("plain", ",", '"', True, None, False, 1, 1.0),
        ("single", ",", "'", True, None, False, 2, 1.0),
        ("spaced", ",", '"', True, None, True, 2, 1.0),
    ]
