"""Tests for reading text files as records, regardless of input split boundaries."""

import gzip
import random

import pytest

from tests import plain
from tests.support import rows, write
from watchlist_spark.session import session_settings
from watchlist_spark.sources.files import read_statements
from watchlist_spark.sources.text_files import read_csv_records, read_lines


def split_expected_records(text: str, separator: str) -> list[str]:
    """Split text into CSV records, joining lines only if they form a well-formed multiline record."""
    records, pending = [], []
    for line in text.removesuffix("\n").split("\n"):
        if (
            plain.scan_record(
                "\n".join([*pending, line]).removesuffix("\r"), separator
            )[0]
            == "broken"
        ):
            records, pending = records + pending, []
        pending.append(line)
        if (
            plain.scan_record("\n".join(pending).removesuffix("\r"), separator)[0]
            != "open"
        ):
            records, pending = [*records, "\n".join(pending)], []
    return [record.removesuffix("\r") for record in records + pending]


@pytest.mark.parametrize("block_bytes", [150, 1_000_000])
def test_records_are_independent_of_split_boundaries(spark, tmp_path, block_bytes):
    rng, expected = random.Random(7), []
    for name, separator in (("a b+c.csv", ","), ("b.csv", ";")):
        # Synthetic text with valid, unclosed and malformed quoting.
        tokens = [
            '"',
            '"',
            '""',
            separator,
            separator,
            "x",
            "é",
            "\n",
            "\n",
            "\r\n",
            f'{separator}"a\nb"{separator}',
        ]
        text = (
            f"h{separator}i\n"
            + "".join(rng.choices(tokens, k=900))
            + f'\n"x"x\n"{"long\n" * 99}"\n"never closed\nend\n'
        )
        write(tmp_path / name, text)
        expected += [
            (f"file:{tmp_path / name}", record)
            for record in split_expected_records(text, separator)
        ]

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        actual = rows(read_csv_records(spark, [str(tmp_path)], separator=None))
    assert [record[1:] for record in actual] == expected
    assert len({record[0] for record in actual}) == len(actual)


def test_read_lines_strips_bom_nuls_and_undecodable_bytes(spark, tmp_path):
    # The input is deliberately corrupted.
    path = write(tmp_path / "a.json", b'\xef\xbb\xbfo\0ne\r\n"caf\xe9\n\nlast')
    assert rows(read_lines(spark, [path]), "record_no", "raw_record") == [
        (1, "one"),
        (2, '"caf'),
        (3, ""),
        (4, "last"),
    ]
    assert ('"café',) in rows(read_lines(spark, [path], "iso-8859-1"), "raw_record")


def test_statement_files_are_read_in_order_and_by_column_name(spark, tmp_path):
    write(
        tmp_path / "1.csv",
        'id,entity_id,prop,schema,value\n9,e1,name,Person,"Ann\nLee"\n8,e1,alias\n',
    )
    write(
        tmp_path / "2.csv.gz",
        gzip.compress(
            b"value,prop,entity_id,first_seen\r\nBo,name,e2,2025-01-02T03:04:05\r\n"
        ),
    )
    actual = rows(
        read_statements(spark, [str(tmp_path)]),
        "line_no",
        "entity_id",
        "schema",
        "value",
        "string(first_seen)",
    )
    assert actual == [
        (2, "e1", "Person", "Ann\nLee", None),
        (4, "e1", None, None, None),
        (6, "e2", None, "Bo", "2025-01-02 03:04:05"),
    ]
