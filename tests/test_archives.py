"""Tests for decompressing, inspecting and decoding downloaded files. The corrupt files are synthetic."""

import bz2
import gzip
import io
import re
import zipfile
import zlib

import pytest

from tests import plain
from tests.support import read_csv_parts, rows, table, write
from watchlist_spark.operators import archives
from watchlist_spark.plans.extract import extract_downloads, unify_downloads
from watchlist_spark.sources.files import read_archives
from watchlist_spark.sources.tables import read_table

SAMPLE_CSV = b"id,name\n1,Ann\n"


def make_zip(**members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name.replace("_", "."), content)
    return buffer.getvalue()


EDGE_CASE_FILES = {
    "plain.txt": b'id,Name,note\r1,"A\r\nB",x\r\n\r\n""\n2,C',
    "upper.CSV.GZ": gzip.compress(SAMPLE_CSV) + gzip.compress(b"2,Bo\n"),
    "list.bz2": bz2.compress(SAMPLE_CSV),
    "tie.zip": make_zip(
        a_csv=b"name\nAl\n",
        b_CSV=SAMPLE_CSV,
        c_csv=b"id,name\n2,Bob\n",
        d_txt=SAMPLE_CSV * 9,
    ),
    "none.zip": make_zip(a_txt=SAMPLE_CSV),
    "cut.gz": gzip.compress(SAMPLE_CSV)[:-3],
    "cut.bz2": bz2.compress(SAMPLE_CSV)[:-3],
    "cut.zip": make_zip(a_csv=SAMPLE_CSV)[:-3],
    "mislabelled.gz": SAMPLE_CSV,
    "empty.zip": b"",
    "nothing.gz": gzip.compress(b""),
    "header.csv": b"id,name",
    "padded.csv": b"\0".join(bytes([byte]) for byte in "name\r\nRenée\r\n".encode()),
    "late_nul.csv": b"name\n" + b"x" * 100 + b"\0y\n",
    "latin.csv": b"name\nRen\xe9e\n\xff\n\xe2\x82",
    "malformed.csv": SAMPLE_CSV + b'2,"Bo"x\n',
    "unclosed.csv": SAMPLE_CSV + b'2,"Bo\n',
}


def extract_expected_payload(
    file_name: str, content: bytes
) -> tuple[str, str | None, bytes]:
    if not content:
        return "empty", None, b""
    extension = file_name.lower().rpartition(".")[2]
    try:
        if extension != "zip":
            return (
                "ok",
                None,
                {"gz": gzip.decompress, "bz2": bz2.decompress}.get(extension, bytes)(
                    content
                ),
            )
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = sorted(
            (m for m in archive.namelist() if m.lower().endswith(".csv")),
            key=lambda m: -len(archive.read(m)),
        )
        return (
            ("ok", members[0], archive.read(members[0]))
            if members
            else ("no_csv", None, b"")
        )
    except (OSError, EOFError, ValueError, zlib.error, zipfile.BadZipFile):
        return "corrupt", None, b""


def strip_nul_padding(payload: bytes) -> bytes:
    return payload.replace(b"\0", b"") if b"\0" in payload[:100] else payload


def detect_expected_encoding(payload: bytes) -> str:
    data = strip_nul_padding(payload)
    encodings = [
        "utf-8",
        *(
            ["cp1252", "iso-8859-1"]
            if re.search(rb"[\x80-\x9f]", data)
            else ["latin-1"]
        ),
    ]
    return next(
        encoding
        for encoding in encodings
        if data.decode(encoding, "ignore").encode(encoding) == data
    )


def parse_expected_entities(payload: bytes, encoding: str = "utf-8") -> list[tuple]:
    text = strip_nul_padding(payload).decode(encoding, "ignore")
    records = [""]
    for token in re.split("([\r\n])", text):
        if token in ("\r", "\n") and plain.scan_record(records[-1])[0] != "open":
            records.append("")
        else:
            records[-1] += token
    parsed = [plain.cells(record) for record in records if record]
    if None in parsed:
        return []
    indexed_fields = [
        (position, plain.fields(parsed[0], cells))
        for position, cells in enumerate(parsed[1:], 1)
    ]
    return [
        (
            position,
            fields.pop("name"),
            fields.pop("entity_id", None),
            sorted(map("=".join, fields.items())),
        )
        for position, fields in indexed_fields
        if "name" in fields
    ]


def make_archives_df(spark, files: dict[str, bytes]):
    return table(
        spark,
        "list_archives",
        [(-i, "list", *file) for i, file in enumerate(files.items(), 1)],
    )


@pytest.fixture(scope="module")
def files(spark, data_root):
    return read_table(spark, str(data_root / "sf0.1"), "list_archives").union(
        make_archives_df(spark, EDGE_CASE_FILES)
    )


def test_entities_match_reference_implementation(spark, files, tmp_path):
    expected = [
        (f.file_id, *e)
        for f in files.collect()
        for e in parse_expected_entities(
            extract_expected_payload(f.file_name, f.content)[2]
        )
    ]
    entities_df = extract_downloads(files, str(tmp_path / "unreadable"))
    assert rows(entities_df.drop("dataset")) == sorted(expected)

    unreadable_df = spark.read.parquet(str(tmp_path / "unreadable")).filter(
        "file_id < 0"
    )
    assert dict(rows(unreadable_df, "file_name", "reason")) == {
        **dict.fromkeys(["cut.gz", "cut.bz2", "cut.zip", "mislabelled.gz"], "corrupt"),
        **dict.fromkeys(["malformed.csv", "unclosed.csv"], "malformed"),
        "none.zip": "no_csv",
        "empty.zip": "empty",
    }


def test_detected_encodings_match_reference_implementation(files, tmp_path):
    payloads = {
        file.file_id: extract_expected_payload(file.file_name, file.content)[2]
        for file in files.collect()
    }
    expected = [
        (file_id, position, detect_expected_encoding(payload), *fields)
        for file_id, payload in payloads.items()
        for position, *fields in parse_expected_entities(
            payload, detect_expected_encoding(payload)
        )
    ]
    assert rows(unify_downloads(files, str(tmp_path / "out"))) == sorted(expected)


def test_downloads_with_different_encodings_merge_into_one_utf8_file(spark, tmp_path):
    contents = {
        "a.csv": "name,zone\nŁódź,z\n".encode(),
        "b.csv.gz": gzip.compress("id,name\n1,José\n".encode("latin-1")),
        "c.csv": "name\nŠárka\n".encode("cp1252"),
        "d.csv": b"name\nA\x8a\x81B\n",
        "e.gz": SAMPLE_CSV,
    }
    unify_downloads(make_archives_df(spark, contents), str(tmp_path / "out"))
    assert read_csv_parts(tmp_path / "out") == (
        ["name", "entity_id", "zone"],
        [
            ["A\x8a\x81B", "", ""],
            ["José", "1", ""],
            ["Łódź", "", "z"],
            ["Šárka", "", ""],
        ],
    )
    report_df = spark.read.parquet(str(tmp_path / "out.report"))
    assert rows(report_df, "file_name", "encoding", "entity_count", "reason") == [
        ("a.csv", "utf-8", 1, None),
        ("b.csv.gz", "latin-1", 1, None),
        ("c.csv", "cp1252", 1, None),
        ("d.csv", "iso-8859-1", 1, None),
        ("e.gz", None, 0, "corrupt"),
    ]
    unify_downloads(
        make_archives_df(spark, {"e.gz": SAMPLE_CSV}), str(tmp_path / "none")
    )
    assert not (tmp_path / "none").exists()


def test_inspection_matches_reference_implementation(files):
    expected = []
    for file in files.collect():
        status, member, payload = extract_expected_payload(file.file_name, file.content)
        counts = (
            len(payload),
            payload.count(0),
            len(
                re.findall("[\udc80-\udcff]", payload.decode(errors="surrogateescape"))
            ),
        )
        expected.append(
            (file.file_id, status, member, *(counts if status == "ok" else [None] * 3))
        )
    assert rows(archives.inspect_files(files).drop("packing")) == sorted(expected)


def test_text_round_trips_in_each_encoding(spark):
    texts = {
        "ascii": "name\r\nAnn",
        "utf-8": "Renée €5 Имя",
        "latin-1": "Renée Größe",
        "windows-1252": "Šimek “€5” Renée",
    }
    contents = {
        f"{encoding}.gz": gzip.compress(text.encode(encoding))
        for encoding, text in texts.items()
    }
    contents |= {"mixed": "Имя ".encode() + "Renée".encode("latin-1"), "bad.zip": b"x"}
    actual = rows(
        archives.decode_files(make_archives_df(spark, contents)), "encoding", "text"
    )
    assert dict(actual) == texts | {"mixed": "Имя Renée", None: None}


def test_long_text_is_decoded_in_chunks(spark):
    text = "é" * (archives.CHUNK_BYTES + 5)
    chunks = rows(
        archives.decode_files(
            make_archives_df(spark, {"long.gz": gzip.compress(b"x" + text.encode())})
        ),
        "part_no",
        "text",
    )
    assert [part_no for part_no, _ in chunks] == [1, 2]
    assert "".join(chunk for _, chunk in chunks) == "x" + text


def test_reads_downloads_from_directory(spark, tmp_path):
    write(tmp_path / "in/mayors/a b.zip", make_zip(a_csv=SAMPLE_CSV))
    write(tmp_path / "in/mayors/no bytes.csv", b"")
    entities_df = extract_downloads(
        read_archives(spark, str(tmp_path / "in")), str(tmp_path / "unreadable")
    )
    assert rows(entities_df, "dataset", "name") == [("mayors", "Ann")]
    assert rows(spark.read.parquet(str(tmp_path / "unreadable")), "reason") == [
        ("empty",)
    ]
