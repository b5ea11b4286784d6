"""Read plain or compressed downloads, given as rows of ``file_id``, ``dataset``, ``file_name``, ``content``.

Spark has no decompression functions, so each task decompresses its own files in Python. Payloads are
streamed rather than fully loaded into memory. Record-level processing is left to Spark downstream.
"""

import bz2
import codecs
import csv
import gzip
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from watchlist_spark.operators.frames import ensure_parallelism
from watchlist_spark.operators.records import (
    filter_entities,
    field_columns,
    other_fields,
    parse_csv,
)
from watchlist_spark.storage import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPRESSION_FORMATS = {".gz": "gzip", ".bz2": "bzip2", ".zip": "zip"}

# If a NUL occurs within this many leading bytes, all NULs are treated as padding and stripped.
NUL_PROBE_BYTES = 100

CHUNK_BYTES = 8 * 1024 * 1024
BATCH_ROWS = 10_000

# Exceptions the decompressors raise on corrupt, encrypted or mislabelled content.
_CORRUPT_FILE_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
)

_CONTROL_BYTES = frozenset(range(0x80, 0xA0))

# "surrogateescape" decodes an invalid byte b as U+DC00 + b. This table maps those surrogates to
# Windows-1252 characters, falling back to Latin-1 for the five unassigned bytes.
_SURROGATE_TO_CP1252 = {
    0xDC00 + byte: bytes([byte]).decode("cp1252", "ignore") or chr(byte)
    for byte in range(0x80, 0x100)
}


class UnreadableFileError(Exception):
    """Raised when no records can be read from a downloaded file. The argument is the reason."""


def inspect_files(archives: DataFrame) -> DataFrame:
    """Report each file's compression format, read status, payload size, and NUL and invalid UTF-8 byte counts."""
    counts_ddl = "payload_bytes bigint, nul_bytes bigint, invalid_bytes bigint"
    return _flat_map_files(
        archives,
        _inspect,
        f"file_id bigint, packing string, status string, member string, {counts_ddl}",
    )


def decode_files(archives: DataFrame) -> DataFrame:
    """Detect each file's character encoding and decode its text without dropping characters.

    The encoding is ``ascii``, ``utf-8``, ``latin-1``, ``windows-1252`` (the file has bytes that are
    control codes in Latin-1), or ``mixed``: UTF-8 with invalid bytes, which are decoded as Windows-1252.
    ``recovered_chars`` counts the characters that UTF-8 decoding would have dropped. A payload of more than
    ``CHUNK_BYTES`` characters is split across multiple rows, numbered by ``part_no``.
    """
    text_ddl = "encoding string, recovered_chars bigint, text string"
    return _flat_map_files(
        archives,
        _decode,
        f"file_id bigint, part_no int, file_name string, status string, {text_ddl}",
    )


def unpack_records(
    archives: DataFrame, encoding: str | None = "utf-8"
) -> tuple[DataFrame, DataFrame]:
    """Return the raw CSV records of readable files, and a status row per file with a ``reason`` if it is unreadable.

    Bytes that are invalid in ``encoding`` are dropped. If it is None, each file uses the first encoding valid for
    its entire payload: utf-8, latin-1 (no control codes), cp1252 (no unassigned bytes) or iso-8859-1.

    Records have ``encoding``, ``record_pos``, ``raw_header`` and ``raw_record``. They are materialized in a scratch
    table, so each file is extracted once and a large file's records can then be read in parallel.
    """
    file_ddl = "file_id bigint, dataset string, file_name string, encoding string, reason string"
    record_ddl = "record_pos bigint, raw_header string, raw_record string"
    unpacked = materialize(
        _flat_map_files(
            archives, partial(_unpack, encoding), f"{file_ddl}, {record_ddl}"
        )
    )
    records = unpacked.where("record_pos IS NOT NULL").drop("reason")
    return records, unpacked.where("record_pos IS NULL").select(
        DataType.fromDDL(file_ddl).names
    )


def parse_archive_entities(records: DataFrame) -> DataFrame:
    """Parse records from ``unpack_records`` into fields, keeping those that have a name."""
    return filter_entities(parse_csv(records)).select(
        "file_id", "record_pos", "dataset", "encoding", "fields"
    )


def to_field_list(entities: DataFrame, *extra_columns: str) -> DataFrame:
    """Project ``parse_archive_entities`` output to name and id columns plus a list of the remaining fields."""
    top_level_fields = ("name", "entity_id")
    return entities.selectExpr(
        "file_id",
        "record_pos",
        *extra_columns,
        *field_columns(*top_level_fields),
        other_fields(*top_level_fields),
    )


def _flat_map_files(
    archives: DataFrame,
    process_file: Callable[[str, bytes], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``process_file`` to each file's name and content, emitting the resulting rows in small batches."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_chars = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                for row in process_file(file["file_name"], file.pop("content")):
                    buffered_rows.append(file | row)
                    buffered_chars += len(
                        row.get("text") or row.get("raw_record") or ""
                    )
                    if (
                        buffered_chars >= CHUNK_BYTES
                        or len(buffered_rows) >= BATCH_ROWS
                    ):
                        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                        buffered_rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    files = archives.select("file_id", "dataset", "file_name", "content")
    return ensure_parallelism(files, "file_id").mapInArrow(
        process_partition, spark_schema
    )


def _detect_compression(file_name: str) -> str:
    return next(
        (
            compression
            for ext, compression in COMPRESSION_FORMATS.items()
            if file_name.lower().endswith(ext)
        ),
        "plain",
    )


def _open_payload(file_name: str, content: bytes) -> tuple[str | None, BinaryIO]:
    """Return the name of the largest CSV member (None for non-zip files) and the decompressed payload stream."""
    if not content:
        raise UnreadableFileError("empty")
    compression = _detect_compression(file_name)
    raw_stream = io.BytesIO(content)
    if compression == "plain":
        return None, raw_stream
    if compression != "zip":
        return None, (
            gzip.open(raw_stream) if compression == "gzip" else bz2.open(raw_stream)
        )
    archive = zipfile.ZipFile(raw_stream)
    members = [
        member
        for member in archive.infolist()
        if member.filename.lower().endswith(".csv")
    ]
    if not members:
        raise UnreadableFileError("no_csv")
    largest = max(members, key=lambda member: member.file_size)
    return largest.filename, archive.open(largest)


def _profile_payload(file_name: str, content: bytes) -> dict:
    """Return a file's status and, if it is readable, byte statistics for its payload."""
    payload_bytes = nul_bytes = valid_bytes = valid_chars = control_bytes = 0
    decoder = codecs.getincrementaldecoder("utf-8")("ignore")
    try:
        member, payload = _open_payload(file_name, content)
        for chunk in iter(partial(payload.read, CHUNK_BYTES), b""):
            text = decoder.decode(chunk)
            payload_bytes += len(chunk)
            nul_bytes += chunk.count(0)
            valid_bytes += len(text.encode())
            valid_chars += len(text)
            control_bytes += len(chunk) - len(
                chunk.translate(None, bytes(_CONTROL_BYTES))
            )
    except UnreadableFileError as exc:
        return {"status": str(exc)}
    except _CORRUPT_FILE_ERRORS:
        return {"status": "corrupt"}
    return {
        "status": "ok",
        "member": member,
        "payload_bytes": payload_bytes,
        "nul_bytes": nul_bytes,
        "invalid_bytes": payload_bytes - valid_bytes,
        "has_multibyte": valid_bytes > valid_chars,
        "has_control_bytes": control_bytes > 0,
    }


def _inspect(file_name: str, content: bytes) -> Iterator[dict]:
    yield {"packing": _detect_compression(file_name)} | _profile_payload(
        file_name, content
    )


def _decode(file_name: str, content: bytes) -> Iterator[dict]:
    profile = _profile_payload(file_name, content)
    if profile["status"] != "ok":
        yield profile | {"part_no": 1}
        return
    if profile["has_multibyte"]:
        encoding = "mixed" if profile["invalid_bytes"] else "utf-8"
    elif profile["invalid_bytes"]:
        encoding = "windows-1252" if profile["has_control_bytes"] else "latin-1"
    else:
        encoding = "ascii"
    profile |= {"encoding": encoding, "recovered_chars": profile["invalid_bytes"]}
    stream = io.TextIOWrapper(
        _open_payload(file_name, content)[1], "utf-8-sig", "surrogateescape", newline=""
    )
    part_no = 1
    while (text := stream.read(CHUNK_BYTES)) or part_no == 1:
        yield profile | {
            "part_no": part_no,
            "text": (
                text.translate(_SURROGATE_TO_CP1252)
                if profile["invalid_bytes"]
                else text
            ),
        }
        part_no += 1


def _unpack(encoding: str | None, file_name: str, content: bytes) -> Iterator[dict]:
    """Yield a file's status row and records, validating the entire file first to avoid partial output."""
    try:
        encoding = encoding or _detect_encoding(file_name, content)
        for _ in _iter_raw_records(file_name, content, encoding):
            pass
    except UnreadableFileError as exc:
        yield {"reason": str(exc)}
    except csv.Error:
        yield {"reason": "malformed"}
    except _CORRUPT_FILE_ERRORS:
        yield {"reason": "corrupt"}
    else:
        yield {"encoding": encoding}
        records = _iter_raw_records(file_name, content, encoding)
        header = next(records, None)
        for position, record in enumerate(records, 1):
            yield {
                "encoding": encoding,
                "record_pos": position,
                "raw_header": header,
                "raw_record": record,
            }


def _iter_raw_lines(file_name: str, content: bytes) -> Iterator[bytes]:
    """Yield the payload's lines, preserving line endings and stripping NUL padding."""
    is_padded = 0 in _open_payload(file_name, content)[1].read(NUL_PROBE_BYTES)
    # Latin-1 maps bytes to characters one-to-one. It is only used here to find line endings.
    for line in io.TextIOWrapper(
        _open_payload(file_name, content)[1], "latin-1", newline=""
    ):
        yield (line.replace("\0", "") if is_padded else line).encode("latin-1")


def _detect_encoding(file_name: str, content: bytes) -> str:
    is_utf8, control_bytes = True, set()
    for line in _iter_raw_lines(file_name, content):
        if not line.isascii():
            is_utf8 = is_utf8 and line.decode("utf-8", "ignore").encode() == line
            control_bytes |= _CONTROL_BYTES.intersection(line)
    if is_utf8 or not control_bytes:
        return "utf-8" if is_utf8 else "latin-1"
    return (
        "cp1252"
        if len(bytes(control_bytes).decode("cp1252", "ignore")) == len(control_bytes)
        else "iso-8859-1"
    )


def _iter_raw_records(file_name: str, content: bytes, encoding: str) -> Iterator[str]:
    """Yield the raw text of each non-empty CSV record in the payload."""
    record_lines = []

    def iter_decoded_lines() -> Iterator[str]:
        for line in _iter_raw_lines(file_name, content):
            record_lines.append(line.decode(encoding, "ignore"))
            yield record_lines[-1]

    csv.field_size_limit(sys.maxsize)
    for fields in csv.reader(iter_decoded_lines(), strict=True):
        if fields:
            yield "".join(record_lines).rstrip("\r\n")
        record_lines.clear()
