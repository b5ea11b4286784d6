"""Shared storage utilities: file system operations, scratch space and reliable checkpoints."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.session import is_local

# SQL expression for a row's source file path, in the same format as ``FileSystem.qualified``.
FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, for operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = spark._jvm

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if the folder doesn't exist."""
        if not self.is_folder(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def head(self, path: str, size: int) -> bytes:
        """Read the first ``size`` bytes of a file, decompressing it as Spark's readers would."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._system.getConf()
        )
        codec = codec_factory.getCodec(self._path(path))
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(size)
            )

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{name}.{unique_name()}"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, path)

    def temporary_folder(self, parent: str) -> str:
        """Create a temporary folder that is deleted when the application exits."""
        folder = f"{parent}/watchlist-{unique_name()}"
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))
        return folder


def total_size(spark: SparkSession, input_files: list[str]) -> int:
    """Return the total size in bytes of paths from ``DataFrame.inputFiles``. Intended for a few files only."""
    return sum(FileSystem(spark, path).size(path) for path in map(unquote, input_files))


def exact_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def unique_name() -> str:
    return uuid.uuid4().hex


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path that replaces ``path`` if the block succeeds.

    Readers never see partial output, and a failed rerun leaves the previous output intact. Existing data
    at ``path`` is archived in a sibling ``_replaced`` folder, so a mistyped path causes no data loss.
    """
    fs = FileSystem(spark, path)
    path = fs.qualified(path)
    staging_path = f"{path.rpartition('/')[0]}/_drafts/{unique_name()}"
    yield staging_path
    archive_output(spark, path)
    fs.rename(staging_path, path)


def archive_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` to a sibling ``_replaced`` folder, hiding it from readers."""
    fs = FileSystem(spark, path)
    parent, _, name = fs.qualified(path).rpartition("/")
    if fs.exists(path):
        fs.rename(path, f"{parent}/_replaced/{name}.{unique_name()}")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet without exposing partial output, and read the table back."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, valid until the application exits."""
    return f"{scratch_folder(spark)}/{label}-{unique_name()}"


def scratch_folder(spark: SparkSession) -> str:
    """This application's own folder within the one that ``spark.checkpoint.dir`` names."""
    return _get_app_scratch_dir(spark.sparkContext, _get_checkpoint_root(spark))


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table so that downstream queries scan only what they need."""
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.partitionBy(*partition_by).parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    # A partition value of '' reads back as null.
    return materialized.fillna("", list(partition_by)) if partition_by else materialized


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint that survives executor loss."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_root = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_root = _get_local_temp_dir().name
    if not active_dir:
        sc.setCheckpointDir(checkpoint_root)
    return checkpoint_root.rstrip("/")


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint folder for local sessions. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="watchlist-", ignore_cleanup_errors=True)


@cache
def _get_app_scratch_dir(sc: SparkContext, checkpoint_root: str) -> str:
    return FileSystem(sc, checkpoint_root).temporary_folder(checkpoint_root)
