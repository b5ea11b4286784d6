"""Named Parquet tables with atomic commits.

A load stages its rows in a new directory that is invisible to readers. It then commits a manifest:
a small JSON file listing the added directories and the completed loads. Readers resolve tables
from the manifests, so a load that fails before its manifest is written has no effect.

    <root>/manifests/0000000007.json
    <root>/data/<load>/.../*.parquet

A warehouse supports a single writer at a time. Files are never deleted.
"""

import json
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from watchlist_spark.functions.sql import to_ddl, to_columns, literal, timestamp_literal
from watchlist_spark.model import STANDARD_COLUMNS, TableSchema
from watchlist_spark.operators.frames import (
    create_local_df,
    collect_metadata,
    union_all,
)
from watchlist_spark.storage import FILE_PATH, FileSystem, unique_name

QUARANTINE = "_quarantine"

# Name prefix for hidden index tables. An index stays valid only while its base table is append-only.
INDEX_PREFIX = "_index/"

# Checkpoint interval: every Nth manifest includes a full snapshot, so readers can skip older manifests.
FULL_MANIFEST_EVERY = 64

# ``approx_top_k`` is exact up to this many distinct values, because it keeps a counter for each.
_MAX_FOLDERS = 1_000_000

_FOLDER_OF_FILE = f"regexp_replace({FILE_PATH}, '/[^/]*$', '')"

# In addition to its table's columns, each row stores its target table and source lineage.
ORIGIN: TableSchema = {"_source": "string", "_row": "bigint"}
LINEAGE: TableSchema = {"_table": "string"} | ORIGIN
QUARANTINE_SCHEMA: TableSchema = LINEAGE | {"_reason": "string", "_raw": "string"}
QUARANTINE_COLUMNS = ("table_name", "source", "row_no", "reason", "raw")


@dataclass(frozen=True)
class Segment:
    """A directory of Parquet files containing rows of a table."""

    path: str
    row_count: int
    last_key: int = 0
    """Upper bound on the object keys in the segment."""
    load: str | None = None
    is_shared: bool = False
    """Whether the directory contains several tables, distinguished by a ``table_name`` column."""


@dataclass(frozen=True)
class TableChange:
    """Segments to append to a table or overwrite it with. The table is created if it does not exist."""

    table: str
    layout: TableSchema
    segments: list[Segment] = field(default_factory=list)
    replace: bool = False
    superseded: Collection[str] = ()
    """Paths of the existing segments to replace. The rest of the table is unchanged."""


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def audit_columns(run_time: datetime) -> list[str]:
    return [
        f"{timestamp_literal(run_time)} AS created_at",
        f"{timestamp_literal(run_time)} AS updated_at",
    ]


class Warehouse:
    """A snapshot of the tables under a root directory, as of the last commit seen by this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        versions = [
            int(name[:-5])
            for name in self._files.names(f"{self.root}/manifests")
            if name[0].isdigit()
        ]
        self.version = max(versions, default=0)
        self._manifest = {"tables": {}, "receipts": {}, "last_key": 0}
        recent_entries = []
        for version in range(self.version, 0, -1):
            recent_entries.append(
                json.loads(self._files.read_text(self._manifest_path(version)))
            )
            if "tables" in recent_entries[-1]:
                self._manifest = {
                    key: recent_entries[-1][key] for key in self._manifest
                }
                break
        for entry in reversed(recent_entries):
            self._apply(entry)

    @property
    def tables(self) -> list[str]:
        names = self._manifest["tables"].keys() - {QUARANTINE}
        return sorted(name for name in names if not name.startswith(INDEX_PREFIX))

    @property
    def entity_tables(self) -> list[str]:
        """The tables that have all the standard columns required for reports and screening."""
        return [
            table
            for table in self.tables
            if self.layout(table).keys() >= {"object_key", *STANDARD_COLUMNS}
        ]

    @property
    def last_key(self) -> int:
        """The highest object key assigned so far. All tables share one key sequence."""
        return self._manifest["last_key"]

    def layout(self, table: str) -> TableSchema | None:
        """Return the table's schema, or None if the table does not exist."""
        return self._manifest["tables"].get(table, {}).get("layout")

    def segments(self, table: str) -> list[Segment]:
        return [
            Segment(**entry)
            for entry in self._manifest["tables"].get(table, {}).get("segments", [])
        ]

    def row_count(self, table: str) -> int:
        return sum(segment.row_count for segment in self.segments(table))

    def receipt(self, load: str) -> object:
        """Return the commit metadata recorded for ``load``, or None if it was never committed."""
        return self._manifest["receipts"].get(load)

    def read(self, table: str, columns: TableSchema | None = None) -> DataFrame:
        """Read a table. If ``columns`` is given, it may include lineage columns, and a missing table reads as empty."""
        columns = columns or self.layout(table)
        if columns is None:
            raise LookupError(f"there is no table {table!r} in {self.root}")
        return self.scan({table: self.segments(table)}, columns).drop("_table")

    def stacked(
        self,
        tables: Iterable[str] | None = None,
        columns: TableSchema | None = None,
        excluded_loads: Collection[str] = (),
    ) -> DataFrame:
        """Read the union of ``tables`` (the entity tables by default) in one scan, with a ``table_name`` column.

        ``columns`` defaults to the merged schema of the tables. Columns missing from a table are null.
        """
        tables = self.entity_tables if tables is None else list(tables)
        if columns is None:
            columns = {
                name: data_type
                for table in tables
                for name, data_type in (self.layout(table) or {}).items()
            }
        segments_by_table = {
            table: [s for s in self.segments(table) if s.load not in excluded_loads]
            for table in tables
        }
        return self.scan(segments_by_table, columns).withColumnRenamed(
            "_table", "table_name"
        )

    def scan(
        self,
        segments_by_table: dict[str, list[Segment]],
        columns: TableSchema,
        with_segment: bool = False,
    ) -> DataFrame:
        """Read the given segments with a ``_table`` column and, optionally, the segment path as ``_segment``."""
        schema = to_ddl({"_table": "string"} | columns)
        unshared_paths, tables_by_shared_path = [], {}
        for table, table_segments in segments_by_table.items():
            for segment in table_segments:
                if segment.is_shared:
                    tables_by_shared_path.setdefault(segment.path, []).append(table)
                else:
                    unshared_paths.append(segment.path)
        scans = (
            {_FOLDER_OF_FILE: self.spark.read.schema(schema).parquet(*unshared_paths)}
            if unshared_paths
            else {}
        )
        for path, table_names in tables_by_shared_path.items():
            df = self.spark.read.schema(
                to_ddl({"table_name": "string"} | columns)
            ).parquet(path)
            scans[literal(path)] = df.filter(col("table_name").isin(table_names)).toDF(
                "_table", *df.columns[1:]
            )
        scans = scans or {"''": create_local_df(self.spark, [], schema)}
        if with_segment:
            return union_all(
                df.selectExpr("*", f"{path_expr} AS _segment")
                for path_expr, df in scans.items()
            )
        return union_all(scans.values())

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their raw input."""
        df = self.scan({QUARANTINE: self.segments(QUARANTINE)}, QUARANTINE_SCHEMA)
        return df.toDF(*QUARANTINE_COLUMNS)

    def staging(self) -> "Staging":
        return Staging(self.spark, f"{self.root}/data/{unique_name()}")

    def commit(
        self, changes: Iterable[TableChange], receipts: dict[str, object] | None = None
    ) -> None:
        """Atomically apply the changes and record ``receipts`` as commit metadata."""
        entry = {"changes": list(map(asdict, changes)), "new_receipts": receipts or {}}
        snapshot = {} if self.version % FULL_MANIFEST_EVERY else self._manifest
        try:
            self._files.write_text(
                self._manifest_path(self.version + 1),
                json.dumps(snapshot | entry, default=sorted),
            )
        except FileExistsError:
            raise RuntimeError(
                f"another job has changed {self.root} in the meantime"
            ) from None
        self._apply(entry)
        self.version += 1

    def adopt(self, path: str) -> None:
        """Register existing Parquet data as one table per ``table_name`` value, without copying it."""
        df = self.spark.read.parquet(path)
        schema = {
            name: data_type for name, data_type in df.dtypes if name != "table_name"
        }
        stats_df = df.groupBy("table_name").agg(
            *to_columns("count(*)", "max(object_key)")
        )
        path = FileSystem(self.spark, path).qualified(path)
        self.commit(
            TableChange(
                table,
                schema,
                [Segment(path, row_count, max_key, is_shared=True)],
                replace=True,
            )
            for table, row_count, max_key in collect_metadata(stats_df, "tables")
        )

    def run_path(self, job_name: str) -> str:
        """Return a new timestamped path under ``runs`` for a run report."""
        return f"{self.root}/runs/{utc_now():%Y%m%dT%H%M%S.%f}-{job_name}"

    def save_summary(self, job_name: str, summary: dict) -> None:
        self._files.write_text(f"{self.run_path(job_name)}.json", json.dumps(summary))

    def _apply(self, entry: dict) -> None:
        tables = self._manifest["tables"]
        for change in entry.get("changes", ()):
            empty_state = {"layout": change["layout"], "segments": []}
            base_state = (
                empty_state
                if change["replace"]
                else tables.get(change["table"], empty_state)
            )
            retained_segments = [
                segment
                for segment in base_state["segments"]
                if segment["path"] not in change["superseded"]
            ]
            tables[change["table"]] = base_state | {
                "segments": retained_segments + change["segments"]
            }
            if change["replace"] or change["superseded"]:
                tables.pop(INDEX_PREFIX + change["table"], None)
            self._manifest["last_key"] = max(
                [
                    self.last_key,
                    *(segment["last_key"] for segment in change["segments"]),
                ]
            )
        self._manifest["receipts"].update(entry.get("new_receipts", {}))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"


class Staging:
    """Staging area for rows that a load has written but not yet committed.

    One Spark job can write data for many files and tables. Rows are partitioned by ``_part``, a number
    identifying their file or table, and by ``_outcome``. Each partition directory can then be
    committed or skipped independently.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._segments: dict[tuple[int, str], Segment] = {}

    def write(self, df: DataFrame) -> None:
        """Write ``df`` and record row counts. The write tasks do the counting, so retries are not double-counted."""
        path = f"{self._folder}/_write={unique_name()}"
        observation = Observation()
        metric_columns = to_columns(
            f"to_json(approx_top_k(concat(_part, '/', _outcome), {_MAX_FOLDERS}, {_MAX_FOLDERS})) AS folders",
            "count(*) AS row_count",
            f"coalesce(max({'object_key' if 'object_key' in df.columns else 0}), 0) AS last_key",
        )
        df.observe(observation, *metric_columns).write.partitionBy(
            "_part", "_outcome"
        ).parquet(path)
        # Spark reports no observed metrics for a plan that it knows is empty.
        if not any(
            name.startswith("_part=")
            for name in FileSystem(self._spark, path).names(path)
        ):
            return
        metrics = observation.get
        row_counts = {
            folder["item"]: folder["count"] for folder in json.loads(metrics["folders"])
        }
        if sum(row_counts.values()) != metrics["row_count"]:
            raise ValueError(f"more than {_MAX_FOLDERS:,} folders in one write")
        for folder, row_count in row_counts.items():
            part, outcome = folder.split("/")
            segment = Segment(
                f"{path}/_part={part}/_outcome={outcome}",
                row_count,
                metrics["last_key"],
            )
            self._segments[int(part), outcome] = segment

    def finish(self) -> "Written":
        """Return the segments produced by the successful writes."""
        return Written(dict(self._segments))


@dataclass(frozen=True)
class Written:
    """Staged segments ready to commit, keyed by part and outcome."""

    folders: dict[tuple[int, str], Segment]

    def segments(
        self, part: int, *outcomes: str, load: str | None = None
    ) -> list[Segment]:
        """Return a part's segments for the given outcomes, labelled with ``load``."""
        return [
            replace(self.folders[part, outcome], load=load)
            for outcome in outcomes
            if (part, outcome) in self.folders
        ]

    def count(self, part: int, outcome: str) -> int:
        return sum(segment.row_count for segment in self.segments(part, outcome))

    def quarantined(self, part: int) -> TableChange:
        """Return the change that appends a part's ``error`` and ``nulled`` rows to the quarantine table."""
        return TableChange(
            QUARANTINE, QUARANTINE_SCHEMA, self.segments(part, "error", "nulled")
        )
