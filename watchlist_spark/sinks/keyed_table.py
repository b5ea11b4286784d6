"""A warehouse table with one current row per key, maintained by upserts."""

from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, desc

from watchlist_spark.functions.sql import literal
from watchlist_spark.model import TableSchema
from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.operators.ranking import top_n_per_group
from watchlist_spark.sinks.warehouse import TableChange, Segment, Warehouse

# A table's bucket count is fixed by its first upsert.
BUCKETS = "spark.watchlist.keyBuckets"
DEFAULT_BUCKETS = 8

# A bucket with more segments than this (one per upsert) is compacted to remove outdated rows.
MAX_SEGMENTS = 32

_VERSION = {"_version": "bigint"}
_REJECTS = -(2**31)


class KeyedTable:
    """A merge-on-read table: upserts append new versions of changed rows, and reads return the latest per key.

    Rows are bucketed, so a batch reads and compacts only the affected buckets. ``bucket`` is an integer
    SQL expression that must be constant for a given key. It defaults to a hash of the key columns.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key_columns: Iterable[str],
        layout: TableSchema,
        bucket: str | None = None,
    ):
        self._warehouse = warehouse
        self._name = name
        self._keys = list(key_columns)
        self._layout = layout
        buckets = int(warehouse.spark.conf.get(BUCKETS, str(DEFAULT_BUCKETS)))
        hash_bucket_expr = f"int(pmod(xxhash64({', '.join(self._keys)}), {buckets}))"
        self._bucket = warehouse.receipt(f"bucket {name}") or bucket or hash_bucket_expr

    @property
    def is_empty(self) -> bool:
        return not self._warehouse.segments(self._name)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``."""
        if only is None:
            return self._current(self._warehouse.segments(self._name))
        keys_df = broadcast_if_small(
            only.selectExpr(*self._keys, f"string({self._bucket}) AS _bucket")
        )
        return self._current(
            self._segments_of(keys_df.agg(collect_set("_bucket")).first()[0]), keys_df
        )

    def upsert(
        self,
        df: DataFrame,
        receipts: dict | None = None,
        rejected_df: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Receipts and rejected rows go into the same commit.

        ``rejected_df`` must have the quarantine columns ``_source``, ``_row``, ``_reason`` and ``_raw``.
        """
        self._warehouse.commit(
            self._staged(df, rejected_df),
            (receipts or {}) | {f"bucket {self._name}": self._bucket},
        )
        segment_counts = Counter(
            segment.load for segment in self._warehouse.segments(self._name)
        )
        if buckets_to_compact := [
            bucket for bucket, count in segment_counts.items() if count > MAX_SEGMENTS
        ]:
            segments = self._segments_of(
                segment_counts if None in segment_counts else buckets_to_compact
            )
            self._warehouse.commit(
                self._staged(self._current(segments), superseded=segments)
            )

    def _segments_of(self, buckets: Collection[str]) -> list[Segment]:
        """Return the segments labelled with one of ``buckets``, plus unlabelled ones, which may contain any key."""
        return [
            segment
            for segment in self._warehouse.segments(self._name)
            if segment.load is None or segment.load in buckets
        ]

    def _current(
        self, segments: list[Segment], wanted: DataFrame | None = None
    ) -> DataFrame:
        df = self._warehouse.scan({self._name: segments}, self._layout | _VERSION)
        if wanted is not None:
            df = df.join(wanted, self._keys, "left_semi")
        buckets = [segment.load for segment in segments]
        if None in buckets or len(set(buckets)) < len(buckets):
            df = top_n_per_group(df, self._keys, [desc("_version")], 1, "_rank")
        return df.selectExpr(*self._layout)

    def _staged(
        self,
        df: DataFrame,
        rejected_df: DataFrame | None = None,
        superseded: Iterable[Segment] = (),
    ) -> list[TableChange]:
        version_expr = f"{self._warehouse.version + 1}L AS _version"
        df = df.selectExpr(
            *self._layout,
            version_expr,
            f"{self._bucket} AS _part",
            "'current' AS _outcome",
        )
        if rejected_df is not None:
            rejected_df = rejected_df.selectExpr(
                "*", f"int({_REJECTS}) AS _part", "'error' AS _outcome"
            )
            df = df.unionByName(rejected_df, allowMissingColumns=True)
        staging = self._warehouse.staging()
        # Without rebalancing, every task would write a file to every bucket.
        staging.write(
            df.selectExpr("*", f"{literal(self._name)} AS _table").hint(
                "rebalance", "_part"
            )
        )
        write_result = staging.finish()
        buckets = sorted(
            part for part, outcome in write_result.folders if outcome == "current"
        )
        segments = [
            segment
            for part in buckets
            for segment in write_result.segments(part, "current", load=str(part))
        ]
        change = TableChange(
            self._name,
            self._layout | _VERSION,
            segments,
            superseded={segment.path for segment in superseded},
        )
        return [change, write_result.quarantined(_REJECTS)]
