"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from watchlist_spark.operators.frames import checkpoint_with_total

BROADCAST_LIMIT_CONF = "spark.watchlist.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and mark it for broadcast if its measured size is within the threshold.

    Spark cannot estimate the size of results such as the distinct headers of a large table, and
    would shuffle that table before learning the actual size.
    """
    return with_join_hint(*measured(lookup))


def measured(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its JSON-serialized size in bytes."""
    return checkpoint_with_total(rows, "octet_length(to_json(struct(*)))")


def with_join_hint(lookup: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join up to the threshold, otherwise sort-merge so Spark can split skewed partitions."""
    threshold = int(
        lookup.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    return lookup.hint("broadcast" if size_bytes <= threshold else "merge")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to an aggregate that has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    but an aggregate on the join keys would reuse its existing partitioning. Also joining on a hash of
    the keys forces that shuffle on the aggregated side and lets the sort compare a numeric key first.
    """
    key_hash = xxhash64(*join_keys).alias("_key_hash")
    return (
        rows.select(key_hash, "*")
        .join(lookup.select(key_hash, "*"), ["_key_hash", *join_keys], how)
        .drop("_key_hash")
    )
