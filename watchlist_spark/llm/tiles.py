"""Salt the join keys of hash table entries and probes to handle skewed buckets."""

from pyspark.sql import DataFrame

from watchlist_spark.functions.sql import to_columns
from watchlist_spark.operators.joins import broadcast_if_small

TILE_KEY = ["bucket", "entry_share", "probe_share"]


def assign_tiles(
    entries_df: DataFrame,
    entry_id_col: str,
    probes_df: DataFrame,
    probe_id_col: str,
    tile_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt columns of ``TILE_KEY`` to two DataFrames that have a ``bucket`` column.

    Each entry-probe pair in a bucket joins in exactly one tile, which holds at most about ``tile_size`` rows
    from each side. In skewed buckets, each side is salted by a hash of its ID and replicated across the
    other side's salt values. Both inputs are read twice.
    """
    combined_df = entries_df.selectExpr("bucket", "true AS is_entry").union(
        probes_df.selectExpr("bucket", "false")
    )
    salt_counts_df = combined_df.groupBy("bucket").agg(
        *to_columns(
            f"int(ceil(count_if(is_entry) / {tile_size})) AS entry_shares",
            f"int(ceil(count_if(NOT is_entry) / {tile_size})) AS probe_shares",
        )
    )
    skewed_buckets_df = broadcast_if_small(
        salt_counts_df.filter("bigint(entry_shares) * probe_shares > 1")
    )

    def salt_and_replicate(
        df: DataFrame, id_col: str, side: str, other_side: str
    ) -> DataFrame:
        return df.join(skewed_buckets_df, "bucket", "left").selectExpr(
            *df.columns,
            f"int(pmod(xxhash64({id_col}), coalesce({side}_shares, 1))) AS {side}_share",
            f"explode(sequence(0, coalesce({other_side}_shares, 1) - 1)) AS {other_side}_share",
        )

    return salt_and_replicate(
        entries_df, entry_id_col, "entry", "probe"
    ), salt_and_replicate(probes_df, probe_id_col, "probe", "entry")
