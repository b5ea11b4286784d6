"""Row ranking within groups of any size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from watchlist_spark.functions.sql import to_columns
from watchlist_spark.operators.frames import checkpoint_with_total
from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.session import session_settings
from watchlist_spark.storage import checkpoint

WINDOW_LIMIT_CONF = "spark.watchlist.windowRows"
DEFAULT_WINDOW_ROWS = 100_000

PARTITIONS_PER_BUCKET = 16

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    n: int,
    rank_col: str = "rank",
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Each task keeps only its local top rows before the shuffle. Spark applies this optimization only
    up to a threshold, so a larger ``n`` is computed eagerly with the threshold raised. Thousands of rows
    from each of many tasks could still overload one reducer, so they are first reduced in salted buckets.

    ``then`` transforms the result while it is still partitioned by group, avoiding the extra shuffle
    that a checkpointed result would need.
    """
    spark = df.sparkSession

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            f"{rank_col} <= {n:d}"
        )

    if n <= int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        return then(take_top_n(df, *group_by))
    bucket_count = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_PER_BUCKET
    )
    if bucket_count > 1:
        df = take_top_n(
            df.selectExpr("*", f"pmod(spark_partition_id(), {bucket_count}) AS _heat"),
            *group_by,
            "_heat",
        ).drop("_heat")
    with session_settings(spark, {_WINDOW_GROUP_LIMIT_CONF: n}):
        return checkpoint(then(take_top_n(df, *group_by)))


def ranked(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based bigint row number within each group. Grouping keys must not be null.

    A window function processes each group in a single task, so it is used only for small inputs.
    """
    df, row_count = checkpoint_with_total(df)
    if row_count <= int(
        df.sparkSession.conf.get(WINDOW_LIMIT_CONF, str(DEFAULT_WINDOW_ROWS))
    ):
        return df.withColumn(
            rank_col,
            F.row_number()
            .over(Window.partitionBy(*group_by).orderBy(*order_by))
            .cast("bigint"),
        )
    return rank_by_sort(df, group_by, order_by, rank_col)


def rank_by_sort(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows like ``ranked``, for a materialized DataFrame of any size.

    A global sort spreads large groups across partitions. A row's rank is its position within its group
    in that partition plus the group's row count in earlier partitions.
    """
    slice_keys = [*group_by, "_slice_no"]
    sorted_df = checkpoint(
        df.orderBy(*group_by, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _slice_no",
            "monotonically_increasing_id() AS _slice_place",
        )
    )
    running_count = F.sum("slice_rows").over(
        Window.partitionBy(*group_by).orderBy("_slice_no")
    )
    offsets = (
        sorted_df.groupBy(*slice_keys)
        .agg(*to_columns("count(*) AS slice_rows", "max(_slice_place) AS last_place"))
        .select(*slice_keys, (running_count - col("last_place")).alias("_slice_shift"))
    )
    ranked_df = sorted_df.join(broadcast_if_small(offsets), slice_keys).selectExpr(
        "*", f"_slice_place + _slice_shift AS {rank_col}"
    )
    return ranked_df.drop("_slice_no", "_slice_place", "_slice_shift")
