"""Replay a stored table through a streaming job to backfill its output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchlist_spark.storage import FileSystem, scratch_path, total_size
from watchlist_spark.streaming.feed import Feed

BATCHES = 3
MIN_FILE_BYTES = 512 * 1024

StreamingJob = Callable[[Feed], StreamingQuery]


def replay(
    spark: SparkSession, table_path: str, job: StreamingJob, num_batches: int = BATCHES
) -> None:
    """Run a streaming job over a Parquet table in micro-batches, in no particular order.

    A table with at least ``num_batches`` files is read in place. Otherwise, it is first
    repartitioned into a scratch directory.
    """
    df = spark.read.parquet(table_path)
    source_dir = table_path
    file_count = len(input_files := df.inputFiles())
    if file_count < num_batches:
        source_dir = scratch_path(spark, "landing")
        max_files_per_batch = total_size(spark, input_files) // (
            num_batches * MIN_FILE_BYTES
        )
        file_count = num_batches * max(
            min(max_files_per_batch, spark.sparkContext.defaultParallelism), 1
        )
        df.repartition(file_count).write.parquet(source_dir)
    job(
        Feed(
            source_dir,
            scratch_path(spark, "checkpoint"),
            files_per_batch=file_count // num_batches,
        )
    ).awaitTermination()


def replay_in_order(
    df: DataFrame, order_col: str, job: StreamingJob, num_batches: int = BATCHES
) -> None:
    """Run a streaming job over ``df`` in ascending ranges of the integer column ``order_col``.

    The file source does not guarantee processing order for files available at the same time.
    Each range is therefore moved to the landing directory only after the previous one has been
    processed, and the job resumes from its checkpoint.
    """
    spark = df.sparkSession
    min_value, max_value = df.selectExpr(
        f"min({order_col})", f"max({order_col})"
    ).first()
    if min_value is None:
        return
    staging_dir = scratch_path(spark, "waiting")
    landing_dir = scratch_path(spark, "landing")
    range_width = (max_value - min_value) // num_batches + 1
    df.selectExpr(
        "*", f"({order_col} - {min_value}L) div {range_width} AS batch"
    ).write.partitionBy("batch").parquet(staging_dir)

    fs = FileSystem(spark, staging_dir)
    feed = Feed(
        landing_dir, scratch_path(spark, "checkpoint"), files_per_batch=2**31 - 1
    )
    for batch in range(num_batches):
        if fs.exists(f"{staging_dir}/batch={batch}"):
            fs.rename(f"{staging_dir}/batch={batch}", f"{landing_dir}/{batch}")
            job(feed).awaitTermination()
