"""DataFrame utilities shared by the other operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from watchlist_spark.storage import checkpoint, total_size

METADATA_LIMIT_CONF = "spark.watchlist.metadataRows"
DEFAULT_METADATA_ROWS = 200_000

MIN_BYTES_PER_TASK = 384 * 1024
AUTO_SPLIT_BYTES_PER_CORE = 2 * 1024 * 1024

BUCKETS_PER_PARTITION = 8


def get_metadata_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(METADATA_LIMIT_CONF, str(DEFAULT_METADATA_ROWS)))


def collect_metadata(rows: DataFrame, description: str) -> list[Row]:
    """Collect settings, table names or column names. Raise instead of truncating if they exceed the row limit."""
    limit = get_metadata_limit(rows.sparkSession)
    collected = rows.coalesce(1).take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


def collect_in_batches(rows: DataFrame, key: str) -> Iterator[list[Row]]:
    """Collect any number of metadata rows in batches of ascending ``key`` ranges, each within the row limit.

    Rows with the same key stay in one batch. No extra jobs run unless there is more than one batch.
    """
    limit = get_metadata_limit(rows.sparkSession)
    batch = rows.coalesce(1).take(limit + 1)
    if len(batch) > limit:
        rows = checkpoint(rows)
        while len(batch := rows.orderBy(key).take(limit + 1)) > limit:
            if batch[0][key] == batch[-1][key]:
                raise ValueError(
                    f"more than {limit:,} rows for the {key} {batch[0][key]!r}"
                )
            yield [row for row in batch if row[key] != batch[-1][key]]
            rows = rows.where(col(key) >= batch[-1][key])
    yield batch


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local settings or run metrics, using Arrow to avoid a Python worker stage."""
    struct = DataType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def evaluate_constant(spark: SparkSession, expr: str) -> object:
    """Evaluate a constant SQL expression, so that column logic can be reused on a single name."""
    return spark.sql("VALUES (1)").selectExpr(expr).first()[0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often downstream filters reference it.

    Predicate pushdown inlines a projected expression into the filter. Spark doesn't do this
    for the output of a generator such as ``explode``.
    """
    return rows.select("*", explode(array(value)).alias(name))


def checkpoint_with_total(
    rows: DataFrame,
    sum_expr: str = "1",
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, int]:
    """Materialize rows with ``store`` and sum ``sum_expr`` in the same pass; by default, checkpoint and count them."""
    observation = Observation()
    materialized = store(rows.observe(observation, F.expr(f"sum({sum_expr}) AS total")))
    return materialized, observation.get.get("total") or 0


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all shuffle partitions before a fan-out step.

    Adaptive query execution sizes partitions by a step's input, and would coalesce them into too few tasks.
    The keys are hashed because it would also remove a shuffle on keys that the rows were just grouped by.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), xxhash64(*keys)
    )


def reduce_hot_keys(
    rows: DataFrame, keys: list[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reducer`` to rows with hot keys to limit skew in a subsequent shuffle.

    Keys are counted by hash bucket, so the collected counts scale with partitions rather than key cardinality.
    A bucket is hot above twice the mean bucket size (a quarter of a partition). All its keys are then reduced.
    """
    num_buckets = BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    counts = dict(rows.groupBy(bucket).count().collect())
    threshold = 2 * sum(counts.values()) / num_buckets
    if not (
        hot_buckets := [
            bucket_id for bucket_id, count in counts.items() if count > threshold
        ]
    ):
        return rows
    return rows.where(~bucket.isin(hot_buckets)).unionByName(
        reducer(rows.where(bucket.isin(hot_buckets)))
    )


def ensure_parallelism(rows: DataFrame, key: Column | str) -> DataFrame:
    """Repartition before expensive per-row work if there are too few input files to use all cores.

    Spark already splits inputs of a few megabytes per core, so large inputs are returned unchanged.
    """
    paths = rows.inputFiles()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if len(paths) >= cores:
        return rows
    size = total_size(rows.sparkSession, paths)
    tasks = min(cores, size // MIN_BYTES_PER_TASK)
    return (
        rows.repartition(tasks, key)
        if len(paths) < tasks and size < cores * AUTO_SPLIT_BYTES_PER_CORE
        else rows
    )
