"""Bucketed copy of the loaded tables for fast equality lookups, as a substitute for database indexes.

    <path>/rows/bucket=<b>       all rows, bucketed and sorted by name
    <path>/index/shard=<s>       inverted index from each indexed value to the buckets that contain it

A lookup reads one index shard and then only the buckets it lists for that value.
"""

import json
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchlist_spark.functions.sql import literal
from watchlist_spark.operators.frames import collect_metadata
from watchlist_spark.session import run_concurrently
from watchlist_spark.storage import FileSystem, replacing

INDEXED_COLUMNS = ("name", "entity_id", "dataset", "entity_type", "source")

ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 16_384

_INDEX_SCHEMA = "lookup_column string, lookup_value string, bucket int, shard int"


def write_lookup_store(
    entities_df: DataFrame, path: str, num_buckets: int | None = None
) -> None:
    """Write all rows and columns along with their index. By default, the bucket count scales with the row count."""
    spark = entities_df.sparkSession
    num_buckets = num_buckets or min(
        max(ceil(entities_df.count() / ROWS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS
    )
    bucketed_df = entities_df.selectExpr(
        "*", f"{_bucket('coalesce(name, string(object_key))', num_buckets)} AS bucket"
    )
    index_df = (
        bucketed_df.unpivot(
            "bucket", list(INDEXED_COLUMNS), "lookup_column", "lookup_value"
        )
        .filter("lookup_value IS NOT NULL")
        .distinct()
        .selectExpr("*", f"{_bucket('lookup_value', num_buckets)} AS shard")
    )

    def write_partitioned(
        df: DataFrame, output_dir: str, partition_col: str, sort_col: str
    ) -> None:
        # Rebalancing splits skewed buckets across several tasks.
        df.hint("rebalance", partition_col).sortWithinPartitions(
            partition_col, sort_col
        ).write.partitionBy(partition_col).parquet(output_dir)

    with replacing(spark, path) as staging_path:
        run_concurrently(
            spark,
            lambda: write_partitioned(
                bucketed_df, f"{staging_path}/rows", "bucket", "name"
            ),
            lambda: write_partitioned(
                index_df, f"{staging_path}/index", "shard", "lookup_value"
            ),
        )
        metadata = {"buckets": num_buckets, "schema": bucketed_df.schema.jsonValue()}
        FileSystem(spark, staging_path).write_text(
            f"{staging_path}/layout.json", json.dumps(metadata)
        )


def look_up(spark: SparkSession, path: str, **wanted: str) -> DataFrame:
    """Return the rows matching each ``column=value``, tagged with ``lookup_column`` and ``lookup_value``."""
    if not wanted.keys() <= set(INDEXED_COLUMNS):
        raise ValueError(f"only {', '.join(INDEXED_COLUMNS)} are indexed")
    metadata = json.loads(FileSystem(spark, path).read_text(f"{path}/layout.json"))
    lookup_values = {
        column: literal(wanted[column]) if column in wanted else "string(NULL)"
        for column in INDEXED_COLUMNS
    }

    index_filter = " OR ".join(
        f"shard = {_bucket(value, metadata['buckets'])} AND lookup_column = '{column}' AND lookup_value = {value}"
        for column, value in lookup_values.items()
    )
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    buckets = sorted(
        {
            bucket
            for (bucket,) in collect_metadata(
                index_df.filter(index_filter).select("bucket"), "buckets"
            )
        }
    )

    df = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
        f"{path}/rows"
    )
    stack_args = ", ".join(
        f"'{column}', IF({column} = {value}, {column}, NULL)"
        for column, value in lookup_values.items()
    )
    return (
        df.filter(df.bucket.isin(buckets))
        .filter(
            " OR ".join(
                f"{column} = {value}" for column, value in lookup_values.items()
            )
        )
        .selectExpr(
            f"stack({len(lookup_values)}, {stack_args}) AS (lookup_column, lookup_value)",
            "* EXCEPT (bucket)",
        )
        .filter("lookup_value IS NOT NULL")
    )


def _bucket(value_expr: str, num_buckets: int) -> str:
    return f"int(pmod(xxhash64({value_expr}), {num_buckets:d}))"
