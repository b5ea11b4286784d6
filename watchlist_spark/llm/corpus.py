"""Helpers for reading a corpus and running Arrow UDFs over its text."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from watchlist_spark.operators.frames import ensure_parallelism
from watchlist_spark.sources.tables import table_path

TEXT = "coalesce(make_valid_utf8(text), '')"

# The UDFs in this package need about 30 bytes of memory per byte of text in a batch.
MAX_BATCH_BYTES = 4 * 1024 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL")


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` columns, plus any ``extra_exprs``."""
    limit_arrow_batch_size(docs.sparkSession)
    return drop_null_ids(docs).selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT} AS text", *extra_exprs
    )


def refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, after the text has changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``MAX_BATCH_BYTES``. A text over the limit gets its own batch."""
    if (
        not 0
        < spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        <= MAX_BATCH_BYTES
    ):
        spark.conf.set(_BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF, casting its result to ``return_type``."""
    limit_arrow_batch_size(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays).cast(arrow_type)

    return arrow_udf(apply, spark_type)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast plain-data ``args`` and return a getter that lazily builds ``factory(*args)`` in tasks.

    Each Python worker builds the object once and caches it for as long as its tasks use the broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
