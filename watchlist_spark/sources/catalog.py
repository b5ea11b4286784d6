"""JSON readers for the publisher's catalog and the nightly job configuration."""

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.sources.tables import CATALOG_ENTRY, SCHEMAS


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per entry in the catalog's ``datasets`` array, or no rows if the array is missing."""
    document_df = spark.read.json(
        path,
        f"datasets array<struct<{CATALOG_ENTRY}>>",
        multiLine=True,
        mode="FAILFAST",
    )
    return document_df.selectExpr("posexplode(datasets)").selectExpr(
        "bigint(pos + 1) AS catalog_pos", "col.*"
    )


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of categories.

    ``category`` and ``datasets`` are required; ``file_name`` and ``table_name`` have defaults.
    """
    return spark.read.json(
        path, SCHEMAS["list_categories"], multiLine=True, mode="FAILFAST"
    ).selectExpr(
        "category",
        "datasets",
        "coalesce(file_name, concat(category, '_entities.csv')) AS file_name",
        "coalesce(table_name, concat('watch_', category)) AS table_name",
    )
