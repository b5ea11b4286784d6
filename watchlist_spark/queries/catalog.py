"""Queries for exploring the publisher's dataset catalog."""

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.operators import catalog
from watchlist_spark.sources.tables import read_table


def catalog_small_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten smallest source datasets, suitable for a trial run."""
    return catalog.select_small_datasets(read_table(spark, data_dir, "dataset_catalog"))


def catalog_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dataset by keywords in its name, title and tags."""
    return catalog.with_class_sizes(read_table(spark, data_dir, "dataset_catalog"))


def catalog_top_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five datasets in each class by target count."""
    return catalog.top_datasets_per_class(
        read_table(spark, data_dir, "dataset_catalog")
    )
