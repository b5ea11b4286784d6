"""Select datasets from the publisher's catalog and resolve the resource to read for each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, row_number

from watchlist_spark.functions.sql import literal
from watchlist_spark.model import CSV_RESOURCE, JSON_RESOURCE
from watchlist_spark.operators.frames import create_local_df
from watchlist_spark.operators.ranking import top_n_per_group
from watchlist_spark.sources.tables import SCHEMAS

# Mode "all" selects at most this many source datasets, each below the entity limit.
DEFAULT_MAX_DATASETS = 50
LARGEST_ENTITY_LIMIT = 100_000

# A dataset qualifies for a trial run if it is below both limits.
TRIAL_TARGET_LIMIT = 1_000
TRIAL_ENTITY_LIMIT = 5_000

# Dataset classes and their keywords. The first matching class takes precedence.
CLASS_KEYWORDS = {
    "sanctions": ("sanction",),
    "pep": ("pep",),
    "crime": ("crime", "criminal", "terror"),
    "debarment": ("debarment",),
    "wanted": ("wanted",),
}


def select_datasets(
    catalog: DataFrame,
    mode: str,
    names: str | Sequence[str] | None = None,
    max_datasets: int | None = None,
) -> DataFrame:
    """Return the catalog entries to extract, with their sort key in ``entry_order``.

    Mode ``all`` selects the source datasets with the most targets. Mode ``specific`` selects the
    given names (a list or comma-separated string) in catalog order and ignores unknown names.
    """
    if mode == "all":
        eligible = f"type = 'source' AND target_count > 0 AND entity_count BETWEEN 1 AND {LARGEST_ENTITY_LIMIT - 1}"
        selected = catalog.filter(eligible).withColumn(
            "entry_order", expr("array(-target_count, catalog_pos)")
        )
        max_datasets = min(max_datasets or DEFAULT_MAX_DATASETS, DEFAULT_MAX_DATASETS)
    elif mode == "specific":
        raw_names = names.split(",") if isinstance(names, str) else names or ()
        requested_names = [name.strip() for name in raw_names if name.strip()]
        if not requested_names:
            raise ValueError("mode 'specific' needs at least one dataset name")
        selected = catalog.filter(col("name").isin(requested_names)).withColumn(
            "entry_order", array("catalog_pos")
        )
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return (
        selected.orderBy("entry_order").limit(max_datasets)
        if max_datasets
        else selected
    )


def select_categories(categories: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the configuration of the named categories, treating an unconfigured name as a single dataset."""
    defaults = [
        {"category": name, "datasets": [name], "file_name": f"{name}_entities.csv"}
        for name in set(names)
    ]
    requested = create_local_df(
        categories.sparkSession, defaults, SCHEMAS["list_categories"]
    )
    configured = categories.join(requested, "category", "left_semi")
    return configured.unionByName(requested.join(categories, "category", "left_anti"))


def category_entries(categories: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join categories to their catalog entries, returning one row per category and entry."""
    category_datasets = categories.selectExpr(
        "category", "explode(array_distinct(datasets)) AS name"
    )
    return catalog.join(category_datasets, "name").withColumn(
        "entry_order", array("catalog_pos")
    )


def with_resource(entries: DataFrame) -> DataFrame:
    """Add the ``resource_format`` and ``url`` of the last CSV resource, falling back to the last JSON resource."""
    csv_resource, json_resource = (
        f"try_element_at(filter(resources, offer -> offer.name = {literal(name)}), -1)"
        for name in (CSV_RESOURCE, JSON_RESOURCE)
    )
    return entries.selectExpr(
        "*",
        f"""CASE WHEN {csv_resource} IS NOT NULL THEN 'csv'
                 WHEN {json_resource} IS NOT NULL THEN 'json' ELSE 'none' END AS resource_format""",
        f"coalesce({csv_resource}, {json_resource}).url AS url",
    )


def select_small_datasets(catalog: DataFrame, count: int = 10) -> DataFrame:
    """Return the source datasets with the fewest targets, with the total number that qualify for a trial run."""
    small_datasets = _with_defaults(catalog).filter(
        f"type = 'source' AND target_count > 0 AND target_count < {TRIAL_TARGET_LIMIT} "
        f"AND entity_count < {TRIAL_ENTITY_LIMIT}"
    )
    sort_keys = ("target_count", "catalog_pos")
    resource_names = "array_join(transform(resources, offer -> coalesce(offer.name, 'Unknown')), ', ')"
    return (
        small_datasets.orderBy(*sort_keys)
        .limit(count)
        .select(
            row_number()
            .over(Window.partitionBy("type").orderBy(*sort_keys))
            .alias("size_rank"),
            *("name", "title", "entity_count", "target_count"),
            expr(f"coalesce({resource_names}, '') AS resource_names"),
            small_datasets.agg(F.count("*")).scalar().alias("qualifying_count"),
        )
    )


def classify_datasets(catalog: DataFrame) -> DataFrame:
    """Add ``dataset_class`` by matching keywords against the name, title and tags."""
    text = "lower(concat_ws(' ', name, title, tags))"
    branches = (
        f"WHEN {text} RLIKE '{'|'.join(keywords)}' THEN '{name}'"
        for name, keywords in CLASS_KEYWORDS.items()
    )
    return catalog.selectExpr(
        "*", f"CASE {' '.join(branches)} ELSE 'other' END AS dataset_class"
    )


def with_class_sizes(catalog: DataFrame) -> DataFrame:
    """Return each dataset with its class and the number of datasets in that class."""
    classified = classify_datasets(catalog)
    class_sizes = classified.groupBy("dataset_class").agg(
        expr("count(*) AS class_size")
    )
    return classified.join(class_sizes, "dataset_class").select(
        "name", "dataset_class", "class_size"
    )


def top_datasets_per_class(catalog: DataFrame, count: int = 5) -> DataFrame:
    """Return the datasets with the most targets in each class."""
    entries = _with_defaults(classify_datasets(catalog))
    top = top_n_per_group(
        entries,
        ["dataset_class"],
        [desc("target_count"), "catalog_pos"],
        count,
        "class_rank",
    )
    return top.select(
        "dataset_class", "class_rank", "name", "title", "target_count", "entity_count"
    )


def _with_defaults(catalog: DataFrame) -> DataFrame:
    return catalog.fillna({"title": "No title", "entity_count": 0, "target_count": 0})
