"""Volume, completeness, conflict and trend reports for the statement feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from watchlist_spark.functions.sql import case_when, to_columns, literal, is_in
from watchlist_spark.functions.text import is_blank, trim_to_null, trim_whitespace
from watchlist_spark.functions.values import MAX_TEXT_LENGTH
from watchlist_spark.model import PROP_COLUMNS
from watchlist_spark.operators.statements import IS_NAME_STATEMENT, HAS_ID, MISSING_ID
from watchlist_spark.session import session_settings
from watchlist_spark.storage import checkpoint

# HyperLogLog sketches with 2^15 buckets have a standard error of 0.6%.
SKETCH_BITS = 15

# A task keeps sketches for this many datasets in memory before falling back to sort-based aggregation.
MAX_IN_MEMORY_SKETCHES = 1024
_AGG_FALLBACK_THRESHOLD_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)

_DATASET = "coalesce(dataset, 'unknown') AS dataset"


def entity_totals(statements: DataFrame) -> DataFrame:
    """Return a single row of exact statement and entity counts."""
    entity_stats = statements.groupBy("entity_id").agg(
        *to_columns("count(*) AS lines", f"bool_or({IS_NAME_STATEMENT}) AS is_named")
    )
    return entity_stats.selectExpr(
        "coalesce(sum(lines), 0) AS statement_count",
        f"coalesce(sum(lines) FILTER (WHERE {MISSING_ID}), 0) AS no_id_count",
        f"count_if({HAS_ID}) AS entity_count",
        f"count_if({HAS_ID} AND is_named) AS named_entity_count",
        f"coalesce(max(lines) FILTER (WHERE {HAS_ID}), 0) AS max_statements",
    )


def property_coverage(statements: DataFrame) -> DataFrame:
    """Return coverage counts for each property and the standard column it maps to, if any."""
    target_column = case_when(
        "prop", {prop: literal(column) for prop, column in PROP_COLUMNS.items()}
    )
    values = statements.filter(HAS_ID).selectExpr(
        "coalesce(prop, '') AS prop", "entity_id", f"{trim_to_null('value')} AS value"
    )
    return values.groupBy("prop").agg(
        *to_columns(
            f"{target_column} AS target_column",
            "count(*) AS statement_count",
            "count_if(value IS NULL) AS blank_count",
            "count(DISTINCT IF(value IS NULL, NULL, entity_id)) AS entity_count",
            "count(DISTINCT value) AS distinct_values",
        )
    )


def find_conflicts(statements: DataFrame) -> DataFrame:
    """Return entities with multiple names or types, along with the names that consolidation drops."""
    alias_props = [prop for prop, column in PROP_COLUMNS.items() if column == "alias"]
    names = (
        statements.filter(f"{HAS_ID} AND {is_in('prop', ['name', *alias_props])}")
        .groupBy("entity_id", expr(f"{trim_whitespace('value')} AS value"))
        .agg(
            *to_columns(
                "min(IF(prop = 'name', line_no, NULL)) AS name_line",
                "bool_or(prop != 'name') AS is_alias",
            )
        )
        .filter("name_line IS NOT NULL AND value != ''")
        .groupBy("entity_id")
        .agg(
            *to_columns(
                "min_by(value, name_line) AS kept_name",
                "count(*) AS name_count",
                "collect_list(IF(is_alias, NULL, value)) AS only_names",
            )
        )
    )
    types = (
        statements.filter(f"{HAS_ID} AND schema != ''")
        .select("entity_id", "schema")
        .distinct()
        .groupBy("entity_id")
        .agg(expr("sort_array(collect_list(schema)) AS entity_types"))
    )
    return (
        names.join(types, "entity_id", "left")
        .filter("name_count > 1 OR array_size(entity_types) > 1")
        .selectExpr(
            "entity_id",
            "kept_name",
            "name_count",
            "sort_array(array_remove(only_names, kept_name)) AS lost_names",
            "coalesce(entity_types, array()) AS entity_types",
        )
    )


def daily_counts(statements: DataFrame) -> DataFrame:
    """Count statements and invalid rows per dataset and ``first_seen`` date. Also supports streaming input."""
    grouped = statements.filter("first_seen IS NOT NULL").groupBy(
        *to_columns(_DATASET, "date(first_seen) AS seen_date")
    )
    return grouped.agg(
        *to_columns(
            "count(*) AS statement_count",
            f"count_if({IS_NAME_STATEMENT}) AS name_count",
            f"count_if({MISSING_ID}) AS no_id_count",
            f"count_if({is_blank('value')}) AS blank_count",
        )
    )


def listing_trend(statements: DataFrame) -> DataFrame:
    """Count newly listed entities per dataset and month, with a running total."""
    return (
        statements.filter(
            f"{HAS_ID} AND dataset IS NOT NULL AND first_seen IS NOT NULL"
        )
        .groupBy("dataset", "entity_id")
        .agg(expr("trunc(date(min(first_seen)), 'month') AS month_start"))
        .groupBy("dataset", "month_start")
        .agg(expr("count(*) AS new_entities"))
        .withColumn(
            "total_entities",
            F.sum("new_entities").over(
                Window.partitionBy("dataset").orderBy("month_start")
            ),
        )
    )


def dataset_overlap(statements: DataFrame) -> DataFrame:
    """Count the entities shared by each pair of datasets.

    Entities are first counted by the set of datasets they appear in. Pairs are then generated from
    those few combinations, which avoids an entity-level self-join.
    """
    combinations = checkpoint(
        statements.filter(f"{HAS_ID} AND dataset IS NOT NULL")
        .select("entity_id", "dataset")
        .distinct()
        .groupBy("entity_id")
        .agg(expr("sort_array(collect_list(dataset)) AS datasets"))
        .groupBy("datasets")
        .agg(expr("count(*) AS entities"))
    )
    exploded = combinations.selectExpr(
        "*", "posexplode(datasets) AS (place, dataset_a)"
    )
    dataset_sizes = exploded.groupBy("dataset_a").agg(
        expr("sum(entities) AS entities_a")
    )
    overlaps = (
        exploded.selectExpr(
            "dataset_a",
            "entities",
            "explode(slice(datasets, place + 2, size(datasets))) AS dataset_b",
        )
        .groupBy("dataset_a", "dataset_b")
        .agg(expr("sum(entities) AS shared_entities"))
    )
    return (
        overlaps.join(dataset_sizes, "dataset_a")
        .join(dataset_sizes.toDF("dataset_b", "entities_b"), "dataset_b")
        .selectExpr(
            *("dataset_a", "dataset_b", "shared_entities", "entities_a", "entities_b"),
            "shared_entities / (entities_a + entities_b - shared_entities) AS jaccard",
        )
    )


def estimate_cardinalities(statements: DataFrame) -> DataFrame:
    """Estimate distinct entities and names per dataset, and overall by merging the HyperLogLog sketches."""
    values = statements.filter(HAS_ID).selectExpr(
        _DATASET,
        "entity_id",
        f"IF(prop = 'name', {trim_to_null('value')}, NULL) AS name",
    )
    sketches = values.groupBy("dataset").agg(
        *to_columns(
            "count(*) AS statement_count",
            f"hll_sketch_agg(entity_id, {SKETCH_BITS}) AS entities",
            f"hll_sketch_agg(name, {SKETCH_BITS}) AS names",
        )
    )
    with session_settings(
        statements.sparkSession, {_AGG_FALLBACK_THRESHOLD_CONF: MAX_IN_MEMORY_SKETCHES}
    ):
        sketches = checkpoint(sketches)
    total = sketches.selectExpr(
        "'total'",
        "''",
        "coalesce(sum(statement_count), 0)",
        "hll_union_agg(entities)",
        "hll_union_agg(names)",
    )
    return (
        sketches.selectExpr("'dataset' AS row_kind", "*")
        .union(total)
        .selectExpr(
            "* EXCEPT (entities, names)",
            "hll_sketch_estimate(entities) AS approx_entities",
            "hll_sketch_estimate(names) AS approx_names",
        )
    )


def value_lengths(statements: DataFrame) -> DataFrame:
    """Summarize the distribution of value lengths per property.

    Lengths have low cardinality regardless of data volume, so a histogram is both exact and
    cheaper than a quantile sketch.
    """
    histogram = (
        statements.filter("prop IS NOT NULL")
        .groupBy("prop", expr(f"length({trim_whitespace('value')}) AS length"))
        .count()
        .filter("length > 0")
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY prop ORDER BY length) AS up_to_here",
            "sum(count) OVER (PARTITION BY prop) AS total",
        )
    )
    return histogram.groupBy("prop").agg(
        *to_columns(
            "sum(count) AS value_count",
            "max(length) AS max_length",
            f"sum(IF(length > {MAX_TEXT_LENGTH}, count, 0)) AS overlong_count",
            *(
                f"min(IF(100 * up_to_here >= {p} * total, length, NULL)) AS p{p}"
                for p in (50, 90, 99)
            ),
        )
    )
