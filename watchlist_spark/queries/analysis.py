"""Graph analysis, risk scoring and machine learning queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.operators import networks
from watchlist_spark.operators.risk import compute_risk_profiles
from watchlist_spark.plans.learn_matches import learn_match_scores
from watchlist_spark.plans.learn_types import learn_entity_types
from watchlist_spark.sources.tables import read_table
from watchlist_spark.storage import scratch_path

TYPE_TRAINING_CUTOFF = datetime(2025, 4, 1)
MATCH_TRAINING_CUTOFF = datetime(2025, 5, 15)


def resolve_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve entities across lists by clustering IDs that are transitively linked by shared identifiers."""
    return networks.cluster_entities(read_table(spark, data_dir, "entity_statements"))


def ownership_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sanctioned entities and all assets they own, directly or through intermediaries."""
    return networks.find_owned_by_topic(
        read_table(spark, data_dir, "entity_statements")
    )


def sanctioned_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlisted entities with aggregate sanctioned ownership of 50% or more, applying the rule recursively."""
    return networks.find_blocked_by_ownership(
        read_table(spark, data_dir, "entity_statements")
    )


def entity_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score and contributing factors for each listed entity."""
    entities, statements = (
        read_table(spark, data_dir, name)
        for name in ("loaded_entities", "entity_statements")
    )
    return compute_risk_profiles(entities, statements)


def learn_entity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an entity type classifier on labeled rows before the cutoff and predict types for the rest."""
    entities = read_table(spark, data_dir, "loaded_entities")
    return learn_entity_types(
        entities, TYPE_TRAINING_CUTOFF, scratch_path(spark, "model")
    ).rows


def learn_match_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on review decisions before the cutoff and predict the true-match probability of the remaining alerts."""
    reviews, entities = (
        read_table(spark, data_dir, name)
        for name in ("match_reviews", "loaded_entities")
    )
    return learn_match_scores(
        reviews, entities, MATCH_TRAINING_CUTOFF, scratch_path(spark, "model")
    ).rows
