"""Explainable risk scoring for listed entities."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchlist_spark.functions.sql import to_columns, literal
from watchlist_spark.functions.text import items
from watchlist_spark.operators.joins import broadcast_if_small, join_lookup
from watchlist_spark.operators.networks import find_owned_by_topic
from watchlist_spark.session import run_concurrently
from watchlist_spark.storage import checkpoint

# Risk weights by table name keyword and by topic.
CATEGORY_RISKS = {
    "sanction": 0.7,
    "wanted": 0.6,
    "export": 0.5,
    "debarment": 0.4,
    "regulatory": 0.3,
    "pep": 0.25,
}
TOPIC_RISKS = {
    "sanction": 0.7,
    "crime": 0.5,
    "wanted": 0.5,
    "sanction.linked": 0.4,
    "debarment": 0.3,
    "reg": 0.2,
    "role.pep": 0.2,
    "role.rca": 0.1,
    "poi": 0.1,
}

# Minimum score for each risk band.
BANDS = {"severe": 85, "high": 60, "medium": 35, "low": 0}

FACTORS = (
    "category_risk",
    "topic_risk",
    "country_risk",
    "program_risk",
    "ownership_risk",
)


@dataclass(frozen=True)
class RiskPolicy:
    """Weights from 0 to 1 for each risk signal. The defaults are a starting point."""

    categories: dict[str, float] = field(default_factory=CATEGORY_RISKS.copy)
    topics: dict[str, float] = field(default_factory=TOPIC_RISKS.copy)
    """A topic with no entry falls back to its top-level topic, e.g. ``crime.fraud`` to ``crime``."""
    any_listing: float = 0.05
    country: float = 0.3
    """The risk of a country in which every listed entity is sanctioned."""
    per_program: float = 0.1
    direct_ownership: float = 0.6
    ownership_decay: float = 0.6
    """The multiplier applied to the ownership risk for each intermediary."""


def compute_risk_profiles(
    tables: DataFrame, statements: DataFrame, policy: RiskPolicy | None = None
) -> DataFrame:
    """Compute a 0-100 risk score and its five factors for each entity id and each row without an id.

    Factors combine as independent probabilities, ``100 * (1 - product(1 - factor))``, so more evidence
    never lowers a score. Country risk scales with the sanctioned fraction of a country's listed entities.
    """
    policy = policy or RiskPolicy()
    listing_factors, owned = run_concurrently(
        tables.sparkSession,
        lambda: _compute_listing_factors(tables, policy),
        lambda: find_owned_by_topic(statements),
    )
    owners = owned.filter("hops > 0").toDF(
        "entity_id", "ownership_hops", "sanctioned_owner"
    )
    ownership_risk = f"coalesce({policy.direct_ownership}D * power({policy.ownership_decay}D, ownership_hops - 1), 0)"
    complement_product = " * ".join(f"(1 - {factor})" for factor in FACTORS)
    band_cases = " ".join(
        f"WHEN risk_score >= {min_score} THEN '{band}'"
        for band, min_score in BANDS.items()
    )
    return (
        join_lookup(listing_factors, owners, ["entity_id"], "left")
        .selectExpr("*", f"{ownership_risk} AS ownership_risk")
        .selectExpr("*", f"round(100 * (1 - {complement_product}), 1) AS risk_score")
        .selectExpr(
            *("first_object_key", "entity_id", "name", "risk_score"),
            f"CASE {band_cases} END AS risk_band",
            *(f"round({factor}, 4) AS {factor}" for factor in FACTORS),
            *("ownership_hops", "sanctioned_owner"),
        )
    )


def _compute_listing_factors(tables: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Compute the category, topic, country and program risk factors for each entity."""
    listings = tables.selectExpr(
        "*", "coalesce(concat('id ', entity_id), concat('row ', object_key)) AS subject"
    )
    labels_by_kind = f"""map('category', array(lower(table_name)), 'topic', {items("lower(topics)")},
                    'country', {items("lower(country)")}, 'program', {items("sanction_program")})"""
    signals = checkpoint(
        listings.selectExpr("subject", f"explode({labels_by_kind}) AS (kind, labels)")
        .selectExpr("subject", "kind", "explode(labels) AS label")
        .distinct()
    )
    sanctioned = signals.filter("kind = 'topic' AND label = 'sanction'").selectExpr(
        "subject", "true AS is_sanctioned"
    )
    country_shares = (
        signals.filter("kind = 'country'")
        .join(sanctioned, "subject", "left")
        .groupBy("kind", "label")
        .agg(expr("count(is_sanctioned) / count(*) AS sanctioned_share"))
    )

    category_weights = _to_map_literal(policy.categories)
    topic_weights = _to_map_literal(policy.topics)
    category_risk = f"array_max(map_values(map_filter({category_weights}, (word, risk) -> contains(label, word))))"
    topic_risk = f"coalesce({topic_weights}[label], {topic_weights}[substring_index(label, '.', 1)])"
    factors = (
        signals.join(broadcast_if_small(country_shares), ["kind", "label"], "left")
        .groupBy("subject")
        .agg(
            *to_columns(
                f"greatest(max(IF(kind = 'category', {category_risk}, NULL)), {policy.any_listing}D) AS category_risk",
                f"coalesce(max(IF(kind = 'topic', {topic_risk}, NULL)), 0) AS topic_risk",
                f"coalesce({policy.country}D * max(sanctioned_share), 0) AS country_risk",
                f"1 - power(1 - {policy.per_program}D, count_if(kind = 'program')) AS program_risk",
            )
        )
    )
    subjects = listings.groupBy("subject", "entity_id").agg(
        *to_columns(
            "min(object_key) AS first_object_key",
            "min_by(name, IF(name IS NULL, NULL, object_key)) AS name",
        )
    )
    # Force a sort-merge join. Both sides have one row per entity, but Spark underestimates
    # a narrow projection of a wide table and would broadcast it.
    return subjects.join(factors.hint("merge"), "subject")


def _to_map_literal(weights: dict[str, float]) -> str:
    pairs = ", ".join(f"{literal(name)}, {weight}D" for name, weight in weights.items())
    return f"CAST(map({pairs}) AS map<string, double>)"
