"""Entity network analysis based on shared identifiers and ownership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from watchlist_spark.functions.sql import to_columns, literal, is_in
from watchlist_spark.functions.text import clean_text, trim_whitespace
from watchlist_spark.operators.frames import checkpoint_with_total
from watchlist_spark.operators.graph import connected_components, find_nearest_origins
from watchlist_spark.operators.joins import broadcast_if_small, join_lookup
from watchlist_spark.operators.statements import IS_NAME_STATEMENT, HAS_ID
from watchlist_spark.storage import checkpoint, materialize

IDENTIFIER_PROPS = ("registrationNumber", "email", "phone")


def cluster_entities(
    statements: DataFrame, props: tuple[str, ...] = IDENTIFIER_PROPS
) -> DataFrame:
    """Assign each entity id to a cluster of ids transitively connected by shared identifiers.

    Entities that share an identifier are linked to the smallest id among them rather than pairwise,
    so the edge count stays linear even when millions share a placeholder phone number.
    """
    statements_with_id = statements.filter(HAS_ID)
    identifiers = checkpoint(
        statements_with_id.filter(is_in("prop", props))
        .selectExpr(
            "entity_id AS a",
            f"concat(lower({clean_text('value')}), ' ', prop) AS identifier",
        )
        .filter("identifier IS NOT NULL")
    )
    shared = (
        identifiers.groupBy("identifier")
        .agg(*to_columns("min(a) AS b", "max(a) AS last"))
        .filter("b != last")
    )
    labels = connected_components(
        join_lookup(identifiers, shared, ["identifier"]).select("a", "b").distinct()
    )
    clusters = labels.groupBy("component").agg(
        *to_columns("min(node) AS cluster_id", "count(*) AS cluster_size")
    )
    members = join_lookup(labels, clusters, ["component"]).withColumnRenamed(
        "node", "entity_id"
    )
    return (
        statements_with_id.select("entity_id")
        .distinct()
        .join(members, "entity_id", "left")
        .selectExpr(
            "entity_id",
            "coalesce(cluster_id, entity_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def find_owned_by_topic(statements: DataFrame, topic: str = "sanction") -> DataFrame:
    """Return the entities listed for a topic and all entities they own directly or indirectly."""
    facts = _filter_ownership_facts(statements, topic)
    reachable = find_nearest_origins(
        _get_listed_nodes(facts),
        _filter_by_prop(facts, "owner"),
        _filter_by_prop(facts, "asset"),
    )
    return reachable.toDF("entity_id", "hops", "origin_id")


def find_blocked_by_ownership(
    statements: DataFrame, topic: str = "sanction", threshold: int = 50
) -> DataFrame:
    """Return unlisted entities at least ``threshold`` percent owned, in aggregate, by blocked entities.

    An entity is blocked if it is listed or meets this rule itself. A link's share is its largest plain
    numeric percentage not exceeding 100. It counts once towards each of the link's assets if an owner
    other than that asset is blocked. ``blocked_share`` is the resulting total, and ``listed_share`` is
    the total for listed owners only. Shares are summed as decimals to keep the totals exact.

    Links that meet the threshold on their own are traversed to any depth in a single search. Only
    holdings that must be aggregated require another iteration.
    """
    facts = _filter_ownership_facts(statements, topic, "percentage")
    listed = _get_listed_nodes(facts).distinct()
    owners = _filter_by_prop(facts, "owner")
    percent_expr = "try_cast(IF(node RLIKE '\\\\A[0-9]+([.][0-9]+)?\\\\z', node, NULL) AS decimal(28, 24)) AS percent"
    percentages = (
        _filter_by_prop(facts, "percentage")
        .selectExpr("link", percent_expr)
        .filter("percent <= 100")
    )
    shares = percentages.groupBy("link").agg(expr("max(percent) AS share"))
    holdings = materialize(
        join_lookup(_filter_by_prop(facts, "asset").distinct(), shares, ["link"])
    )
    controlling_holdings = holdings.filter(f"share >= {threshold:d}").drop("share")

    def sum_shares(shareholders: DataFrame, output_col: str) -> DataFrame:
        owners_by_link = join_lookup(
            owners, shareholders, ["node"], "left_semi"
        ).groupBy("link")
        owner_bounds = owners_by_link.agg(
            *to_columns("min(node) AS first_owner", "max(node) AS last_owner")
        )
        external_holdings = join_lookup(holdings, owner_bounds, ["link"]).filter(
            "first_owner != node OR last_owner != node"
        )
        return external_holdings.groupBy("node").agg(F.sum("share").alias(output_col))

    blocked = listed
    newly_blocked = listed
    new_count = None
    while new_count != 0:
        blocked = materialize(
            blocked.union(
                find_nearest_origins(
                    newly_blocked, owners, controlling_holdings
                ).select("node")
            ).distinct()
        )
        controlled = checkpoint(
            sum_shares(blocked, "blocked_share").filter(
                f"blocked_share >= {threshold:d}"
            )
        )
        newly_blocked, new_count = checkpoint_with_total(
            controlled.select("node").join(blocked, "node", "left_anti")
        )

    unlisted = broadcast_if_small(
        controlled.join(listed, "node", "left_anti").join(
            sum_shares(listed, "listed_share"), "node", "left"
        )
    ).withColumnRenamed("node", "entity_id")
    names = (
        statements.filter(IS_NAME_STATEMENT)
        .join(unlisted, "entity_id", "left_semi")
        .groupBy("entity_id")
        .agg(expr(f"min_by({trim_whitespace('value')}, line_no) AS name"))
    )
    return names.join(unlisted, "entity_id", "right").selectExpr(
        "entity_id",
        "name",
        "double(blocked_share) AS blocked_share",
        "double(coalesce(listed_share, 0)) AS listed_share",
    )


def _filter_ownership_facts(
    statements: DataFrame, topic: str, *extra_props: str
) -> DataFrame:
    """Select listing and ownership statements, with the entity id as ``link`` and the value as ``node``."""
    return checkpoint(
        statements.filter(
            f"{HAS_ID} AND {is_in('prop', ('owner', 'asset', 'topics', *extra_props))}"
        )
        .select(
            col("entity_id").alias("link"),
            "prop",
            expr(f"{trim_whitespace('value')} AS node"),
        )
        .filter(f"IF(prop = 'topics', node = {literal(topic)}, node != '')")
    )


def _get_listed_nodes(facts: DataFrame) -> DataFrame:
    return facts.filter("prop = 'topics'").selectExpr("link AS node")


def _filter_by_prop(facts: DataFrame, prop: str) -> DataFrame:
    return facts.filter(col("prop") == prop).drop("prop")
