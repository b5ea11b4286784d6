"""Train a classifier on analyst labels to predict which screening alerts are true matches."""

import json
import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from watchlist_spark.functions.entity_names import token_sort_key, romanised, words
from watchlist_spark.functions.sql import to_columns, timestamp_literal
from watchlist_spark.functions.text import items
from watchlist_spark.operators.frames import (
    checkpoint_with_total,
    repartition_for_fanout,
)
from watchlist_spark.session import run_concurrently
from watchlist_spark.storage import FileSystem, checkpoint, replacing

log = logging.getLogger(__name__)

# Score assigned to every alert when there is no labelled training data.
DEFAULT_MATCH_SCORE = 0.5


@dataclass
class MatchScores:
    """Scoring results. ``rows`` has review_id and match_score; ``auc`` is the ROC AUC on the time-based holdout."""

    rows: DataFrame
    auc: float | None


def learn_match_scores(
    reviews: DataFrame, entities: DataFrame, train_cutoff: datetime, model_path: str
) -> MatchScores:
    """Train on labelled alerts raised before ``train_cutoff``, save the model, and score the remaining alerts.

    All features are binary, so there are only a few hundred distinct feature vectors. The regression
    iterates over these, weighted by count, and each alert's features are computed only once.
    """
    spark = reviews.sparkSession
    is_training = f"is_match IS NOT NULL AND raised_at < {timestamp_literal(train_cutoff)} AS is_example"
    alerts = checkpoint(
        with_evidence(reviews, entities).selectExpr(
            "review_id", "is_match", "evidence", is_training
        )
    )
    scoring_df = alerts.filter("NOT is_example")
    counts = (
        alerts.filter("is_example")
        .groupBy("evidence", "is_match")
        .count()
        .orderBy("evidence", "is_match")
    )
    train_df, train_count = checkpoint_with_total(counts)
    if not train_count:
        return MatchScores(
            scoring_df.selectExpr(
                "review_id", f"{DEFAULT_MATCH_SCORE}D AS match_score"
            ),
            None,
        )

    regression = LogisticRegression(
        weightCol="count", family="binomial", regParam=0.002, maxIter=25, tol=1e-4
    )
    features = array_to_vector(col("evidence")).alias("features")
    model = regression.fit(
        train_df.select(features, expr("double(is_match) AS label"), "count")
    )
    scored = score_alerts(model, scoring_df)
    with replacing(spark, model_path) as staging_dir:
        _, auc = run_concurrently(
            spark, lambda: model.save(staging_dir), lambda: compute_auc(scored)
        )
        FileSystem(spark, staging_dir).write_text(
            f"{staging_dir}/quality.json", json.dumps({"auc": auc})
        )
    log.info("match scores: AUC %s on the verdicts since %s", auc, train_cutoff)
    return MatchScores(scored.select("review_id", "match_score"), auc)


def score_alerts(model: LogisticRegressionModel, alerts: DataFrame) -> DataFrame:
    """Add ``match_score``, the probability of a true match, to alerts returned by ``with_evidence``."""
    terms = (
        f"{weight}D * evidence[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    )
    log_odds = " + ".join([f"double('{model.intercept}')", *terms])
    return alerts.selectExpr(
        "*", f"round(1 / (1 + exp(-({log_odds}))), 6) AS match_score"
    )


def with_evidence(alerts: DataFrame, entities: DataFrame) -> DataFrame:
    """Add ``evidence``: binary features comparing an alert's name, birth date and country with the matched entity."""
    listed_entities = entities.selectExpr(
        "object_key",
        "nullif(concat_ws(';', replace(name, ';', ' '), alias), '') AS listed_names",
        "birth_date AS listed_birth_date",
        "concat_ws(';', country, nationality) AS listed_country",
    )
    name_variants = f"transform(split({romanised('listed_names')}, ';'), spelling -> {words('spelling')})"
    edit_distance = (
        f"levenshtein({token_sort_key('asked')}, {token_sort_key('spelling')})"
    )
    unmatched_count = """size(filter(array_except(asked, spelling),
        word -> length(word) > 1 OR NOT exists(spelling, whole -> startswith(whole, word))))"""

    def extract_years(dates: str) -> str:
        return f"regexp_extract_all({dates}, '[0-9]{{4}}', 0)"

    def has_overlap(left: str, right: str) -> str:
        return f"IF(array_size({left}) > 0 AND array_size({right}) > 0, arrays_overlap({left}, {right}), NULL)"

    comparisons = (
        repartition_for_fanout(
            alerts.join(listed_entities, "object_key", "left"), "review_id"
        )
        .selectExpr(
            "*",
            f"nullif({words(romanised('subject_name'))}, array()) AS asked",
            f"{name_variants} AS spellings",
        )
        .selectExpr(
            "*",
            f"array_min(transform(spellings, spelling -> {edit_distance})) AS typos",
            f"array_min(transform(spellings, spelling -> {unmatched_count})) AS unmatched_words",
            f"{has_overlap(items('birth_date'), items('listed_birth_date'))} AS same_date",
            f"{has_overlap(extract_years('birth_date'), extract_years('listed_birth_date'))} AS same_year",
            f"{has_overlap(items('lower(country)'), items('lower(listed_country)'))} AS same_country",
        )
    )
    features = (
        *(f"typos <= {threshold}" for threshold in (0, 1, 2, 4)),
        "typos IS NULL",
        "unmatched_words = 0",
        "unmatched_words > 1",
        *(
            "same_date",
            "same_year",
            "NOT same_year",
            "same_country",
            "NOT same_country",
        ),
    )
    flags = ", ".join(f"IF({feature}, 1D, 0D)" for feature in features)
    return comparisons.selectExpr(*alerts.columns, f"array({flags}) AS evidence")


def compute_auc(scored: DataFrame) -> float | None:
    """Compute ROC AUC: the fraction of positive-negative pairs in which the positive scores higher.

    Ties count as half. The number of distinct scores is bounded by the number of distinct feature vectors.
    """
    label_counts = to_columns(
        "count_if(is_match) AS hits", "count_if(NOT is_match) AS misses"
    )
    counts_by_score = scored.groupBy("match_score").agg(*label_counts)
    cumulative_counts = counts_by_score.selectExpr(
        "*", "sum(misses) OVER (ORDER BY match_score) - misses / 2 AS beaten"
    )
    return cumulative_counts.selectExpr(
        "try_divide(sum(hits * beaten), double(sum(hits)) * sum(misses))"
    ).first()[0]
