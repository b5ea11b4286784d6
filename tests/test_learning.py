"""Evaluate the entity type and match scoring models on held-out data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import expr, upper

from tests.support import LOADED_AT, loaded, rows, table
from watchlist_spark.plans.learn_matches import (
    learn_match_scores,
    score_alerts,
    with_evidence,
)
from watchlist_spark.plans.learn_types import learn_entity_types, predict_entity_types
from watchlist_spark.queries.analysis import MATCH_TRAINING_CUTOFF, TYPE_TRAINING_CUTOFF
from watchlist_spark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_entity_type_model_is_accurate_without_label_leakage(
    spark, data_root, tmp_path, folder
):
    entities_df = read_table(spark, str(data_root / folder), "loaded_entities")
    model_path = str(tmp_path / "model")
    result = learn_entity_types(entities_df, TYPE_TRAINING_CUTOFF, model_path)
    holdout = rows(
        result.rows.join(entities_df, "object_key").filter("entity_type IS NOT NULL"),
        "entity_type",
        "predicted_type",
    )
    accuracy = sum(actual == predicted for actual, predicted in holdout) / len(holdout)
    assert accuracy == pytest.approx(result.accuracy)
    assert accuracy >= 0.8
    assert accuracy > max(Counter(actual for actual, _ in holdout).values()) / len(
        holdout
    )

    predictions_df = predict_entity_types(
        PipelineModel.load(model_path),
        entities_df.join(result.rows, "object_key", "left_semi"),
    )
    assert rows(predictions_df.drop("entity_type")) == rows(result.rows)
    masked_df = entities_df.withColumn(
        "entity_type", expr("IF(created_at < '2025-04-01', entity_type, 'Hidden')")
    ).repartition(5)
    assert rows(
        learn_entity_types(masked_df, TYPE_TRAINING_CUTOFF, model_path).rows
    ) == rows(result.rows)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_match_model_ranks_true_matches_higher_without_label_leakage(
    spark, data_root, tmp_path, folder
):
    reviews_df, entities_df = (
        read_table(spark, str(data_root / folder), name)
        for name in ("match_reviews", "loaded_entities")
    )
    model_path = str(tmp_path / "model")
    result = learn_match_scores(
        reviews_df, entities_df, MATCH_TRAINING_CUTOFF, model_path
    )
    scored_df = result.rows.join(reviews_df, "review_id")
    positive_scores, negative_scores = (
        np.array(rows(scored_df.filter(condition), "match_score"))
        for condition in ("is_match", "NOT is_match")
    )
    auc = (positive_scores > negative_scores.T).mean() + (
        positive_scores == negative_scores.T
    ).mean() / 2
    assert auc == pytest.approx(result.auc)
    assert auc >= 0.85

    predictions_df = score_alerts(
        LogisticRegressionModel.load(model_path),
        with_evidence(scored_df.drop("match_score"), entities_df),
    )
    assert rows(predictions_df, "review_id", "match_score") == rows(result.rows)
    altered_df = reviews_df.repartition(3).withColumns(
        {
            "is_match": expr("IF(raised_at < '2025-05-15', is_match, NOT is_match)"),
            "subject_name": upper("subject_name"),
            "country": upper("country"),
        }
    )
    assert rows(
        learn_match_scores(
            altered_df, entities_df, MATCH_TRAINING_CUTOFF, model_path
        ).rows
    ) == rows(result.rows)


def test_models_handle_empty_or_single_class_training_data(spark, tmp_path):
    model_path = str(tmp_path / "model")
    assert rows(
        learn_entity_types(loaded(spark, {}), TYPE_TRAINING_CUTOFF, model_path).rows
    ) == [(1, None, None)]
    single_class_df = loaded(spark, {}, {"entity_type": "Person"})
    assert rows(
        learn_entity_types(single_class_df, TYPE_TRAINING_CUTOFF, model_path).rows
    ) == [(1, "Person", 1.0)]

    for label, score in ((None, 0.5), (False, 0.0), (True, 1.0)):
        reviews_df = table(
            spark,
            "match_reviews",
            [
                (i, LOADED_AT, None, None, None, 9, v)
                for i, v in enumerate([None, label])
            ],
        )
        assert rows(
            learn_match_scores(
                reviews_df, single_class_df, MATCH_TRAINING_CUTOFF, model_path
            ).rows
        )[0] == (0, score)
