"""Train a classifier on labelled rows to predict entity types for lists that don't provide them."""

import json
import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from watchlist_spark.functions.entity_names import words
from watchlist_spark.functions.sql import timestamp_literal
from watchlist_spark.session import run_concurrently
from watchlist_spark.storage import FileSystem, checkpoint, replacing

log = logging.getLogger(__name__)

FEATURE_COUNT = 2**14

# Columns whose null indicators help distinguish people from companies and vessels.
FEATURE_COLUMNS = (
    "birth_date",
    "nationality",
    "position",
    "registration_number",
    "legal_form",
    "incorporation_date",
    "website",
)


@dataclass
class TypePredictions:
    """``rows`` has object_key, predicted_type and confidence. ``accuracy`` is measured on the time-based holdout."""

    rows: DataFrame
    accuracy: float | None


def learn_entity_types(
    entities: DataFrame, train_cutoff: datetime, model_path: str
) -> TypePredictions:
    """Train on labelled rows created before ``train_cutoff``, save the model, and predict types for all other rows.

    Naive Bayes trains in a single pass and only sums counts, so the model doesn't depend on how the
    rows are partitioned.
    """
    spark = entities.sparkSession
    is_training = (
        f"entity_type IS NOT NULL AND created_at < {timestamp_literal(train_cutoff)}"
    )
    train_df = entities.filter(is_training)
    scoring_df = entities.filter(f"NOT ({is_training})")
    if train_df.isEmpty():
        null_predictions = scoring_df.selectExpr(
            "object_key", "string(NULL) AS predicted_type", "double(NULL) AS confidence"
        )
        return TypePredictions(null_predictions, None)

    label_indexer = StringIndexer(inputCol="entity_type", outputCol="label").fit(
        train_df
    )
    stages = [
        HashingTF(inputCol="clues", outputCol="features", numFeatures=FEATURE_COUNT),
        NaiveBayes(smoothing=0.01),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_type",
            labels=label_indexer.labels,
        ),
    ]
    model = Pipeline(stages=stages).fit(
        label_indexer.transform(_with_feature_tokens(train_df))
    )

    def predict() -> TypePredictions:
        predictions = checkpoint(predict_entity_types(model, scoring_df))
        (accuracy,) = predictions.selectExpr(
            "avg(int(predicted_type = entity_type))"
        ).first()
        return TypePredictions(predictions.drop("entity_type"), accuracy)

    with replacing(spark, model_path) as staging_dir:
        _, result = run_concurrently(spark, lambda: model.save(staging_dir), predict)
        FileSystem(spark, staging_dir).write_text(
            f"{staging_dir}/quality.json", json.dumps({"accuracy": result.accuracy})
        )
    log.info(
        "entity types: accuracy %s on the rows typed since %s",
        result.accuracy,
        train_cutoff,
    )
    return result


def predict_entity_types(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predict entity types for new rows using a fitted model, such as ``PipelineModel.load(model_path)``."""
    confidence = F.round(array_max(vector_to_array(col("probability"))), 6).alias(
        "confidence"
    )
    return model.transform(_with_feature_tokens(df)).select(
        "object_key", "entity_type", "predicted_type", confidence
    )


def _with_feature_tokens(df: DataFrame) -> DataFrame:
    """Build feature tokens from each row's name structure and populated attributes."""
    feature_exprs = {
        "last word": "try_element_at(name_words, -1)",
        "ending": "right(try_element_at(name_words, -1), 2)",
        "words": "least(size(name_words), 5)",
        "capitals": "name = upper(name)",
        "digits": "name RLIKE '[0-9]'",
        "legal form": "lower(legal_form)",
        "number shape": "regexp_replace(upper(substring_index(registration_number, ';', 1)), '[0-9]+', '9')",
        **{column: f"{column} IS NULL" for column in FEATURE_COLUMNS},
    }
    tokens = ", ".join(
        f"concat_ws('=', '{name}', string({expr}))"
        for name, expr in feature_exprs.items()
    )
    return df.selectExpr("*", f"{words('name')} AS name_words").selectExpr(
        "object_key", "entity_type", f"array({tokens}) AS clues"
    )
