"""Predict the probability that a suggested mapping is accepted, based on past review decisions."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.logic import first_match, only_if
from shelflift.functions.text import name_key, extract_distinct_words
from shelflift.plans.warehouse import Source, Warehouse

HASH_BUCKETS = 1024


def suggestion_acceptance_model(spark: SparkSession, source: Source) -> DataFrame:
    """Score suggestions with logistic regression to prioritize review. Nothing is auto-approved.

    Labeled suggestions whose ID ends in 0 or 5 are held out as the ``test`` split. If the training
    set is missing a class, every suggestion gets the smoothed acceptance rate, with a prior of 0.5.
    """
    split = first_match(
        {"unlabeled": "label IS NULL", "test": "right(suggestion_id, 1) IN ('0', '5')"},
        "train",
    )
    features = _feature_columns()
    suggestions = (
        Warehouse.open(spark, source)["stg_ai_taxonomy_suggestions"]
        .withColumn("label", only_if("1 IN (is_approved, is_rejected)", "is_approved"))
        .withColumns(
            {
                "split": split,
                "words": extract_distinct_words("coalesce(suggested_reason, '')"),
                **features,
            }
        )
    )
    train = suggestions.filter("split = 'train'")
    num_examples, num_accepted = train.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_accepted < num_examples:
        suggestions = (
            _build_pipeline(list(features), num_examples)
            .fit(train)
            .transform(suggestions)
        )
        probability = F.get(vector_to_array("probability"), 1)
    else:
        probability = F.lit((num_accepted + 1) / (num_examples + 2))
    return suggestions.select(
        "suggestion_id",
        "split",
        "label",
        F.round(probability, 4).alias("accept_probability"),
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, excluding the reason text. None of them leaks the label."""
    confidence = "least(greatest(double(coalesce(model_confidence, 0.5)), 0.01), 0.99)"
    value = name_key("raw_value")
    target = name_key("suggested_canonical_value")
    return {
        "confidence": F.expr(f"4 * ({confidence} - 0.5)"),
        "log_odds": F.expr(f"ln({confidence} / (1 - {confidence}))"),
        "lacks_confidence": F.isnull("model_confidence"),
        "lacks_target": F.isnull("suggested_canonical_value"),
        "field_and_type": F.concat_ws("/", "source_field", "suggested_taxonomy_type"),
        "names_target": F.contains(value, target),
        "is_near_target": F.levenshtein(value, target, 2) >= 0,
    }


def _build_pipeline(feature_cols: list[str], num_examples: int) -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=feature_cols, outputCol="traits", numFeatures=HASH_BUCKETS
            ),
            HashingTF(
                inputCol="words", outputCol="word_counts", numFeatures=HASH_BUCKETS
            ),
            Normalizer(inputCol="word_counts", outputCol="reason"),
            VectorAssembler(inputCols=["traits", "reason"], outputCol="features"),
            # Standard normal prior on each weight: regularization weakens as the training set grows.
            LogisticRegression(
                regParam=1 / num_examples, standardization=False, maxIter=40
            ),
        ]
    )
