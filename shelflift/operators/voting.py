"""A weighted voting classifier in which each feature votes for its most frequent label.

Training is one aggregation and prediction is one many-to-one join, so items are never compared with
training examples or with all labels. Each prediction includes its deciding feature to support
manual review.

Examples and items are in long format, with one row per ``kind`` and ``feature``.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.operators.joins import join_table


class EvidenceConfig(NamedTuple):
    """Voting parameters for one kind of feature.

    Attributes:
        trust: The maximum confidence for this kind. A kind is used only if the item has no known
            feature of a higher-trust kind; kinds with equal trust vote together.
        weight: The weight of one feature's vote. Votes that sum to 1 give a confidence of half
            the trust.
    """

    trust: float
    weight: float


def explode_features(df: DataFrame, kind: str, features: Column) -> DataFrame:
    """Explode a string array into one row per distinct ``feature``, tagged with ``kind``."""
    exploded = df.withColumn("feature", F.explode(F.array_distinct(features)))
    return exploded.withColumn("kind", F.lit(kind))


def character_ngrams(text_col: str, size: int = 3) -> Column:
    """Return a string's character n-grams of length ``size``, with start and end markers."""
    positions = f"sequence(1, greatest(length({text_col}) + {3 - size}, 1))"
    return F.expr(
        f"transform({positions}, place -> substr('^' || {text_col} || '$', place, {size}))"
    )


def learn_votes(
    examples: DataFrame, group_cols: Sequence[str], support: str = "1"
) -> DataFrame:
    """Return each feature's most frequent ``label`` and its ``share`` of the feature's examples.

    Args:
        group_cols: Columns that identify independent problems, each with its own labels.
        support: SQL expression for the number of observations that a row represents.
    """
    feature_keys = [*group_cols, "kind", "feature"]
    return (
        examples.groupBy(*feature_keys, "label")
        .agg(F.expr(f"sum({support}) AS support"))
        .groupBy(*feature_keys)
        .agg(
            F.expr("min((-support, label)).label AS label"),
            F.expr("max(support) / sum(support) AS share"),
        )
    )


def tally_votes(
    items: DataFrame,
    votes: DataFrame,
    group_cols: Sequence[str],
    item_keys: Sequence[str],
    evidence_configs: Mapping[str, EvidenceConfig],
    presence: str = "1",
) -> DataFrame:
    """Predict a ``label`` and its ``confidence`` for each item with at least one known feature.

    ``kind`` and ``feature`` identify the strongest vote for that label.

    Args:
        presence: SQL expression for the fraction of an item that a feature applies to, from 0 to 1.
    """
    trust, weight = (
        F.map_from_arrays(
            F.lit(list(evidence_configs)), F.lit(list(map(float, values)))
        )[F.col("kind")]
        for values in zip(*evidence_configs.values())
    )
    weight = weight * F.expr(presence)
    # Squaring the share down-weights features that are split between labels. Decimals make the
    # sums, and therefore ties, independent of summation order.
    weighted_votes = join_table(
        items, votes, [*group_cols, "kind", "feature"], "inner"
    ).withColumns(
        {
            "trust": trust,
            "heard": (weight * F.col("share")).cast("decimal(8, 6)"),
            "vote": (weight * F.pow("share", 2)).cast("decimal(8, 6)"),
        }
    )
    return (
        weighted_votes.groupBy(*group_cols, *item_keys, "trust", "label")
        .agg(
            F.sum("vote").alias("score"),
            F.sum("heard").alias("heard"),
            F.expr("min((-vote, kind, feature)) AS strongest"),
        )
        .groupBy(*group_cols, *item_keys, "trust")
        .agg(
            F.expr("min((-score, label, strongest)) AS winner"),
            F.expr("round(trust * max(score) / (sum(heard) + 1), 4) AS confidence"),
        )
        .groupBy(*group_cols, *item_keys)
        .agg(F.expr("max((trust, confidence, winner)) AS best"))
        .select(
            *group_cols,
            *item_keys,
            "best.winner.label",
            "best.confidence",
            "best.winner.strongest.kind",
            "best.winner.strongest.feature",
        )
    )
