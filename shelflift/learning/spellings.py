"""Suggest mappings for new values and event names based on string similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.text import lower_without_spaces
from shelflift.governance.coverage import get_value_usage
from shelflift.models.funnel import EVENT_KEY
from shelflift.operators.joins import join_table
from shelflift.operators.reshape import union_all
from shelflift.operators.similarity import join_on_substring, explode_one_edit_patterns
from shelflift.operators.taxonomy import MAPPING_KEY
from shelflift.operators.voting import (
    EvidenceConfig,
    character_ngrams,
    learn_votes,
    tally_votes,
    explode_features,
)
from shelflift.plans.catalog import TAXONOMY
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.session import materialize
from shelflift.sources.store import TableStore

EVIDENCE = {
    "one_edit": EvidenceConfig(trust=0.99, weight=9),
    "known_name": EvidenceConfig(trust=0.95, weight=9),
    "letters": EvidenceConfig(trust=0.8, weight=0.25),
    "prior": EvidenceConfig(trust=0.1, weight=1),
}


def taxonomy_mapping_classifier(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Suggest a canonical value for each unmapped value and write it to ``taxonomy_proposals``.

    Mapped values within an edit distance of 1 take precedence, followed by shared character
    n-grams. The final fallback is the taxonomy type's most common value, with confidence near 0.
    """
    warehouse = Warehouse.open(spark, source)
    unmapped = materialize(
        get_value_usage(warehouse).filter("is_mapped = 0 AND trim(raw_value) <> ''")
    )
    examples = (
        warehouse[TAXONOMY]
        .select(
            "taxonomy_type",
            lower_without_spaces("raw_value").alias("text"),
            "canonical_value",
        )
        .withColumnRenamed("canonical_value", "label")
        .dropna()
        .distinct()
    )

    def extract_features(df: DataFrame) -> DataFrame:
        edit_features = explode_one_edit_patterns(df, "text").selectExpr(
            *df.columns, "hex(pattern) AS feature", "'one_edit' AS kind"
        )
        return union_all([edit_features, _extract_fallback_features(df)])

    scope_cols = ["taxonomy_type"]
    unmapped_features = extract_features(
        unmapped.withColumn("text", lower_without_spaces("raw_value"))
    )
    votes = learn_votes(extract_features(examples), scope_cols)
    predictions = tally_votes(
        unmapped_features, votes, scope_cols, ["raw_value"], EVIDENCE
    )
    proposals = join_table(unmapped, predictions, MAPPING_KEY).selectExpr(
        *MAPPING_KEY,
        "source_rows",
        "label AS suggested_canonical_value",
        "confidence AS model_confidence",
        "1 AS is_pending_review",
    )
    return TableStore(spark, output_dir).replace("taxonomy_proposals", proposals)


def funnel_event_classifier(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Suggest a stage and type for each unmapped event name and write them to ``event_proposals``.

    Platforms rename events by adding prefixes or suffixes, so substring matches on mapped names
    from any platform take precedence. Shared character n-grams are the fallback.
    """
    warehouse = Warehouse.open(spark, source)
    unmapped = materialize(
        warehouse["int_funnel_event_mapping"]
        .filter(
            "dq_unmapped_event = 1 AND platform IS NOT NULL AND raw_event_name <> ''"
        )
        .groupBy(*EVENT_KEY)
        .agg(F.count("*").alias("event_rows"))
    ).withColumn("text", F.col("raw_event_name"))
    examples = warehouse["funnel_event_map"].selectExpr(
        "raw_event_name AS text", "(canonical_stage, canonical_event_type) AS label"
    )
    name_features = explode_features(examples, "known_name", F.array("text"))
    substring_features = explode_features(
        join_on_substring(
            unmapped, "text", examples.selectExpr("text AS part"), "part"
        ),
        "known_name",
        F.array("part"),
    )
    votes = learn_votes(
        union_all([name_features, _extract_fallback_features(examples)]), []
    )
    unmapped_features = union_all(
        [substring_features, _extract_fallback_features(unmapped)]
    )
    predictions = tally_votes(unmapped_features, votes, [], EVENT_KEY, EVIDENCE)
    proposals = join_table(unmapped, predictions, EVENT_KEY).selectExpr(
        *EVENT_KEY,
        "event_rows",
        "label.canonical_stage AS suggested_stage",
        "label.canonical_event_type AS suggested_event_type",
        "confidence AS model_confidence",
        "1 AS requires_human_review",
    )
    return TableStore(spark, output_dir).replace("event_proposals", proposals)


def _extract_fallback_features(df: DataFrame) -> DataFrame:
    ngram_features = explode_features(df, "letters", character_ngrams("text"))
    return union_all([ngram_features, explode_features(df, "prior", F.lit([""]))])
