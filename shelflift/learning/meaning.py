"""Suggest mappings from the context a value occurs in, rather than from string similarity.

Regardless of spelling, an unknown platform name maps to the platform on the campaign's other rows,
and an unknown stock code that co-occurs with zero inventory maps to out of stock.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.logic import first_match, only_if
from shelflift.functions.metrics import ratio, sum_measures
from shelflift.functions.parsing import is_blank, to_number
from shelflift.functions.text import clean_name, extract_distinct_words
from shelflift.operators.joins import join_table
from shelflift.operators.reshape import union_all
from shelflift.operators.taxonomy import MAPPING_KEY, get_canonical_values
from shelflift.operators.voting import (
    EvidenceConfig,
    learn_votes,
    tally_votes,
    explode_features,
)
from shelflift.plans.catalog import TAXONOMY
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.session import materialize
from shelflift.sources.schemas import EVENT_FEED, PERFORMANCE_FEED, SALES_FEED
from shelflift.sources.store import TableStore

# For each governed column, the same-row context features that help predict its canonical value.
# Currency and attribution window have none, since one campaign can legitimately use several.
CONTEXTS = {
    SALES_FEED: {
        "on_hand_status": ["stock cover"],
        "region": ["retailer"],
        "country": ["retailer"],
    },
    PERFORMANCE_FEED: {
        "platform": ["campaign"],
        "attribution_window": [],
        "currency": [],
    },
    EVENT_FEED: {"platform": ["campaign", "event name"]},
    "marketing_campaigns_raw": {
        "platform": ["campaign"],
        "funnel_stage": [],
        "region": [],
    },
    "products_raw": {"product_status": []},
    "retailers_raw": {
        "channel": [],
        "region": ["retailer"],
        "country": ["retailer"],
        "retailer_tier": [],
    },
}

# Inventory relative to weekly sales: no stock, under one week of supply, or at least one week.
STOCK_COVER_LEVELS = ["none", "low", "ample"]

EVIDENCE = {
    "campaign": EvidenceConfig(trust=0.95, weight=2),
    "retailer": EvidenceConfig(trust=0.95, weight=2),
    "stock cover": EvidenceConfig(trust=0.95, weight=2),
    "event name": EvidenceConfig(trust=0.95, weight=2),
    "word": EvidenceConfig(trust=0.95, weight=1),
}


def semantic_mapping_suggestions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Suggest canonical values for unmapped values, and types for campaign codes that lack one.

    Suggestions are written to ``semantic_proposals``, each with an explanation. Every unmapped
    value gets a row. Its target is null if there is no evidence, if reviewers already rejected the
    top prediction, or if the prediction has different numbers, e.g. ``7d_click`` for ``28d_click``.
    """
    warehouse = Warehouse.open(spark, source)
    reviews = warehouse["stg_ai_taxonomy_suggestions"].selectExpr(
        "suggested_taxonomy_type AS taxonomy_type",
        "raw_value",
        "suggested_canonical_value AS label",
        "is_approved",
        "is_rejected",
    )
    mappings = get_canonical_values(warehouse[TAXONOMY]).withColumnRenamed(
        "canonical_value", "label"
    )
    occurrences = materialize(_get_labelled_occurrences(warehouse, mappings))
    examples = union_all([occurrences, mappings, reviews.filter("is_approved = 1")])
    predictions = _classify(
        occurrences.filter("label IS NULL"), examples.filter("label IS NOT NULL")
    )
    rejected = reviews.filter("is_rejected = 1").drop("is_approved").distinct()
    numeric_tokens = [
        F.regexp_extract_all(name, F.lit("0*([0-9]+)"))
        for name in ("raw_value", "label")
    ]
    abstain_reason = first_match(
        {
            "No known value resembles it.": "label IS NULL",
            "The likeliest meaning was already rejected.": "is_rejected = 1",
            "The likeliest meaning has other numbers.": (
                (F.least(*map(F.size, numeric_tokens)) > 0)
                & (numeric_tokens[0] != numeric_tokens[1])
            ),
        }
    )
    proposals = join_table(predictions, rejected, [*MAPPING_KEY, "label"]).select(
        F.col("taxonomy_type").alias("suggested_taxonomy_type"),
        "raw_value",
        only_if(abstain_reason.isNull(), "label").alias("suggested_canonical_value"),
        only_if(abstain_reason.isNull(), "confidence").alias("model_confidence"),
        F.coalesce(abstain_reason, _format_reason()).alias("suggested_reason"),
        "source_rows",
        F.lit(1).alias("is_pending_review"),
    )
    return TableStore(spark, output_dir).replace("semantic_proposals", proposals)


def _classify(occurrences: DataFrame, examples: DataFrame) -> DataFrame:
    """Predict a label for each value, weighting each context by its share of the value's rows."""
    value_counts = (
        occurrences.filter("kind IS NULL")
        .groupBy(*MAPPING_KEY)
        .agg(F.sum("row_count").alias("source_rows"))
    )
    contexts = join_table(
        occurrences.filter("kind IS NOT NULL").drop("label"), value_counts, MAPPING_KEY
    )
    scope_cols = ["taxonomy_type"]
    predictions = tally_votes(
        _extract_features(union_all([value_counts, contexts])),
        learn_votes(
            _extract_features(examples),
            scope_cols,
            support="if(kind = 'word', 1, row_count)",
        ),
        scope_cols,
        ["raw_value", "source_rows"],
        EVIDENCE,
        presence="coalesce(row_count / source_rows, 1)",
    )
    return join_table(value_counts, predictions.drop("source_rows"), MAPPING_KEY)


def _get_labelled_occurrences(warehouse: Warehouse, mappings: DataFrame) -> DataFrame:
    """Return occurrences of governed values and campaign codes, with their ``label`` where known."""
    governed_counts = (
        union_all(
            _count_occurrences(warehouse[table], contexts)
            for table, contexts in CONTEXTS.items()
        )
        .groupBy(*MAPPING_KEY, "kind", "feature")
        .agg(*sum_measures(["row_count"]))
    )
    campaign_codes = warehouse["marketing_campaigns_raw"].selectExpr(
        "'campaign_type' AS taxonomy_type",
        "campaign_code AS raw_value",
        "nullif(trim(campaign_type), '') AS label",
        "bigint(1) AS row_count",
    )
    return union_all(
        [join_table(governed_counts, mappings, MAPPING_KEY), campaign_codes]
    ).filter(~is_blank("raw_value"))


def _count_occurrences(df: DataFrame, contexts: dict[str, list[str]]) -> DataFrame:
    """Count occurrences of each value per context. Rows with a null ``kind`` count all occurrences."""
    stock_cover = ratio(
        to_number("inventory_units"), F.greatest(to_number("units_sold"), F.lit(1))
    )
    cover_bucket = F.width_bucket(stock_cover, F.lit(1e-9), F.lit(1.0), 1).cast("int")
    context_exprs = {
        "campaign": F.col("campaign_id"),
        "retailer": F.upper("retailer_id"),
        "event name": clean_name("raw_event_name"),
        "stock cover": F.get(F.lit(STOCK_COVER_LEVELS), cover_bucket),
    }
    used_kinds = sorted({kind for kinds in contexts.values() for kind in kinds})
    stack_rows = [f"'{name}', {name}, string(NULL), string(NULL)" for name in contexts]
    for name, kinds in contexts.items():
        stack_rows += [f"'{name}', {name}, '{kind}', `{kind}`" for kind in kinds]
    return (
        df.groupBy(*contexts, *[context_exprs[kind].alias(kind) for kind in used_kinds])
        .agg(F.count("*").alias("row_count"))
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (taxonomy_type, raw_value, kind, feature)",
            "row_count",
        )
    )


def _extract_features(df: DataFrame) -> DataFrame:
    word_features = explode_features(
        df.filter("kind IS NULL"), "word", extract_distinct_words("raw_value")
    )
    return union_all([df.filter("feature IS NOT NULL"), word_features])


def _format_reason() -> Column:
    word_reason = F.format_string(
        "Known values with the word '%s' mostly mean %s.", "feature", "label"
    )
    context_reason = F.format_string(
        "It comes with %s '%s', where known values mostly mean %s.",
        "kind",
        "feature",
        "label",
    )
    return F.when(F.expr("kind = 'word'"), word_reason).otherwise(context_reason)
