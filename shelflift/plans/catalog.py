"""Catalog of warehouse relations, with the layer, build function and inputs of each."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from shelflift.models import (
    baselines,
    campaigns,
    dates,
    funnel,
    lift,
    mappings,
    performance,
    products,
    promotions,
    retailers,
    sales,
    summary,
)
from shelflift.sources.schemas import EVENT_FEED, PERFORMANCE_FEED, SALES_FEED

TAXONOMY = "stg_taxonomy_lookup"
SUPPLEMENT = "reviewed_supplement"
DEDUPLICATED_SALES = "chosen_sales"


@dataclass(frozen=True)
class Model:
    """A build function and its input relations. A function without inputs receives the session.

    Attributes:
        sales_subset: A view of only the raw sales rows that can affect the model. It replaces
            the full feed when the staged sales are not stored.
        chosen_subset: The equivalent view of the deduplicated sales, used when they are
            materialized.
        staged_subset: The equivalent view of the staged sales, used when they are available but
            the sales fact is not.
        shared: Relations read by several branches of the model. They are computed once, in this
            order, when the model is published directly from the inputs.
        rereads: An input that the function scans twice if it is stored, or staged from
            materialized sales. An extra argument tells the function when this applies.
    """

    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    sales_subset: str | None = None
    chosen_subset: str | None = None
    staged_subset: str | None = None
    shared: tuple[str, ...] = ()
    rereads: str | None = None

    @property
    def settings(self) -> list[str]:
        """The ``Settings`` fields that the function takes as keyword-only parameters."""
        return inspect.getfullargspec(self.function).kwonlyargs


def _model(function: Callable[..., DataFrame], *inputs: str, **options) -> Model:
    return Model(function, inputs, **options)


def _alias_model(name: str) -> Model:
    return _model(lambda df: df, name)


LAYERS = {
    "staging": {
        TAXONOMY: _model(mappings.build_taxonomy, "taxonomy_lookup_raw", SUPPLEMENT),
        "stg_pos_weekly": _model(
            sales.stage_sales,
            DEDUPLICATED_SALES,
            "products_raw",
            "retailers_raw",
            TAXONOMY,
        ),
        "stg_marketing_performance": _model(
            performance.stage_performance, "chosen_performance", TAXONOMY
        ),
        "stg_funnel_events": _model(funnel.stage_events, EVENT_FEED, TAXONOMY),
        "stg_products": _model(
            products.stage_products, "chosen_products", "taxonomy_lookup_raw"
        ),
        "stg_retailers": _model(retailers.stage_retailers, "retailers_raw", TAXONOMY),
        "stg_campaigns": _model(
            campaigns.stage_campaigns,
            "marketing_campaigns_raw",
            "products_raw",
            TAXONOMY,
        ),
        "stg_pos_baseline": _model(
            baselines.stage_baselines, "pos_baseline_history_raw"
        ),
        "stg_promo_calendar": _model(
            promotions.stage_promotions, "promo_calendar_raw", "retailers_raw"
        ),
        "stg_ai_taxonomy_suggestions": _model(
            mappings.stage_suggestions, "ai_taxonomy_suggestions_raw"
        ),
    },
    "intermediate": {
        "int_product_key_resolution": _model(
            products.resolve_product_keys,
            "stg_campaigns",
            "stg_pos_weekly",
            "stg_pos_baseline",
            "stg_products",
        ),
        "int_funnel_event_mapping": _model(
            funnel.map_events, "stg_funnel_events", "funnel_event_map"
        ),
        "int_date_spine": _model(dates.build_date_spine),
    },
    "marts": {
        "dim_product": _alias_model("stg_products"),
        "dim_retailer": _model(retailers.build_retailer_dimension, "stg_retailers"),
        "dim_campaign": _model(
            campaigns.build_campaign_dimension, "stg_campaigns", "stg_products"
        ),
        "dim_date": _alias_model("int_date_spine"),
        "fct_marketing_performance": _model(
            performance.build_performance_fact,
            "stg_marketing_performance",
            "dim_campaign",
        ),
        "fct_funnel_performance": _model(
            funnel.build_funnel_fact, "int_funnel_event_mapping", "dim_campaign"
        ),
        "fct_pos_weekly": _model(
            sales.build_sales_fact,
            "stg_pos_weekly",
            "stg_promo_calendar",
            rereads="stg_pos_weekly",
        ),
        "fct_pos_baseline": _model(
            baselines.build_baseline_fact, "stg_pos_baseline", "stg_products"
        ),
        "fct_marketing_lift": _model(
            lift.build_lift_fact, "campaign_pos_weeks", "baseline_selection"
        ),
    },
    "reporting": {
        "rpt_marketing_effectiveness": _model(
            lift.build_effectiveness_report,
            "fct_marketing_lift",
            "dim_campaign",
            "dim_product",
            "dim_retailer",
            "weekly_campaign_spend",
            "weekly_campaign_funnel",
            shared=("stg_products", "dim_campaign"),
        ),
        "mart_data_quality_summary": _model(
            summary.build_quality_summary, "fct_marketing_lift", *summary.COUNTED_FLAGS
        ),
    },
}

# Intermediate views shared by several tables or reports. A build does not store them.
VIEWS = {
    SUPPLEMENT: _model(mappings.cast_supplement, "taxonomy_supplement"),
    "chosen_products": _model(products.deduplicate_products, "products_raw"),
    "chosen_performance": _model(performance.deduplicate_performance, PERFORMANCE_FEED),
    DEDUPLICATED_SALES: _model(sales.deduplicate_sales, SALES_FEED),
    "standard_performance": _model(
        performance.filter_standard_performance, "stg_marketing_performance"
    ),
    "weekly_campaign_spend": _model(performance.weekly_spend, "standard_performance"),
    "weekly_campaign_funnel": _model(
        funnel.aggregate_weekly_funnel, "int_funnel_event_mapping"
    ),
    "baseline_selection": _model(baselines.select_baselines, "fct_pos_baseline"),
    "promoted_feed": _model(
        sales.filter_promoted_raw_sales, SALES_FEED, "stg_promo_calendar"
    ),
    "advertised_feed": _model(
        lift.advertised_feed, SALES_FEED, "dim_campaign", "stg_products"
    ),
    "advertised_choices": _model(
        lift.filter_advertised_deduplicated_sales,
        DEDUPLICATED_SALES,
        "dim_campaign",
        "stg_products",
    ),
    "advertised_sales": _model(
        lift.filter_advertised_staged_sales, "stg_pos_weekly", "dim_campaign"
    ),
    "campaign_pos_weeks": _model(
        lift.join_sales_to_campaigns,
        "fct_pos_weekly",
        "dim_campaign",
        sales_subset="advertised_feed",
        chosen_subset="advertised_choices",
        staged_subset="advertised_sales",
    ),
    "pos_weekly_demand": _model(
        sales.build_weekly_demand, "stg_pos_weekly", "stg_promo_calendar"
    ),
}

# The layer of each published table, in topological order: a table follows its dependencies.
TABLE_LAYERS = {name: layer for layer, tables in LAYERS.items() for name in tables}
MODELS = {
    name: model
    for tables in (*LAYERS.values(), VIEWS)
    for name, model in tables.items()
}


@cache
def get_lineage(name: str) -> frozenset[str]:
    """Return the relation and all of its upstream dependencies, including the raw inputs."""
    inputs = MODELS[name].inputs if name in MODELS else ()
    return frozenset([name]).union(*map(get_lineage, inputs))


@cache
def sources(name: str) -> frozenset[str]:
    """Return a model's nearest upstream relations that are backed by storage."""
    return frozenset().union(
        *(
            sources(source) if source in VIEWS and source != SUPPLEMENT else [source]
            for source in MODELS[name].inputs
        )
    )


@cache
def get_relevant_settings(name: str) -> tuple[str, ...]:
    """Return the settings that a relation depends on, directly or through upstream models."""
    models = [MODELS[relation] for relation in get_lineage(name) if relation in MODELS]
    return tuple(sorted({setting for model in models for setting in model.settings}))
