"""Jobs that publish a single warehouse table, without building the others.

Each job computes its table from ``source``, overwrites it in ``output_dir`` (by default a new
directory under ``spark.checkpoint.dir``) and returns the stored rows.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflift.operators.reshape import format_output
from shelflift.plans.catalog import MODELS, TAXONOMY
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.sources.inputs import validate_inputs
from shelflift.sources.store import TableStore


def stg_taxonomy_lookup(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the governed mapping table: the manual lookup, then the reviewed supplement."""
    return _publish(spark, source, output_dir, TAXONOMY)


def stg_ai_taxonomy_suggestions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish AI-suggested mappings with their review status: approved, rejected or pending."""
    return _publish(spark, source, output_dir, "stg_ai_taxonomy_suggestions")


def stg_campaigns(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish standardized campaigns, flagging product keys that are SKUs or unknown."""
    return _publish(spark, source, output_dir, "stg_campaigns")


def stg_marketing_performance(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish typed daily ad performance, deduplicated to the first load of each record."""
    return _publish(spark, source, output_dir, "stg_marketing_performance")


def stg_funnel_events(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish typed platform events with both standardized and original names."""
    return _publish(spark, source, output_dir, "stg_funnel_events")


def stg_pos_weekly(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the most conservative sales row per retailer, product key and week, with flags."""
    return _publish(spark, source, output_dir, "stg_pos_weekly")


def stg_pos_baseline(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish typed baselines, flagging unknown averages, duplicates and mixed methods."""
    return _publish(spark, source, output_dir, "stg_pos_baseline")


def stg_promo_calendar(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the typed promotion calendar, flagging unknown discounts and retailers."""
    return _publish(spark, source, output_dir, "stg_promo_calendar")


def int_product_key_resolution(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish every product key in campaigns, sales and baselines with its resolved product."""
    return _publish(spark, source, output_dir, "int_product_key_resolution")


def dim_product(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned product master, deduplicated to the best row per product."""
    return _publish(spark, source, output_dir, "stg_products", "dim_product")


def dim_retailer(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    suspect_retailers: tuple[str, ...] | None = None,
) -> DataFrame:
    """Publish standardized retail accounts. Suspected duplicates are flagged, not merged."""
    warehouse = Warehouse.open(spark, source, suspect_retailers=suspect_retailers)
    return _publish(spark, warehouse, output_dir, "stg_retailers", "dim_retailer")


def dim_campaign(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the campaign dimension with resolved products."""
    return _publish(spark, source, output_dir, "dim_campaign")


def fct_marketing_performance(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    attribution_window: str | None = None,
) -> DataFrame:
    """Publish daily ad performance with campaign context and efficiency, per attribution window."""
    warehouse = Warehouse.open(spark, source, attribution_window=attribution_window)
    return _publish(spark, warehouse, output_dir, "fct_marketing_performance")


def fct_funnel_performance(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish platform events mapped to common funnel stages, with the campaign's product."""
    return _publish(
        spark, source, output_dir, "int_funnel_event_mapping", "fct_funnel_performance"
    )


def fct_pos_weekly(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish weekly sales with resolved products and the promotions that cover each week."""
    return _publish(spark, source, output_dir, "fct_pos_weekly")


def fct_pos_baseline(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    baseline_method: str | None = None,
) -> DataFrame:
    """Publish all baseline variants with resolved products, flagging the preferred method."""
    warehouse = Warehouse.open(spark, source, baseline_method=baseline_method)
    return _publish(spark, warehouse, output_dir, "fct_pos_baseline")


def fct_marketing_lift(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    baseline_method: str | None = None,
) -> DataFrame:
    """Publish sales lift over baseline and its confidence class per campaign, retailer and week."""
    warehouse = Warehouse.open(spark, source, baseline_method=baseline_method)
    return _publish(spark, warehouse, output_dir, "fct_marketing_lift")


def rpt_marketing_effectiveness(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    baseline_method: str | None = None,
    attribution_window: str | None = None,
) -> DataFrame:
    """Publish the main report, combining spend, funnel, retail sales and lift metrics."""
    warehouse = Warehouse.open(
        spark,
        source,
        baseline_method=baseline_method,
        attribution_window=attribution_window,
    )
    return _publish(spark, warehouse, output_dir, "rpt_marketing_effectiveness")


def mart_data_quality_summary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish flagged row counts per table and flag, and lift row counts per confidence class."""
    warehouse = Warehouse.open(spark, source).with_sales_chosen()
    summary_df = _publish(spark, warehouse, output_dir, "mart_data_quality_summary")
    return summary_df.orderBy("source_table", "dq_flag")


def publish(warehouse: Warehouse, store: TableStore, *names: str) -> DataFrame:
    """Write tables in order, so later tables read from earlier ones, and return the last.

    Later queries reuse them only if ``store`` is the warehouse's store and there are no overrides.
    """
    inputs = warehouse.inputs_read(dep for name in names for dep in MODELS[name].inputs)
    validate_inputs(warehouse.spark, warehouse.input_dir, inputs)
    is_reusable = (
        warehouse.store
        and warehouse.store.root == store.root
        and not warehouse.overrides
    )
    get_metadata = warehouse.marks if is_reusable else warehouse.settings_mark
    for name, metadata in [(name, get_metadata(name)) for name in names]:
        df = warehouse.with_shared_steps(name).compute(name)
        warehouse = warehouse.with_rows(name, store.replace(name, df, metadata))
    return format_output(warehouse[names[-1]])


def _publish(
    spark: SparkSession, source: Source, output_dir: str | None, *names: str
) -> DataFrame:
    return publish(Warehouse.open(spark, source), TableStore(spark, output_dir), *names)
