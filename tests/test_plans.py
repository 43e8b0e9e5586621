"""Tests for physical plan properties that affect performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelflift.operators.joins import join_table
from shelflift.operators.reshape import format_output
from shelflift.operators.taxonomy import normalize
from shelflift.plans.warehouse import Warehouse
from shelflift.queries import QUERIES
from shelflift.sources.schemas import SALES_FEED
from shelflift.sources.store import TableStore
from tests.inputs import make_promotion, make_sale, make_minimal_inputs, write_inputs

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "lift_by_confidence",
        "baseline_method_sensitivity",
        "franchise_quarter_effectiveness",
        "promo_effectiveness",
        "stockout_spells",
    ],
)
def test_reports_scan_sales_once_and_need_no_broadcast(
    spark, sample_dir, configure, plan_of, name
):
    configure(NO_BROADCAST_CONF)
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count(f"{SALES_FEED}.parquet") == 1
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan)


def test_open_ended_promotions_are_not_broadcast(spark, tmp_path, plan_of):
    open_ended_promo = {
        **make_promotion("endless", 0, 0),
        "promo_end_date": "9999-12-31",
    }
    promotions = [{**open_ended_promo, "product_key": f"P{n}"} for n in range(50_000)]
    tables = make_minimal_inputs(
        retail_pos_weekly_raw=[make_sale("1")], promo_calendar_raw=promotions
    )
    fact_df = Warehouse(spark, write_inputs(tmp_path, **tables))["fct_pos_weekly"]
    assert [row.promo_type for row in fact_df.collect()] == ["endless"]
    assert set(re.findall(r"(\w+Join).*_joined__slot", plan_of(fact_df))) == {
        "SortMergeJoin"
    }


def test_sales_fact_joins_products_once(spark, sample_dir, plan_of):
    plan = plan_of(Warehouse(spark, sample_dir)["fct_pos_weekly"])
    assert len(re.findall(r"Join \[(upper\()?product_key", plan)) == 1


@pytest.mark.parametrize("name", ["mart_data_quality_summary", "grain_violations"])
def test_jobs_that_reuse_sales_scan_source_once(
    spark, awkward_dir, plan_of, monkeypatch, name
):
    output_dfs = []
    original_replace = TableStore.replace

    def spy_replace(store, table, df, marks=None):
        output_dfs.append(df)
        return original_replace(store, table, df, marks)

    monkeypatch.setattr(TableStore, "replace", spy_replace)
    output_dfs.append(QUERIES[name](spark, awkward_dir))
    assert sum(plan_of(df).count(f"{SALES_FEED}.parquet") for df in output_dfs) == 1


def test_report_resolves_products_and_campaigns_once(spark, awkward_dir, plan_of):
    name = "rpt_marketing_effectiveness"
    plan = plan_of(Warehouse(spark, awkward_dir).with_shared_steps(name).compute(name))
    assert "marketing_campaigns_raw.parquet" not in plan
    # The remaining scans build the product key lookup for sales, which needs the raw product master.
    assert plan.count("products_raw.parquet") == 2


def test_report_reuses_materialized_tables_and_is_reusable(spark, awkward_dir, store):
    name = "rpt_marketing_effectiveness"
    warehouse = Warehouse(spark, awkward_dir, store=store)
    published_df = QUERIES[name](spark, warehouse, store.root)
    single_plan_df = format_output(Warehouse(spark, awkward_dir)[name])
    assert Counter(published_df.collect()) == Counter(single_plan_df.collect())
    assert warehouse.refreshed().is_stored(name)
    QUERIES["dim_retailer"](spark, warehouse, store.root)
    assert not warehouse.refreshed().with_shared_steps(name).overrides


def test_unused_columns_are_pruned(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["weekly_campaign_funnel"](spark, sample_dir))
    assert "raw_event_count" in plan and "platform_definition_note" not in plan


def test_sales_deduplication_uses_partial_aggregation_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(Warehouse(spark, sample_dir)["chosen_sales"])
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan.split("Exchange")[1]


@pytest.mark.parametrize("nulls_match", [False, True])
def test_skewed_partition_is_split_when_joined_to_aggregate(
    spark, configure, plan_of, nulls_match
):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "nullif(id % 3 * id, 1) AS k"
    )
    counts_df = skewed_df.groupBy("k").agg(F.count("*").alias("n"))
    joined_df = join_table(skewed_df, counts_df, ["k"], nulls_match=nulls_match)
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)
