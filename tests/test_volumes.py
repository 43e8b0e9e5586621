"""Check that jobs avoid unnecessary broadcasts, shuffles and writes. All test data is synthetic."""

import re
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from shelflift.incremental.patches import (
    compute_lift_for_weeks,
    get_affected_product_weeks,
)
from shelflift.models.sales import deduplicate_sales, with_units
from shelflift.operators.dedupe import keep_first
from shelflift.plans.warehouse import Warehouse
from shelflift.queries import QUERIES
from shelflift.sources.inputs import read_input
from shelflift.sources.schemas import PERFORMANCE_FEED, SALES_FEED
from shelflift.sources.store import TableStore
from tests.compare import values
from tests.inputs import (
    make_campaign,
    delivery,
    make_promotion,
    make_sale,
    make_minimal_inputs,
    write_inputs,
)


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_max_shuffle_width(rows) -> int:
    """Return the field count, including nested fields, of the widest shuffle in the plan."""
    nodes = [rows._jdf.queryExecution().executedPlan().initialPlan()]
    widths = [0]
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            widths.append(node.schema().catalogString().count(":"))
    return max(widths)


def measure_max_shuffle_rows(rows) -> int:
    """Execute the query and return the row count of its largest shuffle."""
    rows.collect()
    nodes = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    row_counts = [0]
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return max(row_counts)


@pytest.fixture
def long_history(spark, store, tmp_path):
    """Return a warehouse with 300 sales weeks for one listing: four advertised, two promoted."""
    tables = make_minimal_inputs(
        retail_pos_weekly_raw=[make_sale("15", week) for week in range(300)],
        promo_calendar_raw=[make_promotion("display", 0, 7)],
    )
    return Warehouse(spark, write_inputs(tmp_path, **tables), store=store)


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each table, keyed by table name."""
    captured_dfs = {}
    original_write = TableStore._write

    def spy_write(store, name, rows, *args, **kwargs):
        captured_dfs[name] = rows
        return original_write(store, name, rows, *args, **kwargs)

    monkeypatch.setattr(TableStore, "_write", spy_write)
    return captured_dfs


def test_sales_deduplication_limits_shuffle_width_and_preserves_tiebreak_order(
    spark, tmp_path
):
    edge_case_strings = [
        None,
        "",
        "\0",
        "\1",
        "\1\1",
        "\1\2",
        "\1\3",
        "\2",
        "a",
        "a\0",
        "a\1",
        "a b",
        "é玩",
    ]
    tiebreak_pairs = combinations(product(edge_case_strings, [None, "", "\0z"]), 2)
    sales_rows = [
        make_sale("1", product_key=f"P{index}", retailer_name=name, country=country)
        for index, pair in enumerate(tiebreak_pairs)
        for name, country in pair
    ]
    sales_df = read_input(
        spark, write_inputs(tmp_path, **{SALES_FEED: sales_rows}), SALES_FEED
    )
    expected_df = keep_first(with_units(sales_df), ["product_key"], copies=F.count("*"))
    assert Counter(deduplicate_sales(sales_df).collect()) == Counter(
        expected_df.collect()
    )
    assert get_max_shuffle_width(deduplicate_sales(sales_df)) <= 8


def test_performance_deduplication_limits_shuffle_width(spark, tmp_path):
    duplicates = [
        delivery(2, "5", performance_id="A"),
        delivery(1, "", performance_id="A"),
    ]
    warehouse = Warehouse(
        spark, write_inputs(tmp_path, **{PERFORMANCE_FEED: duplicates})
    )
    assert values(warehouse["chosen_performance"], "spend", "clicks", "copies") == [
        ("", None, 2)
    ]
    assert get_max_shuffle_width(warehouse["chosen_performance"]) <= 8


def test_lift_recompute_stages_only_advertised_weeks(spark, tmp_path, monkeypatch):
    sales_rows = [
        make_sale("15", 0),
        make_sale("12", 1, product_key="sku-1"),
        make_sale("99", 20),
    ]
    warehouse = Warehouse(
        spark, write_inputs(tmp_path, **make_minimal_inputs(**{SALES_FEED: sales_rows}))
    )
    captured_dfs = {}
    original_with_rows = Warehouse.with_rows

    def spy_with_rows(self, name, rows):
        captured_dfs[name] = rows
        return original_with_rows(self, name, rows)

    monkeypatch.setattr(Warehouse, "with_rows", spy_with_rows)
    sales_df = warehouse[SALES_FEED]
    lift_df = compute_lift_for_weeks(
        warehouse, sales_df, get_affected_product_weeks(warehouse, sales_df)
    )
    assert values(lift_df, "absolute_unit_lift") == [(2,), (5,)]
    assert values(captured_dfs[SALES_FEED], "units_sold") == [("12",), ("15",)]


def test_column_profile_repartitions_by_normalized_value(spark, tmp_path):
    sales_rows = [
        make_sale("1", region=region)
        for region in ("West", "west ", "West", "East", None)
    ]
    profile_df = QUERIES["raw_column_profile"](
        spark, write_inputs(tmp_path, **{SALES_FEED: sales_rows})
    )
    assert re.search(
        r"Exchange hashpartitioning.*folded.*REPARTITION_BY_NUM",
        get_executed_plan(profile_df),
    )
    region_df = profile_df.filter(
        f"source_table = '{SALES_FEED}' AND column_name = 'region'"
    )
    assert values(region_df, "null_rows", "distinct_values", "distinct_folded") == [
        (1, 3, 2)
    ]


def test_tables_use_zstd_compression(spark, store):
    files = store.replace("t", spark.range(10)).inputFiles()
    assert files and all(path.endswith(".zstd.parquet") for path in files)


def test_advertised_sales_filter_limits_shuffle_width_and_avoids_fan_out(
    spark, tmp_path
):
    sales_rows = [
        make_sale("1", 0),
        make_sale("2", 2),
        make_sale("2", 2),
        make_sale("3", 4),
        make_sale("4", 9),
    ]
    tables = make_minimal_inputs(
        retail_pos_weekly_raw=sales_rows,
        marketing_campaigns_raw=[
            make_campaign("C1", "P1", 0, 21),
            make_campaign("C2", "SKU-1", 7, 28),
        ],
    )
    warehouse = Warehouse(spark, write_inputs(tmp_path, **tables))
    advertised_df = warehouse.with_pinned("stg_products", "dim_campaign")[
        "advertised_feed"
    ]
    assert values(advertised_df, "units_sold") == [("1",), ("2",), ("2",), ("3",)]
    assert get_max_shuffle_width(advertised_df) <= 8


@pytest.mark.parametrize("name", ["demand_baseline_forecast", "pos_anomaly_model"])
def test_sales_models_materialize_weeks_table(queries_on, written, name):
    run_query = queries_on(
        **make_minimal_inputs(
            **{SALES_FEED: [make_sale("5", week) for week in range(12)]}
        )
    )
    assert not run_query(name).isEmpty()
    assert written["weeks"].count() == 12


def test_lift_from_staged_sales_shuffles_only_weeks_near_a_campaign(long_history):
    campaign_weeks_df = long_history.with_pinned("stg_pos_weekly")["campaign_pos_weeks"]
    assert measure_max_shuffle_rows(campaign_weeks_df) <= 50
    assert len(campaign_weeks_df.collect()) == 4


def test_lift_from_raw_sales_shuffles_only_weeks_near_a_campaign(long_history):
    campaign_weeks_df = long_history["campaign_pos_weeks"]
    assert measure_max_shuffle_rows(campaign_weeks_df) <= 50
    assert len(campaign_weeks_df.collect()) == 4


def test_lift_recompute_does_not_shuffle_unaffected_sales(long_history):
    sales_df = long_history[SALES_FEED]
    lift_df = compute_lift_for_weeks(
        long_history,
        sales_df,
        get_affected_product_weeks(long_history, sales_df.filter("pos_id = 'S1'")),
    )
    assert measure_max_shuffle_rows(lift_df) <= 50
    assert [row.absolute_unit_lift for row in lift_df.collect()] == [5]


def test_grain_check_joins_promotions_to_key_columns_only(queries_on, written):
    run_query = queries_on(
        **make_minimal_inputs(
            **{SALES_FEED: [make_sale("5"), make_sale("6", product_key="SKU-1")]}
        )
    )
    violations_df = run_query("grain_violations").filter("model = 'fct_pos_weekly'")
    assert values(violations_df, "row_count", "surplus_rows") == [(2, 1)]
    assert max(map(get_max_shuffle_width, written.values())) <= 15


def measure_large_shuffle_widths(*dfs) -> list[int]:
    """Execute the queries and return the field count of each shuffle with more than 250 rows."""
    nodes, widths = [], []
    for df in dfs:
        df.collect()
        nodes.append(df._jdf.queryExecution().executedPlan())
    while nodes:
        node = nodes.pop()
        node_name, children = node.nodeName(), node.children()
        nodes += [children.apply(index) for index in range(children.size())]
        if node_name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        if node_name.endswith("QueryStage"):
            nodes.append(node.plan())
        if (
            node_name == "Exchange"
            and node.metrics().apply("shuffleRecordsWritten").value() > 250
        ):
            widths.append(node.schema().catalogString().count(":"))
    return widths


@pytest.fixture
def large_masters(configure):
    """Disable automatic broadcast joins to simulate large master tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "0"})


def test_mart_data_tests_prune_sales_columns_before_shuffle(
    spark, long_history, written, large_masters
):
    results_df = QUERIES["mart_data_tests"](spark, long_history)
    assert values(results_df, "status") == [("pass",)] * 27
    assert max(measure_large_shuffle_widths(*written.values())) <= 8


def test_orphan_key_release_does_not_shuffle_unaffected_sales(
    spark, store, tmp_path, written, large_masters
):
    approval = dict(suggestion_id="A1", source_field="product_key", raw_value="OLD")
    approval |= dict(suggested_canonical_value="P1", reviewed_flag="Y")
    sales_rows = [
        *[make_sale("15", week) for week in range(1, 300)],
        make_sale("12", 0, product_key="OLD"),
        make_sale("1", 50, product_key=None),
        make_sale("1", 60, retailer_id=None),
        make_sale("2", 70, retailer_id="R9"),
        make_sale("1", 70, retailer_id="r9", pos_id="lower"),
    ]
    tables = make_minimal_inputs(
        retail_pos_weekly_raw=sales_rows,
        ai_taxonomy_suggestions_raw=[dict(approval, reviewer_decision="accepted")],
    )
    released_df = QUERIES["orphan_key_release"](
        spark, write_inputs(tmp_path, **tables), store.root
    )
    assert not measure_large_shuffle_widths(released_df, *written.values())
    assert released_df.collect() == [("P1", 1, 0, 1, 0, 3, 4, 60, 80)]
    assert values(store.read("orphan_key_quarantine"), "record_id", "reason") == [
        ("S50", "unresolvable_product"),
        ("S60", "unknown_retailer"),
        ("lower", "unknown_retailer"),
    ]


def test_data_quality_summary_prunes_sales_columns_before_shuffle(
    spark, long_history, written, large_masters
):
    summary_df = QUERIES["mart_data_quality_summary"](spark, long_history)
    assert values(summary_df, "dq_flag", "count_flagged") == [
        ("dq_null_discount_pct", 1),
        ("has_multiple_baseline_methods", 2),
        ("lift_confidence_clean", 2),
        ("lift_confidence_confounded", 2),
    ]
    assert max(measure_large_shuffle_widths(*written.values())) <= 8


@pytest.fixture
def on_long_history(queries_on):
    """Return a query runner over 300 weeks of sales around a campaign.

    The week before the campaign has a second sales row keyed by SKU.
    """
    sales_rows = [
        *[make_sale("15", week) for week in range(-150, 150)],
        make_sale("3", -1, product_key="sku-1"),
    ]
    return queries_on(**make_minimal_inputs(retail_pos_weekly_raw=sales_rows))


def test_baseline_recompute_shuffles_only_weeks_near_baseline_periods(on_long_history):
    baselines_df = on_long_history("baseline_recompute")
    assert measure_max_shuffle_rows(baselines_df) <= 50
    averages = [
        (row.weeks_used, row.avg_weekly_units) for row in baselines_df.collect()
    ]
    assert sorted(averages) == [(4, 15), (8, 13.5), (12, 14)]


def test_lift_phases_shuffle_only_weeks_near_a_campaign(on_long_history):
    phases_df = on_long_history("campaign_lift_phases")
    assert measure_max_shuffle_rows(phases_df) <= 50
    (row,) = phases_df.collect()
    assert (row.rows_before, row.rows_during, row.rows_after) == (8, 4, 8)
    assert (row.lift_before, row.lift_during, row.lift_after) == (0.35, 0.5, 0.5)
