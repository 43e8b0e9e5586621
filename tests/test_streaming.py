"""Check that streaming results match batch results regardless of arrival order or restarts."""

import random
from datetime import date

import pytest
from shelflift.plans.warehouse import Warehouse
from shelflift.sources.schemas import (
    EVENT_FEED,
    FEED_DATES,
    PERFORMANCE_FEED,
    SALES_FEED,
)
from shelflift.streaming import advertising, sales
from shelflift.streaming.runner import LandingZone
from tests.awkward import generate_edge_case_tables
from tests.compare import values
from tests.inputs import (
    day,
    delivery,
    make_sale,
    make_minimal_inputs,
    write_inputs,
    write_table,
)

JOBS = {
    advertising.WEEKLY_SPEND: advertising.start_spend_stream,
    advertising.WEEKLY_FUNNEL: advertising.start_funnel_stream,
    advertising.RECONCILIATION: advertising.start_impression_reconciliation_stream,
    sales.WEEKLY_LIFT: sales.start_lift_stream,
    sales.DAILY_FAULTS: sales.start_sales_faults_stream,
}


@pytest.fixture(scope="module")
def shuffled_landing(tmp_path_factory):
    """Return a landing zone with each edge-case feed split into two out-of-order micro-batches."""
    landing_dir = tmp_path_factory.mktemp("landing")
    tables = generate_edge_case_tables()
    for feed in FEED_DATES:
        random.Random(1).shuffle(tables[feed])
        for batch_id in range(2):
            write_table(
                landing_dir / feed / f"{batch_id}.parquet",
                feed,
                tables[feed][batch_id::2],
            )
    return LandingZone(str(landing_dir), max_files=1)


def test_late_arriving_earlier_duplicate_reassigns_spend_week(spark, store, tmp_path):
    warehouse = Warehouse(spark, write_inputs(tmp_path))
    landing_zone = LandingZone(str(tmp_path))
    batches = [
        (delivery(9, "5", performance_id="A", activity_date="soon"), (None, 5)),
        (delivery(3, "7", performance_id="A", offset=400), (date(2024, 11, 4), 7)),
    ]
    for batch_id, (row, expected) in enumerate(batches):
        write_table(
            tmp_path / PERFORMANCE_FEED / f"{batch_id}.parquet", PERFORMANCE_FEED, [row]
        )
        advertising.start_spend_stream(
            warehouse, landing_zone, store
        ).awaitTermination()
        spend_df = store.read(advertising.WEEKLY_SPEND)
        assert values(spend_df, "week_start_date", "weekly_spend") == [expected]


def test_running_stream_ingests_new_files(spark, store, tmp_path):
    warehouse = Warehouse(spark, write_inputs(tmp_path, **make_minimal_inputs()))
    (tmp_path / SALES_FEED).mkdir()
    landing_zone = LandingZone(str(tmp_path), interval="1 second")
    stream = sales.start_sales_faults_stream(
        warehouse, landing_zone, store, alert_share=0.5
    )
    try:
        for units, expected in (("many", (1, 1, 1)), ("3", (2, 1, 0))):
            write_table(tmp_path / "upload", SALES_FEED, [make_sale(units)])
            (tmp_path / "upload").rename(tmp_path / SALES_FEED / f"{units}.parquet")
            stream.processAllAvailable()
            faults_df = store.read(sales.DAILY_FAULTS)
            assert values(faults_df, "row_count", "faulty_rows", "is_alert") == [
                expected
            ]
    finally:
        stream.stop()


def test_restating_week_as_return_deletes_lift_row(spark, store, tmp_path):
    warehouse = Warehouse(spark, write_inputs(tmp_path, **make_minimal_inputs()))
    for units, expected in (("12", [(2,)]), ("-1", [])):
        write_table(
            tmp_path / SALES_FEED / f"{units}.parquet", SALES_FEED, [make_sale(units)]
        )
        sales.start_lift_stream(
            warehouse, LandingZone(str(tmp_path)), store
        ).awaitTermination()
        assert values(store.read(sales.WEEKLY_LIFT), "clean_unit_lift") == expected


def test_redelivered_event_is_deduplicated_and_updates_only_its_campaign(
    spark, store, tmp_path
):
    mapping_key = {"platform": "Alpha", "raw_event_name": "buy"}
    event = dict(
        mapping_key,
        event_id="E1",
        campaign_id="C1",
        event_date=day(1),
        raw_event_count="5",
    )
    batches = [
        ([], [event, dict(event, event_id="E2", campaign_id="C2")]),
        (
            [
                dict(
                    mapping_key,
                    canonical_stage="conversion",
                    canonical_event_type="purchase",
                )
            ],
            [event],
        ),
    ]
    for batch_id, (event_map, events) in enumerate(batches):
        warehouse = Warehouse(spark, write_inputs(tmp_path, funnel_event_map=event_map))
        write_table(tmp_path / EVENT_FEED / f"{batch_id}.parquet", EVENT_FEED, events)
        advertising.start_funnel_stream(
            warehouse, LandingZone(str(tmp_path)), store
        ).awaitTermination()

    table_name = advertising.WEEKLY_FUNNEL
    columns = ["campaign_id", "weekly_conversion_events", "weekly_unmapped_events"]
    assert values(store.read(table_name), *columns) == [("C1", 5, 0), ("C2", 0, 5)]
    patch_df = spark.read.parquet(
        f"{store.root}/{table_name}/{store.latest(table_name).patches[0]}"
    )
    assert set(values(patch_df, "campaign_id")) == {("C1",)}
