"""Builders for test input tables and rows. All data is synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflift.sources.schemas import INPUT_SCHEMAS

FIRST_MONDAY = date(2023, 10, 2)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows with an input's declared schema. Omitted columns are null, except ``loaded_at``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [{"loaded_at": datetime(2024, 1, 1), **row} for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name])), path
    )


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write all twelve input tables, leaving unspecified ones empty."""
    assert tables.keys() <= INPUT_SCHEMAS.keys()
    for name in INPUT_SCHEMAS:
        write_table(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def day(offset: int) -> str:
    """Return the ISO date ``offset`` days after ``FIRST_MONDAY``."""
    return str(FIRST_MONDAY + timedelta(offset))


def make_sale(units: str | None, week: int = 0, **overrides) -> dict:
    """Build a raw sales row for product P1 at retailer R1."""
    row = {
        "pos_id": f"S{week}",
        "retailer_id": "R1",
        "product_key": "P1",
        "gross_sales": "100",
    }
    return {**row, "week_start_date": day(7 * week), "units_sold": units, **overrides}


def delivery(load_seq: int, spend: str | None, offset: int = 1, **overrides) -> dict:
    """Build a raw performance row for campaign C1 with the standard attribution window."""
    row = {
        "performance_id": f"A{load_seq}",
        "campaign_id": "C1",
        "attribution_window": "7d_click",
    }
    return {
        **row,
        "load_seq": load_seq,
        "activity_date": day(offset),
        "spend": spend,
        **overrides,
    }


def make_event(event_id: str, name: str, count: str, **overrides) -> dict:
    """Build a raw funnel event row for campaign C1 on platform Alpha."""
    row = dict(event_id=event_id, campaign_id="C1", platform="Alpha", event_date=day(1))
    return {**row, "raw_event_name": name, "raw_event_count": count, **overrides}


def make_campaign(
    campaign_id: str, product_key: str | None, first: int, last: int, **overrides
) -> dict:
    """Build a raw campaign row spanning day offsets ``first`` to ``last``."""
    row = dict(campaign_id=campaign_id, mapped_product_key=product_key)
    return {**row, "start_date": day(first), "end_date": day(last), **overrides}


def make_baseline(baseline_id: str, method: str, units: str, **overrides) -> dict:
    """Build a raw baseline row for product P1 at retailer R1, with $80 in weekly sales."""
    row = dict(
        baseline_id=baseline_id,
        retailer_id="R1",
        product_key="P1",
        avg_weekly_sales="80",
    )
    return {**row, "baseline_method": method, "avg_weekly_units": units, **overrides}


def make_promotion(promo_type: str, first: int, last: int, **overrides) -> dict:
    """Build a promotion row for product P1 at retailer R1, using its type as its ID."""
    row = dict(
        promo_id=promo_type, promo_type=promo_type, retailer_id="r1", product_key="P1"
    )
    return dict(row, promo_start_date=day(first), promo_end_date=day(last), **overrides)


def make_mapping(
    taxonomy_type: str, raw_value: str, canonical_value: str | None, **overrides
) -> dict:
    """Build a row for the taxonomy lookup or supplement table."""
    row = {"taxonomy_type": taxonomy_type, "raw_value": raw_value}
    return {**row, "canonical_value": canonical_value, **overrides}


def make_minimal_inputs(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build inputs with one product, one retailer, a four-week campaign and a 10-unit baseline."""
    return {
        "products_raw": [{"product_id": "P1", "sku": "SKU-1"}],
        "retailers_raw": [{"retailer_id": "R1"}],
        "marketing_campaigns_raw": [make_campaign("C1", "P1", 0, 21)],
        "pos_baseline_history_raw": [
            make_baseline(method, method, units)
            for method, units in (("prior_8_weeks", "10"), ("prior_12_weeks", "8"))
        ],
        **overrides,
    }
