"""Edge-case inputs that mimic dirty source data. All data is synthetic."""

import random
from datetime import datetime, timedelta

from shelflift.models.mappings import GOVERNED_COLUMNS
from shelflift.settings import BASELINE_METHODS
from shelflift.sources.schemas import (
    EVENT_FEED,
    INPUT_SCHEMAS,
    PERFORMANCE_FEED,
    SALES_FEED,
)
from tests.inputs import day, make_mapping

# Deliberately malformed strings and boundary values for the parsers.
EDGE_CASE_NUMBERS = [
    *(None, "", " ", "N/A", "1e3", "NaN", "1,260", "12.", ".5", "7\n", "\t7", "１２"),
    *(
        "1234567890123",
        "-0",
        "0",
        "+5",
        " 7 ",
        "-3",
        "1.005",
        "0.0000005",
        "2.9999995",
        "-1.5",
    ),
]
EDGE_CASE_DATES = [
    *(None, "", "2023/10/02", "2023-10-2", "2023-02-30", "2023-10-02 ", "2023-10-02\n"),
    *("1899-12-25", "1900-01-01", "9999-12-31", "2023-10-08", "bad-date"),
]
SPELLINGS = {
    "platform": ["Alpha", "alpha", "Alpha Ads", "Beta", "beta ", "Gamma", "Mixed"],
    "attribution_window": ["7d_click", "7d_click", "7-day", "1d_click", "28d"],
    "currency": ["USD", "usd", "US$"],
    "on_hand_status": ["in_stock"] * 5
    + ["out_of_stock", "épuisé", "low_stock", "backorder"],
    "region": ["NA", "North", 'East, "far"', " west\\"],
    "country": ["US", "U.S.", "null"],
    "channel": ["Web", "web", "Club", "Outlet"],
    "retailer_tier": ["Tier 1", "tier1", "Tier 4"],
    "funnel_stage": ["Awareness", "upper", "Conversion"],
    "product_status": ["Active", "live", "Inactive", "paused"],
}
RETAILER_NAMES = [
    *(
        "Oak Toys",
        "OAK-TOYS",
        "Oak Toy",
        "Oak Toys",
        "Elm & Sons",
        "Élm & Sons",
        "Fir",
        "Fig",
    ),
    *("long " * 20 + "name", "long " * 20 + "game", "***", None),
]
PRODUCT_NAMES = [
    "Red Kite",
    "red-kite",
    "Red Kites",
    "Bed Kites",
    "Maze",
    "Haze",
    "é",
    None,
]
EVENT_MAP = [
    ("Alpha", "shown", "awareness", "impression", 0),
    ("Alpha", "played", "awareness", "video_view", 0),
    ("Alpha", "tap", "consideration", "click", 0),
    ("Beta", "shown", "awareness", "impression", 0),
    ("Beta", "paid", "conversion", "purchase", 1),
]
# Per table: (rows to generate, exact duplicates to add).
TABLE_SIZES = {
    SALES_FEED: (800, 40),
    PERFORMANCE_FEED: (900, 0),
    EVENT_FEED: (700, 70),
    "pos_baseline_history_raw": (110, 5),
    "promo_calendar_raw": (50, 5),
    "marketing_campaigns_raw": (25, 0),
    "products_raw": (32, 3),
    "ai_taxonomy_suggestions_raw": (120, 0),
    "retailers_raw": (16, 0),
    "taxonomy_lookup_raw": (28, 3),
    "taxonomy_supplement": (28, 3),
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small, low-cardinality tables with frequent ties, duplicates and conflicts."""
    rng = random.Random(seed)

    def pick(typical, edge_cases=(None, ""), edge_case_rate=0.1):
        return rng.choice(
            list(edge_cases if rng.random() < edge_case_rate else typical)
        )

    def random_number(max_value: int):
        integer = rng.randint(1, max_value)
        return pick(
            [str(integer), f"{integer}.{rng.choice(['5', '25', '005'])}"],
            EDGE_CASE_NUMBERS,
        )

    def random_period(max_days: int):
        start_offset = rng.randint(-7, 130)
        start_date = pick([day(start_offset)], EDGE_CASE_DATES)
        return start_date, pick(
            [day(start_offset + rng.randint(-3, max_days))], EDGE_CASE_DATES
        )

    def random_mapping():
        taxonomy_type = rng.choice(list(SPELLINGS))
        return (
            pick([taxonomy_type], [None]),
            pick(SPELLINGS[taxonomy_type]),
            pick(SPELLINGS[taxonomy_type]),
        )

    column_factories = {
        "retailer_id": lambda: pick(
            [f"R00{n}" for n in range(1, 7)], [None, "", "r001", "R9"], 0.2
        ),
        "product_key": lambda: pick(
            ["P1", "P1", "P2", "P3", "SKU-1"],
            [None, "", "p1", "sku-2", "SKU-3", "P1 ", "X"],
            0.2,
        ),
        "campaign_id": lambda: f"C{rng.randint(0, 26)}",
        "loaded_at": lambda: datetime(2023, 10, 9)
        + timedelta(hours=rng.randint(0, 20) * 191.9),
        "retailer_name": lambda: pick(RETAILER_NAMES),
        "confidence_score": lambda: pick(["0.5", "0.9"], EDGE_CASE_NUMBERS),
        "effective_start_date": lambda: pick(
            [day(0), day(40), day(80)], EDGE_CASE_DATES, 0.3
        ),
        "effective_end_date": lambda: pick([None, day(60)], EDGE_CASE_DATES),
    }

    def make_row(name: str, **overrides) -> dict:
        columns = INPUT_SCHEMAS[name].names
        defaults = {
            column: column_factories[column]()
            for column in columns
            if column in column_factories
        }
        governed = {
            column: pick(SPELLINGS[column]) for column in GOVERNED_COLUMNS.get(name, ())
        }
        return defaults | governed | overrides

    def make_rows(name: str, factory, n_rows: int, n_duplicates: int) -> list[dict]:
        rows = [make_row(name, **factory(index)) for index in range(n_rows)]
        return rows + rng.choices(rows, k=n_duplicates)

    row_factories = {
        SALES_FEED: lambda _: dict(
            pos_id=f"S{rng.randint(1, 9)}",
            week_start_date=pick([day(7 * rng.randint(0, 19))], EDGE_CASE_DATES),
            units_sold=pick([random_number(6)], ["400"], 0.04),
            gross_sales=random_number(60),
            inventory_units=random_number(20),
            regular_price=random_number(3),
            promo_price=random_number(3),
            promo_flag=pick(["N", "no", "0"], ["y", "YES", "1", " Y", None], 0.3),
        ),
        PERFORMANCE_FEED: lambda index: dict(
            {
                name: random_number(9)
                for name in INPUT_SCHEMAS[PERFORMANCE_FEED].names[5:14]
            },
            load_seq=index * 7919 % 1009,
            performance_id=f"A{rng.randint(1, 700)}",
            activity_date=pick([day(rng.randint(0, 100))], EDGE_CASE_DATES),
        ),
        EVENT_FEED: lambda index: dict(
            event_id=f"E{index}",
            event_date=pick([day(rng.randint(0, 100))], EDGE_CASE_DATES),
            raw_event_name=pick(
                ["shown", " Shown ", "played", "tap", "paid", "app_paid", "saved"]
            ),
            raw_event_count=random_number(9),
            platform_definition_note=pick(['a "note",\nin two lines']),
        ),
        "pos_baseline_history_raw": lambda _: dict(
            zip(("baseline_period_start", "baseline_period_end"), random_period(50)),
            baseline_id=f"B{rng.randint(1, 2)}",
            avg_weekly_units=random_number(6),
            avg_weekly_sales=random_number(60),
            baseline_method=pick(BASELINE_METHODS),
            seasonality_index=pick(["1", "0.95", "1.1"], EDGE_CASE_NUMBERS),
        ),
        "promo_calendar_raw": lambda _: dict(
            zip(("promo_start_date", "promo_end_date"), random_period(25)),
            promo_id=f"M{rng.randint(1, 12)}",
            promo_type=pick(["Flyer", "Price Cut"]),
            expected_discount_pct=pick(["0.1", "0.15", "0.25"], [None, "15%"]),
            funding_source=pick(["Store"]),
        ),
        "marketing_campaigns_raw": lambda index: dict(
            zip(("start_date", "end_date"), random_period(70)),
            campaign_id=f"C{index}",
            campaign_name=pick([f"Campaign {index}"]),
            campaign_code=pick([f"Spring-Launch  {index}", f"win_back_{index}"]),
            campaign_type=pick(["Launch", "Win-back"]),
            mapped_product_key=column_factories["product_key"](),
        ),
        "products_raw": lambda index: dict(
            product_id=["P1", "P2", "P3", "p1", *(f"Q{n}" for n in range(14))][
                index % 18
            ],
            sku=pick(
                [f"SKU-{index % 18 + 1}"], ["sku-2", "SKU-1", "P3", " ", None], 0.4
            ),
            product_name=pick(PRODUCT_NAMES),
            category=pick(["CREATIVITY", "creative", "Games"]),
            franchise=pick(["Kites", "Mazes"]),
            launch_date=pick([day(0), "2023/10/02"], EDGE_CASE_DATES, 0.4),
            age_grade=pick(["3+", "N/A", "n/a"]),
        ),
        "ai_taxonomy_suggestions_raw": lambda index: dict(
            zip(
                ("suggested_taxonomy_type", "raw_value", "suggested_canonical_value"),
                (
                    random_mapping()
                    if index % 8
                    else ("retailer", *rng.sample(RETAILER_NAMES, 2))
                ),
            ),
            suggestion_id=f"G{index}",
            source_field=pick(["value"]) if index % 8 else "retailer_name",
            model_confidence=column_factories["confidence_score"](),
            suggested_reason=pick(["Looks alike."]),
            reviewed_flag=pick(["Y", "Y", "N"], [None, " ", "y"], 0.3),
            reviewer_decision=pick(
                ["accepted", "ACCEPTED", "Rejected"], [None, " accepted"]
            ),
        ),
        "retailers_raw": lambda index: dict(
            retailer_id=f"{rng.choice('Rr')}{index:03}",
            retailer_name=RETAILER_NAMES[index % 12],
        ),
        "taxonomy_lookup_raw": lambda _: make_mapping(
            *random_mapping(), source_system=pick(["ops"])
        ),
        "taxonomy_supplement": lambda _: make_mapping(
            *random_mapping(), source_system=pick(["a\nb"])
        ),
    }
    tables = {
        name: make_rows(name, factory, *TABLE_SIZES[name])
        for name, factory in row_factories.items()
    }
    # Without these mappings, too few rows would be measurable to populate the reports.
    fixed_mappings = [
        make_mapping("platform", "Alpha", "Alpha"),
        make_mapping("platform", "Beta", "Beta"),
        make_mapping("attribution_window", "7d_click", "7d_click"),
        make_mapping("on_hand_status", "in_stock", "in_stock"),
        make_mapping("on_hand_status", "épuisé", "out_of_stock"),
    ]
    fixed_raw_values = {mapping["raw_value"] for mapping in fixed_mappings}
    other_mappings = [
        row
        for row in tables["taxonomy_lookup_raw"]
        if row["raw_value"] not in fixed_raw_values
    ]
    event_map = [
        dict(zip(INPUT_SCHEMAS["funnel_event_map"].names, row)) for row in EVENT_MAP
    ]
    return tables | {
        "taxonomy_lookup_raw": fixed_mappings + other_mappings,
        "funnel_event_map": event_map,
    }
