"""Tests for CSV ingestion. All malformed lines are synthetic test data."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from shelflift.ingest.sales_files import MALFORMED_LINES_TABLE, ingest_sales_files
from shelflift.ingest.supplement import load_supplement
from shelflift.plans.catalog import SUPPLEMENT, TAXONOMY
from shelflift.plans.warehouse import Warehouse
from shelflift.sources.csv import write_csv
from shelflift.sources.inputs import InputError, read_input
from shelflift.sources.schemas import INPUT_SCHEMAS, SALES_FEED
from shelflift.streaming.runner import LandingZone
from tests.compare import assert_same_rows, values
from tests.inputs import make_mapping, make_sale, write_inputs
from tests.stops import crash_before_commit

SUPPLEMENT_HEADER = ",".join(INPUT_SCHEMAS["taxonomy_supplement"].names)
SALES_HEADER = ",".join(INPUT_SCHEMAS[SALES_FEED].names)
EDGE_CASE_STRINGS = [
    *(
        "NA",
        "null",
        " padded ",
        " ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "# note",
        "\t",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "\n",
        "épuisé 玩具",
        "\0",
        "long " * 3000,
    ),
]


def test_supplement_strings_round_trip_through_csv(spark, tmp_path):
    rows = [
        make_mapping(text, text, text, source_system=text)
        for text in [*EDGE_CASE_STRINGS, "", None]
    ]
    input_dir = write_inputs(tmp_path, taxonomy_supplement=rows)
    write_csv(
        read_input(spark, input_dir, "taxonomy_supplement"), str(tmp_path / "csv")
    )
    loaded_df = load_supplement(spark, str(tmp_path / "csv"))
    assert values(loaded_df, "taxonomy_type", "raw_value", "source_system") == [
        (text,) * 3 for text in [None, None, *sorted(EDGE_CASE_STRINGS)]
    ]


def test_invalid_supplement_is_rejected_and_previous_version_stays_active(
    spark, store, tmp_path
):
    csv_path = tmp_path / "reviewed.csv"
    csv_path.write_text(
        f"{SUPPLEMENT_HEADER}\r\nregion,NA,North,2024-01-01,seed,0.9\r\n"
    )
    load_supplement(spark, str(csv_path), store.root)

    csv_path.write_text(SUPPLEMENT_HEADER.replace("raw_value", "value") + "\n")
    with pytest.raises(InputError, match="header"):
        load_supplement(spark, str(csv_path), store.root)
    csv_path.write_text(f"{SUPPLEMENT_HEADER}\nregion,too few\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_supplement(spark, str(csv_path), store.root)

    assert store.latest(SUPPLEMENT).version == 1
    taxonomy_df = Warehouse(spark, write_inputs(tmp_path), store=store)[TAXONOMY]
    assert values(taxonomy_df, "raw_value", "confidence_score") == [("NA", 0.9)]


def test_sales_ingestion_preserves_strings(spark, store, tmp_path):
    loaded_at = datetime(2024, 9, 29, 2, 30, 0, 999999)
    rows = [
        make_sale(text, pos_id=text, country=text, loaded_at=loaded_at)
        for text in EDGE_CASE_STRINGS
    ]
    sales_df = read_input(
        spark, write_inputs(tmp_path, retail_pos_weekly_raw=rows), SALES_FEED
    )
    write_csv(sales_df, str(tmp_path / SALES_FEED / "all"))
    ingest_sales_files(spark, LandingZone(str(tmp_path)), store).awaitTermination()
    assert_same_rows(store.read(SALES_FEED).select(sales_df.columns), sales_df)


def test_ingests_exactly_once_across_restart_and_quarantines_malformed_lines(
    spark, store, tmp_path
):
    def write_sales_file(name: str, *lines: str) -> None:
        (tmp_path / SALES_FEED).mkdir(exist_ok=True)
        (tmp_path / SALES_FEED / name).write_text("\n".join([SALES_HEADER, *lines, ""]))

    def make_line(pos_id: str, loaded_at: str = "2024-01-01T08:00:00") -> str:
        return pos_id + "," * 14 + loaded_at

    def ingest() -> None:
        ingest_sales_files(spark, LandingZone(str(tmp_path)), store).awaitTermination()

    write_sales_file(
        "a.csv",
        make_line("S2"),
        "S7,too few",
        make_line("S1"),
        make_line("S8", "yesterday"),
        make_line("S9", ""),
    )
    with crash_before_commit(MALFORMED_LINES_TABLE), pytest.raises(
        StreamingQueryException
    ):
        ingest()
    write_sales_file("b.csv", make_line("S1"))
    ingest()

    loaded_rows = (
        store.read(SALES_FEED).orderBy("load_batch", "load_position").collect()
    )
    assert [(row.pos_id, row.source_file[-5:]) for row in loaded_rows] == [
        ("S2", "a.csv"),
        ("S1", "a.csv"),
        ("S1", "b.csv"),
    ]
    assert values(store.read(MALFORMED_LINES_TABLE), "pos_id") == [
        ("S7",),
        ("S8",),
        ("S9",),
    ]


def test_unclosed_quote_quarantines_only_the_affected_line(spark, store, tmp_path):
    # The second line is corrupted on purpose.
    names = ['"Unclosed' if index == 1 else "Shop" for index in range(100)]
    lines = [
        f"S{n},R1,{name}{',' * 12}2024-01-01T08:00:00" for n, name in enumerate(names)
    ]
    (tmp_path / SALES_FEED).mkdir()
    (tmp_path / SALES_FEED / "a.csv").write_text("\n".join([SALES_HEADER, *lines, ""]))
    ingest_sales_files(spark, LandingZone(str(tmp_path)), store).awaitTermination()
    loaded_rows = store.read(SALES_FEED).orderBy("load_position").collect()
    assert [row.pos_id for row in loaded_rows] == [
        f"S{n}" for n in range(100) if n != 1
    ]
    assert values(store.read(MALFORMED_LINES_TABLE), "malformed_line") == [(lines[1],)]


@pytest.mark.parametrize(
    "name, is_split", [('The "A, B" shop', True), ("two\nlines", False)]
)
def test_large_file_is_split_unless_it_has_multiline_records(
    spark, store, tmp_path, configure, name, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    name += "x" * 1000
    quoted_name = '"' + name.replace('"', '""') + '"'
    lines = [f"S{n},R1,{quoted_name}{',' * 12}2024-01-01T08:00:00" for n in range(5000)]
    invalid_timestamp_line = f"S,R1,{',' * 12}yesterday"
    (tmp_path / SALES_FEED).mkdir()
    (tmp_path / SALES_FEED / "empty.csv").touch()
    ingest_sales_files(spark, LandingZone(str(tmp_path)), store).awaitTermination()
    csv_path = tmp_path / SALES_FEED / "week [1] + 5%20.csv"
    csv_path.write_text("\n".join([SALES_HEADER, *lines, invalid_timestamp_line, ""]))
    ingest_sales_files(spark, LandingZone(str(tmp_path)), store).awaitTermination()

    stored_df = store.read(SALES_FEED)
    loaded_rows = (
        stored_df.orderBy("load_position").select("pos_id", "retailer_name").collect()
    )
    assert loaded_rows == [(f"S{n}", name) for n in range(5000)]
    assert values(store.read(MALFORMED_LINES_TABLE), "malformed_line") == [
        (invalid_timestamp_line,)
    ]
    rows_per_task = values(stored_df.groupBy("_metadata.file_path").count(), "count")
    assert (max(rows_per_task) < (1500,)) == is_split
