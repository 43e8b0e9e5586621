"""Ingest retailer sales files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from shelflift.functions.calendar import year_month
from shelflift.functions.metrics import sum_measures
from shelflift.functions.parsing import parse_columns
from shelflift.operators.reshape import format_output, union_all
from shelflift.session import run_in_parallel
from shelflift.sources.csv import (
    DIALECT,
    READ_OPTIONS,
    escape_glob_paths,
    find_splittable_files,
)
from shelflift.sources.schemas import INPUT_SCHEMAS, SALES_FEED
from shelflift.sources.store import TableStore
from shelflift.streaming.runner import LandingZone, start_stream

MALFORMED_LINES_TABLE = f"{SALES_FEED}_malformed"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def ingest_sales_files(
    spark: SparkSession,
    landing: LandingZone,
    store: TableStore,
    *,
    line_breaks_in_fields: bool = True,
) -> StreamingQuery:
    """Append each CSV file in the sales feed's landing folder to the raw table exactly once.

    Business columns remain strings. Each row records its ``source_file``, and ``load_batch`` and
    ``load_position`` together define a unique load order. Lines with the wrong field count or no
    load timestamp are routed to ``retail_pos_weekly_raw_malformed``. An unbalanced quote affects
    only its own line. A file with an invalid header fails the job until it is corrected.

    A large file is split across tasks if every line is a complete record. Otherwise it is read by
    a single task, since record boundaries can only be found by parsing from the start.

    Args:
        line_breaks_in_fields: Whether fields may contain line breaks. Disable this if no sender
            uses them, to split every large file without checking it first.
    """
    schema = StructType(
        [*INPUT_SCHEMAS[SALES_FEED], StructField("malformed_line", StringType())]
    )
    files = (
        landing.reader(spark)
        .load(f"{landing.folder}/{SALES_FEED}", "binaryFile", _BINARY_FILE_SCHEMA)
        .select("path", "length")
    )
    is_valid = F.expr("malformed_line IS NULL AND loaded_at IS NOT NULL")

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        records = _read_records(
            spark, dict(new_files.collect()), schema, line_breaks_in_fields
        )
        batch = _reparse_malformed_records(records, schema)
        load_order_cols = {
            "load_batch": F.lit(batch_id),
            "load_position": F.monotonically_increasing_id(),
        }
        tables = {
            SALES_FEED: batch.filter(is_valid)
            .drop("malformed_line")
            .withColumns(load_order_cols),
            MALFORMED_LINES_TABLE: batch.filter(~is_valid),
        }
        # Reparsing the files for each table is faster than caching the parsed records.
        batch_metadata = {"batch": str(batch_id)}
        run_in_parallel(
            spark,
            lambda table: store.append(table, tables[table], batch_metadata),
            tables,
        )

    return start_stream("sales_file_ingest", files, process_batch, landing, store)


def ingest_control_totals(store: TableStore) -> DataFrame:
    """Return raw sales control totals by load month, for reconciliation with sender reports."""
    measure_cols = ["units_sold", "gross_sales"]
    return format_output(
        store.read(SALES_FEED)
        .withColumns(parse_columns(numbers=measure_cols))
        .groupBy(year_month("loaded_at").alias("load_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("pos_id").alias("distinct_ids"),
            F.count_if(F.isnull("units_sold")).alias("unreadable_units"),
            *sum_measures(measure_cols),
        )
    )


def _read_records(
    spark: SparkSession,
    file_sizes: dict[str, int],
    schema: StructType,
    line_breaks_in_fields: bool,
) -> DataFrame:
    """Read the given CSV files and add a ``source_file`` column."""
    num_fields = len(INPUT_SCHEMAS[SALES_FEED])
    splittable = (
        find_splittable_files(spark, file_sizes, num_fields)
        if line_breaks_in_fields
        else set(file_sizes)
    )
    return union_all(
        spark.read.options(**READ_OPTIONS, columnNameOfCorruptRecord="malformed_line")
        .csv(
            escape_glob_paths(paths),
            schema,
            multiLine=is_multiline,
            recursiveFileLookup=True,
        )
        .withColumn("source_file", F.col("_metadata.file_path"))
        for paths, is_multiline in (
            (splittable, False),
            (file_sizes.keys() - splittable, True),
        )
    )


def _reparse_malformed_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Reparse malformed multiline records line by line, preserving row order."""
    lines = F.array_remove(F.split("malformed_line", r"[\r\n]+"), "")
    is_multiline = (F.array_size(lines) > 1).eqNullSafe(True)
    options = {name: str(value) for name, value in DIALECT.items() if name != "header"}
    reparsed = F.from_csv(
        "line",
        schema.toDDL(),
        {**options, "columnNameOfCorruptRecord": "malformed_line"},
    )
    return (
        records.select(
            F.when(~is_multiline, F.struct(*schema.names)).alias("record"),
            F.when(is_multiline, lines).alias("lines"),
            "source_file",
        )
        .select("record", F.explode_outer("lines").alias("line"), "source_file")
        .select(F.coalesce("record", reparsed).alias("record"), "source_file")
        .select("record.*", "source_file")
    )
