"""Read the raw inputs: one Parquet file or folder per table, named ``<table>.parquet``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.operators.reshape import union_all
from shelflift.session import run_in_parallel
from shelflift.sources.files import Folder
from shelflift.sources.schemas import INPUT_SCHEMAS


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, ignoring undeclared columns."""
    schema = INPUT_SCHEMAS[table]
    df = spark.read.schema(schema).parquet(_input_path(input_dir, table))
    # Spark moves partition columns to the end, so restore the declared column order.
    return df if df.columns == schema.names else df.select(*schema.names)


def validate_inputs(
    spark: SparkSession, input_dir: str, tables: Collection[str]
) -> None:
    """Raise a single ``InputError`` listing any missing tables, missing columns and type mismatches.

    Reading with a declared schema would otherwise silently fill a missing column with nulls.
    """
    errors_per_table = run_in_parallel(
        spark, lambda table: _find_input_errors(spark, input_dir, table), sorted(tables)
    )
    errors = [error for table_errors in errors_per_table for error in table_errors]
    if errors:
        raise InputError(f"Cannot use the inputs in {input_dir}: {'; '.join(errors)}.")


def fingerprint_inputs(
    spark: SparkSession, input_dir: str, tables: Collection[str]
) -> dict:
    """Return a hash per table that changes when a file is added, removed or rewritten.

    Only file metadata is used; no data is read. Missing tables are omitted.
    """
    existing_names = Folder(spark, input_dir).matches("*.parquet")
    tables = [table for table in tables if f"{table}.parquet" in existing_names]
    if not tables:
        return {}
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = union_all(
        reader.load(_input_path(input_dir, table)).withColumn("input", F.lit(table))
        for table in tables
    )
    fingerprints_df = files_df.groupBy("input").agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    )
    return dict.fromkeys(tables, 0) | dict(fingerprints_df.collect())


def _find_input_errors(spark: SparkSession, input_dir: str, table: str) -> list[str]:
    if not Folder(spark, input_dir).exists(f"{table}.parquet"):
        return [f"table {table} is missing"]
    # The inferred timestamp type depends on the session; either can be read as the declared type.
    inferred_dtypes = spark.read.parquet(_input_path(input_dir, table)).dtypes
    actual_types = {
        name: "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in inferred_dtypes
    }
    errors = []
    for field in INPUT_SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {table}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {table}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return errors


def _input_path(input_dir: str, table: str) -> str:
    return f"{input_dir}/{table}.parquet"
