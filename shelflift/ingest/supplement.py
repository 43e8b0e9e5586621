"""Ingest the taxonomy supplement, a file of reviewed mappings."""

from pyspark.sql import DataFrame, SparkSession

from shelflift.models.mappings import cast_supplement
from shelflift.operators.reshape import format_output
from shelflift.plans.catalog import SUPPLEMENT
from shelflift.sources.csv import READ_OPTIONS
from shelflift.sources.inputs import InputError
from shelflift.sources.schemas import INPUT_SCHEMAS
from shelflift.sources.store import TableStore


def load_supplement(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored supplement with the contents of a CSV file or folder, and return it.

    Later builds into the same ``output_dir`` use it instead of the input folder's supplement. An
    invalid header or malformed line fails the entire load and leaves the stored table unchanged.
    """
    schema = INPUT_SCHEMAS["taxonomy_supplement"]
    header = spark.read.options(**READ_OPTIONS).csv(csv_path).columns
    if header != schema.names:
        raise InputError(
            f"The header of {csv_path} is {header}, but must be {schema.names}."
        )
    df = spark.read.options(**READ_OPTIONS).csv(csv_path, schema, mode="FAILFAST")
    return format_output(
        TableStore(spark, output_dir).replace(SUPPLEMENT, cast_supplement(df))
    )
