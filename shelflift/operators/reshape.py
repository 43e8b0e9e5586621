"""Helpers to union, unpivot and repartition DataFrames, and to format them for output."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a hash of the key to parallelize small but compute-heavy data.

    Otherwise, adaptive query execution would coalesce it into very few partitions based on size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, F.xxhash64(key))


def count_values(tables: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` per ``source_table``, ``column_name`` and ``raw_value``, including null.

    Args:
        by: Additional grouping columns. All other columns are counted and must be strings.
    """
    # Until after the aggregation, an integer index replaces the table and column names.
    name_structs, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        value_cols = [name for name in df.columns if name not in by]
        stack_args = ", ".join(
            f"{index}, {name}"
            for index, name in enumerate(value_cols, len(name_structs))
        )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(value_cols)}, {stack_args}) AS (number, raw_value)", *by
            )
        )
        name_structs += [
            f"('{table_name}' AS source_table, '{name}' AS column_name)"
            for name in value_cols
        ]
    grouped = union_all(unpivoted_dfs).groupBy("number", "raw_value", *by)
    counts = grouped.agg(F.count("*").alias("row_count"))
    named_counts = counts.withColumn(
        "names", F.expr(f"array({', '.join(name_structs)})[number]")
    )
    return named_counts.select("names.*", "raw_value", *by, "row_count")


def create_constant_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few configuration rows, with a size known to the optimizer."""
    field_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(field_names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )


def get_audit_columns(df: DataFrame) -> list[str]:
    """Return the underscore-prefixed columns, which are stored but excluded from results."""
    return [name for name in df.columns if name.startswith("_")]


def format_output(df: DataFrame) -> DataFrame:
    """Drop audit columns and cast decimals to doubles for downstream consumers."""
    output_df = df.drop(*get_audit_columns(df))
    decimal_cols = [
        field.name
        for field in output_df.schema
        if isinstance(field.dataType, DecimalType)
    ]
    return output_df.withColumns(
        {name: F.expr(f"double({name})") for name in decimal_cols}
    )
