"""Data profiling for the string columns of the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.logic import sum_if
from shelflift.functions.parsing import is_number, to_date
from shelflift.functions.text import clean_name
from shelflift.operators.joins import join_table
from shelflift.operators.reshape import create_constant_table, count_values
from shelflift.plans.warehouse import Source, Warehouse
from shelflift.sources.schemas import INPUT_SCHEMAS

TEXT_COLUMNS = {
    table: [field.name for field in schema if field.dataType.typeName() == "string"]
    for table, schema in INPUT_SCHEMAS.items()
    if table.endswith("_raw")
}


def raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact null, blank, numeric, date and distinct counts for every raw string column.

    ``distinct_folded`` ignores case and padding, so comparing it with ``distinct_values`` reveals
    spelling variants. Each table is scanned once, and each distinct value is evaluated once.
    """
    warehouse = Warehouse.open(spark, source)
    group_keys = ["source_table", "column_name"]
    conditions = {
        "row_count": "true",
        "null_rows": "raw_value IS NULL",
        "blank_rows": "trim(raw_value) = ''",
        "number_rows": is_number("raw_value"),
        "date_rows": to_date("raw_value").isNotNull(),
    }
    text_dfs = {
        table: warehouse[table].select(columns)
        for table, columns in TEXT_COLUMNS.items()
    }
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Normalizing barely reduces cardinality, so aggregating before the shuffle wastes memory.
    profile_df = (
        count_values(text_dfs)
        .withColumn("folded", clean_name("raw_value"))
        .repartition(num_partitions, *group_keys, "folded")
        .groupBy(*group_keys)
        .agg(
            *[
                sum_if(condition, "row_count").alias(name)
                for name, condition in conditions.items()
            ],
            F.count("raw_value").alias("distinct_values"),
            F.count_distinct("folded").alias("distinct_folded"),
            F.max(F.length("raw_value")).alias("max_length"),
        )
    )
    schema_columns_df = create_constant_table(
        spark,
        [
            (table, column)
            for table, columns in TEXT_COLUMNS.items()
            for column in columns
        ],
        "source_table string, column_name string",
    )
    count_cols = [*conditions, "distinct_values", "distinct_folded"]
    return join_table(schema_columns_df, profile_df, group_keys).fillna(
        0, subset=count_cols
    )
