"""Helpers for building small document tables. All text in these tests is synthetic."""

import hashlib
import random

import duckdb
import pyarrow as pa

DOCUMENT_COLUMNS = {"doc_id": pa.int64(), "text": pa.string()}
BENCHMARK_COLUMNS = {"item_id": pa.int64(), "text": pa.string()}
LABEL_COLUMNS = {"doc_id": pa.int64(), "toxic": pa.int32()}
NO_BROADCASTS = {
    "spark.shelflift.broadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_arrow_table(rows, columns=DOCUMENT_COLUMNS) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def table(spark, rows, columns=DOCUMENT_COLUMNS, extra=()):
    """Create a DataFrame from rows, setting each ``extra`` column to the literal 'mine'."""
    df = spark.createDataFrame(make_arrow_table(rows, columns)).repartition(2)
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in extra])


def generate_text(seed, n_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic pseudo-words from a seed."""
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(numbers).translate(str.maketrans("0123456789", "aekmnorstu"))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_reference_sql(statement: str, input_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement).fetchall()
