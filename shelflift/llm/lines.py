"""Cross-document line deduplication using a sharded minimal perfect hash index.

Spark computes the document frequency of every distinct 128-bit line hash. Each index shard maps its
hashes into three packed arrays: a fingerprint, the count, and the id of the document that keeps the
line. Lines unique to one document need no entry, as the fingerprint check reports them as absent.

Documents then probe these arrays. An index smaller than the broadcast limit is broadcast. A larger
one stays partitioned, and the probes are shuffled to its shards in slices of bounded size.
"""

import math
import struct
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.llm.batches import apply_batch_udf
from shelflift.llm.corpus import (
    evaluate_once,
    broadcast_if_small,
    get_broadcast_limit,
    row_key,
    materialize,
    unique_column_name,
    valid_utf8_text,
    join_findings,
)
from shelflift.llm.perfect_hash import PerfectHash

LINES_PER_TASK = 500_000
ENTRY_BYTES = 21
# Sentinel for a null id. Sorts below every other id.
NULL_ID_SENTINEL = -(2**63)

_HASHED_LINES_TYPE = "array<struct<line: int, high: bigint, low: bigint>>"
_LINE_MATCH_FIELDS = "line: int, documents: bigint, keeper: bigint"
_SHARD_SCHEMA = (
    "shard long, level_sizes array<long>, bits binary, "
    "fingerprints binary, counts binary, keepers binary"
)


@dataclass(frozen=True)
class LineIndex:
    """Materialized index of all lines that occur in multiple documents, with one row per shard."""

    shards: DataFrame
    shard_count: int
    line_count: int
    min_chars: int
    lines_per_task: int


def build_line_index(
    docs: DataFrame, min_chars: int = 40, lines_per_task: int = LINES_PER_TASK
) -> LineIndex:
    """Count the documents that contain each line and index the repeated lines.

    A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased.
    Rows that share an id count as one document, as do all rows with a null id.

    Args:
        min_chars: Minimum key length in code points. Shorter lines are ignored.
        lines_per_task: Target size of a shard and of a probe slice. Does not affect results.
    """
    doc_counts = materialize(
        docs.select(
            _doc_id_or_sentinel().alias("document"),
            F.inline(_line_hashes_column(docs, min_chars)),
        )
        .groupBy("high", "low")
        .agg(
            F.count_distinct("document").alias("documents"),
            F.max("document").alias("keeper"),
        )
        .filter("documents > 1")
    )
    line_count = doc_counts.count()
    shard_count = max(
        math.ceil(line_count / lines_per_task),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sharded_counts = doc_counts.withColumn("shard", F.pmod("high", F.lit(shard_count)))
    shards = materialize(
        sharded_counts.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    return LineIndex(shards, shard_count, line_count, min_chars, lines_per_task)


def dedupe_lines(
    docs: DataFrame, min_documents: int = 5, index: LineIndex | None = None
) -> DataFrame:
    """Add ``n_lines``, ``dropped_lines`` (zero-based line numbers) and ``kept_text``.

    A line whose key occurs in at least ``min_documents`` documents is dropped from all but the
    document with the largest id. Texts are split on line feeds, so a null or empty text counts as
    a single empty line. If every line is dropped, ``kept_text`` is empty.

    Args:
        index: A prebuilt index to reuse. By default one is built from ``docs``.
    """
    annotated_docs = _with_dropped_lines(docs, "dropped_lines", min_documents, index)
    n_lines = F.size(F.split(valid_utf8_text(), "\n")).cast("long")
    kept_text = F.coalesce(_remove_lines("dropped_lines"), valid_utf8_text())
    return annotated_docs.withColumns({"n_lines": n_lines, "kept_text": kept_text})


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 5, index: LineIndex | None = None
) -> DataFrame:
    """Remove the lines that ``dedupe_lines`` drops from ``text``, keeping the same rows and columns.

    If present, ``n_chars`` is updated to the new length. Rows with no dropped lines are unchanged.
    """
    temp_col = unique_column_name(docs, "work")
    annotated_docs = _with_dropped_lines(
        docs, temp_col, min_documents, index
    ).withColumn(temp_col, _remove_lines(temp_col))
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(temp_col), F.col("n_chars").try_cast("long")
        )
    return annotated_docs.withColumns(updates).drop(temp_col)


def _with_dropped_lines(
    docs: DataFrame, output_col: str, min_documents: int, index: LineIndex | None
) -> DataFrame:
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2.")
    index = index or build_line_index(docs)

    def should_drop(line: Column) -> Column:
        return (line["documents"] >= min_documents) & (
            line["keeper"] != _doc_id_or_sentinel()
        )

    def build_columns(matches: Column) -> dict[str, Column]:
        return {
            output_col: F.coalesce(F.filter(matches, should_drop)["line"], F.array())
        }

    if ENTRY_BYTES * index.line_count < get_broadcast_limit(docs.sparkSession):
        return docs.withColumns(build_columns(_probe_broadcast_index(docs, index)))
    findings = _probe_partitioned_index(docs, index)
    return join_findings(
        docs, row_key(), findings, lambda finding: build_columns(finding["lines"])
    )


def _remove_lines(dropped_col: str) -> Column:
    """Return the text without the lines listed in ``dropped_col``, or null if none are listed."""

    def concat_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_col
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(dropped_col) > 0,
        evaluate_once(F.split(valid_utf8_text(), "\n"), concat_kept_lines),
    )


class _Shard:
    def __init__(self, row: dict):
        self.function = PerfectHash(row["level_sizes"], row["bits"])
        self.fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        self.counts = np.frombuffer(row["counts"], "<u4")
        self.keepers = np.frombuffer(row["keepers"], "<i8")

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each key's document count and the id of the document that keeps the line.

        For an absent key, the count is 0 and the id is arbitrary.
        """
        slots = self.function.slots(keys)
        is_present = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            np.where(is_present, self.counts[slots], 0).astype(np.int64),
            self.keepers[slots],
        )


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))


def _to_key_array(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()])


def _hash_lines(texts: pa.Array, min_chars: int) -> list[list[tuple[int, int, int]]]:
    return [
        [
            (line_number, *struct.unpack("<qq", xxhash.xxh3_128_digest(key)))
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            )
            if len(key.decode()) >= min_chars
        ]
        for text in texts.to_pylist()
    ]


def _line_hashes_column(docs: DataFrame, min_chars: int) -> Column:
    hash_batch = partial(_hash_lines, min_chars=min_chars)
    return apply_batch_udf(
        docs.sparkSession,
        hash_batch,
        valid_utf8_text().cast("binary"),
        _HASHED_LINES_TYPE,
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    perfect_hash = PerfectHash.build(_to_key_array(lines))
    lines_by_slot = lines.take(perfect_hash.slots(_to_key_array(lines)).argsort())
    counts = lines_by_slot["documents"].to_numpy().clip(max=np.iinfo(np.uint32).max)
    shard = {
        "shard": lines["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
        "fingerprints": lines_by_slot["low"].to_numpy().astype("<i8").tobytes(),
        "counts": counts.astype("<u4").tobytes(),
        "keepers": lines_by_slot["keeper"].to_numpy().astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _probe_texts(
    texts: pa.Array, shards: dict[int, _Shard], shard_count: int, min_chars: int
) -> list[list[tuple]]:
    line_hashes = _hash_lines(texts, min_chars)
    probes = [
        (text_index, *line)
        for text_index, lines in enumerate(line_hashes)
        for line in lines
    ]
    probes = np.array(probes, np.int64).reshape(-1, 4)
    keys = probes[:, 2:]
    shard_ids = probes[:, 2] % shard_count
    counts, keeper_ids = np.zeros((2, len(probes)), np.int64)
    for shard_id, shard in shards.items():
        probe_indices = np.flatnonzero(shard_ids == shard_id)
        counts[probe_indices], keeper_ids[probe_indices] = shard.probe(
            keys[probe_indices]
        )
    matches = [[] for _ in line_hashes]
    for text_index, *line in np.column_stack([probes[:, :2], counts, keeper_ids])[
        counts > 0
    ].tolist():
        matches[text_index].append(tuple(line))
    return matches


def _probe_broadcast_index(docs: DataFrame, index: LineIndex) -> Column:
    shards = {row.shard: _Shard(row.asDict()) for row in index.shards.collect()}
    probe_batch = partial(
        _probe_texts,
        shards=shards,
        shard_count=index.shard_count,
        min_chars=index.min_chars,
    )
    text = valid_utf8_text().cast("binary")
    return apply_batch_udf(
        docs.sparkSession, probe_batch, text, f"array<struct<{_LINE_MATCH_FIELDS}>>"
    )


def _probe_slice(probes: pa.Table, shard: pa.Table) -> pa.Table:
    counts = keeper_ids = np.zeros(len(probes), np.int64)
    if len(shard):
        counts, keeper_ids = _Shard(shard.to_pylist()[0]).probe(_to_key_array(probes))
    results = {
        "key": probes["key"],
        "line": probes["line"],
        "documents": counts,
        "keeper": keeper_ids,
    }
    return pa.table(results).filter(counts > 0)


def _probe_partitioned_index(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Return each document's ``lines`` that are in the index.

    Probes are salted to handle skew: a shard with a very common line gets more slices.
    """
    probes = materialize(
        docs.select(
            row_key().alias("key"), F.inline(_line_hashes_column(docs, index.min_chars))
        )
        .distinct()
        .withColumn("shard", F.pmod("high", F.lit(index.shard_count)))
    )
    n_slices = F.ceil(F.count("*") / index.lines_per_task).alias("slices")
    slice_counts = broadcast_if_small(
        materialize(probes.groupBy("shard").agg(n_slices))
    )
    salt = F.pmod(F.xxhash64("key", "line"), "slices").alias("slice")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    salted_probes = probes.join(slice_counts, "shard").select(*probes.columns, salt)
    replicated_shards = index.shards.join(slice_counts, "shard").select(
        *index.shards.columns, all_salts
    )
    result_schema = f"struct<key: {dict(probes.dtypes)['key']}, {_LINE_MATCH_FIELDS}>"
    return materialize(
        salted_probes.groupBy("shard", "slice")
        .cogroup(replicated_shards.groupBy("shard", "slice"))
        .applyInArrow(_probe_slice, result_schema)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("line", "documents", "keeper"))).alias(
                "lines"
            )
        )
    )
