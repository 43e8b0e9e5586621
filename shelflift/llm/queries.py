"""Queries that run each corpus operator on an input directory and report counts and hashes.

Per-document hashes allow runs to be compared or audited without storing a second copy of the text.
The input tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text) and
``labels`` (doc_id, toxic).
"""

import hashlib
from collections.abc import Collection, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelflift.llm import bpe
from shelflift.llm.chat import PART_BYTES, format_conversations, decode_examples
from shelflift.llm.corpus import is_held_out, read_table
from shelflift.llm.decontamination import flag_contamination
from shelflift.llm.language import identify_language, train_language_model
from shelflift.llm.lexicons import learn_lexicon
from shelflift.llm.lines import dedupe_lines
from shelflift.llm.pii import ENTITY_PATTERNS, sanitise
from shelflift.llm.secrets import SECRET_PATTERNS, scan_secrets
from shelflift.llm.simhash import cluster_near_duplicates
from shelflift.llm.toxicity import Lexicon, score_toxicity

# DuckDB reference queries that define the expected output of benchmark_overlap and repeated_lines.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, row_id, len(words) AS n_words, unnest(range(len(words))) AS place,
        unnest([words[n + 1 : n + 10] FOR n IN range(len(words))]) AS ahead
    FROM texts
), windows AS (
    SELECT DISTINCT id AS item_id, ahead FROM places
    WHERE is_item AND len(ahead) = least(n_words, 10)
), hits AS (
    SELECT row_id, item_id, place + unnest(range(len(w.ahead))) AS word
    FROM places p JOIN windows w ON p.ahead[1] = w.ahead[1] AND p.ahead[:len(w.ahead)] = w.ahead
    WHERE NOT is_item
), leaks AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN leaks USING (row_id) WHERE NOT is_item
"""

REPEATED_LINES_SQL = r"""
WITH texts AS (
    SELECT doc_id, row_number() OVER () AS row_id,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT doc_id, row_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
          FROM texts)
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM (SELECT DISTINCT line_key, doc_id FROM lines)
    WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(*) >= 5
), judged AS (
    SELECT *, keeper IS NOT NULL AND keeper IS DISTINCT FROM doc_id AS goes
    FROM lines LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""


def token_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    return tokens_with_digests(read_table(spark, input_dir, "documents")).drop(
        "token_ids"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the items they match."""
    docs = read_table(spark, input_dir, "documents")
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return flag_contamination(docs, read_table(spark, input_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its cluster."""
    clusters = cluster_near_duplicates(read_table(spark, input_dir, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    return dedupe_lines(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the known-pattern matches."""
    scanned = scan_secrets(read_table(spark, input_dir, "documents"))
    return _build_span_report(scanned, "secrets", SECRET_PATTERNS)


def personal_data_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's spans that contain or reveal PII, with entity counts and a hash."""
    sanitised = sanitise(read_table(spark, input_dir, "documents"))
    return _build_span_report(sanitised, "pii_spans", ENTITY_PATTERNS)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity. ``held_out`` marks test rows excluded from training."""
    docs = read_table(spark, input_dir, "documents")
    return score_toxicity(docs, learn_corpus_lexicon(spark, input_dir)).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` marks test rows excluded from training."""
    docs = read_table(spark, input_dir, "documents")
    return identify_language(
        docs, train_language_model(docs.where(~is_held_out()))
    ).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def learn_corpus_lexicon(spark: SparkSession, input_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labels in ``input_dir``, excluding held-out rows."""
    train_labels = read_table(spark, input_dir, "labels").where(~is_held_out())
    return learn_lexicon(read_table(spark, input_dir, "documents"), train_labels)


def tokens_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and hashes of the ids and decoded text."""
    return bpe.encode_and_decode(docs).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def chat_round_trip(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Format and decode conversations, then report counts and hashes of the turns and loss text.

    Returns one row per conversation. Partial SHA-256 hashes cannot be combined, so the parts of a
    large conversation are hashed incrementally, in order, without loading them all into memory.
    """
    turn_texts = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parts = decode_examples(format_conversations(turns, part_bytes=part_bytes)).select(
        "conv_id",
        "part",
        F.array_join(turn_texts, "").alias("transcript"),
        "loss_text",
        _array_size("turns").alias("n_turns"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        _array_size("token_ids").alias("n_tokens"),
    )
    single_part = parts.where("part IS NULL").select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
    )
    multi_part = parts.where("part IS NOT NULL")
    if multi_part.isEmpty():
        return single_part
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    aggregate = partial(
        _aggregate_conversation_parts, schema=to_arrow_schema(single_part.schema)
    )
    return single_part.union(sorted_parts.mapInArrow(aggregate, single_part.schema))


def _aggregate_conversation_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0
        )
        for part in parts:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            totals = {name: total + part[name] for name, total in totals.items()}
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **digests}], schema
        )


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def _build_span_report(
    docs: DataFrame, spans_col: str, base_kinds: Collection[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        fields = ("kind", "start", "end")
        serialized = F.transform(
            spans, lambda span: F.concat_ws(":", *[span[f] for f in fields])
        )
        return F.array_join(serialized, ",")

    return docs.select(
        "doc_id",
        *[_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans_col).alias("spans"),
    )
