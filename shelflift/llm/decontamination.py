"""Benchmark contamination detection for training documents, using winnowing in pure Spark SQL.

The fingerprint of a window of words is the minimum hash of its k-grams (Schleimer, Wilkerson and
Aiken, 2003). Identical windows have identical fingerprints, so there are no false negatives, and
adjacent windows usually share a fingerprint, so only a fraction need to be joined. Each hit is then
expanded into its candidate windows, which are verified by exact match.

Both joins use deduplicated benchmark fingerprints or windows, so a phrase that is common in both
the documents and the benchmark does not cause join fan-out.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.llm.corpus import (
    evaluate_once,
    broadcast_if_small,
    filter_by_keys,
    row_key,
    materialize,
    valid_utf8_text,
    join_findings,
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    Adds ``n_words``, ``n_hit`` (the number of words covered by a matching benchmark window),
    ``hit_spans`` (their positions as zero-based, end-exclusive ranges), sorted ``item_ids`` and
    ``contaminated``. Matching is case-insensitive for ASCII only. Null and empty texts have no
    words. Benchmark rows that share an id are one item. Rows with a null id still match, but are
    omitted from ``item_ids``.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        window: Number of consecutive words that must match. Shorter items must match in full.
        gram: Words per hashed k-gram. Affects performance, not the result.
    """

    def build_columns(overlap: Column) -> dict[str, Column]:
        return {
            "n_words": F.regexp_count(valid_utf8_text(), F.lit(WORD_PATTERN)).cast(
                "long"
            ),
            "n_hit": F.coalesce(overlap["n_hit"], F.lit(0)).cast("long"),
            "hit_spans": F.coalesce(overlap["hit_spans"], F.array()),
            "item_ids": F.coalesce(overlap["item_ids"], F.array()),
            "contaminated": overlap.isNotNull(),
        }

    windows = _build_benchmark_windows(benchmark, window, gram)
    occurrences = _find_occurrences(docs, windows, gram)
    hit_positions = F.flatten(
        F.collect_set(F.expr("sequence(start, start + length - 1)"))
    )
    spans = (
        occurrences.groupBy("key")
        .agg(F.sort_array(F.array_distinct(hit_positions)).alias("places"))
        .select(
            "key",
            F.size("places").alias("n_hit"),
            _positions_to_ranges(F.col("places")).alias("hit_spans"),
        )
    )
    items = (
        occurrences.select("key", "passage")
        .distinct()
        .join(broadcast_if_small(windows.select("passage", "item_id")), "passage")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return join_findings(
        docs, row_key(), materialize(spans.join(items, "key")), build_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    occurrences = _find_occurrences(
        docs, _build_benchmark_windows(benchmark, window, gram), gram
    )
    return filter_by_keys(docs, row_key(), occurrences.select("key").distinct(), "anti")


def _words() -> Column:
    lowercased = F.translate(
        valid_utf8_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _map_sliding_windows(values: Column, width: int, fn) -> Column:
    """Apply ``fn`` to each sliding window of ``width`` values. A shorter array is one window."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(values) - (width - 1), F.lit(1)))
    return F.transform(starts, lambda start: fn(F.slice(values, start, width)))


def _winnow(hashes: Column, width: int) -> Column:
    """Return each window's minimum hash, or null if the previous window selected the same k-gram.

    A selected k-gram therefore represents at most ``width`` windows, starting with its own.
    """

    def select_if_new(min_hash: Column, start: Column) -> Column:
        min_entered = hashes[start + (width - 1)] == min_hash
        min_exited = hashes[start - 1] <= min_hash
        return F.when((start == 0) | min_entered | min_exited, min_hash)

    return (
        hashes
        if width == 1
        else F.transform(
            _map_sliding_windows(hashes, width, F.array_min), select_if_new
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window.")
    windows = evaluate_once(
        _words(), lambda words: _map_sliding_windows(words, window, lambda x: x)
    )
    return materialize(
        benchmark.select("item_id", F.explode(windows).alias("words"))
        .filter(F.size("words") > 0)
        .select(
            "item_id",
            F.size("words").alias("length"),
            F.array_join("words", " ").alias("passage"),
            F.array_min(_map_sliding_windows(F.col("words"), gram, F.xxhash64)).alias(
                "fingerprint"
            ),
        )
        .distinct()
    )


def _compute_fingerprints(
    docs: DataFrame, lengths: Sequence[int], gram: int
) -> DataFrame:
    """Return winnowed fingerprints per window length, each with the start of its first window."""

    def select_fingerprints(words: Column, gram_hashes: Column, length: int) -> Column:
        is_short = length < gram
        hashes = (
            _map_sliding_windows(words, length, F.xxhash64)
            if is_short
            else _winnow(gram_hashes, length - gram + 1)
        )
        return F.struct(F.lit(length).alias("length"), hashes.alias("chosen"))

    def fingerprint_by_length(words: Column) -> Column:
        return evaluate_once(
            _map_sliding_windows(words, gram, F.xxhash64),
            lambda gram_hashes: F.array(
                *[select_fingerprints(words, gram_hashes, length) for length in lengths]
            ),
        )

    return docs.select(
        row_key().alias("key"), F.inline(evaluate_once(_words(), fingerprint_by_length))
    ).select("key", "length", F.posexplode("chosen").alias("start", "fingerprint"))


def _find_occurrences(docs: DataFrame, windows: DataFrame, gram: int) -> DataFrame:
    """Return ``key``, ``start``, ``length`` and ``passage`` for every benchmark window match."""
    docs = docs.select("doc_id", "text")
    lengths = sorted(
        row.length for row in windows.select("length").distinct().collect()
    )
    benchmark_fingerprints = broadcast_if_small(
        windows.select("length", "fingerprint").distinct()
    )
    # Hits are deduplicated before the shuffle, so each set is bounded by its document's size.
    hits = materialize(
        _compute_fingerprints(docs, lengths or [gram], gram)
        .join(benchmark_fingerprints, ["length", "fingerprint"], "semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "length")).alias("hits"))
    )

    def expand_hit(words: Column, hit: Column) -> Column:
        starts = F.sequence(
            hit["start"], hit["start"] + F.greatest(hit["length"] - gram, F.lit(0))
        )
        return F.transform(
            starts,
            lambda start: F.struct(
                start.alias("start"),
                F.array_join(F.slice(words, start + 1, hit["length"]), " ").alias(
                    "passage"
                ),
            ),
        )

    candidates = evaluate_once(
        _words(), lambda words: F.transform("hits", lambda hit: expand_hit(words, hit))
    )
    return materialize(
        join_findings(docs, row_key(), hits, lambda finding: {"hits": finding["hits"]})
        .filter(F.col("hits").isNotNull())
        .select(row_key().alias("key"), F.inline(F.flatten(candidates)))
        .join(
            broadcast_if_small(windows.select("passage", "length").distinct()),
            "passage",
        )
        .distinct()
    )


def _positions_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into end-exclusive ranges."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
