"""Fuzzy string matching by edit distance, without comparing every pair.

An edit inserts, deletes or replaces one character. Candidate pairs come from an equi-join on
signatures that similar strings are guaranteed to share, so no match is missed.
"""

from collections.abc import Sequence
from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflift.operators.joins import join_table
from shelflift.operators.reshape import repartition_by_key, union_all

# Strings with more than roughly this many deletion variants are matched by segments instead.
MAX_VARIANTS = 1000
ANCHOR_LENGTH = 4
DIGEST_BLOCK_SIZE = 256


def explode_one_edit_patterns(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row into one ``pattern`` per wildcard position in its string.

    The wildcard replaces a character or is inserted between two. Two strings share a pattern if
    and only if they are at most one edit apart. A pattern consists of the hashes of the prefix and
    suffix around the wildcard, so its cost does not depend on the length of the string.
    """
    digests = f"({_prefix_digests(text_col)} AS heads, {_prefix_digests(f'reverse({text_col})')} AS tails)"
    prefix_hash = "s.heads[place div 2]"
    suffix_hash = "s.tails[size(s.tails) - (place + 3) div 2]"
    pattern = (
        f"unhex(lpad(hex({prefix_hash}), 16, '0') || lpad(hex({suffix_hash}), 16, '0'))"
    )
    patterns = (
        f"transform(sequence(0, 2 * array_size(s.heads) - 2), place -> {pattern})"
    )
    return df.withColumn("pattern", F.expr(f"explode({_let('s', digests, patterns)})"))


def build_one_edit_edges(
    df: DataFrame, group_cols: Sequence[str], text_col: str, key: str
) -> DataFrame:
    """Build edges ``a``-``b`` connecting keys in a group whose strings are at most one edit apart.

    Strings that share a pattern all match each other, so each is linked only to the minimum key
    among them. They differ in a single character, so the alphabet size bounds their number.

    Args:
        df: At most one row per group and string.
    """
    min_key = F.min(key).over(Window.partitionBy("pattern", *group_cols))
    patterns = explode_one_edit_patterns(repartition_by_key(df, key), text_col)
    return patterns.select(min_key.alias("a"), F.col(key).alias("b")).filter("a <> b")


def join_on_substring(
    df: DataFrame, text_col: str, substrings: DataFrame, substring_col: str
) -> DataFrame:
    """Join each row to every distinct value of ``substring_col`` that its string contains.

    Substrings are looked up by prefix at every position in the string, then verified in full.
    """
    ngrams = (
        f"flatten(transform(sequence(1, length({text_col}) + 1), place ->"
        f" transform(sequence(0, {ANCHOR_LENGTH}), size -> substr({text_col}, place, size))))"
    )
    prefix_index = substrings.selectExpr(
        substring_col, f"left({substring_col}, {ANCHOR_LENGTH}) AS _anchor"
    ).distinct()
    probes = df.withColumn("_anchor", F.explode(F.array_distinct(F.expr(ngrams))))
    matches = join_table(
        probes,
        prefix_index,
        ["_anchor"],
        "inner",
        where=f"contains({text_col}, {substring_col})",
    )
    return matches.drop("_anchor")


def find_similar_pairs(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Return distinct pairs ``text_a`` <= ``text_b`` that are at most ``max_edits`` edits apart.

    ``edits`` holds the Levenshtein distance. Every string is also paired with itself.
    """
    texts = df.selectExpr(f"{text_col} AS text").filter("text IS NOT NULL").distinct()
    length_threshold = max(
        n for n in range(max_edits, MAX_VARIANTS) if comb(n, max_edits) <= MAX_VARIANTS
    )
    candidates = union_all(
        [
            _find_deletion_candidates(
                texts.filter(f"length(text) <= {length_threshold}"), max_edits
            ),
            _find_segment_candidates(texts, length_threshold, max_edits),
        ]
    )
    return (
        candidates.selectExpr(
            "least(text, other) AS text_a", "greatest(text, other) AS text_b"
        )
        .distinct()
        .withColumn("edits", F.levenshtein("text_a", "text_b", max_edits))
        .filter("edits >= 0")
    )


def _find_deletion_candidates(texts: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs that become equal after deleting up to ``max_edits`` characters from each."""
    variants = repartition_by_key(texts, "text").selectExpr(
        "text", "text AS variant", "1 AS place"
    )
    for _ in range(max_edits):
        # Delete left to right to generate each variant once. Deleting past the end is a no-op.
        variants = variants.withColumn(
            "place", F.expr("explode(sequence(place, length(variant) + 1))")
        ).withColumn("variant", F.expr("overlay(variant PLACING '' FROM place FOR 1)"))
    signatures = variants.select(
        "text", F.xxhash64("variant").alias("signature")
    ).distinct()
    return _join_on_signature(signatures, signatures)


def _find_segment_candidates(
    texts: DataFrame, length_threshold: int, max_edits: int
) -> DataFrame:
    """Find candidate pairs by splitting each long string into ``max_edits + 1`` segments.

    At least one segment appears unchanged in any matching string. The other string, of equal or
    shorter length, is searched at every offset that the edits could have shifted a segment to.
    """
    num_segments = max_edits + 1
    start = f"int(size * part / {num_segments})"
    end = f"int(size * (part + 1) / {num_segments})"
    segment = f"substr(text, greatest({start} + shift, 0) + 1, {end} - {start})"

    def build_signatures(lengths_expr: str, shifts_expr: str) -> DataFrame:
        return (
            texts.withColumn("size", F.explode(F.expr(lengths_expr)))
            .filter(f"size > {length_threshold}")
            .withColumn("part", F.expr(f"explode(sequence(0, {max_edits}))"))
            .withColumn("shift", F.explode(F.expr(shifts_expr)))
            .selectExpr("text", f"xxhash64(size, part, {segment}) AS signature")
        )

    index_signatures = build_signatures("array(length(text))", "array(0)")
    probe_signatures = build_signatures(
        f"sequence(length(text), length(text) + {max_edits})",
        f"sequence(-{max_edits}, {max_edits})",
    )
    return _join_on_signature(probe_signatures, index_signatures)


def _prefix_digests(text_expr: str) -> str:
    """Return SQL that hashes every prefix from the hash of its full blocks and its remainder."""
    chain_lambda = (
        "(seeds, block) -> array_append(seeds, xxhash64(element_at(seeds, -1), block))"
    )
    in_block_digests = (
        "transform(sequence(1, length(block)), n -> xxhash64(seeds[i], left(block, n)))"
    )
    digests = (
        f"array(0L) || flatten(transform(blocks, (block, i) -> {in_block_digests}))"
    )
    seeded_digests = _let(
        "seeds", f"aggregate(blocks, array(0L), {chain_lambda})", digests
    )
    return _let(
        "blocks",
        f"regexp_extract_all({text_expr}, '(?s).{{1,{DIGEST_BLOCK_SIZE}}}', 0)",
        seeded_digests,
    )


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _join_on_signature(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    # Spark's size estimate ignores that each string has many signatures, so prevent a broadcast.
    right_df = right_df.withColumnRenamed("text", "other").hint("merge")
    return join_table(left_df, right_df, ["signature"], "inner")
