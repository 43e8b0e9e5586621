"""Bloom filter prefiltering, which finds rows with no join match without shuffling them.

The other table's keys are hashed into a Bloom filter of bounded size, which is broadcast. It has no
false negatives, but its false positive rate grows with the number of keys, so the exact join must
still follow.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.operators.joins import JoinKeys, normalize_join_keys

BLOOM_FILTER_WORDS = 1 << 19


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, on: JoinKeys
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows that may match ``build_df`` and rows that definitely do not.

    If broadcast joins are disabled in the session, all rows are returned as possible matches.
    """
    if probe_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return probe_df, probe_df.filter("false")
    word_index, bitmask = _bloom_position_exprs(normalize_join_keys(on).values())
    bloom_filter = build_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    word_index, bitmask = _bloom_position_exprs(normalize_join_keys(on))
    might_contain = F.expr(f"{word_index} = _word AND ({bitmask} & ~_bits) = 0")
    return tuple(
        probe_df.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("semi", "anti")
    )


def _bloom_position_exprs(keys: Iterable[str]) -> tuple[str, str]:
    """Return SQL for a key's word index in the filter and the mask of its three bits there."""
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)})"
    bits = [
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (40, 46, 52)
    ]
    return f"pmod({key_hash}, {BLOOM_FILTER_WORDS})", f"({' | '.join(bits)})"
