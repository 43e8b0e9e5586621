"""Tests for generic operators against brute-force implementations and hand-written cases."""

import random
from datetime import date, timedelta
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflift.operators import checks
from shelflift.operators.dedupe import flag_duplicates, flag_multi_valued, keep_first
from shelflift.operators.graph import connected_components, resolve_chains
from shelflift.operators.intervals import (
    Period,
    flag_covered,
    interval_join,
    trim_overlaps,
)
from shelflift.operators.keys import flag_orphans, resolve_products
from shelflift.operators.ranking import add_row_number, rank_descending
from shelflift.operators.regression import fit_least_squares
from shelflift.operators.similarity import (
    join_on_substring,
    find_similar_pairs,
    explode_one_edit_patterns,
)
from shelflift.operators.taxonomy import normalize
from tests.compare import values
from tests.inputs import table

PERIOD = Period("first", "last")


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def generate_mutated_strings(lengths) -> list[str]:
    rng, strings = random.Random(3), set()
    for length in lengths:
        original = rng.choices("abc", k=length)
        for _ in range(12):
            chars = list(original)
            for _ in range(rng.randint(0, 3)):
                index = rng.randint(0, len(chars))
                chars[index : index + rng.randint(0, 1)] = rng.choices(
                    "abc", k=rng.randint(0, 1)
                )
            strings.add("".join(chars))
    return sorted(strings)


def test_keep_first_sorts_nulls_first_and_breaks_ties_by_remaining_columns(spark):
    rows = [
        ("a", "z", 1),
        ("a", "y", 1),
        ("a", "x", 2),
        (None, "v", 3),
        (None, "w", None),
    ]
    source_df = table(spark, "k string, note string, n int", rows).repartition(3)
    deduplicated_df = keep_first(source_df, ["k"], ["n"], copies=F.count("*"))
    assert values(deduplicated_df) == [(None, "w", None, 2), ("a", "y", 1, 3)]


def test_null_keys_are_duplicates_but_never_multi_valued(spark):
    rows = [
        ("a", "x"),
        ("a", "y"),
        ("b", "x"),
        ("b", None),
        ("c", "x"),
        (None, "x"),
        (None, "y"),
    ]
    flagged_df = flag_duplicates(
        table(spark, "k string, v string", rows), ["k"], "repeats"
    )
    flagged_df = flag_multi_valued(flagged_df, ["k"], "v", "varies")
    assert set(values(flagged_df.drop("v"))) == {
        (None, 1, 0),
        ("a", 1, 1),
        ("b", 1, 0),
        ("c", 0, 0),
    }
    assert flagged_df.count() == len(rows)


def test_null_master_key_does_not_mask_orphans(spark):
    master_df = table(spark, "id string", [("a",), ("a",), (None,)])
    source_df = table(spark, "k string", [("a",), ("A",), ("b",), (None,)])
    flagged_df = flag_orphans(source_df, "k", master_df, ["id", "upper(id)"], "orphan")
    assert values(flagged_df) == [(None, 0), ("A", 0), ("a", 0), ("b", 1)]


def test_product_ids_match_exactly_and_take_precedence_over_skus(spark):
    products = [("P2", "SKU-1"), ("P1", "SKU-1"), ("P3", "P1"), ("p4", None)]
    keys_df = table(spark, "k string", zip(["P1", "p1", "sku-1", "p4", "P4", None]))
    resolved_df = resolve_products(
        keys_df, "k", table(spark, "product_id string, sku string", products)
    )
    assert values(resolved_df) == [
        (None, None, "unresolvable", 0),
        ("P1", "P1", "product_id_match", 1),
        ("P4", None, "unresolvable", 0),
        ("p1", "P3", "sku_match", 1),
        ("p4", "p4", "product_id_match", 1),
        ("sku-1", "P1", "sku_match", 1),
    ]


def test_normalize_applies_one_exact_match_using_min_canonical_value(spark):
    taxonomy_df = table(
        spark,
        "taxonomy_type string, raw_value string, canonical_value string",
        [
            ("region", "a", "c"),
            ("region", "a", "b"),
            ("region", "b", "d"),
            ("region", "e", None),
        ]
        + [("on_hand_status", "e", "in_stock")],
    )
    raw_values = ["a", "A", "e", None]
    source_df = table(
        spark, "region string, on_hand_status string", zip(raw_values, raw_values)
    )
    normalized_df = normalize(source_df, taxonomy_df, ["region", "on_hand_status"])
    assert values(normalized_df, "region_raw", "region", "on_hand_status") == [
        (None, None, "unknown"),
        ("A", "A", "unknown"),
        ("a", "b", "unknown"),
        ("e", "e", "in_stock"),
    ]


def test_interval_operators_match_brute_force(spark):
    rng, origin = random.Random(2), date(1968, 1, 1)
    points = [
        (n, rng.choice("ab"), origin + timedelta(rng.randint(0, 4000)))
        for n in range(300)
    ]
    points += [(300, None, origin), (301, "a", None)]
    starts = [origin + timedelta(rng.randint(0, 4000)) for _ in range(30)]
    periods = [
        (rng.choice("ab"), s, s + timedelta(rng.randint(-20, 200))) for s in starts
    ]
    periods += [
        ("b", date(1975, 1, 1), date.max),
        ("a", None, date.max),
        (None, origin, date.max),
    ]
    periods += [(points[0][1], points[0][2], points[0][2])] * 2
    expected_pairs = sorted(
        (n, start)
        for n, key, day in points
        for period_key, start, end in periods
        if key and key == period_key and day and start and start <= day <= end
    )
    covered_ids = {n for n, _ in expected_pairs}
    points_df = table(spark, "n int, k string, day date", points)
    periods_df = table(spark, "k string, first date, last date", periods)

    assert (
        values(interval_join(points_df, periods_df, ["k"], "day", PERIOD), "n", "first")
        == expected_pairs
    )
    flagged_df = flag_covered(points_df, periods_df, ["k"], "day", PERIOD, "hit")
    assert values(flagged_df, "n", "hit") == [
        (n, int(n in covered_ids)) for n in range(len(points))
    ]


def test_trim_overlaps_assigns_overlapping_days_to_earliest_period(spark):
    periods = [("early", 1, 10), ("inside", 2, 5), ("late", 8, 12), ("short", 1, 3)]
    rows = [
        ("k", name, date(2024, 1, start), date(2024, 1, end))
        for name, start, end in periods
    ]
    periods_df = table(spark, "k string, name string, first date, last date", rows)
    trimmed_df = trim_overlaps(periods_df, ["k"], PERIOD).select(
        "name", F.day("first"), F.day("last")
    )
    assert values(trimmed_df) == [("early", 1, 10), ("late", 11, 12)]


def test_ranks_are_exact_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    rows = [
        (n, rng.choice(["a", "a", None]), rng.choice([None, 5, 5, n % 40]))
        for n in range(400)
    ]
    source_df = table(spark, "n int, g string, v int", rows)

    numbered_df = add_row_number(source_df, ["g"], [F.desc("n")], "position")
    expected_positions = [
        (n, sum(g == h and m >= n for m, h, _ in rows)) for n, g, _ in rows
    ]
    assert values(numbered_df, "n", "position") == expected_positions
    non_null_rows = [(g, v) for _, g, v in rows if v is not None]
    expected_ranks = {
        (g, v, 1 + sum(g == h and w > v for h, w in non_null_rows))
        for g, v in non_null_rows
    }
    assert set(values(rank_descending(source_df, ["g"], "v", "rank"))) == expected_ranks


def test_connected_components_handles_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(5).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((299, n) for n in range(200, 299)),
        (160, 160),
        (170, 171),
    ]
    nodes_df = spark.range(300)
    components_df = connected_components(
        nodes_df, "id", table(spark, "a long, b long", edges * 2), "root"
    )
    expected_roots = {
        n: 0 if n < 150 else 200 if n >= 200 else n for n in range(300)
    } | {171: 170}
    assert dict(values(components_df)) == expected_roots


def test_resolve_chains_returns_final_value_or_null_for_cycles(spark):
    edges = [("long", n, n + 1) for n in range(37)]
    edges += [("odd", 1, 1), ("odd", 2, 1), ("odd", 3, 4), ("odd", 4, 3), ("odd", 5, 3)]
    chains_df = resolve_chains(
        table(spark, "g string, s int, t int", edges), ["g"], "s", "t"
    )
    assert values(chains_df, "g", "s", "final_value", "hops") == [
        *[("long", n, 37, 37 - n) for n in range(37)],
        *[("odd", 1, 1, 0), ("odd", 2, 1, 1)],
        *[("odd", n, None, None) for n in (3, 4, 5)],
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_similar_pairs_match_brute_force_for_short_and_long_strings(spark, max_edits):
    strings = generate_mutated_strings([1, 4, 19, 45, 90])
    distances = (
        (a, b, edit_distance(a, b))
        for a, b in combinations_with_replacement(strings, 2)
    )
    pairs_df = find_similar_pairs(
        table(spark, "name string", zip([*strings, *strings, None])), "name", max_edits
    )
    assert values(pairs_df) == [pair for pair in distances if pair[2] <= max_edits]


def test_strings_share_a_pattern_iff_within_one_edit(spark):
    strings = [*generate_mutated_strings([1, 2, 5]), "é", "éa", "1:a"]
    patterns = {text: set() for text in strings}
    for text, pattern in explode_one_edit_patterns(
        table(spark, "t string", zip(strings)), "t"
    ).collect():
        patterns[text].add(bytes(pattern))
    for a, b in combinations_with_replacement(strings, 2):
        assert bool(patterns[a] & patterns[b]) == (edit_distance(a, b) <= 1)


def test_substring_join_matches_brute_force(spark):
    strings = ["", *generate_mutated_strings([7, 30])]
    substrings = ["", "a", "a", *generate_mutated_strings([7])]
    joined_df = join_on_substring(
        table(spark, "t string", zip(strings)),
        "t",
        table(spark, "p string", zip(substrings)),
        "p",
    )
    assert values(joined_df) == sorted(
        {(text, sub) for text in strings for sub in substrings if sub in text}
    )


def test_least_squares_matches_numpy_and_returns_null_for_singular_or_small_groups(
    spark,
):
    x, z, y = np.random.default_rng(6).normal(size=(3, 50))
    groups = {
        "good": (x, z),
        "constant": (x, 0 * z + 0.1),
        "repeated": (x, 0.15 * x + 1),
    }
    rows = [
        (name, *point)
        for name, features in groups.items()
        for point in zip(*features, y)
    ]
    rows += [("few", *point) for point in zip(x[:5], z, y)]
    source_df = table(
        spark, "g string, x double, z double, y double", rows
    ).repartition(3)
    fitted_df = fit_least_squares(
        source_df, ["g"], "y", {"by_x": "x", "by_z": "z"}, min_rows=10
    )
    fits = {name: fit for name, _, *fit in fitted_df.collect()}

    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(50), x, z]), y
    )
    assert fits.pop("good") == pytest.approx(
        [*coefficients, (residual_sum_squares / 50) ** 0.5], rel=1e-10
    )
    assert fits == dict.fromkeys(["constant", "repeated", "few"], [None] * 4)


def test_checks_count_failures_and_report_by_severity(spark):
    tables = {
        "child": table(
            spark, "k string", zip(["a", "b", "b", "b", "c", "c", None, None])
        ),
        "parent": table(spark, "id string", zip(["a", "a", None])),
        "empty": table(spark, "k string", []),
    }
    quality_checks = [
        *checks.primary_key("child", "k"),
        checks.accepted_values("child", "k", ["a", "c"], severity="warn"),
        checks.relationship("child", "k", "parent", "id"),
        checks.unique("empty", "k"),
    ]
    report_df = checks.run_checks(quality_checks, tables.get)
    assert values(report_df, "model", "test", "failures", "status") == [
        ("child", "accepted_values", 1, "warn"),
        ("child", "not_null", 2, "fail"),
        ("child", "relationships", 5, "fail"),
        ("child", "unique", 2, "fail"),
        ("empty", "unique", 0, "pass"),
    ]
    assert values(checks.check_grain(tables["child"], ["k"])) == [(8, 2, 3, 2, 3, 3)]
    assert values(checks.check_grain(tables["empty"], ["k"])) == [(0, 0, 0, 0, 0, 0)]
