"""Redact PII and the terms that could re-identify it, using only Spark SQL.

Regular expressions detect the protected entities. Masking an address is not enough if a name that
always co-occurs with it remains, so each term's disclosure risk is estimated from corpus
statistics (Sánchez and Batet, 2016):

    disclosure(entity, term) = PMI(entity; term) / IC(entity)
                             = log(P(entity | term) / P(entity)) / -log P(entity)

This is the fraction of the entity's information content that the term discloses: 0 for an unrelated
term, and 1 for a term that never occurs without it. Probabilities are fractions of all documents.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflift.llm.corpus import (
    evaluate_once,
    broadcast_if_small,
    materialize,
    valid_utf8_text,
    join_findings,
)
from shelflift.operators.joins import join_table

# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and avoid deep recursion on long runs of letters or digits.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Every valid entity contains a match for this pattern, so texts without one can be skipped.
ENTITY_PREFILTER_PATTERN = (
    r"[@+0-9](?:(?<=@)[A-Za-z0-9-]|(?<=\+)[0-9]|\.[0-9]++\.[0-9]|(?:[ -]?[0-9]){15})"
)
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SPAN_KINDS = (*ENTITY_PATTERNS, "generalised", "removed")


def sanitise(
    docs: DataFrame,
    generalise_from: float = 0.9,
    remove_from: float = 0.99,
    min_support: int = 3,
) -> DataFrame:
    """Add ``pii_spans`` (an array of ``kind``, ``start``, ``end`` structs) and ``sanitised_text``.

    Entities are email addresses, IPv4 addresses, card numbers of 16 to 19 digits that pass the
    Luhn check, and international phone numbers of 8 to 15 digits. Each is masked with its kind, such
    as ``[EMAIL]``. Terms are scored against the entities in the same document, so a document
    without entities, including a null or empty one, has no spans. Terms inside an entity get no
    separate span. Offsets are zero-based code points, end exclusive. Spans are ordered by kind as
    in ``SPAN_KINDS``, then by start.

    Args:
        generalise_from: Minimum disclosure score at which a term is replaced with ``[NAME]``,
            ``[NUMBER]`` or ``[WORD]``.
        remove_from: Minimum disclosure score at which a term is removed.
        min_support: Minimum number of distinct texts in which a term and an entity must co-occur.
            Duplicate texts and rows count toward the probabilities, but not toward the support.
    """
    if not 0 < generalise_from <= remove_from:
        raise ValueError("generalise_from must be above 0 and at most remove_from.")
    join_key = F.unhex(F.md5(valid_utf8_text()))
    texts = docs.select(join_key.alias("key"), valid_utf8_text().alias("text"))
    candidate_texts = materialize(
        texts.filter(F.col("text").rlike(ENTITY_PREFILTER_PATTERN))
        .groupBy("key", "text")
        .agg(F.count("*").alias("copies"))
    )
    entities = materialize(
        _locate(candidate_texts, ENTITY_PATTERNS).filter(_is_valid_entity())
    )
    mentions = materialize(_find_frequent_entities(entities, min_support))
    texts_with_mentions = candidate_texts.join(
        broadcast_if_small(mentions.select("key")), "key", "semi"
    )
    terms = materialize(
        _locate(texts_with_mentions, {"term": TERM_PATTERN}).withColumn(
            "term", F.lower("value")
        )
    )
    disclosure_scores = _compute_disclosure_scores(
        texts, terms, mentions, generalise_from, min_support
    )

    is_removed = F.col("disclosure") >= remove_from
    term_spans = terms.join(disclosure_scores, ["key", "term"]).withColumns(
        {
            "kind": F.when(is_removed, "removed").otherwise("generalised"),
            "replacement": F.when(is_removed, "").otherwise(
                _term_placeholder(F.col("value"))
            ),
        }
    )
    entity_spans = entities.withColumn("replacement", F.format_string("[%S]", "kind"))
    findings = _aggregate_spans_by_text(
        entity_spans.unionByName(term_spans.select(*entity_spans.columns))
    )

    def build_columns(finding: Column) -> dict[str, Column]:
        redacted_text = evaluate_once(
            F.split(valid_utf8_text(), ""), lambda chars: _apply_edits(chars, finding)
        )
        return {
            "pii_spans": F.coalesce(finding["spans"], F.array()),
            "sanitised_text": F.when(finding.isNull(), valid_utf8_text()).otherwise(
                redacted_text
            ),
        }

    return join_findings(docs, join_key, materialize(findings), build_columns)


def _locate(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return the ``kind``, ``value``, ``start`` and ``end`` of each regex match.

    Offsets come from a running sum of the lengths of the matches and the gaps before them.
    """

    def extract_matches(kind: str, pattern: str) -> Column:
        matches_with_gaps = F.zip_with(
            F.regexp_extract_all("text", F.lit(pattern), 0),
            F.split("text", pattern),
            lambda value, gap: F.struct(
                value.alias("value"), F.length(gap).alias("gap")
            ),
        )
        return F.struct(F.lit(kind).alias("kind"), matches_with_gaps.alias("steps"))

    length = F.length("step.value")
    match_window = Window.partitionBy("key", "kind").orderBy("place")
    end = F.sum(F.col("step.gap") + length).over(match_window).cast("int")
    return (
        texts.select(
            "key",
            "copies",
            F.inline(F.array(*map(extract_matches, *zip(*patterns.items())))),
        )
        .select("key", "copies", "kind", F.posexplode("steps").alias("place", "step"))
        .filter("step.value IS NOT NULL")
        .withColumn("end", end)
        .select(
            "key",
            "copies",
            "kind",
            "step.value",
            (F.col("end") - length).alias("start"),
            "end",
        )
    )


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _is_valid_entity() -> Column:
    def to_luhn_value(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    luhn_values = F.transform(F.split(F.reverse(_extract_digits()), ""), to_luhn_value)
    passes_luhn = (
        F.aggregate(luhn_values, F.lit(0), lambda total, value: total + value) % 10 == 0
    )
    has_valid_octets = F.forall(
        F.split("value", r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    kind = F.col("kind")
    n_digits = F.length(_extract_digits())
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", n_digits.between(16, 19) & passes_luhn)
        .when(kind == "phone", n_digits.between(8, 15))
        .otherwise(True)
    )


def _find_frequent_entities(entities: DataFrame, min_support: int) -> DataFrame:
    """Return ``key``, ``entity`` and ``entity_docs`` for mentions of entities with enough support.

    Entities that occur in exactly the same texts have identical statistics and share one id, so a
    long address list duplicated across texts costs no more than a single address.
    """
    normalized_value = F.when(
        F.col("kind").isin("card", "phone"), _extract_digits()
    ).otherwise(F.lower("value"))
    mentions = entities.select(
        "key", "copies", "kind", normalized_value.alias("value")
    ).distinct()
    frequent_entities = (
        mentions.groupBy("kind", "value")
        .agg(
            F.count("*").alias("support"),
            F.sum("copies").alias("entity_docs"),
            F.bit_xor(F.xxhash64("key")).alias("entity"),
        )
        .filter(F.col("support") >= min_support)
    )
    mentions_with_ids = join_table(
        mentions, frequent_entities, ["value", "kind"], "inner"
    )
    return mentions_with_ids.select("key", "entity", "entity_docs").distinct()


def _compute_disclosure_scores(
    texts: DataFrame,
    terms: DataFrame,
    mentions: DataFrame,
    threshold: float,
    min_support: int,
) -> DataFrame:
    """Return the maximum ``disclosure`` per ``key`` and ``term`` over the entities in that text.

    Scores below ``threshold`` are omitted.
    """
    total_docs = texts.count()

    def information_content(count_col: str) -> Column:
        return F.log(total_docs / F.col(count_col))

    def count_frequent_groups(df: DataFrame, *keys: str) -> DataFrame:
        counts = F.count("*").alias("support"), F.sum("copies").alias("joint_docs")
        return df.groupBy(*keys).agg(*counts).filter(F.col("support") >= min_support)

    words = F.transform(
        F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0), lambda word: F.lower(word)
    )
    doc_frequencies = (
        texts.select(F.explode(F.array_distinct(words)).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("term_docs"))
    )
    # A term's disclosure is highest if all its entity-bearing documents share the same entity.
    # Pruning on this upper bound removes nearly all terms before the join with entities.
    occurrences = terms.select("key", "copies", "term").distinct()
    candidates = materialize(
        count_frequent_groups(occurrences, "term")
        .join(doc_frequencies, "term")
        .filter(
            information_content("term_docs")
            >= threshold * information_content("joint_docs")
        )
        .select("term", "term_docs")
    )
    cooccurrences = materialize(
        occurrences.join(broadcast_if_small(candidates), "term").join(mentions, "key")
    )
    conditional_ic = F.log(F.col("term_docs") / F.col("joint_docs"))
    disclosure_scores = (
        count_frequent_groups(
            cooccurrences, "entity", "term", "entity_docs", "term_docs"
        )
        .withColumn(
            "disclosure",
            1 - F.try_divide(conditional_ic, information_content("entity_docs")),
        )
        .filter(F.col("disclosure") >= threshold)
        .select("entity", "term", "disclosure")
    )
    return (
        join_table(cooccurrences, disclosure_scores, ["entity", "term"], "inner")
        .groupBy("key", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _term_placeholder(term: Column) -> Column:
    has_digit = term.rlike(r"\p{N}")
    is_capitalized = term.rlike(r"^\p{Lu}")
    return (
        F.when(has_digit, "[NUMBER]").when(is_capitalized, "[NAME]").otherwise("[WORD]")
    )


def _aggregate_spans_by_text(spans: DataFrame) -> DataFrame:
    """Collect each text's ``spans``, plus the ``edits`` and ``tail`` used by ``_apply_edits``."""
    rank = F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind"))
    span_window = Window.partitionBy("key").orderBy("start", "rank")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    extends_coverage = F.col("end") > F.col("covered")
    span = F.struct("rank", F.struct("kind", "start", "end").alias("span"))
    edit = F.when(extends_coverage, F.struct("covered", "start", "replacement"))
    return (
        spans.withColumn("rank", rank)
        .withColumn("covered", F.coalesce(max_prev_end, F.lit(0)))
        .filter(F.col("kind").isin(*ENTITY_PATTERNS) | extends_coverage)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(span))["span"].alias("spans"),
            F.sort_array(F.collect_list(edit)).alias("edits"),
            F.max("end").alias("tail"),
        )
    )


def _apply_edits(chars: Column, finding: Column) -> Column:
    """Apply edits to a text's character array. Slicing keeps this linear, unlike ``substring``."""

    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(
            F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), ""
        )

    segments = F.transform(
        finding["edits"],
        lambda edit: F.concat(
            slice_text(edit["covered"], edit["start"]), edit["replacement"]
        ),
    )
    return F.concat(
        F.array_join(segments, ""), slice_text(finding["tail"], F.size(chars))
    )
