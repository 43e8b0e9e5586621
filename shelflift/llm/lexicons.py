"""Learn a toxicity lexicon from labelled documents.

Training makes four passes over the examples, each a Spark aggregation:

1. Select words and stems that occur mostly in toxic examples as candidates.
2. Let each toxic example vote for its top-scoring candidates. A harmless word that only co-occurs
   with toxic terms, as in a heavily duplicated document, gets no votes and is dropped.
3. Collect exceptions: matched words and surrounding phrases that recur only in non-toxic examples.
4. Fit the pivot (the density threshold) to minimize misclassified examples.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.llm.batches import apply_batch_udf, configure_workers
from shelflift.llm.corpus import broadcast_if_small, materialize, valid_utf8_text
from shelflift.llm.folding import normalize_text
from shelflift.llm.toxicity import Lexicon, LexiconMatcher, compute_match_density

STEM_LENGTHS = range(3, 11)
# Minimum number of distinct words in toxic examples that must start with a stem.
MIN_WORDS_PER_STEM = 3
MAX_TERM_LENGTH = 64
# Minimum examples per candidate or exception, and minimum votes and weight per term.
MIN_EXAMPLES = 2
MIN_VOTES = 1.75
MIN_WEIGHT = 0.125
# Vote weights for an example's top-scoring candidates, in rank order.
VOTE_WEIGHTS = (1.0, 0.5, 0.25, 0.125)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 100_000,
) -> Lexicon:
    """Learn a lexicon's terms, weights, exceptions and pivot.

    Labels with a null id or value are ignored. Identical texts are deduplicated into one example,
    which is toxic if any of its labels is. Without toxic examples the lexicon is empty, and every
    text scores 0.

    Args:
        labels: DataFrame with columns ``doc_id`` and ``toxic`` (1 or 0).
        max_examples: Maximum number of labelled ids to train on, sampled by id hash.
        max_terms: Maximum number of candidate terms and, separately, of exceptions.
    """
    configure_workers(docs.sparkSession)
    sampled_labels = materialize(
        labels.select("doc_id", (F.col("toxic").cast("int") == 1).alias("is_toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("is_toxic").alias("is_toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = materialize(
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("is_toxic").alias("is_toxic"))
    )
    lexicon = Lexicon(
        _select_weighted_terms(examples, _find_candidate_terms(examples, max_terms))
    )
    lexicon = replace(
        lexicon, exceptions=_learn_exceptions(examples, lexicon, max_terms)
    )
    return replace(lexicon, pivot=_fit_density_threshold(examples, lexicon))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"word": pa.string(), "toxic": pa.int64(), "clean": pa.int64()})
    for batch in batches:
        counts_by_label = {True: Counter(), False: Counter()}
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["is_toxic"].to_pylist()
        ):
            counts_by_label[is_toxic].update(set(normalize_text(text).split()))
        for is_toxic, word_counts in counts_by_label.items():
            counts = list(word_counts.values())
            zeros = np.zeros(len(word_counts), np.int64)
            count_columns = (counts, zeros) if is_toxic else (zeros, counts)
            yield pa.record_batch([list(word_counts), *count_columns], schema=schema)


def _find_candidate_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, tuple[int, int]]:
    """Return the terms with the highest toxic-to-clean ratio and their (toxic, clean) counts."""
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in STEM_LENGTHS
    ]
    is_word_or_shared_stem = ~F.col("term").endswith("*") | (
        F.col("toxic_words") >= MIN_WORDS_PER_STEM
    )
    candidates = (
        examples.mapInArrow(_count_words, "word string, toxic long, clean long")
        .filter(F.length("word") <= MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(*sums)
        .select(F.explode(F.array("word", *stems)).alias("term"), "toxic", "clean")
        .groupBy("term")
        .agg(*sums, F.count_if(F.col("toxic") > 0).alias("toxic_words"))
        .filter(f"term IS NOT NULL AND toxic >= {MIN_EXAMPLES} * (clean + 1)")
        .filter(is_word_or_shared_stem)
        .orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "term")
        .limit(max_terms)
    )
    return {row.term: (row.toxic, row.clean) for row in candidates.collect()}


def _compute_term_votes(
    texts: pa.Array, matcher: LexiconMatcher
) -> list[list[tuple[str, float]]]:
    """Return the (term, vote) pairs for each text.

    Each word is represented by its top-scoring candidate, with ties going to the longest match.
    """
    scores = matcher.lexicon.weights
    votes_per_text = []
    for text in texts.to_pylist():
        best_by_start = {}
        for start, end, term in matcher.matches(normalize_text(text)):
            candidate = (scores[term], end - start, term)
            best_by_start[start] = max(candidate, best_by_start.get(start, candidate))
        ranking = sorted(set(best_by_start.values()), reverse=True)
        votes_per_text.append(
            [(term, vote) for (_, _, term), vote in zip(ranking, VOTE_WEIGHTS)]
        )
    return votes_per_text


def _select_weighted_terms(
    examples: DataFrame, candidates: dict[str, tuple[int, int]]
) -> dict[str, float]:
    """Select candidates with enough votes, weighted by their votes relative to their clean count."""
    scores = {term: toxic / (clean + 1) for term, (toxic, clean) in candidates.items()}
    compute_votes = partial(
        _compute_term_votes, matcher=LexiconMatcher(Lexicon(scores))
    )
    votes_type = "array<struct<term: string, vote: double>>"
    vote_totals = (
        examples.filter("is_toxic")
        .select(
            F.inline(
                apply_batch_udf(
                    examples.sparkSession, compute_votes, F.col("text"), votes_type
                )
            )
        )
        .groupBy("term")
        .sum("vote")
    )
    weights = {
        term: votes / (votes + candidates[term][1] + 1)
        for term, votes in sorted(vote_totals.collect())
        if votes >= MIN_VOTES
    }
    return {term: weight for term, weight in weights.items() if weight >= MIN_WEIGHT}


def _extract_match_contexts(
    texts: pa.Array, matcher: LexiconMatcher
) -> list[list[str]]:
    """For each text, return the matched words and their left and right bigrams."""
    contexts = []
    for normalized in map(normalize_text, texts.to_pylist()):
        phrases = set()
        for start, _, _ in matcher.matches(normalized):
            end = normalized.index(" ", start + 1)
            prev_start = max(normalized.rfind(" ", 0, start), 0)
            next_end = max(normalized.find(" ", end + 1), end)
            phrases |= {
                normalized[start:end],
                normalized[prev_start:end],
                normalized[start:next_end],
            }
        contexts.append(
            [phrase.strip() for phrase in phrases if len(phrase) <= 2 * MAX_TERM_LENGTH]
        )
    return contexts


def _learn_exceptions(
    examples: DataFrame, lexicon: Lexicon, max_terms: int
) -> tuple[str, ...]:
    extract_contexts = partial(_extract_match_contexts, matcher=LexiconMatcher(lexicon))
    contexts = apply_batch_udf(
        examples.sparkSession, extract_contexts, F.col("text"), "array<string>"
    )
    clean_phrases = (
        examples.select("is_toxic", F.explode(contexts).alias("phrase"))
        .groupBy("phrase")
        .agg(F.count("*").alias("examples"), F.max("is_toxic").alias("is_toxic"))
        .filter(f"examples >= {MIN_EXAMPLES} AND NOT is_toxic")
        .orderBy(F.desc("examples"), "phrase")
        .limit(max_terms)
    )
    return tuple(row.phrase for row in clean_phrases.collect())


def _fit_density_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the match density that best separates toxic from clean examples.

    Uses a log-scale histogram with eight bins per doubling.
    """
    density_bin = F.floor(
        8 * F.log2(compute_match_density(examples, lexicon)["density"])
    )
    histogram = examples.groupBy(density_bin).agg(
        F.sum(F.when(F.col("is_toxic"), 1).otherwise(-1))
    )
    histogram_rows = sorted(
        tuple(row) for row in histogram.collect() if row[0] is not None
    )
    if not histogram_rows:
        return lexicon.pivot
    bins, net_toxic_counts = np.array(histogram_rows).T
    # A threshold just below a bin classifies all lower bins as clean, so its relative error is
    # their toxic count minus their clean count.
    thresholds = np.concatenate([bins[:1] - 8, (bins[:-1] + 1 + bins[1:]) / 2])
    errors = np.concatenate([[0], net_toxic_counts.cumsum()[:-1]])
    return float(2 ** (thresholds[errors.argmin()] / 8))
