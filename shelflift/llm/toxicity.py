"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalized text."""

from bisect import bisect_right
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.llm.batches import apply_batch_udf
from shelflift.llm.corpus import valid_utf8_text
from shelflift.llm.folding import normalize_text, normalized_variants

# Added to the word count so that a single match does not dominate the score of a very short text.
LENGTH_SMOOTHING = 100
TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Weighted toxic terms and their exceptions, written by hand or learned by ``learn_lexicon``.

    Attributes:
        weights: Weight of each word or phrase. A trailing ``*`` makes it a prefix match.
        exceptions: Allowlisted terms, in the same syntax. Matches contained in one are ignored.
        pivot: The density (weight per word) at which a text scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    pivot: float = 0.002


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``toxic_terms``.

    The score is ``density / (density + pivot)``, where density is the total match weight per word.
    Text with several normalized variants gets the highest of their scores. Text without a match,
    including null or empty text, scores 0. Does not trigger a shuffle.
    """
    result = compute_match_density(docs, lexicon)
    score = _density_to_score(result, lexicon)
    predicted = (score >= TOXICITY_THRESHOLD).cast("int")
    return docs.withColumns(
        {"score": score, "predicted": predicted, "toxic_terms": result["terms"]}
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(
        _density_to_score(compute_match_density(docs, lexicon), lexicon)
        < TOXICITY_THRESHOLD
    )


def compute_match_density(docs: DataFrame, lexicon: Lexicon) -> Column:
    """Return a struct column with each text's ``density`` and distinct matched ``terms``."""
    match_batch = LexiconMatcher(lexicon).weigh_batch
    return apply_batch_udf(
        docs.sparkSession,
        match_batch,
        valid_utf8_text(),
        "density double, terms array<string>",
    )


def _density_to_score(match_result: Column, lexicon: Lexicon) -> Column:
    if lexicon.pivot <= 0 or min(lexicon.weights.values(), default=0) < 0:
        raise ValueError("A lexicon needs a positive pivot and no negative weight.")
    return match_result["density"] / (match_result["density"] + F.lit(lexicon.pivot))


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass over a text."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon

    def matches(self, normalized_text: str) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, term)`` for each match that is not contained in an exception.

        Spans include the match's boundary spaces.
        """
        if not len(self._automaton):
            return
        hits = self._automaton.iter(normalized_text)
        spans = [
            (last_idx + 1 - length, last_idx + 1, term)
            for last_idx, (length, term) in hits
        ]
        exception_spans = sorted(
            (start, end) for start, end, term in spans if term is None
        )
        exception_starts = [start for start, _ in exception_spans]
        running_max_end = [0, *accumulate((end for _, end in exception_spans), max)]
        for start, end, term in spans:
            if (
                term is not None
                and running_max_end[bisect_right(exception_starts, start)] < end
            ):
                yield start, end, term

    def weigh_batch(self, texts: pa.Array) -> list[tuple[float, list[str]]]:
        """Return the density and matched terms of each text's highest-scoring variant."""
        return [
            max(map(self._weigh, normalized_variants(text)))
            for text in texts.to_pylist()
        ]

    def _weigh(self, normalized_text: str) -> tuple[float, list[str]]:
        """Return the density and terms, counting only the highest-weight match per start offset."""
        best_by_start = {}
        for start, _, term in self.matches(normalized_text):
            match = (self.lexicon.weights[term], term)
            best_by_start[start] = max(match, best_by_start.get(start, match))
        length = normalized_text.count(" ") - 1 + LENGTH_SMOOTHING
        matches = best_by_start.values()
        return sum(weight for weight, _ in matches) / length, sorted(
            {term for _, term in matches}
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms = {
            term: term
            for term in sorted(self.lexicon.weights, key=self.lexicon.weights.get)
        }
        for entry, term in (terms | dict.fromkeys(self.lexicon.exceptions)).items():
            pattern = (
                normalize_text(entry).rstrip()
                if entry.endswith("*")
                else normalize_text(entry)
            )
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        return automaton
