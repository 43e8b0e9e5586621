"""Detect credentials using known patterns and token efficiency (characters per token).

A BPE vocabulary has long tokens for natural text but not for random strings. A random string
averages one or two characters per token, while a word or identifier averages about four.
"""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.llm.batches import apply_batch_udf
from shelflift.llm.corpus import get_tokenizer_path, valid_utf8_text
from shelflift.llm.vocabulary import WORD_PATTERN

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
REDACTION = "[SECRET]"

# Maps each secret kind to a regex and the minimum length of its "secret" capture group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<secret>[0-9a-f]{24,})", 24),
}
# Strings that look random but are public: MD5 and SHA digests, integrity hashes, UUIDs and ULIDs.
ALLOWLIST_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?:"
    r"(?i:(?:0x)?(?:(?:[0-9a-f]{32}){1,4}|[0-9a-f]{40}|[0-9a-f]{56}))"
    r"|sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*"
    r"|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
    r")(?![A-Za-z0-9])"
)
# Minimum mean length of the words and numbers that make up a code identifier or path.
IDENTIFIER_PART_CHARS = 4
# Character sets for candidate keys, broadest first. A candidate that is not flagged is rescanned
# with narrower sets, since the words in a long path or identifier could mask an embedded key.
ALPHABETS = ("A-Za-z0-9+/_-", "A-Za-z0-9_-", "A-Za-z0-9")
# Separator lines, repeats and DNA sequences also tokenize poorly, but have few distinct characters.
MIN_DISTINCT_CHARS = 8
# Threshold multiplier for single-case alphabetic strings, which may be long foreign words.
ONE_WORD_SHARE = 0.925

_IDENTIFIER_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")


def scan_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    max_chars_per_token: float = 2.0,
    min_chars: int = 20,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans, and ``redacted_text``.

    ``kind`` is a key of ``SECRET_PATTERNS``, whose matches may overlap, or ``random`` for strings
    detected only by token efficiency. Spans use zero-based, end-exclusive code point offsets and
    are sorted by start, then kind. Null or empty text has no spans. Does not trigger a shuffle.

    Args:
        ranks_path: Path to a tiktoken vocabulary.
        max_chars_per_token: Strings at or below this ratio are classified as random.
        min_chars: Minimum length of a string tested for randomness.
    """
    ranks = Path(ranks_path or get_tokenizer_path(DEFAULT_RANKS)).read_bytes()
    result = apply_batch_udf(
        docs.sparkSession,
        _SecretScanner(ranks, max_chars_per_token, min_chars),
        valid_utf8_text(),
        "spans array<struct<kind: string, start: int, end: int>>, redacted string",
    )
    return docs.withColumns(
        {
            "secrets": result["spans"],
            "redacted_text": F.coalesce(result["redacted"], valid_utf8_text()),
        }
    )


class _SecretScanner:
    def __init__(self, ranks: bytes, max_chars_per_token: float, min_chars: int):
        self.ranks = ranks
        self.max_chars_per_token = max_chars_per_token
        self.min_chars = min_chars
        self.candidates = [
            re.compile(f"[{chars}]{{{min_chars},}}={{0,2}}") for chars in ALPHABETS
        ]

    def __call__(self, texts: pa.Array) -> list[tuple]:
        return [self._scan(text) for text in texts.to_pylist()]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.ranks.splitlines())
        return tiktoken.Encoding(
            "secrets",
            pat_str=WORD_PATTERN.format(L=r"\p{L}", N=r"\p{N}", S=r"\s"),
            mergeable_ranks={
                base64.b64decode(token): int(rank) for token, rank in lines
            },
            special_tokens={},
        )

    def _scan(self, text: str) -> tuple[list[tuple[str, int, int]], str | None]:
        """Return the secret spans and the redacted text, which is None if there are no spans."""
        spans, redaction_mask = [], bytearray(len(text))

        def add_span(kind: str, start: int, end: int) -> None:
            spans.append((kind, start, end))
            redaction_mask[start:end] = b"\1" * (end - start)

        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for match in re.finditer(pattern, text):
                if len(match["secret"]) >= min_length:
                    add_span(kind, *match.span())
        for start, end in self._random_spans(text, offset=0, level=0):
            if redaction_mask.find(0, start, end) >= 0:
                add_span("random", start, end)
        if not spans:
            return spans, None
        runs = re.finditer(rb"(\x01+)|\x00+", redaction_mask)
        redacted = "".join(
            REDACTION if run[1] else text[run.start() : run.end()] for run in runs
        )
        return sorted(spans, key=lambda span: span[1]), redacted

    def _random_spans(
        self, text: str, offset: int, level: int
    ) -> Iterator[tuple[int, int]]:
        for match in self.candidates[level].finditer(text):
            # Replace allowlisted values with spaces to preserve the offsets of the remaining text.
            masked = ALLOWLIST_PATTERN.sub(
                lambda allowed: " " * len(allowed[0]), match[0]
            )
            if self._is_random(masked.replace(" ", "")):
                yield offset + match.start(), offset + match.end()
            elif level + 1 < len(self.candidates):
                yield from self._random_spans(masked, offset + match.start(), level + 1)

    def _is_random(self, candidate: str) -> bool:
        threshold = self.max_chars_per_token
        if len(candidate) < self.min_chars or len(set(candidate)) < MIN_DISTINCT_CHARS:
            return False
        if candidate.isalpha() and (candidate.islower() or candidate.isupper()):
            candidate = candidate.lower()
            threshold = ONE_WORD_SHARE * threshold
        elif _is_identifier(candidate):
            return False
        # Skip separators: each is one token in any string, so they carry no signal. Tokenize long
        # runs in chunks, because tokenization time is quadratic in the length of a run.
        chunks = re.findall("[A-Za-z0-9]{1,512}", candidate)
        n_tokens = sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)
        return sum(map(len, chunks)) <= threshold * n_tokens


def _is_identifier(candidate: str) -> bool:
    """Return whether the string is made of delimited words and numbers, or long concatenated ones."""
    parts = _IDENTIFIER_PART.findall(candidate)
    is_delimited = len(parts) == len(re.findall("[A-Za-z0-9]+", candidate))
    return is_delimited or sum(map(len, parts)) >= IDENTIFIER_PART_CHARS * len(parts)
