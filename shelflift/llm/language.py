"""Document language identification with a byte-level convolutional network."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.llm.batches import apply_batch_udf
from shelflift.llm.byte_network import (
    STRIDE,
    WINDOW_BYTES,
    ByteNetwork,
    pad_to_windows,
    softmax,
    train,
)
from shelflift.llm.corpus import broadcast_if_small, materialize, valid_utf8_text

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier. ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict_batch(self, batch: pa.Array) -> list[tuple[str, float]]:
        """Predict each text's language and its probability from the mean logits of its windows."""
        texts = batch.to_pylist()
        results = [(UNDETERMINED, 0.0)] * len(texts)
        valid_indices = [i for i, text in enumerate(texts) if _has_letter(text)]
        if not valid_indices or self.network is None:
            return results
        windows, window_offsets = [], []
        for i in valid_indices:
            content = _as_bytes(texts[i])
            window_offsets.append(len(windows))
            windows += [
                content[start : start + WINDOW_BYTES]
                for start in range(0, len(content), STRIDE)
            ]
        window_sizes = np.fromiter(map(len, windows), float)[:, None]
        weighted_logits = self.network.logits(pad_to_windows(windows)) * window_sizes
        mean_logits = np.add.reduceat(
            weighted_logits, window_offsets
        ) / np.add.reduceat(window_sizes, window_offsets)
        for i, probabilities in zip(valid_indices, softmax(mean_logits)):
            results[i] = self.languages[probabilities.argmax()], probabilities.max()
        return results


def train_language_model(
    docs: DataFrame,
    max_examples: int = 12_000,
    excerpt_chars: int = 1_000,
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are ignored. If no rows remain, the model predicts
    ``und`` (undetermined) for every text.

    Args:
        max_examples: Maximum number of training documents. They are sampled by text hash, with
            an equal quota for each language.
        excerpt_chars: Length of the excerpt taken from each example, at a hash-derived offset.
        filters_per_width: Size of the network. Increase it, and ``steps``, for many languages.
    """
    labelled_docs = docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    text_hash = F.pmod(F.xxhash64("text"), F.lit(2**40))
    lang_counts = materialize(
        labelled_docs.groupBy("lang").agg(F.count_distinct(text_hash).alias("texts"))
    )
    quota = max_examples / max(lang_counts.count(), 1)
    start = (
        text_hash % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    ).cast("int")
    examples = (
        labelled_docs.join(broadcast_if_small(lang_counts), "lang")
        .select(
            (text_hash / 2**40 * F.col("texts")).alias("place"),
            "lang",
            F.substring("text", start + 1, F.lit(excerpt_chars)).alias("excerpt"),
        )
        .filter(F.col("place") < quota)
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(max_examples)
    )
    excerpts_by_lang = defaultdict(list)
    for example in examples.collect():
        excerpts_by_lang[example.lang].append(_as_bytes(example.excerpt))
    languages = tuple(sorted(excerpts_by_lang))
    texts = [excerpts_by_lang[language] for language in languages]
    return LanguageModel(
        languages, train(texts, filters_per_width, steps) if texts else None
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, computed over all windows of each text.

    Null texts and texts without letters get ``und`` with score 0. Ties resolve to the language
    that sorts first. Requires no shuffle.
    """
    prediction = apply_batch_udf(
        docs.sparkSession,
        model.predict_batch,
        valid_utf8_text(),
        "lang string, p double",
    )
    return docs.withColumns({"lang_pred": prediction["lang"], "score": prediction["p"]})


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _as_bytes(text: str) -> bytes:
    return f" {text.lower()}".encode()
