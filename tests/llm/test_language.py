"""Tests for byte network gradients and language identification on unseen documents."""

import numpy as np
import pyarrow as pa
import pytest

from shelflift.llm.byte_network import ByteNetwork, pad_to_windows, softmax, train
from shelflift.llm.language import identify_language, train_language_model
from shelflift.llm.queries import language_predictions
from tests.llm.documents import DOCUMENT_COLUMNS, generate_text, table

LABELLED_COLUMNS = DOCUMENT_COLUMNS | {"lang": pa.string()}


def generate_pseudo_greek(seed, n_words):
    return generate_text(seed, n_words).translate(
        str.maketrans("aekmnorstu", "αεκμνορστυ")
    )


def test_gradients_match_finite_differences():
    texts = [
        generate_text(0, 40).encode()[:128],
        generate_pseudo_greek(1, 40).encode()[:128],
    ]
    trained = train([[text] for text in texts], filters_per_width=2, steps=1)
    network = ByteNetwork(
        **{name: value.astype(float) for name, value in vars(trained).items()}
    )
    windows = pad_to_windows(texts)
    classes = np.arange(2)

    def compute_loss():
        return -np.log(softmax(network.logits(windows))[classes, classes]).mean()

    for name, gradient in network.gradients(windows, classes).items():
        weights = getattr(network, name).reshape(-1)
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[max_index], rel=0.05
        ), name
        weights[max_index] -= 1e-3


def test_handles_edge_cases_and_classifies_full_text(spark):
    examples = [(n, generate_text(n, 30), "la") for n in range(300)] + [
        (None, generate_pseudo_greek(0, 300), "el")
    ] * 3
    examples += [(1, None, "xx"), (2, "12345", "xx"), (3, "unlabelled", None)]
    model = train_language_model(
        table(spark, examples, LABELLED_COLUMNS, ["texts"]), max_examples=40, steps=60
    )
    assert model.languages == ("el", "la")

    mostly_greek = f"{generate_text(1, 3000)} {generate_pseudo_greek(2, 30_000)}"
    lang_by_text = {
        None: "und",
        "": "und",
        "12 + 3!": "und",
        generate_text(-1, 9).upper(): "la",
        mostly_greek: "el",
    }
    docs = table(
        spark, [(None, text) for text in lang_by_text] * 2, extra=["score", "lang"]
    )
    rows = identify_language(docs, model).collect()
    assert len(rows) == 2 * len(lang_by_text)
    for row in rows:
        assert (row.lang_pred, row.lang) == (lang_by_text[row.text], "mine")
        assert row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1


def test_empty_tables(spark):
    model = train_language_model(table(spark, [], LABELLED_COLUMNS))
    assert (
        identify_language(table(spark, [(1, "words")]), model).first().lang_pred
        == "und"
    )
    assert identify_language(table(spark, []), model).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
