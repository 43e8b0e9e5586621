"""Test lexicon matching on obfuscated text and learned lexicons on held-out documents."""

from pathlib import Path

import pytest

from shelflift.llm.folding import normalize_text
from shelflift.llm.lexicons import learn_lexicon
from shelflift.llm.queries import toxicity_scores
from shelflift.llm.toxicity import Lexicon, drop_toxic, score_toxicity
from tests.llm.documents import LABEL_COLUMNS, generate_text, table

# The insults in this file and their deliberately obfuscated spellings are synthetic test data.
LEXICON = Lexicon(
    {"silly goose": 1.0, "dolt*": 0.5, "dolts": 2.0, "nitwit": 1.0},
    ["nitwit lane", "dolton"],
    0.004,
)
OBFUSCATED_TERMS = [
    "N1TW1T!",
    "n!tw!t",
    "nіtwіt",
    "ｎｉｔｗｉｔ",
    "nit\u200bwit",
    "$illy,\n g00se",
    "d01t",
    "nitwit$$$",
]


def score_texts(spark, texts, lexicon=LEXICON):
    rows = score_toxicity(
        table(spark, enumerate(texts), extra=["score", "terms"]), lexicon
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_normalization_preserves_accents_and_non_latin_scripts():
    assert normalize_text("Été—été, 漢字!") == " été été 漢字 "
    assert normalize_text("") == normalize_text("?") == " "


def test_normalization_handles_homoglyphs_and_combining_marks():
    spellings = [
        "ɢᴏᴏꜱᴇ",
        "ցօօse",
        "600se",
        "\u0336".join("goose "),
        "go\ufe0fo\u034fse",
    ]
    assert set(map(normalize_text, spellings)) == {" goose "}
    assert normalize_text("❤\ufe0fgoose") == " goose "


def test_matches_obfuscated_terms(spark):
    assert [
        row.text for row in score_texts(spark, OBFUSCATED_TERMS) if not row.predicted
    ] == []


def test_ignores_lexicon_exceptions_and_partial_words(spark):
    texts = [
        "on Nitwit Lane",
        "in Dolton",
        "nitwittery adolt",
        "a nitwit lanes doltish in Dolton",
    ]
    assert [row.toxic_terms for row in score_texts(spark, texts)] == [
        [],
        [],
        [],
        ["dolt*", "nitwit"],
    ]


def test_score_is_normalized_by_word_count(spark):
    filler = generate_text(0, 99)
    short_doc, long_doc = score_texts(
        spark, [f"dolts {filler}", f"{f'{filler} ' * 500} dolts"]
    )
    assert short_doc.score == pytest.approx(0.01 / 0.014)
    assert (short_doc.predicted, long_doc.predicted, long_doc.toxic_terms) == (
        1,
        0,
        ["dolts"],
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    assert [
        (row.score, row.predicted, row.terms) for row in score_texts(spark, [None, ""])
    ] == [(0, 0, "mine")] * 2
    docs_df = table(
        spark, [(None, None), (None, "nitwit"), (1, "fine"), (1, "fine"), (1, "dolts")]
    )
    assert sorted(row.text or "" for row in drop_toxic(docs_df, LEXICON).collect()) == [
        "",
        "fine",
        "fine",
    ]
    empty_lexicon = learn_lexicon(table(spark, []), table(spark, [], LABEL_COLUMNS))
    assert score_texts(spark, ["nitwit"], empty_lexicon)[0].score == 0
    assert score_texts(spark, []) == []


def test_learns_terms_stems_and_exceptions_but_not_cooccurring_words(spark):
    insults = ["nitwit", "zibba", "zibbe", "zibbi", "zibbo", "zibbu"]
    shared_text = generate_text("copied", 300)
    toxic = [f"{generate_text(n, 30, 200)} {insults[n % 6]}" for n in range(90)]
    toxic += [f"{shared_text} nitwit {generate_text(n, 2, 200)}" for n in range(100)]
    clean = [
        generate_text(-n, 60, 200) + " nitwit lane" * (n < 4) for n in range(1, 300)
    ] + [None]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels += [(None, 1), (200, None), (0, 1)]
    lexicon = learn_lexicon(
        table(spark, enumerate(toxic + clean)), table(spark, labels, LABEL_COLUMNS)
    )
    assert {"nitwit", "zibb*"} <= set(lexicon.weights) and len(lexicon.weights) <= 6
    assert "nitwit lane" in lexicon.exceptions
    texts = [
        "you zibbest",
        "you n1twit",
        "at Nitwit Lane",
        generate_text("new", 50, 200),
    ]
    assert [row.predicted for row in score_texts(spark, texts, lexicon)] == [1, 1, 0, 0]


def test_held_out_recall_and_precision_meet_thresholds(spark, sample_dir):
    input_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, input_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
