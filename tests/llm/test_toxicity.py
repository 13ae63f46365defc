"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
from itertools import islice, product

import pytest

from caskline.llm.folding import fold, strip_accents
from caskline.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    _find_candidate_terms,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_text, table

LEXICON = Lexicon(
    {"idiot": 1.0, "worthless": 1.0, "scum*": 0.5, "go away": 0.2},
    ["pond scum", "idiot proof"],
)


@pytest.mark.parametrize(
    "word",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ídïöt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "idiot!!",
        "(idiot$$$)",
    ],
)
def test_obfuscated_words_are_normalized(word):
    assert strip_accents(fold(word)) == "idiot"
    assert (
        LEXICON.score(f"you {word}") == LEXICON.score("you idiot") > TOXICITY_THRESHOLD
    )


def test_accented_term_requires_accents_to_match():
    assert Lexicon({"zoña": 1.0}).matches(fold("zona ZOÑA zon\u0303a zóña")) == {
        "zoña": 2
    }


def test_fold_preserves_numeric_tokens():
    assert fold("room 1010, $5 | w0rth1e$$") == f"room 1010 5 {fold('worthless')}"


@pytest.mark.parametrize(
    "text, terms",
    [
        ("idiotic midiot", []),
        ("scummy", ["scum*"]),
        ("Go,\n away", ["go away"]),
        ("pond scum is idiot-proof", []),
        ("pond scum, idiot", ["idiot"]),
        ("scum pond scum", ["scum*"]),
        ("pond scummy", ["scum*"]),
    ],
)
def test_lexicon_matches_words_and_stems_but_skips_exceptions(text, terms):
    assert sorted(LEXICON.matches(fold(text))) == terms


def test_score_increases_with_matches_and_decreases_with_length():
    scores = [
        LEXICON.score(f"{insults} {generate_text(1, num_words)}")
        for insults, num_words in [("idiot", 5000), ("idiot", 50)]
    ]
    assert (
        0
        < scores[0]
        < TOXICITY_THRESHOLD
        < scores[1]
        < LEXICON.score(f"idiot idiot {generate_text(1, 50)}")
        < 1
    )


def test_scoring_and_filtering_handle_edge_case_rows(spark):
    toxic_rows = [(30, generate_text(3, 20_000) + " idiot" * 30), (None, "idiot")]
    docs_df = table(spark, [*EDGE_CASE_ROWS, *toxic_rows])
    scored_rows = score_toxicity(docs_df, LEXICON).collect()
    assert sort_rows(row[:2] for row in scored_rows if not row.toxic) == sort_rows(
        (doc_id, 0.0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert sort_rows(drop_toxic(docs_df, LEXICON).collect()) == sort_rows(
        table(spark, EDGE_CASE_ROWS).collect()
    )


def test_learned_lexicon_generalizes_to_unseen_forms_despite_near_duplicates(spark):
    rng = random.Random(2)
    suffixes = [consonant + vowel for consonant in "bdfgkmnprstv" for vowel in "aeiou"]

    def make_text(doc_id: int) -> str:
        insults = [f"zorq{rng.choice(suffixes)}" for _ in range(3 * (doc_id % 8 == 0))]
        return " ".join(
            [generate_text(doc_id), *insults, *["zorquill"] * 3 * (doc_id % 24 == 1)]
        )

    near_duplicates = [
        (1000 + 8 * i, f"{generate_text(0)} zorqa {i}") for i in range(60)
    ]
    docs_df = table(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(400)),
            *near_duplicates,
            (999, None),
        ],
    )
    label_rows = [
        (doc_id, int(doc_id % 8 == 0))
        for doc_id in (*range(240), 999, *dict(near_duplicates))
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, (0, 1), (301, None), (None, 1)], "doc_id long, toxic int"
    )
    lexicon = learn_lexicon(docs_df, labels_df, seed=Lexicon({}), max_training_rows=280)
    holdout_rows = score_toxicity(
        docs_df.filter("doc_id BETWEEN 240 AND 399"), lexicon
    ).collect()
    assert all(row.toxic == (row.doc_id % 8 == 0) for row in holdout_rows)
    assert fold("zorquill") in lexicon.exceptions


def test_every_significant_term_is_a_candidate(spark):
    insults = [
        "".join(letters)
        for letters in islice(product("bcdfghjkmnpqr", repeat=4), 21_000)
    ]
    benign_text = " ".join(f"{word}a" for word in insults)
    rows = [
        (int(i < 20), i, " ".join(insults) if i < 20 else benign_text)
        for i in range(44)
    ]
    candidate_terms, _ = _find_candidate_terms(
        spark.createDataFrame(rows, "label int, signature long, text string")
    )
    assert candidate_terms == insults


def test_training_sample_drops_longest_texts_when_over_byte_limit(spark):
    short_rows = [
        (i, generate_text(i, 30) + " zorq" * 3 * (i % 8 == 0)) for i in range(120)
    ]
    long_rows = [
        (1000 + 8 * i, generate_text(1000 + i, 300) + " vexq" * 30) for i in range(15)
    ]
    docs_df = table(spark, [*short_rows, *long_rows])
    max_bytes = sum(len(text.encode()) for _, text in short_rows)
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 8 = 0) AS toxic")
    assert set(
        learn_lexicon(
            docs_df, labels_df, seed=Lexicon({}), max_training_bytes=max_bytes
        ).weights
    ) == {"zorq"}


def test_labels_override_seed_weights(spark):
    docs_df = table(
        spark, [(doc_id, generate_text(doc_id) + " scum") for doc_id in range(40)]
    )
    lexicon = learn_lexicon(
        docs_df, docs_df.selectExpr("doc_id", "0 AS toxic"), LEXICON
    )
    assert lexicon.weights["scum*"] < 0.05 and lexicon.weights["idiot"] == 1


def test_empty_corpus_and_empty_lexicon(spark):
    docs_df = table(spark, [])
    assert (
        learn_lexicon(docs_df, docs_df.selectExpr("doc_id", "1 AS toxic")) == Lexicon()
    )
    assert score_toxicity(docs_df, LEXICON).collect() == []
    assert Lexicon({}, []).score("anything") == 0
