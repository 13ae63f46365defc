import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caskline.llm import mixing
from caskline.llm.language_model import score_texts, train_language_model
from caskline.llm.mixing import (
    Mixer,
    compute_bit_contexts,
    compute_code_lengths,
    extract_ngrams,
)
from caskline.operators.joins import HOT_KEY_ROWS
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

TRAINING_ROWS = [*EDGE_CASE_ROWS, *((i, generate_text(i)) for i in range(100, 200))]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(table(spark, TRAINING_ROWS), table_bits=20)


def bits(model, texts, mixer=None, **options):
    return compute_code_lengths(
        pa.array(texts).cast(pa.binary()),
        model.counts.value,
        mixer or model.mixer,
        **options
    )


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


@pytest.mark.parametrize("common_words", [1, 100, 10**6])
def test_baseline_matches_reference_unigram_model(spark, model, common_words):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    rows = [*EDGE_CASE_ROWS, (50, "The UNSEEN the end")]
    total = counts.total() + len(counts) + 1
    freqs_per_doc = [[counts[token] for token in tokens(text)] for _, text in rows]
    expected = [
        (len(freqs), np.count_nonzero(freqs), np.log10(np.add(freqs, 1) / total).sum())
        for freqs in freqs_per_doc
    ]
    scored = score_texts(table(spark, rows), model, common_words).collect()
    assert model.tokens == counts.total() and Counter(
        row.doc_id for row in scored
    ) == Counter(doc_id for doc_id, _ in rows)
    assert np.allclose(sorted(row[1:4] for row in scored), sorted(expected), rtol=1e-10)
    expected_bits = bits(model, [text or "" for _, text in rows])
    assert sorted(row.score for row in scored) == pytest.approx(
        sorted(expected_bits * -math.log10(2))
    )


def test_counts_all_words_that_are_hot_keys_only_at_scoring_time(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    text = "one unseen " * HOT_KEY_ROWS
    (row,) = score_texts(table(spark, [(1, text)]), model, common_words=100).collect()
    freqs = np.array([counts[token] for token in tokens(text)])
    assert (row.n_tokens, row.n_known) == (2 * HOT_KEY_ROWS + 1, HOT_KEY_ROWS + 1)
    assert row.base_score == pytest.approx(
        np.log10((freqs + 1) / (counts.total() + len(counts) + 1)).sum()
    )


def test_context_counts_cover_all_training_bits(model):
    ngrams, _ = extract_ngrams(pa.array([text or "" for _, text in TRAINING_ROWS]))
    assert len(ngrams) == sum(
        len((text or "").encode()) + 1 for _, text in TRAINING_ROWS
    )
    assert (
        np.bincount(compute_bit_contexts(ngrams, 20)[0].ravel(), minlength=2 << 20)
        == model.counts.value
    ).all()


@pytest.mark.parametrize("context", [b"the ", b"qqqq", b"\xff\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one_for_arbitrary_gains(model, context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    logits = model.mixer.inputs(model.counts.value, ngrams) @ np.array(
        [1.2, 0.3, 1.0, 0.9, -0.5]
    )
    assert (1 / (1 + np.exp(-logits))).prod(axis=1).sum() == pytest.approx(1, abs=1e-4)


def test_training_reduces_code_length_on_held_out_text(model):
    text = generate_text(999, 2000)
    shuffled_text = "".join(random.Random(0).sample(text, len(text)))
    text_bits, shuffled_bits = bits(model, [text, shuffled_text])
    assert text_bits < bits(model, [text], Mixer.of())[0]
    assert text_bits < 2.2 * len(text.encode()) and shuffled_bits > 2 * text_bits


def test_gains_adapt_to_out_of_domain_text(model):
    out_of_domain = [
        "Quick brown foxes jump over lazy sphinxes, 1234567890 times. " * 100
    ]
    assert bits(model, out_of_domain)[0] < 0.98 * bits(model, out_of_domain, rate=0)[0]


def test_score_is_independent_of_batch_and_window_size(model, monkeypatch):
    texts = [generate_text(1, 900), "", generate_text(2, 300)]
    batched_bits = bits(model, texts)
    monkeypatch.setattr(mixing, "_MAX_WINDOW_GRAMS", mixing.BLOCK_BYTES)
    assert [bits(model, [text])[0] for text in texts] == pytest.approx(
        batched_bits, rel=1e-6
    )


def test_training_does_not_depend_on_partitioning(spark, model):
    retrained_model = train_language_model(
        table(spark, TRAINING_ROWS[::-1]).repartition(3), table_bits=20
    )
    assert (retrained_model.mixer.parameters() == model.mixer.parameters()).all()


def test_handles_empty_input(spark):
    empty_model = train_language_model(table(spark, []), table_bits=8)
    assert score_texts(table(spark, []), empty_model).collect() == []
    (row,) = score_texts(table(spark, [(1, "two words")]), empty_model).collect()
    assert row[1:4] == (3, 0, 0) and row.bits_per_byte == pytest.approx(8)
