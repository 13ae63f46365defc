"""Toxicity scoring with a weighted lexicon, matched against folded (normalised) text using Aho-Corasick.

Match weights are summed and adjusted for text length: the odds that a text is toxic are a power of the total
weight divided by a power of the length. Terms, exceptions, weights and both exponents can be learned from labels.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    avg,
    col,
    explode,
    expr,
    ln,
    octet_length,
    split,
    zeroifnull,
)

from caskline.llm.batches import Columns, apply_in_slices, map_texts, encode_utf8
from caskline.llm.folding import fold, strip_accents
from caskline.llm.logistic import fit_logistic
from caskline.llm.shingles import hash_shingles
from caskline.llm.spread import sample_labelled_docs
from caskline.session import materialize

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 128 << 20

# Common English insults with default weights that training can override, and benign phrases that contain them.
SEED_TERMS = dict.fromkeys(
    (
        "asshole*",
        "bastard",
        "bitch",
        "cretin",
        "dimwit*",
        "dumbass*",
        "fuck*",
        "go to hell",
        "halfwit*",
        "idiot*",
        "imbecil*",
        "jackass*",
        "kill yourself",
        "loser",
        "moron",
        "morons",
        "piece of shit",
        "scum",
        "scumbag*",
        "shithead*",
        "stupid",
    ),
    0.8,
)
ALLOWED_PHRASES = (
    "bastard file",
    "bastard sword",
    "idiot proof",
    "idiotyp*",
    "pond scum",
    "soap scum",
    "trash can",
)

_WORDS_PER_PARAGRAPH = 100
_STEM_LENGTHS = range(4, 8)
_MIN_PRECISION = 0.7
_MIN_NON_TOXIC_COUNT = 3
_WEIGHT_PENALTY = 1.0
_BACKGROUND_WEIGHT = 0.002
_EM_ITERATIONS = 200


class Calibration(NamedTuple):
    """Coefficients that give a text's log-odds as a linear function of its log total weight and log length."""

    intercept: float = 0.0
    per_weight: float = 2.0
    per_length: float = -1.0


class _LexiconEntry(NamedTuple):
    length: int
    excuses: bool
    term: str
    folded: str


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and exception phrases that suppress any matches inside them.

    Each entry matches one or more whole words. A trailing ``*`` makes the last word a prefix match. Entries
    without accents are accent-insensitive, while entries with accents require exactly those accents.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = ALLOWED_PHRASES
    calibration: Calibration = Calibration()

    def __post_init__(self):
        if any(not weight >= 0 for weight in self.weights.values()):
            raise ValueError("weights must not be negative; use an exception phrase")

    def matches(self, folded: str) -> Counter[str]:
        """Count the occurrences of each term in a folded text, ignoring those inside exception phrases."""
        hits = (
            self._automaton.iter(f" {strip_accents(folded)} ")
            if len(self._automaton)
            else ()
        )
        candidates = (
            (end_index - suffix_len, entry)
            for end_index, (suffix_len, entries) in hits
            for entry in entries
        )
        counts, exception_start = Counter(), math.inf
        # Iterate right to left, longest match first, so an exception is seen before any match it contains.
        for end, entry in sorted(candidates, reverse=True):
            start = end - entry.length
            if start < exception_start and (
                entry.folded.isascii() or folded[start:end] == entry.folded
            ):
                if entry.excuses:
                    exception_start = start
                else:
                    counts[entry.term] += 1
        return counts

    def score(self, text: str) -> float:
        """Return a toxicity score between 0 and 1. A text with no matches scores 0."""
        folded = fold(text)
        total_weight = sum(
            self.weights[term] * count for term, count in self.matches(folded).items()
        )
        if not total_weight:
            return 0.0
        log_odds = math.sumprod(
            self.calibration,
            (1, math.log(total_weight), math.log(_estimate_paragraph_count(folded))),
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for is_exception, terms in ((False, self.weights), (True, self.exceptions)):
            for term in filter(fold, terms):
                folded = fold(term)
                suffix = "" if term.endswith("*") else " "
                pattern = f" {strip_accents(folded)}{suffix}"
                _, entries = automaton.get(pattern, (0, ()))
                automaton.add_word(
                    pattern,
                    (
                        len(suffix),
                        (
                            *entries,
                            _LexiconEntry(len(folded), is_exception, term, folded),
                        ),
                    ),
                )
        automaton.make_automaton()
        return automaton


def toxicity(text_col: Column | str, lexicon: Lexicon) -> Column:
    """Return the toxicity score of each text, without truncation. Null and empty texts score 0."""
    broadcast_lexicon = SparkSession.active().sparkContext.broadcast(lexicon)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_lexicon.value.score(text)
                for text in texts.cast(pa.string()).to_pylist()
            ],
            pa.float64(),
        )

    return apply_in_slices(score_batch, encode_utf8(text_col), "double")


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``toxic`` (``score >= threshold``) for each input row.

    Scores depend only on the text, so null or duplicate ids and extra columns have no effect. Requires no shuffle.
    """
    scored = docs.select("doc_id", toxicity("text", lexicon).alias("score"))
    return scored.withColumn("toxic", col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity("text", lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> Lexicon:
    """Extend the seed lexicon with words and stems that predict ``labels.toxic``, then fit all term weights.

    Benign words that start with such a stem become exceptions. The sample is limited to ``max_training_rows``
    labelled documents and ``max_training_bytes`` of untruncated text, dropping the longest texts first. This also
    bounds the size of the lexicon, which keeps every significant term. Null labels are ignored and texts are
    deduplicated. If there are no labels, the seed is returned unchanged.
    """
    examples = materialize(
        _build_training_examples(docs, labels, max_training_rows), "toxicity-examples"
    )
    examples = _limit_to_byte_budget(examples, max_training_bytes)
    toxic_terms, benign_words = _find_candidate_terms(examples)
    seed_terms = {fold(term) + "*" * term.endswith("*") for term in seed.weights}
    terms = [*seed.weights, *(term for term in toxic_terms if term not in seed_terms)]
    exceptions = (*seed.exceptions, *benign_words)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        Lexicon(dict.fromkeys(terms, 1.0), exceptions)
    )

    def count_matches(batch: pa.RecordBatch) -> Columns:
        term_to_index = {
            term: i for i, term in enumerate(broadcast_lexicon.value.weights)
        }
        texts = batch["text"].cast(pa.string()).to_pylist()
        match_counts = list(map(broadcast_lexicon.value.matches, texts))
        return {
            "label": batch["label"],
            "signature": batch["signature"],
            "paragraphs": list(map(_estimate_paragraph_count, texts)),
            "terms": [
                [term_to_index[term] for term in counts] for counts in match_counts
            ],
            "counts": [list(counts.values()) for counts in match_counts],
        }

    schema = "label int, signature long, paragraphs double, terms array<int>, counts array<int>"
    matches = map_texts(examples, count_matches, schema).toArrow()
    matches = matches.sort_by([("label", "ascending"), ("signature", "ascending")])
    weights, calibration = _fit_term_weights(
        matches,
        np.array([seed.weights.get(term, 0.0) for term in terms]),
        seed.calibration,
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight},
        exceptions,
        calibration,
    )


def _estimate_paragraph_count(folded: str) -> float:
    return 1 + folded.count(" ") / _WORDS_PER_PARAGRAPH


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample and fold labelled texts. Deduplicate by MinHash so duplicates do not inflate term significance."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        folded = [fold(text) for text in batch["text"].cast(pa.string()).to_pylist()]
        hashes_per_text = (
            hash_shingles(text.encode(), 5).view(np.int64) for text in folded
        )
        signatures = [hashes.min() if len(hashes) else 0 for hashes in hashes_per_text]
        return {"label": batch["label"], "signature": signatures, "text": folded}

    sample = sample_labelled_docs(
        docs.select("doc_id", "text"), labels, "toxic", max_rows
    )
    with_signatures = map_texts(
        sample, compute_signatures, "label int, signature long, text string"
    )
    examples = with_signatures.groupBy("label", "signature").agg(
        F.min("text").alias("text")
    )
    return examples.withColumn("size", octet_length("text"))


def _limit_to_byte_budget(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the shortest examples that total at most ``max_bytes``. Equal-sized examples are all kept or all dropped."""
    sizes = np.sort(examples.select("size").toArrow()["size"].to_numpy())
    sizes_over_budget = sizes[np.cumsum(sizes, dtype=np.int64) > max_bytes]
    return (
        examples.filter(col("size") < int(sizes_over_budget[0]))
        if len(sizes_over_budget)
        else examples
    )


def _find_candidate_terms(examples: DataFrame) -> tuple[list[str], list[str]]:
    """Return the toxic terms that are significant after multiple-testing correction, and benign words they match."""
    words = examples.select(
        "label", "signature", explode(array_distinct(split("text", " "))).alias("word")
    )
    base_rate = words.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return [], []
    occurrences = words.filter("word <> ''").withColumn(
        "term", explode(array_append(_extract_stems("word"), col("word")))
    )
    counts = occurrences.groupBy("term").agg(
        expr("sum(label) AS toxic"),
        expr("sum(1 - label) AS clean"),
        expr(
            "min(signature) FILTER (WHERE label = 1) < max(signature) FILTER (WHERE label = 1) AS recurs"
        ),
    )
    toxic_count = col("toxic")
    clean_count = col("clean")
    counts = materialize(
        counts.filter((toxic_count > 0) | (clean_count >= _MIN_NON_TOXIC_COUNT)),
        "term-counts",
    )
    precision = toxic_count / (toxic_count + clean_count)
    log_likelihood_ratio = toxic_count * ln(precision / base_rate) + zeroifnull(
        clean_count * ln((1 - precision) / (1 - base_rate))
    )
    toxic_terms = counts.filter(
        col("recurs") & (precision >= max(_MIN_PRECISION, base_rate))
    )
    toxic_terms = toxic_terms.filter(log_likelihood_ratio >= math.log1p(counts.count()))
    benign_words = counts.filter(
        f"clean >= {_MIN_NON_TOXIC_COUNT} AND term NOT LIKE '%*'"
    )
    benign_words = benign_words.filter(precision <= 1 - _MIN_PRECISION)
    benign_words = benign_words.withColumn(
        "stem", explode(array_append(_extract_stems("term"), expr("term || '*'")))
    )
    benign_words = benign_words.join(
        toxic_terms.selectExpr("term AS stem"), "stem", "left_semi"
    )
    return _collect_terms(toxic_terms), _collect_terms(benign_words)


def _collect_terms(df: DataFrame) -> list[str]:
    return sorted(df.select("term").toArrow()["term"].unique().to_pylist())


def _extract_stems(word_col: str) -> Column:
    stems = (
        expr(f"if(length({word_col}) > {size}, left({word_col}, {size}) || '*', NULL)")
        for size in _STEM_LENGTHS
    )
    return array_compact(array(*stems))


def _fit_term_weights(
    matches: pa.Table, prior: np.ndarray, calibration: Calibration
) -> tuple[np.ndarray, Calibration]:
    """Fit term weights by expectation-maximisation, attributing each toxic label to terms in proportion to weight.

    A term that only occurs alongside a stronger one gets no responsibility, so its weight converges to 0.
    """
    labels = matches["label"].to_numpy()
    paragraph_counts = matches["paragraphs"].to_numpy()
    terms = matches["terms"].combine_chunks()
    row_ids = terms.value_parent_indices().to_numpy()
    term_ids = terms.flatten().to_numpy()
    counts = matches["counts"].combine_chunks().flatten().to_numpy()
    scaled_counts = counts / np.sqrt(paragraph_counts[row_ids])
    exposure = np.bincount(term_ids, scaled_counts, len(prior)) + _WEIGHT_PENALTY
    weights = np.ones(len(prior))
    for _ in range(_EM_ITERATIONS):
        toxic_prob = -np.expm1(
            -_BACKGROUND_WEIGHT
            - np.bincount(row_ids, weights[term_ids] * scaled_counts, len(labels))
        )
        responsibility = weights * np.bincount(
            term_ids, scaled_counts * (labels / toxic_prob)[row_ids], len(prior)
        )
        weights = (responsibility + _WEIGHT_PENALTY * prior) / exposure
    weights = weights.round(2)
    total_weights = np.bincount(row_ids, weights[term_ids] * counts, len(labels))
    has_match = total_weights > 0
    features = np.column_stack(
        [
            np.ones(has_match.sum()),
            np.log(total_weights[has_match]),
            np.log(paragraph_counts[has_match]),
        ]
    )
    return weights, Calibration(
        *fit_logistic(features, labels[has_match], np.array(calibration)).tolist()
    )
