"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text, and its site supplies the prior: a path's proportion of good documents is shrunk
towards its host's, and a host's towards the corpus mean. The shrinkage strength is estimated from the variance
between sites, so small sites stay close to the parent mean while large sites rely mostly on their own data.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    tanh,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from caskline.llm.batches import apply_in_slices, encode_utf8
from caskline.llm.logistic import fit_logistic
from caskline.llm.spread import sample_labelled_docs, salted_left_join
from caskline.operators.joins import KeySet, join_hot_keys_apart
from caskline.session import materialize

QUALITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 100_000

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PROSE_PUNCTUATION
)
_BYTE_CLASSES = [
    chars.encode()
    for chars in (string.ascii_uppercase, string.digits, _PROSE_PUNCTUATION, _SYMBOLS)
]
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6


def signals(text: bytes) -> list[float]:
    """Extract quality features from a full text. Ratios are smoothed to avoid extreme values for short texts."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    smoothed_bytes = len(text) + 40
    smoothed_words = len(words) + 8
    ratios = [
        *(
            (len(text) - len(text.translate(None, chars))) / smoothed_bytes
            for chars in _BYTE_CLASSES
        ),
        sum(map(eq, words, words[1:])) / smoothed_words,
        (max(word_counts.values(), default=1) - 1) / smoothed_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / smoothed_bytes,
        1 - math.log(len(word_counts) + 8) / math.log(smoothed_words),
    ]
    return [
        *ratios,
        math.log(smoothed_bytes / smoothed_words),
        math.log(smoothed_words),
    ]


@dataclass(frozen=True)
class Classifier:
    """Logistic regression over :func:`signals`. ``base_odds`` is the training set's log-odds of a good document."""

    weights: tuple[float, ...]
    intercept: float
    base_odds: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Classifier":
        """Fit on labelled examples. If either class is missing, the model classifies every text as good."""
        if len(set(labels.tolist())) < 2:
            return cls((0.0,) * features.shape[1], intercept=20.0, base_odds=0.0)
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 1e-3
        design_matrix = np.column_stack(
            [np.ones(len(labels)), (features - mean) / scale]
        )
        coefficients = fit_logistic(
            design_matrix, labels, np.zeros(design_matrix.shape[1])
        )
        weights = coefficients[1:] / scale
        base_log_odds = math.log(labels.sum() / (1 - labels).sum())
        return cls(
            tuple(weights.tolist()),
            float(coefficients[0] - weights @ mean),
            base_log_odds,
        )

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds that a text is good."""
        return sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.intercept),
        )


def extract_url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def extract_url_section(url: Column | str) -> Column:
    """Return the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = QUALITY_THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``host_prior``, ``path_prior``, ``score`` and ``keep`` for each input row.

    ``text_score`` comes from a classifier trained on ``labels.quality`` for at most ``max_training_rows``
    documents, skipping null labels. Priors are leave-one-out: a document counts towards its site but not its
    own prior. A null host or path is treated as a regular key. Null or blank texts score 0 and are not kept,
    long texts are not truncated, and ``threshold`` is inclusive. Ids may be null or duplicated; extra columns
    are ignored.
    """
    return _with_quality_scores(
        docs, labels, host, path, threshold, max_training_rows
    ).drop("row_key")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = QUALITY_THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the rows :func:`score_quality` keeps, with all their columns. Rows sharing an id are scored separately."""
    rejected = _with_quality_scores(
        docs, labels, host, path, threshold, max_training_rows
    ).filter("NOT keep")
    rejected_keys = KeySet(
        materialize(rejected.select("row_key").distinct(), "rejected")
    )
    return rejected_keys.others(
        docs.select(_row_key(host, path), struct("*").alias("doc"))
    ).select("doc.*")


def _row_key(host: Column, path: Column) -> Column:
    """Build a join key from the id and a hash of all the values that the row's score depends on."""
    return concat_ws(
        ":", "doc_id", F.hex(xxhash64("text", lit(0), host, lit(0), path))
    ).alias("row_key")


def _with_quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float,
    max_training_rows: int,
) -> DataFrame:
    signals_col = apply_in_slices(_extract_batch_signals, encode_utf8(), "array<float>")
    metadata_cols = (
        host.alias("host"),
        path.alias("path"),
        expr(r"coalesce(text RLIKE '\\S', false) AS has_words"),
    )
    signals_df = materialize(
        docs.select(
            "doc_id", _row_key(host, path), *metadata_cols, signals_col.alias("signals")
        ),
        "signals",
    )
    sample = sample_labelled_docs(
        signals_df.filter("has_words"), labels, "quality", max_training_rows
    )
    sample = (
        sample.groupBy("doc_id", "label")
        .agg(F.min("signals").alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        sample["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(signals(b"")))
    )
    classifier = Classifier.fit(features.astype(float), sample["label"].to_numpy())

    log_odds = when(col("has_words"), classifier.log_odds(col("signals"))).otherwise(
        -math.inf
    )
    text_scores = signals_df.withColumns(
        {"odds": log_odds, "text_score": _sigmoid(log_odds)}
    ).drop("signals", "has_words")
    score = _sigmoid(
        col("odds") - classifier.base_odds + expr("ln(path_prior / (1 - path_prior))")
    )
    scored = with_site_priors(text_scores).withColumns(
        {"score": score, "keep": score >= threshold}
    )
    return scored.drop("host", "path", "odds")


def with_site_priors(text_scores: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``: leave-one-out beta posterior means of the site's ``text_score``."""
    paths = text_scores.groupBy("host", "path").agg(
        expr("count(*) AS path_docs"), expr("sum(text_score) AS path_good")
    )
    paths = materialize(paths, "paths")
    hosts = paths.groupBy("host").agg(
        expr("sum(path_docs) AS host_docs"), expr("sum(path_good) AS host_good")
    )
    host_moments = _moments(hosts, "host")
    path_moments = _moments(paths, "path")
    corpus_mean = (host_moments.good + 1) / (host_moments.docs + 2)
    corpus_moments = _Moments(
        1,
        host_moments.docs,
        host_moments.good,
        host_moments.good**2 / max(host_moments.docs, 1),
    )
    sites = materialize(
        join_hot_keys_apart(paths, hosts, "host", null_matches=True), "sites"
    )
    size_terms = sites.agg(
        expr("sum(path_docs / host_docs * path_docs)"),
        expr("sum(1D * path_docs * host_docs)"),
    )
    path_size_term, host_size_term = (value or 0.0 for value in size_terms.first())
    host_strength = _estimate_prior_strength(
        host_moments,
        corpus_moments,
        host_size_term / max(host_moments.docs, 1),
        corpus_mean,
    )
    path_strength = _estimate_prior_strength(
        path_moments, host_moments, path_size_term, corpus_mean
    )

    def posterior_mean(level: str, prior_mean: Column, strength: float) -> Column:
        leave_one_out_sum = col(f"{level}_good") - col("text_score")
        estimate = (leave_one_out_sum + strength * prior_mean) / (
            col(f"{level}_docs") - 1 + strength
        )
        return least(greatest(estimate, lit(1e-6)), lit(1 - 1e-6))

    rows = salted_left_join(text_scores, sites, ["host", "path"])
    rows = rows.withColumn(
        "host_prior", posterior_mean("host", lit(corpus_mean), host_strength)
    )
    rows = rows.withColumn(
        "path_prior", posterior_mean("path", col("host_prior"), path_strength)
    )
    return rows.select(*text_scores.columns, "host_prior", "path_prior")


@dataclass(frozen=True)
class _Moments:
    groups: int
    docs: int
    good: float
    squares: float


def _moments(groups: DataFrame, level: str) -> _Moments:
    num_docs = col(f"{level}_docs")
    score_sum = col(f"{level}_good")
    sums = (
        zeroifnull(F.sum(value))
        for value in (num_docs, score_sum, score_sum * score_sum / num_docs)
    )
    return _Moments(*groups.agg(count("*"), *sums).first())


def _estimate_prior_strength(
    level: _Moments, parent: _Moments, size_term: float, mean: float
) -> float:
    """Estimate the prior strength, as a pseudo-count of documents, by the beta-binomial method of moments.

    The true between-group variance is the groups' variation around their parent means in excess of sampling noise.
    ``size_term`` is the sum over all groups of the squared group size divided by the parent's size.
    """
    sampling_variance = mean * (1 - mean)
    excess_variation = (
        level.squares
        - parent.squares
        - (level.groups - parent.groups) * sampling_variance
    )
    variance_weight = level.docs - size_term - (level.groups - parent.groups)
    if excess_variation <= 0 or variance_weight <= 1e-6:
        return _MAX_STRENGTH
    return min(
        max(sampling_variance * variance_weight / excess_variation - 1, _MIN_STRENGTH),
        _MAX_STRENGTH,
    )


def _extract_batch_signals(texts: pa.Array) -> pa.Array:
    return pa.array(
        [signals(text) for text in texts.to_pylist()], pa.list_(pa.float32())
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2
