"""Train the context-mixing byte model on a full corpus, and score texts with it and a unigram baseline.

N-gram and word counts are pre-aggregated in each task before the shuffle. The n-gram counts populate a
fixed-size hash table and train the mixer on parallel shards, whose weights are then averaged. The word counts
are kept in a separate DataFrame.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from caskline.llm.batches import Columns, map_batches, map_texts, sizes_to_offsets
from caskline.llm.mixing import (
    Mixer,
    compute_bit_contexts,
    compute_code_lengths,
    extract_ngrams,
)
from caskline.llm.scramble import hash_uint64
from caskline.operators.joins import join_hot_keys_apart
from caskline.session import materialize

TABLE_BITS = 22
MAX_COMMON_WORDS = 1 << 20

_MAX_COMMON_WORD_BYTES = 24
_NGRAMS_PER_SHARD = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """The byte model's bit counts and mixer, the training vocabulary (``word``, ``uses``), and corpus totals."""

    counts: Broadcast
    mixer: Mixer
    vocabulary: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame, table_bits: int = TABLE_BITS
) -> LanguageModel:
    """Train on the full text of every row, including duplicates. Empty input produces an untrained model.

    The broadcast count table takes ``8 << table_bits`` bytes, regardless of corpus size.
    """
    if not 8 <= table_bits <= 26:
        raise ValueError("table_bits must lie between 8 and 26")
    texts = docs.select("text")
    ngrams = _sum_partial_counts(
        map_texts(texts, _count_ngrams, "gram long, uses long"), "gram"
    )
    vocabulary = _sum_partial_counts(
        map_texts(texts, _count_words, "word string, uses long"), "word"
    )
    counts = docs.sparkSession.sparkContext.broadcast(
        _count_context_bits(ngrams, table_bits)
    )
    n_words, n_distinct_words = vocabulary.agg(
        zeroifnull(F.sum("uses")), count("*")
    ).first()
    n_texts = texts.count()
    return LanguageModel(
        counts,
        _train_mixer(ngrams, counts),
        vocabulary,
        n_texts,
        n_words + n_texts,
        n_distinct_words + (n_texts > 0),
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``bits_per_byte``.

    ``score`` is the byte model's log10 probability of the full ASCII-lowercased text and its end-of-text marker.
    ``base_score`` is the log10 probability under a unigram model with add-one smoothing, whose tokens are the
    words plus one end-of-text marker. A null or empty text is scored as that marker alone. ``doc_id`` may be
    null or duplicated; extra columns are ignored.

    Words with a relative frequency of at least ``1 / common_words`` are broadcast. The threshold scales with
    length for long words, which also bounds the broadcast size in bytes. The remaining words are joined, so
    the setting affects only the execution plan. Hot keys (words frequent in ``docs`` but not in training)
    bypass that join's shuffle.
    """
    is_common = col("uses") >= model.tokens / common_words * ceil(
        octet_length("word") / _MAX_COMMON_WORD_BYTES
    )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        model.vocabulary.filter(is_common).toArrow().combine_chunks()
    )
    counts, mixer = model.counts, model.mixer

    def score_batch(batch: pa.RecordBatch) -> Columns:
        bits = compute_code_lengths(batch["text"], counts.value, mixer)
        bits_per_byte = bits / (pc.binary_length(batch["text"]).to_numpy() + 1)
        return {
            "doc_id": batch["doc_id"],
            "bits": bits,
            "bits_per_byte": bits_per_byte,
            **_compute_word_stats(batch, broadcast_vocabulary.value),
        }

    word_stats_schema = (
        "n_words long, n_known long, log_uses double, rare array<string>"
    )
    schema = f"doc_id long, bits double, bits_per_byte double, {word_stats_schema}"
    scored = map_texts(docs.select("doc_id", "text"), score_batch, schema)
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scored"
    )

    rare_words = scored.select("row", explode("rare").alias("word"))
    rare_words = join_hot_keys_apart(
        rare_words, model.vocabulary.filter(~is_common), "word"
    )
    rare_words = rare_words.groupBy("row").agg(
        expr("count(*) AS rare_known"), expr("sum(log10(uses + 1)) AS rare_log_uses")
    )
    n_tokens = col("n_words") + 1
    log_count_sum = (
        col("log_uses") + zeroifnull("rare_log_uses") + math.log10(model.texts + 1)
    )
    return scored.join(rare_words, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_known") + zeroifnull("rare_known") + int(model.texts > 0)).alias(
            "n_known"
        ),
        (
            log_count_sum
            - n_tokens * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of all texts and the row index of each word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_non_empty = pc.not_equal(word_lists.flatten(), "")
    return (
        word_lists.flatten().filter(is_non_empty),
        word_lists.value_parent_indices().filter(is_non_empty).to_numpy(),
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    return dict(
        zip(("word", "uses"), pc.value_counts(_words(batch["text"])[0]).flatten())
    )


def _count_ngrams(batch: pa.RecordBatch) -> Columns:
    return dict(
        zip(
            ("gram", "uses"),
            pc.value_counts(extract_ngrams(batch["text"])[0].view(np.int64)).flatten(),
        )
    )


def _sum_partial_counts(partial_counts: DataFrame, key: str) -> DataFrame:
    return materialize(
        partial_counts.groupBy(key).agg(F.sum("uses").alias("uses")), f"{key}s"
    )


def _compute_word_stats(batch: pa.RecordBatch, common_vocabulary: pa.Table) -> Columns:
    """Return each text's word count, the number and summed log counts of its common words, and its other words."""
    words, row_indices = _words(batch["text"])
    word_counts = (
        common_vocabulary["uses"]
        .take(pc.index_in(words, common_vocabulary["word"]))
        .fill_null(0)
        .to_numpy()
    )
    n_words, n_rare = (
        np.bincount(indices, minlength=batch.num_rows)
        for indices in (row_indices, row_indices[word_counts == 0])
    )
    return {
        "n_words": n_words,
        "n_known": n_words - n_rare,
        "log_uses": np.bincount(row_indices, np.log10(word_counts + 1), batch.num_rows),
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(n_rare), words.filter(word_counts == 0)
        ),
    }


def _count_context_bits(ngrams: DataFrame, table_bits: int) -> np.ndarray:
    """Count how often 0 and 1 follow each hashed context. The driver collects at most one row per counter."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        counter_indices = compute_bit_contexts(
            batch["gram"].to_numpy().view(np.uint64), table_bits
        )[0]
        increments = pa.table(
            {
                "cell": counter_indices.ravel(),
                "uses": np.repeat(batch["uses"].to_numpy(), counter_indices[0].size),
            }
        )
        partial_counts = increments.group_by("cell", use_threads=False).aggregate(
            [("uses", "sum")]
        )
        yield {
            "cell": partial_counts["cell"].combine_chunks(),
            "uses": partial_counts["uses_sum"].combine_chunks(),
        }

    by_counter = map_batches(ngrams, count_batch, "cell int, uses long").groupBy("cell")
    totals = by_counter.agg(F.sum("uses").cast("float").alias("uses")).toArrow()
    counts = np.zeros(2 << table_bits, np.float32)
    counts[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _train_mixer(ngrams: DataFrame, counts: Broadcast) -> Mixer:
    """Train one mixer per shard and average their parameters.

    Each n-gram's shard and training order come from hashes, so the weights do not depend on input partitioning.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_ngrams = shard["gram"].to_numpy().view(np.uint64)
        training_order = np.argsort(hash_uint64(shard_ngrams, 64))
        mixer = Mixer.of()
        mixer.learn(
            counts.value,
            shard_ngrams[training_order],
            shard["uses"].to_numpy()[training_order],
        )
        return pa.table(
            {
                "parameter": np.arange(len(mixer.parameters())),
                "value": mixer.parameters(),
            }
        )

    n_shards = math.ceil(ngrams.count() / _NGRAMS_PER_SHARD)
    if not n_shards:
        return Mixer.of()
    sharded = ngrams.withColumn(
        "lane", pmod(xxhash64("gram"), lit(n_shards))
    ).repartition(n_shards, "lane")
    shard_params = sharded.groupBy("lane").applyInArrow(
        train_shard, "parameter long, value float"
    )
    mean_params = (
        shard_params.groupBy("parameter")
        .agg(avg("value").alias("value"))
        .toArrow()
        .sort_by("parameter")
    )
    return Mixer.of(mean_params["value"].to_numpy())
