"""Predefined queries that run the corpus operators on a folder with one ``<table>.parquet`` per table.

Each query applies an operator to a full table and returns digests instead of large outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit, sha2

from caskline.llm.batches import encode_utf8
from caskline.llm.bpe import Codec, encode_documents
from caskline.llm.chunks import get_vocabulary_path
from caskline.llm.language_model import score_texts, train_language_model
from caskline.llm.near_duplicates import find_near_duplicate_groups
from caskline.llm.neighbours import find_nearest_neighbours
from caskline.llm.packing import split_documents, assign_sequences
from caskline.llm.quality import score_quality
from caskline.llm.sharding import assign_shards
from caskline.llm.shingles import to_hex
from caskline.llm.toxicity import learn_lexicon, score_toxicity
from caskline.sources.folder import escape_glob

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
LABEL_FOLDS = 4
TEXT_FOLDS = 7
HELD_OUT_FOLD = 2
_ID_BYTES = 8


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(escape_glob(f"{folder}/{table_name}.parquet"))


def held_out(num_folds: int) -> Column:
    """Return a predicate that is true for documents in the fold excluded from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(HELD_OUT_FOLD)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, folder, "labels").filter(~held_out(LABEL_FOLDS))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", to_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count, not keyed by id."""
    return assign_shards(read_table(spark, folder, "documents"), NUM_SHARDS).select(
        "doc_id",
        (length(encode_utf8()).cast("long") + _ID_BYTES).alias("size"),
        crc32(encode_utf8()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training folds."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, learn_lexicon(docs, read_training_labels(spark, folder))
    )
    return scored.select(
        "doc_id",
        held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        expr("int(toxic) AS predicted"),
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = Codec.from_file(get_vocabulary_path(BPE_RANKS_FILE))
    encoded = encode_documents(
        read_table(spark, folder, "documents"), codec, decode_again=True
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = split_documents(
        read_table(spark, folder, "documents"),
        get_vocabulary_path(PACKING_TOKENIZER_FILE),
    )
    return assign_sequences(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest neighbours by inner product among all embeddings, using every twentieth as a query."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        embeddings,
        NUM_NEIGHBOURS,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so ``source`` is used as host and ``lang`` as path."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(
        docs, read_training_labels(spark, folder), host=col("source"), path=col("lang")
    )
    prediction_cols = (
        "score",
        "keep",
        expr("int(keep) AS predicted"),
        held_out(LABEL_FOLDS).alias("held_out"),
    )
    return scored.select(
        "doc_id", *prediction_cols, "text_score", "host_prior", "path_prior"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under byte-level and unigram models fitted on the training folds."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.filter(~held_out(TEXT_FOLDS)))
    count_cols = (
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
    )
    scored = score_texts(docs, model).withColumn("held_out", held_out(TEXT_FOLDS))
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )
