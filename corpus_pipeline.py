"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from caskline.llm.chunks import get_vocabulary_path
from caskline.llm.near_duplicates import drop_near_duplicates
from caskline.llm.packing import pack_documents
from caskline.llm.quality import drop_low_quality
from caskline.llm.queries import (
    PACKING_TOKENIZER_FILE,
    read_table,
    read_training_labels,
)
from caskline.llm.secret_scan import PLACEHOLDER, redact_secrets
from caskline.llm.toxicity import drop_toxic, learn_lexicon
from caskline.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low-quality, null or blank text. Site priors use ``source`` as host and ``lang`` as path."""
    return drop_low_quality(
        docs, read_training_labels(spark, sf_dir), host=col("source"), path=col("lang")
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the training labels. Null and empty texts are kept."""
    return drop_toxic(docs, learn_lexicon(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` to match. No rows are dropped."""
    n_chars = when(col("text").contains(PLACEHOLDER), length("text")).otherwise(
        col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows into sequences of up to 1,024 tokens. Null or empty text becomes one EOS token."""
    return pack_documents(docs, get_vocabulary_path(PACKING_TOKENIZER_FILE))


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory.

    Empty input produces no sequences. Extra columns are preserved by every stage except the last.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
