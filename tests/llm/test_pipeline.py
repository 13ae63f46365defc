"""Tests for the corpus pipeline and predefined queries on the sample tables. The injected texts are synthetic."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

import corpus_pipeline
from caskline.llm import queries
from caskline.session import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    generate_text,
    table,
)
from tests.support import get_data_dir

FOLDER = get_data_dir("sf0.01")


def test_each_stage_processes_previous_stage_output(spark):
    long_text = generate_text(1, 5000)
    injected = {
        5000: long_text,
        5001: long_text + " again",
        5002: "!! ".join(generate_text(2).upper().split()),
        5003: generate_text(3, 40) + " you 1d10t, you m0r0n, you l0ser",
        5004: generate_text(4) + " password=madeup0123456789 " + generate_text(5),
    }
    edge_cases = [(doc_id and doc_id + 6000, text) for doc_id, text in EDGE_CASE_ROWS]
    docs = queries.read_table(spark, FOLDER, "documents")
    docs = docs.unionByName(
        table(spark, [*injected.items(), *edge_cases], clashing=False),
        allowMissingColumns=True,
    )
    docs = docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    retained_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, FOLDER), name)
        assert docs.dtypes == input_docs.dtypes
        retained_by_stage.append(
            sorted(
                row.doc_id - 5000
                for row in docs.filter(docs.doc_id.isin(*injected)).collect()
            )
        )
    assert retained_by_stage == [[0, 1, 3, 4], [0, 1, 4], [0, 4], [0, 4]]
    redacted = docs.filter("doc_id = 5004").first()
    assert "password=[REDACTED] " in redacted.text and redacted.n_chars == len(
        redacted.text
    )
    assert (
        sum(
            row.starts.count(0)
            for row in corpus_pipeline.pack(spark, docs, FOLDER).collect()
        )
        == docs.count()
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, FOLDER, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_in_both_classes(spark, query, label):
    scored_df = (
        query(spark, FOLDER)
        .filter("held_out")
        .join(queries.read_table(spark, FOLDER, "labels"), "doc_id")
    )
    class_accuracies = (
        scored_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert len(class_accuracies) == 2 and all(
        accuracy >= 0.9 for _, accuracy in class_accuracies
    )


def test_embedding_search_recall(spark):
    rows = queries.read_table(spark, FOLDER, "embeddings").collect()
    ids = np.array([row.vec_id for row in rows])
    vectors = np.array([row.embedding for row in rows])
    score_matrix = np.where(np.eye(len(ids)), -np.inf, vectors @ vectors.T)
    expected = {
        (query_id, vec_id)
        for query_id, scores in zip(ids, score_matrix)
        if query_id % 20 == 0
        for vec_id in ids[np.argsort(-scores)[:20]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, FOLDER).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
