"""Tests for quality scoring and filtering. Low-quality texts are deliberately corrupted and sites are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from caskline.llm.quality import (
    drop_low_quality,
    score_quality,
    extract_url_host,
    extract_url_section,
    with_site_priors,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_text, table

TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:10] for _ in range(12)),
]


def site() -> dict:
    return {
        "host": expr("nullif(doc_id % 3, 0)"),
        "path": expr("nullif(doc_id % 2, 0)"),
    }


def text(doc_id: int) -> str:
    clean_text = generate_text(doc_id, 30 + doc_id % 13 * 40)
    return (
        clean_text if doc_id % 7 else TEXT_CORRUPTIONS[doc_id % 3](clean_text.split())
    )


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [(i, int(i % 7 > 0)) for i in range(100, 300)]
    return spark.createDataFrame(
        [*label_rows, *label_rows[:5], (301, None), (None, 0)],
        "doc_id long, quality int",
    )


def compute_path_priors(
    spark, site_scores: dict[tuple, list[float]]
) -> dict[tuple, float]:
    rows = [
        (*site_key, float(score))
        for site_key, scores in site_scores.items()
        for score in scores
    ]
    schema = "doc_id long, host string, path string, text_score double"
    priors_df = with_site_priors(
        spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], schema)
    )
    return {
        row[:2]: row[2]
        for row in priors_df.groupBy("host", "path").avg("path_prior").collect()
    }


def test_drops_corrupted_and_keeps_clean_text_including_held_out_rows(spark, labels):
    clean_rows = [(None, text(1)), *((i, text(i)) for i in range(100, 500) if i % 7)]
    corrupted_rows = [
        (None, text(7)),
        (400, text(14)),
        *((i, text(i)) for i in range(105, 500, 7)),
    ]
    filtered_df = drop_low_quality(
        table(spark, clean_rows + corrupted_rows), labels, **site()
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        table(spark, clean_rows).collect()
    )


def test_scores_edge_case_rows(spark, labels):
    docs = table(spark, [*EDGE_CASE_ROWS, *((i, text(i)) for i in range(100, 300))])
    scored = score_quality(docs, labels, **site(), max_training_rows=150).collect()
    assert sort_rows((row.doc_id,) for row in scored) == sort_rows(
        docs.select("doc_id").collect()
    )
    assert all(0 <= row.score <= 1 and 0 < row.path_prior < 1 for row in scored)
    assert {(row.score, row.keep) for row in scored if row.doc_id in (1, 2, 3)} == {
        (0, False)
    }
    assert all(row.keep for row in scored if row.doc_id in (4, 6, 7, None, -9))


def test_priors_track_large_site_means_and_shrink_for_small_sites(spark):
    site_scores = {
        ("good", "a"): [0.95] * 200,
        ("good", "junk"): [0.1] * 60,
        ("good", "new"): [0.5],
    }
    site_scores |= {
        ("bad", "a"): [0.05] * 200,
        ("bad", "new"): [0.5],
        ("tiny", "a"): [0.05] * 2,
        (None, None): [0.9],
    }
    priors = compute_path_priors(spark, site_scores)
    global_prior = (sum(map(sum, site_scores.values())) + 1) / (
        sum(map(len, site_scores.values())) + 2
    )
    assert priors["good", "a"] == pytest.approx(0.95, abs=0.01)
    assert priors["good", "junk"] == pytest.approx(0.1, abs=0.05)
    assert priors["bad", "new"] < 0.1 and priors["good", "new"] > 0.7
    assert priors["bad", "a"] + 0.1 < priors["tiny", "a"] < global_prior
    assert priors[None, None] == pytest.approx(global_prior)


def test_shrinkage_factor_reflects_between_site_variance(spark):
    rng = np.random.default_rng(3)
    site_scores = {(str(i), "p"): rng.random(20) < rng.beta(6, 4) for i in range(300)}
    priors = compute_path_priors(spark, site_scores)
    slope = np.polyfit(
        [scores.mean() for scores in site_scores.values()],
        list(map(priors.get, site_scores)),
        1,
    )[0]
    assert slope == pytest.approx(19 / (19 + 10), abs=0.07)


def test_site_prior_breaks_ties_between_identical_texts(spark, labels):
    docs = table(
        spark,
        [
            *((i, text(i)) for i in range(100, 400)),
            (700, generate_text(1)),
            (701, generate_text(1)),
        ],
    )
    scored_df = score_quality(docs, labels, host=col("doc_id") % 7 > 0, path=lit(""))
    on_bad_host, on_good_host = (
        scored_df.filter("doc_id >= 700").orderBy("doc_id").collect()
    )
    assert (
        on_bad_host.score
        < on_bad_host.text_score
        == on_good_host.text_score
        < on_good_host.score
    )


def test_extracts_host_and_section_from_urls(spark):
    urls_df = spark.createDataFrame(
        [("https://WWW.Example.org/docs/a?b=/c/",), ("http://example.org/a",), ("::",)],
        ["u"],
    )
    sites = urls_df.select(extract_url_host("u"), extract_url_section("u")).collect()
    assert list(map(tuple, sites)) == [
        ("example.org", "docs"),
        ("example.org", ""),
        (None, None),
    ]


def test_handles_empty_documents_or_labels(spark, labels):
    assert score_quality(table(spark, []), labels, **site()).collect() == []
    filtered_df = drop_low_quality(
        table(spark, [(1, "Some words."), (2, None)]), labels.limit(0), **site()
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
