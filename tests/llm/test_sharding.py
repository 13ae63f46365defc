import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from caskline.llm.sharding import Permutation, assign_shards, write_shards
from caskline.llm.spread import id_range_bucket
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, table


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=5)
    row_numbers = np.arange(size)
    assert sorted(permutation.positions(row_numbers)) == list(row_numbers)
    assert (
        permutation.row_numbers(permutation.positions(row_numbers)) == row_numbers
    ).all()


def test_large_permutation_supports_random_access():
    permutation = Permutation(10**15)
    (position,) = permutation.positions([10**15 - 1])
    assert 0 <= position < 10**15 and permutation.row_numbers([position]) == [
        10**15 - 1
    ]
    with pytest.raises(ValueError):
        permutation.positions([-1])


def test_different_seeds_produce_uncorrelated_orderings():
    orderings = [
        np.arange(5000),
        *(Permutation(5000, seed).positions(np.arange(5000)) for seed in (0, 1)),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05


def test_shards_are_determined_by_id_rank_regardless_of_partitioning(spark):
    doc_ids = [i**3 - 1000 for i in range(500)]
    positions = (
        Permutation(len(doc_ids), seed=3).positions(np.arange(len(doc_ids))).tolist()
    )
    expected = [
        (doc_id, rank, positions[rank] % 24, positions[rank] // 24)
        for rank, doc_id in enumerate(doc_ids)
    ]
    for n_partitions in (1, 7):
        docs = table(spark, [(doc_id, "same") for doc_id in doc_ids]).repartition(
            n_partitions
        )
        assigned_df = assign_shards(docs, 24, seed=3).select(
            "doc_id", "row_number", "shard", "slot"
        )
        assert sort_rows(assigned_df.collect()) == sort_rows(expected)


def test_edge_case_rows_are_assigned_unique_slots(spark):
    docs = table(spark, EDGE_CASE_ROWS)
    assigned_rows = assign_shards(docs.withColumn("slot", docs.text), 5).collect()
    assert sorted(row.slot * 5 + row.shard for row in assigned_rows) == list(
        range(len(EDGE_CASE_ROWS))
    )
    assert sort_rows(
        [row[name] for name in docs.columns] for row in assigned_rows
    ) == sort_rows(docs.collect())


def test_skewed_and_null_ids_are_numbered_across_multiple_range_buckets(spark):
    doc_id_expr = f"CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -7 ELSE {2**63 - 1} - id * 1000 END AS doc_id"
    docs = spark.range(3000).selectExpr(doc_id_expr, "string(id) AS text")
    tiebreaker = xxhash64("text")
    assert (
        max(
            size
            for _, size in docs.groupBy(id_range_bucket(docs, tiebreaker))
            .count()
            .collect()
        )
        < 300
    )
    numbered_rows = assign_shards(docs, 5).orderBy("doc_id", tiebreaker).collect()
    assert [row.row_number for row in numbered_rows] == list(range(3000))


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        table(spark, [(i, str(i)) for i in range(100)], clashing=False),
        str(tmp_path / "out"),
        3,
    )
    for shard, n_rows in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(n_rows))


def test_single_shard_write_is_split_evenly_across_tasks(spark, tmp_path):
    write_shards(
        table(spark, [(i, "same") for i in range(4000)]), str(tmp_path / "out"), 1
    )
    assert [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("out/*/*.parquet")
    ] == [1000] * 4


def test_handles_empty_input(spark, tmp_path):
    assert assign_shards(table(spark, []), 4).collect() == []
    write_shards(table(spark, []), str(tmp_path / "out"), 4)
    assert not list(tmp_path.glob("out/shard=*"))
