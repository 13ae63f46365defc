"""Approximate maximum inner product search using stable random projections and a distributed kd-tree.

The top of the tree is fitted on a sample and partitions the projected space into cells. Each row is assigned
to a cell, large cells are hash-partitioned into blocks, and the task that searches a block builds its subtree.
A query first probes its home block, one of the blocks in the nearest cell. Those results set the radius for
its stopping test, and the query is then routed only to cells whose bounding box is within that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from caskline.llm.batches import Columns, map_batches, positions_within_runs
from caskline.llm.projected_index import (
    BlockIndex,
    KdTree,
    Projection,
    chi_square_quantile,
    squared_distances_to_box,
)
from caskline.llm.scramble import hash_uint64
from caskline.session import materialize

PROJECTIONS = 12
CONFIDENCE = 0.98
BLOCK_VALUES = 1 << 19
QUERY_BLOCK_ROWS = 4096
SAMPLE_ROWS = 1 << 16

_MIN_SAMPLE_PER_CELL = 16
_QUERIES_AT_ONCE = 256


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    projections: int = PROJECTIONS,
    seed: int = 0,
    block_values: int = BLOCK_VALUES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; extra columns are ignored. Each true neighbour is found
    with probability at least ``confidence``, and scores are exact. Ties go to the smaller id, and a query
    never matches its own id. Only vectors of the same dimension are compared. A row is skipped if its id or
    vector is null, or the vector is zero or has a null or non-finite component. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. If either input is empty, so is the result.

    A block holds about ``block_values`` vector components. The cells are fitted on at most ``sample_rows``
    rows, but all rows are indexed.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and confidence between 0 and 1"
        )
    queries = materialize(_filter_valid_vectors(queries), "queries")
    corpus = materialize(_filter_valid_vectors(corpus), "vectors")
    num_rows, num_values, max_norm = corpus.selectExpr(
        "count(*)",
        "sum(width)",
        "max(aggregate(embedding, 0D, (length, x) -> hypot(length, x)))",
    ).first()
    projection = Projection(
        projections, seed, max_norm or 1.0, chi_square_quantile(confidence, projections)
    )
    sample_key = pmod(xxhash64("vec_id"), lit(max(num_rows, 1)))
    sample = (
        corpus.filter(sample_key < sample_rows)
        .orderBy(sample_key, "vec_id")
        .limit(sample_rows)
    )
    assigned = _assign_cells(
        corpus,
        projection,
        _build_partition_tree(sample, projection, block_values / (num_values or 1)),
    )
    index = _PartitionedIndex(assigned, _Cells.of(assigned, projection, block_values))

    home_probes = materialize(index.routed(queries, to_home=True), "home-visits")
    home_hits = materialize(index.search(home_probes, k + 1), "first-finds")
    min_scores = (
        home_hits.groupBy("query_id")
        .agg(when(count("*") > k, F.min("score")))
        .toDF("vec_id", "floor")
    )
    other_probes = materialize(
        index.routed(
            home_probes.drop("floor").join(min_scores, "vec_id", "left"), to_home=False
        ),
        "visits",
    )
    hits = home_hits.union(index.search(other_probes, k + 1)).filter(
        "query_id <> vec_id"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _Cells:
    """Block count and bounding box for each non-empty combination of cell and vector dimension."""

    projection: Projection
    table: pa.Table

    @classmethod
    def of(
        cls, assigned: DataFrame, projection: Projection, block_values: int
    ) -> "_Cells":
        axes = [col("point")[axis] for axis in range(projection.dimensions)]
        bounds = array(*map(F.min, axes)).alias("low"), array(*map(F.max, axes)).alias(
            "high"
        )
        cells = assigned.groupBy("width", "cell").agg(
            ceil(F.sum("width") / block_values).alias("blocks"), *bounds
        )
        return cls(projection, cells.toArrow().sort_by("cell"))

    def visits(self, queries: pa.Table, to_home: bool) -> Columns:
        """Route same-dimension queries to their home block if ``to_home``, else to all other blocks in their radius."""
        vectors = _to_matrix(queries["embedding"])
        cell_stats = self.table.filter(
            self.table["width"].to_numpy() == vectors.shape[1]
        )
        cells = cell_stats["cell"].to_numpy()
        num_blocks = cell_stats["blocks"].to_numpy()
        sq_dists = squared_distances_to_box(
            self.projection.of_queries(vectors)[:, None],
            _to_matrix(cell_stats["low"]),
            _to_matrix(cell_stats["high"]),
        )
        if to_home:
            query_idx, cell_idx, min_scores = (
                np.arange(len(vectors)),
                sq_dists.argmin(axis=1),
                np.full(len(vectors), np.nan),
            )
            block = (
                hash_uint64(queries["vec_id"].to_numpy().view(np.uint64), 32).astype(
                    np.int64
                )
                % num_blocks[cell_idx]
            )
        else:
            min_scores = queries["floor"].to_numpy()
            query_idx, cell_idx = np.nonzero(
                sq_dists
                <= self.projection.reach(self.projection.cosines(vectors, min_scores))[
                    :, None
                ]
            )
            query_idx, cell_idx, block = *np.repeat(
                [query_idx, cell_idx], num_blocks[cell_idx], axis=1
            ), positions_within_runs(num_blocks[cell_idx])
            is_new = (cells[cell_idx] != queries["cell"].to_numpy()[query_idx]) | (
                block != queries["block"].to_numpy()[query_idx]
            )
            query_idx, cell_idx, block = (
                query_idx[is_new],
                cell_idx[is_new],
                block[is_new],
            )
        columns = {
            name: queries[name].take(query_idx).combine_chunks()
            for name in ("vec_id", "embedding", "width")
        }
        return columns | {
            "floor": min_scores[query_idx],
            "cell": cells[cell_idx],
            "block": block,
        }


class _PartitionedIndex:
    """Corpus rows partitioned by cell and block. Cell metadata is broadcast, as the sample bounds the cell count."""

    def __init__(self, assigned: DataFrame, cells: _Cells):
        self._cells = cells
        self._blocks = broadcast(
            assigned.sparkSession.createDataFrame(
                cells.table.select(["width", "cell", "blocks"])
            )
        )
        with_block_counts = assigned.drop("point").join(self._blocks, ["width", "cell"])
        self._rows = with_block_counts.withColumn(
            "block", pmod(F.hash("vec_id"), "blocks")
        )

    def routed(self, queries: DataFrame, to_home: bool) -> DataFrame:
        cells = self._cells

        def route_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            return (
                cells.visits(chunk, to_home)
                for group in _group_by_dimension(batch)
                for chunk in _batch_queries(group)
            )

        routable = queries.join(self._blocks.select("width"), "width", "left_semi")
        schema = "vec_id long, embedding array<double>, width int, floor double, cell long, block long"
        return map_batches(routable, route_batch, schema)

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Search the probed blocks. To limit skew, a hot block is replicated for each shard of its queries."""
        projection = self._cells.projection

        def search_block(queries: pa.Table, corpus: pa.Table) -> pa.Table:
            hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if queries.num_rows and corpus.num_rows:
                index = BlockIndex(
                    corpus["vec_id"].to_numpy(),
                    _to_matrix(corpus["embedding"]),
                    projection,
                )
                for chunk in _batch_queries(queries.sort_by("vec_id")):
                    query_idx, ids, scores = index.search(
                        _to_matrix(chunk["embedding"]), chunk["floor"].to_numpy(), k
                    )
                    hits.append((chunk["vec_id"].to_numpy()[query_idx], ids, scores))
            return pa.table(
                list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
            )

        cell_keys = ["width", "cell"]
        task_keys = ["width", "cell", "block", "share"]
        probe_counts = probes.groupBy(*cell_keys).count().join(self._blocks, cell_keys)
        shard_counts = broadcast(
            probe_counts.selectExpr(
                *cell_keys, f"ceil(count / blocks / {QUERY_BLOCK_ROWS}) AS shares"
            )
        )
        queries = probes.join(shard_counts, cell_keys).withColumn(
            "share", pmod(xxhash64("vec_id"), "shares")
        )
        corpus = self._rows.join(shard_counts, cell_keys).withColumn(
            "share", explode(expr("sequence(0L, shares - 1)"))
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        cogrouped = (
            queries.toDF(*queries.columns)
            .groupBy(*task_keys)
            .cogroup(corpus.toDF(*corpus.columns).groupBy(*task_keys))
        )
        return cogrouped.applyInArrow(
            search_block, "query_id long, vec_id long, score double"
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0) AND vec_id IS NOT NULL"
    deduplicated = (
        vectors.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    return deduplicated.withColumn("width", size("embedding"))


def _build_partition_tree(
    sample: DataFrame, projection: Projection, fraction_per_cell: float
) -> KdTree:
    def project_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            {"point": list(projection.of_rows(_to_matrix(group["embedding"])))}
            for group in _group_by_dimension(batch)
        )

    points = (
        map_batches(sample, project_batch, "point array<double>")
        .toArrow()["point"]
        .combine_chunks()
        .flatten()
    )
    points = points.to_numpy().reshape(-1, projection.dimensions)
    return KdTree(
        points, max(_MIN_SAMPLE_PER_CELL, math.floor(len(points) * fraction_per_cell))
    )


def _assign_cells(
    corpus: DataFrame, projection: Projection, partition_tree: KdTree
) -> DataFrame:
    def assign_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for group in _group_by_dimension(batch):
            points = projection.of_rows(_to_matrix(group["embedding"]))
            columns = {
                name: group[name].combine_chunks() for name in group.column_names
            }
            yield columns | {
                "point": list(points),
                "cell": broadcast_tree.value.leaves_of(points),
            }

    broadcast_tree = corpus.sparkSession.sparkContext.broadcast(partition_tree)
    schema = "vec_id long, embedding array<double>, width int, point array<double>, cell long"
    return materialize(map_batches(corpus, assign_batch, schema), "filed-vectors")


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    dims = batch["width"].to_numpy()
    return (pa.table(batch.filter(dims == dim)) for dim in np.unique(dims))


def _batch_queries(queries: pa.Table) -> Iterator[pa.Table]:
    return (
        queries.slice(start, _QUERIES_AT_ONCE)
        for start in range(0, queries.num_rows, _QUERIES_AT_ONCE)
    )


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )
