"""Approximate nearest neighbour search over balanced posting lists (SPANN, Chen et al., 2021).

Centroids are fitted on a bounded sample and stored in a broadcast graph. Each vector is assigned to
its nearest centroid and, near a boundary, replicated to a few more. A query searches the graph and
probes only the lists within a given ratio of its nearest centroid's distance. The ratio is
calibrated by running a brute-force search for a random sample of vectors and taking the smallest
value that reaches the target recall. Clustered data therefore needs few probes, while unclustered
data needs many.

At query time, lists are packed into cells of roughly equal size. An oversized list, such as one
with many duplicates of a vector, is split across several cells, all of which are scanned. Each task
holds one cell in memory at a time and streams that cell's queries against it.

Vectors are excluded if they are null or all zero, contain a null or non-finite component, have a
null id, or differ from the most common dimension. Duplicate ids keep the smallest vector. Ties go
to the smaller id. Other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    posexplode,
    xxhash64,
)

from clickstat.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges, find_runs
from clickstat.llm.centroids import (
    SEARCH_ROWS,
    CentroidGraph,
    fit_balanced_centroids,
    paired_distances,
    squared_distances,
)
from clickstat.llm.columns import lowest_hash_prefilter, broadcast, column
from clickstat.sources.tables import small_table
from clickstat.sources.workspace import ScratchSpace

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. The training sample is capped by ``sample_rows`` and ``sample_bytes``.

    The index has about one posting list per ``list_rows`` vectors, limited by the sample size.
    The search is calibrated to ``recall`` using the exact ``k`` nearest neighbours of
    ``trial_queries`` sampled vectors.
    """

    k: int = 10
    recall: float = 0.98
    list_rows: int = 64
    replicas: int = 4
    boundary_ratio: float = 1.1
    sample_rows: int = 65_536
    sample_bytes: int = 32 << 20
    trial_queries: int = 400
    cell_rows: int = 8192


@dataclass(frozen=True)
class Router:
    """Routes queries to posting lists. List n spans ``cells[n]`` cells from ``first_cell[n]``."""

    graph: CentroidGraph
    width: int
    ratio: float
    own_rows: np.ndarray
    first_cell: np.ndarray
    cells: np.ndarray

    def visits(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
        """Return (query, cell, lists) probes that cover more than k vectors per query."""
        list_ids, distances = self.graph.search(queries, self.width)
        list_sizes = self.own_rows[list_ids]
        selected = (distances <= self.ratio * distances[:, :1]) | (
            list_sizes.cumsum(axis=1) - list_sizes <= k
        )
        query_idx = np.nonzero(selected)[0]
        list_ids = list_ids[selected]
        cell_ids = concat_ranges(self.first_cell[list_ids], self.cells[list_ids])
        query_idx, list_ids = np.repeat(
            [query_idx, list_ids], self.cells[list_ids], axis=1
        )
        order = np.lexsort([cell_ids, query_idx])
        starts, sizes = find_runs(query_idx[order], cell_ids[order])
        probed_lists = RaggedArray(
            list_ids[order].astype(np.int32), sizes_to_offsets(sizes)
        )
        return query_idx[order[starts]], cell_ids[order[starts]], probed_lists


@dataclass(frozen=True)
class VectorIndex:
    """Materialized (id, vector, lists) postings, their router, and the calibration recall."""

    postings: DataFrame
    router: Router | None
    k: int
    recall: float


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    rows = vectors.select(column(id_col).cast("long"), column(vector_col)).toDF(
        "id", "vector"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return rows.filter(is_valid)


def _deduplicate_with_dimension(rows: DataFrame, dim: int) -> DataFrame:
    return (
        rows.filter(F.size("vector") == dim)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample_vectors(
    rows: DataFrame, dim: int, count: int, sample_size: int, seed: str
) -> pa.Table:
    """Deterministically sample between one and ``sample_size`` of roughly ``count`` vectors."""
    id_hash = xxhash64("id", lit(seed))
    prefiltered = _deduplicate_with_dimension(
        rows.filter(lowest_hash_prefilter(id_hash, sample_size, count)), dim
    )
    sample = prefiltered.orderBy(id_hash).limit(sample_size).toArrow()
    return (
        sample
        if len(sample)
        else _deduplicate_with_dimension(rows, dim)
        .orderBy(id_hash)
        .limit(sample_size)
        .toArrow()
    )


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    values = pc.list_flatten(rows["vector"]).to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _read_list_ids(rows: pa.RecordBatch | pa.Table) -> RaggedArray:
    sizes = pc.list_value_length(rows["lists"]).to_numpy()
    return RaggedArray(
        pc.list_flatten(rows["lists"]).to_numpy(), sizes_to_offsets(sizes)
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


class _Candidates:
    """Candidate vectors, deduplicated and sorted by id. Identical vectors are rescored once."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        ids = rows["id"].to_numpy()
        self.ids, first_idx, self.places = np.unique(
            ids, return_index=True, return_inverse=True
        )
        self.vectors = _matrix(rows)[first_idx]
        offsets = self.vectors.shape[1] * np.arange(len(first_idx) + 1)
        codes = RaggedArray(self.vectors.ravel(), offsets).dictionary()[1]
        self.original = np.unique(codes, return_index=True)[1][codes]

    def nearest(
        self, queries: pa.RecordBatch, approx_dists: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return each query's top k, given approximate squared distances (infinite if unprobed).

        Candidates in the top k, or within rounding error of it, are rescored exactly.
        """
        query_ids = queries["id"].to_numpy()
        points = _matrix(queries)
        approx_dists[query_ids[:, None] == self.ids] = np.inf
        kth_idx = min(k, len(self.ids)) - 1
        kth = np.partition(approx_dists, kth_idx, axis=1)[:, kth_idx]
        query_idx, vec_idx = np.nonzero(
            approx_dists < (kth + 1e-11 * (kth + np.square(points).sum(1)))[:, None]
        )
        pairs, inverse = np.unique(
            query_idx << 32 | self.original[vec_idx], return_inverse=True
        )
        chunks = np.array_split(pairs, 1 + len(pairs) // 4096)
        exact_dists = [
            paired_distances(points[p >> 32], self.vectors[p & 0xFFFFFFFF])
            for p in chunks
        ]
        scores = np.concatenate(exact_dists)[inverse]
        top_k = np.lexsort([vec_idx, scores, query_idx])[
            concat_ranges(0, find_runs(query_idx)[1]) < k
        ]
        columns = query_ids[query_idx[top_k]], self.ids[vec_idx[top_k]], scores[top_k]
        return pa.record_batch(list(columns), names=["query_id", "vec_id", "score"])


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return the top k matches per query, deduplicating vectors found in multiple cells."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _brute_force_search(rows: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    queries_bc = broadcast(rows.sparkSession, queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in map(_Candidates, _slice_batches(batches, 8192)):
            approx_dists = squared_distances(
                _matrix(queries_bc.value), candidates.vectors
            )
            yield candidates.nearest(queries_bc.value, approx_dists, k)

    return _top_k_per_query(
        rows.select("id", "vector").mapInArrow(search_partition, _RESULT_SCHEMA), k
    )


def _calibrate(
    graph: CentroidGraph,
    postings: DataFrame,
    queries: pa.Table,
    settings: IndexSettings,
) -> tuple[int, float, float]:
    """Tune for the target recall and return (search width, distance ratio, measured recall)."""
    nearest = _brute_force_search(postings, queries, settings.k).selectExpr(
        "query_id", "vec_id AS id"
    )
    ground_truth = (
        postings.join(F.broadcast(nearest), "id").select("query_id", "lists").toArrow()
    )
    if not len(ground_truth):
        return 1, 1.0, 1.0
    points = _matrix(queries)
    list_ids = _read_list_ids(ground_truth)
    max_miss_rate = 1 - settings.recall
    query_idx = np.searchsorted(queries["id"], ground_truth["query_id"])[
        list_ids.owners()
    ]

    def compute_min_ratios(width: int) -> np.ndarray:
        """Return the smallest ratio that retrieves each true neighbour at this search width."""
        centroid_ids, distances = graph.search(points, width)
        ratios = np.full((len(points), len(graph.centroids)), np.inf)
        np.put_along_axis(
            ratios,
            centroid_ids,
            distances / np.maximum(distances[:, :1], 1e-100),
            axis=1,
        )
        return np.minimum.reduceat(
            ratios[query_idx, list_ids.values], list_ids.offsets[:-1]
        )

    # Graph search may use up to half of the miss budget; ratio pruning may use the rest.
    width = 2 * settings.k
    while np.isinf(min_ratios := compute_min_ratios(width)).mean() > max_miss_rate / 2:
        width = math.ceil(1.5 * width)
    ratio = float(np.quantile(min_ratios, settings.recall, method="higher")) + 1e-9
    return width, ratio, float(np.mean(min_ratios <= ratio))


def _assign_cells(
    postings: DataFrame, num_lists: int, cell_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each list's primary (non-replica) vector count, first cell and number of cells."""
    by_list = postings.select(posexplode("lists")).groupBy("col")
    list_sizes, primary_counts = np.zeros((2, num_lists), np.int64)
    for list_id, *counts in by_list.agg(
        F.count("*"), count_if(col("pos") == 0)
    ).collect():
        list_sizes[list_id], primary_counts[list_id] = counts
    cell_counts = -(-list_sizes // cell_rows)
    padded_sizes = np.where(cell_counts > 1, cell_counts * cell_rows, list_sizes)
    return primary_counts, sizes_to_offsets(padded_sizes)[:-1] // cell_rows, cell_counts


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> VectorIndex:
    """Fit centroids on a sample, index all valid vectors, and calibrate against exact search."""
    spark = vectors.sparkSession
    rows = _filter_valid_vectors(vectors, id_col, vector_col)
    dim_counts = rows.groupBy(F.size("vector").alias("length")).count()
    dim, count = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
    if not count:
        return VectorIndex(rows, None, settings.k, 1.0)

    num_lists = math.ceil(count / settings.list_rows)
    sample_size = min(
        16 * num_lists, settings.sample_rows, settings.sample_bytes // (8 * dim)
    )
    sample = _matrix(_sample_vectors(rows, dim, count, sample_size, "centroids"))
    graph = CentroidGraph(
        fit_balanced_centroids(sample, min(num_lists, math.ceil(len(sample) / 8)))
    )
    graph_bc = broadcast(spark, graph)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, SEARCH_ROWS):
            list_ids = graph_bc.value.assign(
                _matrix(batch), settings.replicas, settings.boundary_ratio
            )
            yield batch.append_column("lists", list_ids.to_list())

    rows = _deduplicate_with_dimension(rows, dim)
    schema = f"{rows.schema.toDDL()}, lists array<int>"
    postings = ScratchSpace(spark, "vectors").keep(
        rows.mapInArrow(assign_lists, schema)
    )
    calibration_queries = _sample_vectors(
        postings, dim, count, settings.trial_queries, "trials"
    ).sort_by("id")
    width, ratio, recall = _calibrate(graph, postings, calibration_queries, settings)
    logging.getLogger(__name__).info(
        "Recall %.3f at width %d and ratio %.3f", recall, width, ratio
    )
    layout = _assign_cells(postings, len(graph.centroids), settings.cell_rows)
    return VectorIndex(
        postings, Router(graph, width, ratio, *layout), settings.k, recall
    )


def _scan_probed_lists(
    queries: pa.RecordBatch, candidates: _Candidates, list_ids: np.ndarray
) -> np.ndarray:
    """Return each query's squared distances to vectors in its probed lists, infinity elsewhere."""
    points = _matrix(queries)
    probed_lists = _read_list_ids(queries)
    query_by_probe = probed_lists.owners()
    approx_dists = np.full((len(queries), len(candidates.ids)), np.inf)
    for list_id in np.unique(probed_lists.values):
        query_idx = query_by_probe[probed_lists.values == list_id]
        vec_idx = candidates.places[list_ids == list_id]
        distances = squared_distances(points[query_idx], candidates.vectors[vec_idx])
        approx_dists[np.ix_(query_idx, vec_idx)] = distances
    return approx_dists


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search each cell. Input must be sorted by cell, with vectors before queries in each."""

    def get_group_key(part: pa.RecordBatch) -> tuple[int, int]:
        return part["cell"][0].as_py(), part["is_query"][0].as_py()

    parts = (
        batch.slice(start, size)
        for batch in batches
        for start, size in zip(
            *find_runs(batch["cell"].to_numpy(), batch["is_query"].to_numpy())
        )
    )
    loaded_cell = None
    for (cell, is_query), rows in groupby(parts, get_group_key):
        if not is_query:
            postings = pa.concat_batches(list(rows))
            loaded_cell = cell
            candidates = _Candidates(postings)
            list_ids = _read_list_ids(postings).values
        elif cell == loaded_cell:
            for queries in _slice_batches(rows, SEARCH_ROWS // 2):
                approx_dists = _scan_probed_lists(queries, candidates, list_ids)
                yield candidates.nearest(queries, approx_dists, k)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's k approximate nearest neighbours.

    ``score`` is the exact Euclidean distance in double precision, and ranks start at 1. The vector
    with the query's own id is excluded. Queries are never broadcast, so their number is unlimited.
    """
    spark = queries.sparkSession
    router = index.router
    k = index.k
    if router is None:
        return _top_k_per_query(small_table(spark, [], _RESULT_SCHEMA), k)
    router_bc = broadcast(spark, router)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, SEARCH_ROWS // 4):
            query_idx, cell_ids, list_ids = router_bc.value.visits(_matrix(batch), k)
            routed = batch.take(query_idx).append_column("lists", list_ids.to_list())
            yield routed.append_column("cell", cell_ids)

    valid_queries = _deduplicate_with_dimension(
        _filter_valid_vectors(queries, id_col, vector_col),
        router.graph.centroids.shape[1],
    )
    probes = valid_queries.mapInArrow(
        route_queries, f"{valid_queries.schema.toDDL()}, lists array<int>, cell bigint"
    )
    layout = zip(
        range(len(router.cells)), router.first_cell.tolist(), router.cells.tolist()
    )
    postings = (
        index.postings.withColumn("list", explode("lists"))
        .join(
            F.broadcast(small_table(spark, layout, "list int, first long, cells long")),
            "list",
        )
        .selectExpr(
            "id",
            "vector",
            "array(list) AS lists",
            "first + pmod(hash(id), cells) AS cell",
        )
    )
    combined = postings.withColumn("is_query", lit(0)).union(
        probes.withColumn("is_query", lit(1))
    )
    by_cell = combined.repartition("cell").sortWithinPartitions("cell", "is_query")
    return _top_k_per_query(
        by_cell.mapInArrow(lambda batches: _search_cells(batches, k), _RESULT_SCHEMA), k
    )
