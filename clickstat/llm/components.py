"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from clickstat.sources.workspace import ScratchSpace

EDGES_PER_TASK = 1_000_000


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Contract each component to a star, with an edge from every other node to its minimum node."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root][is_child]})


def _contract_partitions(edges: DataFrame, flush_threshold: int) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > flush_threshold:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    return edges.mapInArrow(contract_batches, "node bigint, root bigint")


def _hook_and_shortcut(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and move its other edges to their endpoints' parents."""
    joined = edges.join(parents.toDF("node", "parent"), "node").join(
        parents.toDF("root", "above"), "root", "left"
    )
    is_parent = col("root") == col("parent")
    endpoints = when(is_parent, col("node")).otherwise(col("parent")), coalesce(
        "above", "root"
    )
    is_changed = ~is_parent | col("above").isNotNull()
    return joined.select(greatest(*endpoints), least(*endpoints), is_changed).toDF(
        "node", "root", "moved"
    )


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for every non-root node, where root is its component's minimum node.

    ``edges`` has two non-null long columns and is read twice. In each iteration, tasks contract
    their edges to stars, and two joins merge overlapping stars. The iteration count is logarithmic
    in the longest path, and a task holds only its own edges, regardless of component size.
    """
    pending_edges, stale_tables = edges, []
    while True:
        num_tasks = max(1, math.ceil(pending_edges.count() / links_per_task))
        stars = scratch.keep(
            _contract_partitions(pending_edges.coalesce(num_tasks), links_per_task)
        )
        scratch.release(*stale_tables)
        if num_tasks == 1:
            return stars
        parents = scratch.keep(stars.groupBy("node").agg(F.min("root").alias("root")))
        hooked = scratch.keep(_hook_and_shortcut(stars, parents))
        if hooked.filter("moved").isEmpty():
            scratch.release(stars, hooked)
            return parents
        pending_edges = hooked.select("node", "root")
        stale_tables = [stars, parents, hooked]
