"""Connected components of a graph stored as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import union_find
from plyworks.llm.frames import Batches, map_batches
from plyworks.operators.joins import LookupJoin
from plyworks.sources.scratch import Workspace

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def _build_star_edges(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.concat_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[union_find(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
    return [nodes[nodes != roots], roots[nodes != roots]]


def _contract_locally(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each chunk of about `chunk_size` edges into stars rooted at their minimum node, without a shuffle."""

    def contract_partition(batches: Batches) -> Iterator[list[np.ndarray]]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= chunk_size:
                yield _build_star_edges(buffered)
                buffered = []
        if buffered:
            yield _build_star_edges(buffered)

    return map_batches(edges, contract_partition, EDGE_SCHEMA)


def _hook_to_min_neighbors(edges: DataFrame) -> DataFrame:
    """Move each edge's endpoints to their minimum neighbors. A node's own minimum edge stays attached to it."""
    min_neighbors = edges.groupBy(F.col("node").alias("end")).agg(
        F.min("root").alias("least")
    )
    lookup_join = LookupJoin(
        edges.select(F.explode(F.array("node", "root")).alias("end")),
        "end",
        edges.columns,
        small=False,
    )
    for endpoint in ("node", "root"):
        edges = lookup_join.join(
            edges.withColumn("end", F.col(endpoint)), min_neighbors, "left"
        )
        edges = edges.withColumn(
            f"above_{endpoint}", F.coalesce("least", endpoint)
        ).drop("least")

    src = F.when(F.col("root") == F.col("above_node"), F.col("node")).otherwise(
        F.col("above_node")
    )
    dst = F.col("above_root")
    is_moved = (src != F.col("node")) | (dst != F.col("root"))
    endpoints = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]
    return (
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(is_moved).alias("moved"))
    )


def connected_components(
    edges: DataFrame, workspace: Workspace, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given undirected edges (node, root), return each node with the minimum node of its component as `root`.

    The roots themselves are omitted. Each iteration contracts edges within tasks, then hooks and shortcuts
    them across tasks (Liu and Tarjan, 2019), so a path graph converges in a logarithmic number of iterations.
    Edges of high-degree nodes are pre-aggregated and salted. Each task holds at most about `links_per_task` edges.
    """
    edges = workspace.table(edges.select("node", "root"))
    num_edges = num_moved = edges.count()
    while num_moved:
        num_tasks = math.ceil(num_edges / links_per_task)
        star_edges = workspace.table(
            _contract_locally(
                edges.select("node", "root").coalesce(num_tasks), links_per_task
            )
        )
        if num_tasks == 1:
            return star_edges
        edges = workspace.table(_hook_to_min_neighbors(star_edges))
        num_edges, num_moved = edges.agg(F.count("*"), F.count_if("moved")).first()
    return edges.select("node", "root")
