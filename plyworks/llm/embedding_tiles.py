"""Near-duplicate embedding detection by exact, tiled cosine comparison with PCA-based pruning.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates most
of the variance in the leading dimensions. Each tile accumulates dot products over those dimensions first.
By the Cauchy-Schwarz inequality, the rest contribute at most the product of the residual norms, so a vector
is pruned as soon as none of its pairs can reach the threshold.

Each label is also partitioned along the first axis into slabs as wide as the maximum distance between
matching vectors, so a slab is compared only with itself and adjacent slabs. That work is quadratic, but it
is distributed over tiles of bounded size, and each tile returns one row per matched vector, not per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyworks.llm.arrays import union_find
from plyworks.llm.components import connected_components
from plyworks.llm.frames import Batches, map_batches, deduplicate_by_id, salted_join
from plyworks.sources.scratch import Workspace

VECTORS_PER_BLOCK = 2048
MAX_ROTATED_DIMENSIONS = 2048  # caps the rotation matrix sent to every task at 32 MB

_NUM_PRUNING_STAGES = 4
_SUBTILE_SIZE = 256  # vectors per side whose dot products are held in memory at once
_ROUNDING_TOLERANCE = (
    1e-9  # slack added to bounds so that floating-point error never drops a match
)


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the unit vectors of the most common dimension, as columns by descending variance."""
    dim = vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    if not dim or dim > MAX_ROTATED_DIMENSIONS:
        return np.zeros((0, 0))

    def accumulate_moments(batches: Batches) -> Iterator[list]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.pad(
                _normalize_vectors(batch["embedding"]),
                ((0, 0), (1, 0)),
                constant_values=1,
            )
            moments += augmented.T @ augmented
        yield [np.flatnonzero(moments), moments[moments != 0]]

    partial_sums = map_batches(
        vectors.filter(F.size("embedding") == dim).select("embedding"),
        accumulate_moments,
        "cell int, sum double",
    )
    cell_sums = partial_sums.groupBy("cell").sum("sum").toArrow()
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return np.linalg.eigh(
        moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    )[1][:, ::-1].copy()


@dataclass(frozen=True)
class _TileComparator:
    """Executor-side slab assignment and tile comparison. Vectors whose dimension differs from `axes` are not rotated."""

    threshold: float
    axes: np.ndarray

    def _rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (
            unit_vectors @ self.axes
            if unit_vectors.shape[1] == len(self.axes)
            else unit_vectors
        )

    def slabs(self, embeddings: pa.Array) -> pa.Array:
        width = math.sqrt(2 - 2 * self.threshold + _ROUNDING_TOLERANCE)
        dims = embeddings.value_lengths().to_numpy()
        slab_ids = np.zeros(len(embeddings), np.int64)
        for dim in np.unique(dims):
            slab_ids[dims == dim] = (
                self._rotated(_normalize_vectors(embeddings.filter(dims == dim)))[:, 0]
                // width
            )
        return pa.array(slab_ids)

    def _pairs(
        self, unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple]:
        """Yield matching index pairs (i, j) with i in `left`, j in `right` and i < j, one subtile at a time."""
        rotated = self._rotated(unit_vectors)
        boundaries = np.linspace(
            0, unit_vectors.shape[1], _NUM_PRUNING_STAGES + 1
        ).astype(int)
        stages = [
            (rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1))
            for start, end in pairwise(boundaries)
        ]
        chunks = (
            [side[i : i + _SUBTILE_SIZE] for i in range(0, len(side), _SUBTILE_SIZE)]
            for side in (left, right)
        )
        for rows, columns in product(*chunks):
            if rows[0] >= columns[-1]:
                continue
            partial_dots = np.where(rows[:, None] < columns, 0.0, -np.inf)
            for coordinates, residual_norms in stages:
                partial_dots += coordinates[rows] @ coordinates[columns].T
                is_candidate = (
                    partial_dots
                    + np.outer(residual_norms[rows], residual_norms[columns])
                    >= self.threshold - _ROUNDING_TOLERANCE
                )
                row_mask = is_candidate.any(axis=1)
                column_mask = is_candidate.any(axis=0)
                rows = rows[row_mask]
                columns = columns[column_mask]
                partial_dots = partial_dots[row_mask][:, column_mask]
                if not len(rows):
                    break
            else:
                matches = np.nonzero(
                    (unit_vectors[rows] @ unit_vectors[columns].T >= self.threshold)
                    & (rows[:, None] < columns)
                )
                yield rows[matches[0]], columns[matches[1]]

    def tile(self, table: pa.Table) -> pa.Table:
        """Return each matched vector's component root within the tile and its match count, including duplicates."""
        (batch,) = (
            table.sort_by([("side", "ascending"), ("node", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        nodes, copies, sides = (
            batch[name].to_numpy() for name in ("node", "copies", "side")
        )
        roots = np.arange(len(nodes))
        match_counts = np.zeros(len(nodes), np.int64)
        for left, right in self._pairs(
            _normalize_vectors(batch["embedding"]), roots[sides <= 0], roots[sides >= 0]
        ):
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
            roots = union_find(roots, left, right)
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": match_counts}
        ).filter(match_counts > 0)


def _assign_tiles(
    vectors: DataFrame, block_vectors: int, workspace: Workspace
) -> DataFrame:
    """Hash-partition each slab into blocks, and replicate each vector to one tile per block of its own or adjacent slabs.

    `side` is -1 or 1 for the two blocks of a tile, and 0 when a block is compared with itself.
    """
    slabs = workspace.table(vectors.groupBy("slab").agg(F.count("*").alias("size")))
    num_blocks = F.ceil(F.col("size") / block_vectors)
    neighbor_window = (
        Window.partitionBy("slab.label", "slab.dimensions")
        .orderBy("slab.number")
        .rangeBetween(-1, 1)
    )
    slabs = slabs.withColumn(
        "nearby",
        F.collect_list(F.struct("slab.number", num_blocks.alias("blocks"))).over(
            neighbor_window
        ),
    )

    own_block = F.struct(
        "slab.number", F.pmod(F.xxhash64("node"), num_blocks).alias("block")
    )
    other_block = F.struct("number", "block")
    tile_key = F.struct(
        "slab.label",
        "slab.dimensions",
        F.least(own_block, other_block),
        F.greatest(own_block, other_block),
    )
    side = (
        F.when(own_block < other_block, -1)
        .when(own_block > other_block, 1)
        .otherwise(0)
    )
    return (
        salted_join(vectors, slabs, "slab", "node")
        .select("*", F.inline("nearby"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            tile_key.alias("tile"), side.alias("side"), "node", "copies", "embedding"
        )
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, block_vectors: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Cluster rows (vec_id, embedding, label) that share a label and have cosine similarity of at least `threshold`.

    Returns one row per vector with `vec_id`, `n_links` (the number of direct matches), `component_id` (the
    minimum ID in its cluster) and `kept` (whether it has that ID). The search is exact, so no match is
    missed. Identical vectors are deduplicated before comparison.

    Vectors match nothing if they are null, empty or zero, contain a null or non-finite value, or have a null
    label. Vectors of different dimensions never match. Rows with a null ID are dropped, duplicate IDs count
    once, other columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    deduplicated = deduplicate_by_id(
        vectors.select("vec_id", "label", "embedding"), "vec_id", ["label", "embedding"]
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    ).eqNullSafe(True)
    valid_vectors = deduplicated.filter(is_valid).select(
        "vec_id", F.struct("label", "embedding").alias("vector")
    )

    with Workspace(vectors.sparkSession) as workspace:
        distinct_vectors = valid_vectors.groupBy("vector").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
        distinct_vectors = workspace.table(distinct_vectors)
        flattened = distinct_vectors.select("node", "copies", "vector.*")
        comparator = _TileComparator(threshold, _compute_principal_axes(flattened))

        slab_id = F.arrow_udf(
            lambda embeddings: comparator.slabs(embeddings), "bigint"
        )("embedding").alias("number")
        slab_key = F.struct("label", F.size("embedding").alias("dimensions"), slab_id)
        tiles = _assign_tiles(
            workspace.table(flattened.withColumn("slab", slab_key)),
            block_vectors,
            workspace,
        ).groupBy("tile")
        edges = tiles.applyInArrow(
            lambda table: comparator.tile(table),
            "node bigint, root bigint, links bigint",
        )
        edges = workspace.table(edges)

        match_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(edges, workspace)
        vector_stats = workspace.table(
            distinct_vectors.join(match_counts, "node", "left").join(
                components, "node", "left"
            )
        )
        clustered = salted_join(
            valid_vectors, vector_stats, "vector", "vec_id", size="copies"
        ).select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
        all_vectors = clustered.union(
            deduplicated.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
        )
        return workspace.result(
            all_vectors.withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )
