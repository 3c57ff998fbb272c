"""Near-duplicate document detection with a Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples MinHash tokens and partitions its documents into one child per token value. Similar
documents are likely to share a child, while dissimilar ones separate quickly. Small nodes are compared
all-pairs, first by sketch and then on the full shingle sets. Independent trees raise recall to a target.

Duplicate clusters have linear cost. Identical sets are deduplicated before they enter the trees. Large
near-duplicate clusters are first linked to a pivot, and documents already known to be connected are not
compared again. Only clusters whose similarity is just below the threshold are slow to split; their
remaining members are compared in tiles.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import splitmix64, concat_ranges, run_offsets, union_find
from plyworks.llm.components import EDGE_SCHEMA, connected_components
from plyworks.llm.frames import (
    map_groups,
    map_text_batches,
    deduplicate_by_id,
    salted_join,
)
from plyworks.llm.shingles import ShingleSets
from plyworks.llm.texts import Texts
from plyworks.operators.joins import LookupJoin
from plyworks.sources.scratch import Workspace

MINHASH_SIZE = 128  # MinHash tokens per sketch, truncated to one byte each
PARITY_WORDS = 32  # 64-bit parity words stored after the tokens
LEVELS_PER_PASS = 3
SUBTREES = 2  # independent subtrees per node still large after the first pass, so fewer trees are needed

_ENTRIES_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, nodes array<bigint>"
_MEMBERS_SCHEMA = (
    "node bigint, doc_id bigint, label bigint, n_shingles bigint, sketch binary"
)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return Texts(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def _unpack_sketches(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    sketches = Texts.of(batch["sketch"]).data.reshape(len(batch), -1)
    return sketches[:, :MINHASH_SIZE], sketches[:, MINHASH_SIZE:].view(np.uint64)


@dataclass(frozen=True)
class ChosenPathJoin:
    """Configuration and executor-side batch functions for the similarity join.

    `recall` is the worst-case probability of finding a pair: one exactly at `threshold` that stays in a large
    node down to the deepest level. Recall is much higher for all other pairs. A node becomes a leaf once at
    most `leaf_size` of its members are outside its largest known component. Nodes that are still too large
    after `passes` passes are also compared all-pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 128
    passes: int = 6
    seed: int = 0

    def __post_init__(self):
        counts = self.shingle_words, self.leaf_size, self.passes
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and min(counts) > 0):
            raise ValueError(f"settings out of range: {self}")

    @property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall.

        A pair at the threshold follows a branching process with one expected child, and must survive to the
        last level of at least one tree.
        """
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        survival_prob = 1.0
        for _ in range((self.passes - 1) * LEVELS_PER_PASS):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        miss_prob = (
            1 - (1 - (1 - survival_prob) ** SUBTREES) * self.threshold**LEVELS_PER_PASS
        )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @property
    def least_agreement(self) -> int:
        """Minimum number of tokens two sketches must share. Uses 0.1% of the false negative budget set by `recall`."""
        p = self.threshold
        pmf = (
            math.comb(MINHASH_SIZE, n) * p**n * (1 - p) ** (MINHASH_SIZE - n)
            for n in range(MINHASH_SIZE + 1)
        )
        return next(
            n for n, cdf in enumerate(accumulate(pmf)) if cdf > (1 - self.recall) / 1000
        )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def enter(self, batch: pa.RecordBatch) -> list:
        """Route each document through the first levels of every tree, sampling one token per node."""
        shingle_sets = ShingleSets.of(Texts.of(batch["text"]), self.shingle_words)
        num_trees = self.trees
        nodes = splitmix64(np.arange(num_trees))
        for tokens in np.hsplit(
            shingle_sets.minwise_tokens(num_trees * LEVELS_PER_PASS, self.seed),
            LEVELS_PER_PASS,
        ):
            nodes = splitmix64(nodes + tokens)
        nodes = pa.FixedSizeListArray.from_arrays(
            nodes.view(np.int64).ravel(), num_trees
        )
        return [
            batch["doc_id"],
            shingle_sets.sizes,
            _to_binary_array(shingle_sets.digests()),
            nodes,
        ]

    def sketch(self, batch: pa.RecordBatch) -> list:
        """Compute MinHash and parity sketches. Only the few documents sharing a node after `enter` need them."""
        shingle_sets = ShingleSets.of(Texts.of(batch["text"]), self.shingle_words)
        parts = shingle_sets.minwise_tokens(MINHASH_SIZE, ~self.seed).astype(
            np.uint8
        ), shingle_sets.parities(PARITY_WORDS).view(np.uint8)
        return [batch["doc_id"], shingle_sets.sizes, _to_binary_array(np.hstack(parts))]

    def branch(self, batch: pa.RecordBatch, passes_done: int) -> list:
        """Route members down `LEVELS_PER_PASS` more levels. Each node samples 1 / threshold tokens on average."""
        tokens, _ = _unpack_sketches(batch)
        num_subtrees = SUBTREES if passes_done == 1 else 1
        rows, subtree_ids = np.divmod(
            np.arange(len(batch) * num_subtrees), num_subtrees
        )
        nodes = splitmix64(
            splitmix64(batch["node"].to_numpy()[rows]) + subtree_ids.view(np.uint64)
        )
        for _ in range(LEVELS_PER_PASS):
            fanout = (1 / self.threshold + nodes / 2.0**64).astype(np.int64)
            rows = np.repeat(rows, fanout)
            branch_hashes = splitmix64(
                np.repeat(nodes, fanout) + concat_ranges(0, fanout).view(np.uint64)
            )
            nodes = splitmix64(
                branch_hashes + tokens[rows, branch_hashes % MINHASH_SIZE]
            )
        return [nodes.view(np.int64), *batch.take(rows).columns[1:]]

    def screen(self, batch: pa.RecordBatch) -> list:
        """Compare all pairs in each tile by sketch and return candidate groups, keyed by `case`, for verification.

        The key is derived from the group's minimum document ID, so finding the same group in other trees
        adds no verification work.
        """
        batch = batch.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
        tiles, doc_ids, labels, sizes = (
            batch[name].to_numpy() for name in ("tile", "doc_id", "label", "n_shingles")
        )
        (tokens, parities), offsets = _unpack_sketches(batch), run_offsets(tiles)
        rows = np.arange(len(doc_ids))
        min_matches = self.least_agreement
        max_diff_ratio = (1 - self.fraction) / (
            1 + self.fraction
        )  # symmetric difference over the sum of both set sizes

        roots = rows
        pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - rows - 1
        for chunk in np.array_split(rows, pair_counts.sum() // 20_000 + 1):
            left = np.repeat(chunk, pair_counts[chunk])
            right = concat_ranges(chunk + 1, pair_counts[chunk])
            max_diff = (
                (sizes[left] + sizes[right])
                * max_diff_ratio.numerator
                // max_diff_ratio.denominator
            )
            pairs = np.flatnonzero(
                (labels[left] != labels[right])
                & (abs(sizes[left] - sizes[right]) <= max_diff)
            )
            pairs = pairs[
                np.count_nonzero(tokens[left[pairs]] == tokens[right[pairs]], axis=1)
                >= min_matches
            ]
            pairs = pairs[
                np.bitwise_count(parities[left[pairs]] ^ parities[right[pairs]]).sum(1)
                <= max_diff[pairs]
            ]
            roots = union_find(roots, left[pairs], right[pairs])

        is_candidate = np.bincount(roots)[roots] > 1
        group_keys = (
            splitmix64(doc_ids[roots]).view(np.int64) ^ batch["blocks"].to_numpy()
        )
        return [group_keys[is_candidate], doc_ids[is_candidate]]

    def confirm(self, batch: pa.RecordBatch) -> list:
        """Verify each candidate group on the full shingle sets and return edges spanning its components."""
        doc_ids = batch["doc_id"].to_numpy()
        shingle_sets = ShingleSets.of(Texts.of(batch["text"]), self.shingle_words)
        group_bounds = pairwise(run_offsets(batch["case"].to_numpy()))
        threshold = self.fraction
        roots = doc_ids[
            np.concatenate(
                [
                    shingle_sets.roots(start, end, threshold)
                    for start, end in group_bounds
                ]
            )
        ]
        return [doc_ids[doc_ids != roots], roots[doc_ids != roots]]


def _block_count(count_column: str, config: ChosenPathJoin) -> Column:
    """Return the block count as a power of two, so a group gets the same blocks in trees where its size varies slightly."""
    return F.pow(
        2, F.greatest(F.ceil(F.log2(F.col(count_column) / config.leaf_size)), F.lit(0))
    ).cast("bigint")


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    config: ChosenPathJoin,
    workspace: Workspace,
) -> DataFrame:
    candidates = workspace.table(candidates.distinct())
    with_texts = LookupJoin(candidates, "doc_id", ["case"], small=False).join(
        candidates, texts
    )
    return map_groups(with_texts, "case", config.confirm, EDGE_SCHEMA, "text")


def _build_pivot_candidates(
    assignments: DataFrame, config: ChosenPathJoin
) -> DataFrame:
    """Group documents that often share a large node with the same pivot into blocks, adding the pivot to each block."""
    doc_pivots = (
        assignments.filter(F.col("size") > config.leaf_size)
        .groupBy("doc_id", "pivot")
        .agg(F.count("*").alias("meetings"), F.max("size").alias("size"))
        .filter(
            F.col("meetings") >= config.trees * config.threshold**LEVELS_PER_PASS / 2
        )
        .groupBy("doc_id")
        .agg(F.min("pivot").alias("pivot"), F.max("size").alias("size"))
    )
    group_key = F.xxhash64(
        "pivot", F.pmod(F.xxhash64("doc_id"), _block_count("size", config))
    )
    return doc_pivots.select(
        group_key.alias("case"), F.explode(F.array("doc_id", "pivot")).alias("doc_id")
    )


def _split_into_leaves(
    members: DataFrame, config: ChosenPathJoin, workspace: Workspace
) -> DataFrame:
    """Split nodes until at most `leaf_size` members are `outside` the `main` label, or the pass limit is reached.

    Nodes with a single label are already connected and are dropped.
    """
    leaves = []
    for passes_done in range(1, config.passes + 1):
        members = workspace.table(members)
        node_stats = workspace.table(
            members.groupBy("node", "label")
            .count()
            .groupBy("node")
            .agg(
                F.sum("count").alias("size"),
                F.max("count").alias("inside"),
                F.max_by("label", "count").alias("main"),
            )
            .withColumn("outside", F.col("size") - F.col("inside"))
            .filter(F.col("outside") > 0)
        )
        with_stats = salted_join(members, node_stats, "node", "doc_id")
        is_leaf = F.col("outside") <= config.leaf_size
        if passes_done == config.passes or not node_stats.filter(~is_leaf).count():
            return reduce(DataFrame.unionByName, leaves, with_stats)
        leaves.append(with_stats.filter(is_leaf))
        branch = partial(config.branch, passes_done=passes_done)
        members = map_text_batches(
            with_stats.filter(~is_leaf).select(members.columns),
            branch,
            _MEMBERS_SCHEMA,
            "sketch",
        )


def _tile_leaves(leaves: DataFrame, config: ChosenPathJoin) -> DataFrame:
    """Hash-partition each leaf into blocks and pair the blocks into tiles.

    Blocks of the main label have negative IDs and are never paired with each other.
    """
    main_blocks = _block_count("inside", config)
    other_blocks = _block_count("outside", config)
    doc_hash = F.xxhash64("doc_id")
    is_main = F.col("label") == F.col("main")
    own_block = F.when(is_main, -1 - F.pmod(doc_hash, main_blocks)).otherwise(
        F.pmod(doc_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.when(is_main, 0).otherwise(-main_blocks), other_blocks - 1
    )
    return (
        leaves.withColumns(
            {
                "own": own_block,
                "other": F.explode(F.array_remove(paired_blocks, own_block)),
            }
        )
        .withColumn(
            "blocks", F.xxhash64(F.least("own", "other"), F.greatest("own", "other"))
        )
        .select(
            F.xxhash64("node", "blocks").alias("tile"),
            "blocks",
            "doc_id",
            "label",
            "n_shingles",
            "sketch",
        )
    )


def _find_components(
    distinct_sets: DataFrame,
    docs: DataFrame,
    config: ChosenPathJoin,
    workspace: Workspace,
) -> DataFrame:
    """Return the connected components of the representative documents in `distinct_sets`."""
    paths = distinct_sets.select("doc_id", F.explode("nodes").alias("node"))
    node_stats = paths.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("pivot")
    )
    assignments = workspace.table(
        salted_join(
            paths,
            workspace.table(node_stats.filter(F.col("size") > 1)),
            "node",
            "doc_id",
        )
    )
    texts = workspace.table(
        docs.join(assignments.select("doc_id").distinct(), "doc_id", "left_semi")
    )

    pivot_edges = _verify_candidates(
        _build_pivot_candidates(assignments, config), texts, config, workspace
    )
    pivot_components = connected_components(pivot_edges, workspace)
    sketches = map_text_batches(
        texts, config.sketch, "doc_id bigint, n_shingles bigint, sketch binary"
    )
    members = assignments.join(sketches, "doc_id").join(
        pivot_components.toDF("doc_id", "root"), "doc_id", "left"
    )
    members = members.select(
        "node",
        "doc_id",
        F.coalesce("root", "doc_id").alias("label"),
        "n_shingles",
        "sketch",
    )

    tiles = _tile_leaves(_split_into_leaves(members, config, workspace), config)
    candidates = map_groups(
        tiles, "tile", config.screen, "case bigint, doc_id bigint", "sketch"
    )
    return connected_components(
        pivot_components.union(
            _verify_candidates(candidates, texts, config, workspace)
        ),
        workspace,
    )


def near_duplicates(
    docs: DataFrame, config: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Cluster documents whose word shingle sets are similar, directly or transitively.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the minimum ID in its cluster)
    and `kept` (whether it has that ID). Text is split on ASCII whitespace, and only A to Z are lowercased.
    Every edge has a Jaccard similarity of at least the threshold on the full sets.

    Null texts and texts without words have no shingles and match nothing. Long texts are not truncated.
    Rows with a null ID are dropped, duplicate IDs count once, other columns are ignored, and empty input
    produces an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with Workspace(docs.sparkSession) as workspace:
        entries = workspace.table(map_text_batches(docs, config.enter, _ENTRIES_SCHEMA))
        shared_columns = [F.first(name).alias(name) for name in ("n_shingles", "nodes")]
        distinct_sets = workspace.table(
            entries.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                *shared_columns,
            )
        )
        components = _find_components(distinct_sets, docs, config, workspace).toDF(
            "doc_id", "root"
        )
        digest_roots = workspace.table(
            distinct_sets.join(components, "doc_id", "left")
            .filter(F.isnotnull("root") | (F.col("copies") > 1))
            .select("digest", "copies", F.coalesce("root", "doc_id").alias("root"))
        )

        # Empty sets have no row in `digest_roots`. Key them by ID, since their shared digest would be a hot key.
        join_key = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(
            F.encode(F.bin("doc_id"), "utf-8")
        )
        with_roots = salted_join(
            entries.withColumn("digest", join_key),
            digest_roots,
            "digest",
            "doc_id",
            "left",
            "copies",
        )
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        return workspace.result(
            with_roots.select(
                "doc_id",
                "n_shingles",
                component_id,
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )
