"""Tests for near-duplicate detection on texts and vectors, and the connected components step they share."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plyworks.llm.chosen_path import ChosenPathJoin, near_duplicates
from plyworks.llm.components import EDGE_SCHEMA, connected_components
from plyworks.llm.embedding_tiles import find_near_duplicate_vectors
from plyworks.operators import joins
from plyworks.sources.scratch import Workspace
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import make_edge_case_documents, documents, edited, generate_text

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.fixture(autouse=True)
def small_groups_count_as_hot(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100, 130), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        *((leaf, 5) for leaf in range(5, 60)),
    ]
    rng.shuffle(edges)
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark) as workspace:
        components_df = connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA), workspace, links_per_task=40
        )
        assert_same_rows(
            components_df,
            [(node, root) for node, root in roots.items() if node != root],
        )


def test_near_duplicates_handles_exact_duplicates_clusters_chains_and_edge_cases(spark):
    df, texts = make_edge_case_documents(
        spark, "n_shingles", "component_id", "kept", "label"
    )
    words = [f"w{i}" for i in range(400)]
    template = generate_text(10, 150)
    extra_texts = [
        *[generate_text(11, 60), generate_text(11, 60).upper().replace(" ", "\n")] * 20,
        *(edited(generate_text(12, 200), seed, 1 + seed % 4) for seed in range(60)),
        *(
            f"{template} {generate_text(seed // 2, 40)} end{seed}"
            for seed in range(100, 160)
        ),
        *(
            " ".join(words[start : start + 94]) for start in (0, 10, 20, 30, 41)
        ),  # Adjacent Jaccard is exactly 0.8; last pair is lower
    ]
    extra_texts = dict(enumerate(extra_texts, 1000))
    df = df.unionByName(documents(spark, extra_texts), allowMissingColumns=True)
    expected = brute_force.near_duplicates(texts | extra_texts, 5, 0.8)
    assert [component for _, _, component, _ in expected[-5:]] == [
        1160,
        1160,
        1160,
        1160,
        1164,
    ]
    assert_same_rows(
        near_duplicates(df, ChosenPathJoin(leaf_size=4, passes=3)), expected
    )


def test_pairs_at_threshold_meet_target_recall_at_max_depth():
    config = ChosenPathJoin(shingle_words=1, recall=0.9)
    num_pairs = 500
    texts = [
        " ".join(f"{pair}w{offset + i}" for i in range(90))
        for pair in range(num_pairs)
        for offset in (0, 10)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    nodes = config.enter(batch)[-1]
    sketches = config.sketch(batch)[-1]
    doc_ids = np.repeat(np.arange(len(texts)), config.trees)
    members = pa.record_batch(
        {"node": nodes.flatten(), "doc_id": doc_ids, "sketch": sketches.take(doc_ids)}
    )
    for completed_passes in range(1, config.passes):
        members = pa.record_batch(
            config.branch(members, completed_passes), names=members.schema.names
        )
    members_pdf = members.to_pandas()
    assert (
        members_pdf[members_pdf.duplicated("node")].doc_id // 2
    ).nunique() >= 0.86 * num_pairs


def test_near_duplicate_vectors_across_tiles_with_duplicates_and_edge_cases(spark):
    rng, rows = np.random.default_rng(0), []
    for label, dim in ((0, 12), (1, 12), (1, 3), (2, 1)):
        vectors = rng.normal(size=(800 if label == 0 else 40, dim)) * 0.8 ** np.arange(
            dim
        )
        rows += [(vector, label) for vector in vectors.tolist()]
    valid_vector = rows[0][0]
    rows += [(valid_vector, 0)] * 40 + [
        ([3 * value for value in valid_vector], 0),
        (valid_vector, 1),
        (valid_vector, None),
        (valid_vector, None),
    ]
    rows += [
        (invalid_vector, 0)
        for invalid_vector in (
            None,
            [],
            [0.0] * 12,
            [None, *valid_vector[1:]],
            [math.nan] * 12,
            [math.inf] * 12,
        )
    ] * 2
    rows = [(vec_id, *row) for vec_id, row in enumerate(rows, -5)]

    df = spark.createDataFrame(
        [*rows, rows[0], (None, valid_vector, 0)], VECTORS_SCHEMA
    )
    df = df.withColumns(
        {name: F.lit("extra") for name in ("n_links", "kept", "vector", "node")}
    )
    expected = brute_force.near_duplicate_vectors(rows, 0.93)
    assert sum(n_links > 0 for _, n_links, _, _ in expected) > 300
    assert_same_rows(find_near_duplicate_vectors(df, 0.93, block_vectors=50), expected)


def test_empty_tables(spark):
    assert near_duplicates(documents(spark, {})).collect() == []
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )


def test_rejects_out_of_range_settings():
    for invalid_kwargs in (
        {"threshold": 0},
        {"threshold": 1.1},
        {"recall": 1},
        {"shingle_words": 0},
    ):
        with pytest.raises(ValueError):
            ChosenPathJoin(**invalid_kwargs)
    assert ChosenPathJoin(threshold=1).trees == 1
