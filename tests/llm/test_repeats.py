"""Tests for word-level and byte-level removal of repeated passages."""

import random
from itertools import compress

import pytest

from plyworks.llm.block_anchors import remove_repeated_words
from plyworks.llm.suffix_sort import remove_repeated_bytes
from plyworks.operators import joins
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import make_edge_case_documents, documents, generate_text


@pytest.fixture
def repetitive(spark, monkeypatch):
    """Build a corpus of edge cases, random texts over a two-word vocabulary, and one passage in many contexts."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    df, texts = make_edge_case_documents(
        spark, "spans", "kept", "n_words", "n_bytes", "hits", "starts", "run"
    )
    rng = random.Random(0)
    passage = generate_text(20, 15).split()
    extra_texts = [
        " ".join(rng.choices(["x", "y"], k=rng.randint(0, 60))) for _ in range(40)
    ]
    extra_texts += [
        " ".join(
            [
                generate_text(seed, seed % 9),
                *passage[seed % 3 :],
                generate_text(-seed - 500, 7),
            ]
        )
        for seed in range(100, 200)
    ]
    extra_texts = dict(enumerate(extra_texts, 1000))
    return (
        df.unionByName(documents(spark, extra_texts), allowMissingColumns=True),
        texts | extra_texts,
    )


@pytest.mark.parametrize("window", [1, 10])
def test_removes_repeated_words(repetitive, window):
    df, texts = repetitive
    words = {
        doc_id: tuple(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    masks = brute_force.repeated_window_masks(words, window)
    rows = remove_repeated_words(df, window, bucket_runs=3).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        mask = masks[row.doc_id]
        assert (row.n_words, row.spans) == (len(mask), brute_force.mask_to_spans(mask))
        assert brute_force.split_words(row.text) == list(
            compress(words[row.doc_id], ~mask)
        )
        assert row.spans or row.text == (texts[row.doc_id] or "")
        assert row["odd.name"] == (None if 1000 <= row.doc_id < 2000 else "extra")


def test_removes_passage_that_is_frequent_in_one_partition_and_rare_in_others(spark):
    passage = generate_text(30, 12)
    dense_texts = {
        doc_id: f"{generate_text(doc_id + 700, doc_id % 7)} a{doc_id} {passage} z{doc_id}"
        for doc_id in range(40)
    }
    sparse_texts = {
        doc_id: f"{generate_text(doc_id + 700, doc_id % 7)} a{doc_id} {passage} z{doc_id}"
        for doc_id in range(40, 47)
    }
    cleaned_df = remove_repeated_words(
        documents(spark, dense_texts, 1).union(documents(spark, sparse_texts, 2)),
        window=12,
    )
    expected = {
        doc_id: text.replace(f"{passage} ", "")
        for doc_id, text in (dense_texts | sparse_texts).items()
    }
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected.items())


@pytest.mark.parametrize("length", [1, 21])
def test_removes_repeated_bytes(repetitive, length):
    df, texts = repetitive
    doc_bytes = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    masks = brute_force.repeated_window_masks(doc_bytes, length)
    rows = remove_repeated_bytes(df, length, bucket_runs=3).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        mask = masks[row.doc_id]
        assert (row.n_bytes, row.spans) == (len(mask), brute_force.mask_to_spans(mask))
        assert row.kept == bytes(compress(doc_bytes[row.doc_id], ~mask))


def test_spans_respect_document_and_character_boundaries(spark):
    # In UTF-8, é and ĩ share their last byte, and ä and ö share their first byte.
    texts = {1: "1é-same-ä2", 2: "3ĩ-same-ö4", 3: "abcd", 4: "efgh", 5: "abcdefgh"}
    cleaned_df = remove_repeated_bytes(
        documents(spark, texts, 1).sort("doc_id"), 8, whole_characters=True
    )
    assert_same_rows(
        cleaned_df.selectExpr("doc_id", "string(kept)"),
        (texts | {1: "12", 2: "34"}).items(),
    )


def test_empty_tables(spark):
    assert remove_repeated_words(documents(spark, {})).collect() == []
    assert remove_repeated_bytes(documents(spark, {})).collect() == []
