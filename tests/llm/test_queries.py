"""End-to-end tests that check each query against a brute-force reference or ground-truth labels."""

import math
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate, compress
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from plyworks.llm import queries
from plyworks.llm.license_notices import LICENSE_PHRASES
from tests.compare import assert_same_rows, to_tuples
from tests.llm import brute_force
from tests.llm.brute_force import pack_token_ids


def digest(data):
    return sha256(data).hexdigest()


@pytest.fixture(scope="module")
def word_ids(texts, word_tokenizer):
    encodings = word_tokenizer.encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def test_near_duplicate_documents(spark, corpus_dir, texts):
    assert_same_rows(
        queries.near_duplicate_documents(spark, corpus_dir),
        brute_force.near_duplicates(texts, 3, 0.85),
    )


def test_near_duplicate_embeddings(spark, corpus_dir):
    vectors = to_tuples(
        pq.read_table(
            f"{corpus_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
        )
    )
    expected = brute_force.near_duplicate_vectors(vectors, 0.93)
    assert_same_rows(queries.near_duplicate_embeddings(spark, corpus_dir), expected)


def test_document_languages(spark, corpus_dir, corpus):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_languages(spark, corpus_dir).collect()
    }
    assert len(rows_by_id) == len(corpus)
    is_correct = []
    for document in corpus:
        row = rows_by_id[document["doc_id"]]
        assert (
            row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred != "und") == any(map(str.isalpha, document["text"] or ""))
        if row.held_out and document["lang"] and row.lang_pred != "und":
            is_correct.append(row.lang_pred == document["lang"])
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_packed_sequences(spark, corpus_dir, word_ids):
    rows = to_tuples(queries.packed_sequences(spark, corpus_dir))
    expected = []
    for doc_id, ids in word_ids.items():
        for chunk_index, start in enumerate(range(0, len(ids) + 1, 2048)):
            chunk = [*ids, 0][start : start + 2048]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), crc32(pack_token_ids(chunk)))
            )
    assert_same_rows([row[:5] for row in rows], expected)

    sequences = defaultdict(list)
    for _, _, _, length, _, sequence_id, offset in rows:
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= 2048
    assert len(sequences) <= math.ceil(1.01 * sum(row[3] for row in rows) / 2048)


def test_repeated_word_windows(spark, corpus_dir, texts):
    words = {
        doc_id: tuple(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(mask),
            int(mask.sum()),
            digest(" ".join(compress(words[doc_id], ~mask)).encode()),
        )
        for doc_id, mask in brute_force.repeated_window_masks(words, 35).items()
    ]
    assert_same_rows(queries.repeated_word_windows(spark, corpus_dir), expected)


def test_repeated_byte_windows(spark, corpus_dir, texts):
    doc_bytes = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(mask),
            int(mask.sum()),
            len(brute_force.mask_to_spans(mask)),
            digest(bytes(compress(doc_bytes[doc_id], ~mask))),
        )
        for doc_id, mask in brute_force.repeated_window_masks(doc_bytes, 200).items()
    ]
    assert_same_rows(queries.repeated_byte_windows(spark, corpus_dir), expected)


def test_stored_token_ids(spark, corpus_dir, word_ids):
    ids_with_eos = {doc_id: [*word_ids[doc_id], 1] for doc_id in sorted(word_ids)}
    offsets = accumulate(map(len, ids_with_eos.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), crc32(pack_token_ids(ids)))
        for (doc_id, ids), offset in zip(ids_with_eos.items(), offsets)
    ]
    assert_same_rows(queries.stored_token_ids(spark, corpus_dir), expected)


def test_document_quality(spark, corpus_dir, texts):
    rows = queries.document_quality(spark, corpus_dir).collect()
    expected = [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept for row in rows if row.base_failed)

    labels = dict(
        to_tuples(
            pq.read_table(f"{corpus_dir}/labels.parquet", columns=["doc_id", "quality"])
        )
    )
    labeled_rows = [
        row
        for row in rows
        if not row.base_failed and labels.get(row.doc_id) is not None
    ]
    is_correct = [row.kept == labels[row.doc_id] for row in labeled_rows]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_byte_pair_round_trip(spark, corpus_dir, texts, byte_tokenizer):
    encodings = byte_tokenizer.encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    decoded = byte_tokenizer.decode_batch(
        [encoding.ids for encoding in encodings], skip_special_tokens=False
    )
    expected = [
        (
            doc_id,
            len(encoding),
            digest(pack_token_ids(encoding.ids)),
            digest(text.encode()),
        )
        for doc_id, encoding, text in zip(texts, encodings, decoded)
    ]
    assert_same_rows(queries.byte_pair_round_trip(spark, corpus_dir), expected)


def test_document_licenses(spark, corpus_dir, texts):
    rows = queries.document_licenses(spark, corpus_dir).collect()
    expected = []
    for doc_id, text in texts.items():
        n_words, mentions = brute_force.license_mentions(text, LICENSE_PHRASES)
        offsets = [offset for offset, _ in mentions]
        labels = ",".join(sorted({label for _, label in mentions}))
        expected.append(
            (
                doc_id,
                n_words,
                len(offsets),
                min(offsets, default=None),
                max(offsets, default=None),
                labels,
            )
        )
    assert_same_rows([row[:6] for row in rows], expected)

    extra_notices = {
        "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "All rights reserved": "all-rights-reserved",
    }
    for row in rows:
        labels = {
            *row.base_labels.split(","),
            *(
                label
                for notice, label in extra_notices.items()
                if notice in texts[row.doc_id]
            ),
        }
        assert labels - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert not row.labels or any(
            word in texts[row.doc_id].lower() for word in ("license", "rights", "cc by")
        )
