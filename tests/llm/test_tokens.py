"""Tests for tokenization, sequence packing and the token store."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from plyworks.llm.byte_pairs import BytePairCodec, decode_ids, encode_texts
from plyworks.llm.packing import assemble_sequences, pack_chunks, tokenize_and_chunk
from plyworks.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from plyworks.llm.token_store import TokenShard, read_token_store, write_token_store
from plyworks.llm.tokenizing import TOKEN_ID_DTYPE, DocumentEncoder
from plyworks.llm.vocabularies import resolve_tokenizer_path
from plyworks.session import setting
from tests.compare import assert_same_rows
from tests.llm.brute_force import pack_token_ids
from tests.llm.made_up import make_edge_case_documents, documents, generate_text


def load_encoder(filename, end_id=0):
    return DocumentEncoder.from_file(
        resolve_tokenizer_path(filename),
        end_id,
        by_word=filename == WORD_TOKENIZER_FILE,
    )


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_edge_case_documents_round_trip_through_codec(spark, codec, byte_tokenizer):
    df, _ = make_edge_case_documents(spark, "ids", "N_TOKENS")
    expected = [
        (
            row.doc_id,
            pack_token_ids(encode_text(byte_tokenizer, row.text)),
            row.text or "",
        )
        for row in df.collect()
    ]
    decoded_df = decode_ids(encode_texts(df, codec), codec)
    assert_same_rows(
        decoded_df.filter("n_tokens * 4 = length(ids)").select("doc_id", "ids", "text"),
        expected,
    )


def test_handles_invalid_utf8_and_null_ids(spark, codec):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert decode_ids(encode_texts(invalid_utf8_df, codec), codec).first().text == "a�b"
    assert decode_ids(spark.sql("SELECT binary(NULL) AS ids"), codec).first().text == ""


def test_rejects_incompatible_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    with pytest.raises(ValueError, match="white space"):
        DocumentEncoder.from_file(
            resolve_tokenizer_path(BYTE_TOKENIZER_FILE), 0, by_word=True
        )


def test_edge_case_documents_can_be_reconstructed_from_packed_sequences(
    spark, word_tokenizer
):
    df, texts = make_edge_case_documents(spark, "ids", "piece", "length", "offset")
    packed_df = pack_chunks(
        tokenize_and_chunk(df, load_encoder(WORD_TOKENIZER_FILE), 100),
        100,
        group_pieces=200,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }

    reconstructed = {doc_id: [] for doc_id in texts}
    for chunk in packed_df.sort("piece").collect():
        assert chunk.start == len(reconstructed[chunk.doc_id]) == 100 * chunk.piece
        reconstructed[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert reconstructed == {
        doc_id: [*encode_text(word_tokenizer, text), 0]
        for doc_id, text in texts.items()
    }
    assert max(map(len, sequences.values())) == 100
    assert sum(map(len, sequences.values())) == sum(map(len, reconstructed.values()))


@pytest.mark.parametrize("end_id, id_type", [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_documents_are_stored_in_doc_id_order(
    spark, byte_tokenizer, tmp_path, end_id, id_type
):
    (df, texts), store_dir = (
        make_edge_case_documents(spark, "ids", "n_tokens"),
        tmp_path / "a store",
    )
    write_token_store(df, str(store_dir), load_encoder(BYTE_TOKENIZER_FILE, end_id))
    ids_with_eos = {
        doc_id: [*encode_text(byte_tokenizer, texts[doc_id]), end_id]
        for doc_id in sorted(texts)
    }
    shard_paths = sorted(store_dir.glob("*.ids"))
    assert np.concatenate(
        [np.fromfile(path, id_type) for path in shard_paths]
    ).tolist() == sum(ids_with_eos.values(), [])
    (doc_id,), _, ids = TokenShard(str(store_dir), shard_paths[0].stem).read(1, 2)
    assert (doc_id, ids.tolist()) == list(ids_with_eos.items())[1]

    (store_dir / "part-000000-lost-attempt.ids").write_bytes(b"half a file")
    offsets = accumulate(map(len, ids_with_eos.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), pack_token_ids(ids))
        for (doc_id, ids), offset in zip(ids_with_eos.items(), offsets)
    ]
    assert_same_rows(read_token_store(spark, str(store_dir)), expected)


def test_large_partition_is_split_into_multiple_shards(spark, byte_tokenizer, tmp_path):
    texts = {doc_id: generate_text(doc_id, 20) for doc_id in range(60)}
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "500"):
        with setting(spark, "spark.sql.shuffle.partitions", "1"):
            write_token_store(
                documents(spark, texts),
                str(tmp_path),
                load_encoder(BYTE_TOKENIZER_FILE),
                shard_tokens=500,
            )
    *full_shards, _ = (
        spark.read.parquet(f"{tmp_path}/manifest").sort("first_doc_id").collect()
    )
    assert len(full_shards) > 2 and all(
        500 <= shard.tokens < 1000 for shard in full_shards
    )

    ids_with_eos = {
        doc_id: [*encode_text(byte_tokenizer, text), 0]
        for doc_id, text in texts.items()
    }
    offsets = accumulate(map(len, ids_with_eos.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), pack_token_ids(ids))
        for (doc_id, ids), offset in zip(ids_with_eos.items(), offsets)
    ]
    assert_same_rows(read_token_store(spark, str(tmp_path)), expected)


def test_long_documents_are_read_in_separate_batches(spark, tmp_path):
    texts = dict(
        enumerate(
            [
                "a",
                "b",
                generate_text(0, 500),
                generate_text(1, 500),
                generate_text(2, 500),
                "c",
            ]
        )
    )
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        write_token_store(
            documents(spark, texts), str(tmp_path), load_encoder(BYTE_TOKENIZER_FILE)
        )
    (shard_path,) = tmp_path.glob("*.ids")
    assert list(TokenShard(str(tmp_path), shard_path.stem).stretches(tokens=100)) == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


def test_empty_tables(spark, codec, tmp_path):
    empty_df = documents(spark, {})
    encoder = load_encoder(WORD_TOKENIZER_FILE)
    assert decode_ids(encode_texts(empty_df, codec), codec).collect() == []
    assert pack_chunks(tokenize_and_chunk(empty_df, encoder)).collect() == []
    write_token_store(empty_df, str(tmp_path), encoder)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(empty_df, str(tmp_path), encoder)
