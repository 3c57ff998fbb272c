"""Queries that run the operators with production settings on a directory of tables. Each takes `(spark, data_dir)`.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding, label). When an operator outputs text or token ids, the query returns
their digests instead, which keeps results small and easy to compare across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.llm.block_anchors import remove_repeated_words
from plyworks.llm.byte_pairs import BytePairCodec, encode_texts
from plyworks.llm.chosen_path import ChosenPathJoin, near_duplicates
from plyworks.llm.embedding_tiles import find_near_duplicate_vectors
from plyworks.llm.language import identify_languages, train_language_model
from plyworks.llm.licenses import scan_licenses
from plyworks.llm.packing import pack_chunks, tokenize_and_chunk
from plyworks.llm.quality import assess_quality, train_quality_model
from plyworks.llm.suffix_sort import remove_repeated_bytes
from plyworks.llm.token_store import read_token_store, write_token_store
from plyworks.llm.tokenizing import DocumentEncoder
from plyworks.llm.vocabularies import load_tiktoken_vocab, resolve_tokenizer_path
from plyworks.sources.scratch import new_folder

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85.

    Columns: doc_id, n_shingles, component_id, kept.
    """
    return near_duplicates(
        _read_texts(spark, data_dir), ChosenPathJoin(threshold=0.85, shingle_words=3)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that have the same label and a cosine similarity of at least 0.93.

    Columns: vec_id, n_links, component_id, kept.
    """
    return find_near_duplicate_vectors(
        _table(spark, data_dir, "embeddings"), threshold=0.93
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training.

    Columns: doc_id, held_out, lang_pred, score.
    """
    docs_df = _table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(
        docs_df.filter(~is_held_out),
        load_tiktoken_vocab(resolve_tokenizer_path(MULTILINGUAL_VOCAB_FILE)),
    )
    predictions_df = identify_languages(docs_df.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document chunks to sequences of at most 2,048 tokens, using end-of-document token id 0.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    encoder = DocumentEncoder.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=0, by_word=True
    )
    chunks_df = tokenize_and_chunk(_read_texts(spark, data_dir), encoder)
    return pack_chunks(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word sequences that occur more than once, and summarize each document's remaining text.

    Columns: doc_id, n_words, n_removed, kept_sha256.
    """
    cleaned_df = remove_repeated_words(_read_texts(spark, data_dir), window=35)
    num_removed = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned_df.select(
        "doc_id", "n_words", num_removed.alias("n_removed"), digest
    )


def repeated_byte_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and summarize each document's remaining bytes.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    return remove_repeated_bytes(_read_texts(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to a new binary token store, using end-of-document token id 1, and read them back.

    Columns: doc_id, start, n_tokens, ids_crc32.
    """
    encoder = DocumentEncoder.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=1, by_word=True
    )
    path = new_folder(spark, "tokens")
    write_token_store(_read_texts(spark, data_dir), path, encoder)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes both the rules and a model trained on `labels`.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    quality_probability.
    """
    docs_df = _read_texts(spark, data_dir)
    return assess_quality(
        docs_df, train_quality_model(docs_df, _table(spark, data_dir, "labels"))
    ).drop("text")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to byte-level BPE token ids and decode it back.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    codec = BytePairCodec(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    decoded_df = encode_texts(_read_texts(spark, data_dir), codec, round_trip=True)
    digests = [
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return decoded_df.select("doc_id", "n_tokens", *digests)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license name mentions (the baseline) and all licenses found by mention or notice.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.
    """
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.col("n_words").cast("bigint"),
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.place").cast("bigint").alias("first_word"),
        F.array_max("mentions.place").cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
