"""Pipeline from raw documents to packed training sequences, built on the `plyworks.llm` operators.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and
`labels` tables. Every stage except the last returns the `documents` columns and drops any others. The two
filters evaluate each row independently. The later stages drop rows with a null id and deduplicate by id.
Every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.llm.chosen_path import ChosenPathJoin, near_duplicates
from plyworks.llm.frames import deduplicate_by_id
from plyworks.llm.language import (
    UNDETERMINED_LANGUAGE,
    identify_languages,
    train_language_model,
)
from plyworks.llm.packing import pack_chunks, tokenize_and_chunk
from plyworks.llm.quality import assess_quality, train_quality_model
from plyworks.llm.queries import MULTILINGUAL_VOCAB_FILE, WORD_TOKENIZER_FILE
from plyworks.llm.suffix_sort import remove_repeated_bytes
from plyworks.llm.tokenizing import DocumentEncoder
from plyworks.llm.vocabularies import load_tiktoken_vocab, resolve_tokenizer_path
from plyworks.session import session_builder
from plyworks.sources.scratch import Workspace

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.65


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive texts, and those rejected by a model trained on the labelled documents."""
    training_docs, labels = (
        spark.read.parquet(f"{sf_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return (
        assess_quality(
            docs.select(OUTPUT_COLUMNS), train_quality_model(training_docs, labels)
        )
        .filter("kept")
        .select(OUTPUT_COLUMNS)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a language in the `documents` table.

    The input `lang` value, null or not, is ignored by the filter and passed through unchanged.
    """
    vocab = load_tiktoken_vocab(resolve_tokenizer_path(MULTILINGUAL_VOCAB_FILE))
    model = train_language_model(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), vocab
    )
    is_known = (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_languages(docs.select(OUTPUT_COLUMNS), model)
        .filter(is_known)
        .select(OUTPUT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words are always kept."""
    docs = deduplicate_by_id(docs.select(OUTPUT_COLUMNS))
    clusters = near_duplicates(docs, ChosenPathJoin(threshold=0.8, shingle_words=5))
    return docs.join(clusters.filter(~F.col("kept")), "doc_id", "left_anti")


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and drop documents left blank as a result.

    Documents without such substrings are unchanged, including null and empty ones.
    """
    flagged = docs.select(*OUTPUT_COLUMNS, F.isnotnull("text").alias("has_text"))
    cleaned = remove_repeated_bytes(flagged, length=200, whole_characters=True)
    text = F.when(F.col("has_text"), F.col("kept").cast("string"))
    was_modified = F.size("spans") > 0
    n_chars = F.when(was_modified, F.length(text)).otherwise(F.col("n_chars"))
    cleaned = cleaned.withColumns({"text": text, "n_chars": n_chars})
    return cleaned.filter(~was_modified | F.col("text").rlike(r"\S")).select(
        OUTPUT_COLUMNS
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its offset in a sequence of at most 2,048 tokens.

    Columns: doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset. A null text yields only the end token.
    """
    encoder = DocumentEncoder.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=0, by_word=True
    )
    return pack_chunks(
        tokenize_and_chunk(docs, encoder).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in cleaning_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.data_dir).write.parquet(
        arguments.output
    )
