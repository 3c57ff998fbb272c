"""Detect license notices by diagonal voting, using only built-in Spark functions.

Each word trigram in a document is hashed and joined to an index of trigram positions in the reference
notices. Each hit votes for a *diagonal*: the document offset at which that notice would start. An exact match
puts all its votes on one diagonal, while each inserted or deleted word shifts later votes to an adjacent one.
Nearby diagonals are merged into candidate spans, and spans with enough votes are verified by edit distance.
"""

import json
import operator
import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plyworks.llm.frames import deduplicate_by_id
from plyworks.llm.license_notices import LICENSE_NOTICES, LICENSE_PHRASES, LicenseNotice
from plyworks.operators.joins import fits_broadcast
from plyworks.operators.rows import filter_without_pushdown
from plyworks.sources.scratch import Workspace

NGRAM_SIZE = 3
MIN_VOTE_FRACTION = 0.25  # Fraction of a notice's trigrams that must match before a candidate is verified
MAX_NOTICE_BYTES = (
    4 << 20
)  # Limit on the total size of all notices, because their index is broadcast

# Words consist of digits, letters and any non-ASCII characters. Only A-Z are lowercased.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_NORMALIZATION_CHARS = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)


def _tokenize(text: str) -> list[str]:
    return [
        word
        for word in text.translate(str.maketrans(*_NORMALIZATION_CHARS)).split(" ")
        if word
    ]


def _words(text: str) -> Column:
    return F.array_remove(
        F.split(F.translate(F.coalesce(text, F.lit("")), *_NORMALIZATION_CHARS), " "),
        "",
    )


def _ngram_hash(position: Column) -> Column:
    return F.xxhash64(
        *(F.get("words", position + offset) for offset in range(NGRAM_SIZE))
    )


def _build_notice_table(
    spark: SparkSession, notices: Sequence[LicenseNotice]
) -> DataFrame:
    """Return one row per notice with its index (`notice`), `label`, normalized `marker` and `words`."""
    notices_json = json.dumps([notice._asdict() for notice in notices])
    if len(notices_json) > MAX_NOTICE_BYTES:
        raise ValueError(f"the notices have more than {MAX_NOTICE_BYTES} bytes")
    parsed = F.from_json(
        F.lit(notices_json),
        "array<struct<label: string, marker: string, text: string>>",
    )
    indexed_df = spark.range(1, numPartitions=1).select(
        F.posexplode(parsed).alias("notice", "given")
    )
    marker = F.array_join(_words("given.marker"), " ").alias("marker")
    return indexed_df.select(
        "notice", "given.label", marker, _words("given.text").alias("words")
    )


def _find_mentions(phrases: Mapping[str, str]) -> Column:
    """Return (place, label) for each phrase occurrence in `words`, skipping texts that lack any of its words."""

    def find_phrase(phrase: list[str], label: str) -> Column:
        target = F.lit(phrase)
        starts = F.sequence(F.lit(0), F.size("words") - 1)
        positions = F.filter(
            starts, lambda pos: F.slice("words", pos + 1, len(phrase)) == target
        )
        mentions = F.transform(
            positions,
            lambda pos: F.struct(pos.alias("place"), F.lit(label).alias("label")),
        )
        has_all_words = reduce(
            operator.and_, (F.array_contains("words", word) for word in phrase)
        )
        return F.when(has_all_words, mentions).otherwise(F.array())

    mention_arrays = [
        find_phrase(_tokenize(phrase), label) for phrase, label in phrases.items()
    ]
    return F.concat(
        F.array().cast("array<struct<place: int, label: string>>"), *mention_arrays
    )


def _count_diagonal_votes(
    texts_df: DataFrame, notices_df: DataFrame, phrases: Mapping[str, str]
) -> DataFrame:
    """Count votes per diagonal. The same pass emits one summary row per document, with a null `notice`."""
    last_start = F.size("words") - NGRAM_SIZE
    position = F.col("place")
    index_df = notices_df.select(
        "notice", "words", F.explode(F.sequence(F.lit(0), last_start)).alias("at")
    )
    index_df = index_df.select(_ngram_hash(F.col("at")).alias("gram"), "notice", "at")

    tokenized_df = texts_df.select("doc_id", _words("text").alias("words"))
    summary = F.struct(
        F.size("words").alias("n_words"), _find_mentions(phrases).alias("mentions")
    )
    tokenized_df = tokenized_df.withColumn("summary", summary)
    positions_df = tokenized_df.withColumn(
        "place", F.explode(F.sequence(F.lit(-1), F.greatest(last_start, F.lit(-1))))
    )
    hits_df = (
        positions_df.withColumn("gram", F.when(position >= 0, _ngram_hash(position)))
        .join(F.broadcast(index_df), "gram", "left")
        .filter((position < 0) | F.isnotnull("notice"))
        .select(
            "doc_id",
            "notice",
            "at",
            "place",
            F.when(position < 0, F.col("summary")).alias("summary"),
        )
    )
    agg_exprs = [
        F.count("*").alias("votes"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    ]
    return hits_df.groupBy(
        "doc_id", "summary", "notice", (position - F.col("at")).alias("diagonal")
    ).agg(*agg_exprs)


def _build_candidate_spans(votes_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans (doc_id, notice, start, end). Longer notices tolerate larger gaps."""
    length = F.col("length")
    diagonal = F.col("diagonal")
    window_spec = Window.partitionBy("doc_id", "notice").orderBy(diagonal)
    is_new_band = diagonal - F.lag(diagonal).over(window_spec) > 2 + F.floor(length / 8)
    return (
        votes_df.join(
            F.broadcast(notices_df.select("notice", F.size("words").alias("length"))),
            "notice",
        )
        .withColumn("is_apart", is_new_band)
        .withColumn("band", F.count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "notice", "length", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min_by(diagonal, F.struct("first", diagonal)).alias("start"),
            F.max_by(diagonal + length, F.struct("last", diagonal)).alias("end"),
        )
        .filter(F.col("votes") >= MIN_VOTE_FRACTION * (length - NGRAM_SIZE + 1))
        .select("doc_id", "notice", F.greatest("start", F.lit(0)).alias("start"), "end")
    )


def _verify_candidates(
    texts_df: DataFrame,
    candidates_df: DataFrame,
    notices_df: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return candidates that contain the marker and meet `min_similarity`: (doc_id, start, end, label, similarity)."""
    grouped_df = candidates_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("notice", "start", "end")).alias("proposals")
    )
    joined_df = texts_df.join(
        F.broadcast(grouped_df) if fits_broadcast(candidates_df) else grouped_df,
        "doc_id",
    )
    start = F.col("start")
    end = F.least("end", F.size("words")).alias("end")
    spans_df = joined_df.select(
        "doc_id", "proposals", _words("text").alias("words")
    ).select("*", F.inline("proposals"))
    passage = F.array_join(
        F.slice("words", start + 1, F.greatest(end - start, F.lit(0))), " "
    )
    spans_df = spans_df.select(
        "doc_id", "notice", start, end, passage.alias("passage")
    ).join(F.broadcast(notices_df), "notice")

    notice_text = F.array_join("words", " ")
    similarity = 1 - F.levenshtein("passage", notice_text) / F.greatest(
        F.length("passage"), F.length(notice_text)
    )
    with_marker_df = spans_df.filter(
        F.contains(
            F.format_string(" %s ", "passage"), F.format_string(" %s ", "marker")
        )
    )
    scored_df = with_marker_df.select(
        "doc_id", "start", "end", "label", similarity.alias("similarity")
    )
    return filter_without_pushdown(scored_df, F.col("similarity") >= min_similarity)


def _resolve_overlaps(matches_df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy(
        "start", "end", "label", "similarity"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    match = F.struct("start", "end", "label", "similarity")
    return (
        matches_df.withColumn("is_apart", F.col("start") >= prev_max_end)
        .withColumn("passage", F.count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "passage")
        .agg(
            F.max_by(
                match, F.struct("similarity", F.col("end") - F.col("start"), match)
            ).alias("match")
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("match")).alias("notices"))
    )


def scan_licenses(
    docs_df: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Find license notices and license name mentions in each document. Positions are zero-based word offsets.

    Returns `doc_id`, `n_words`, `mentions` (place and label of each occurrence of the `phrases`), `notices`
    (start, end, label and similarity; overlaps resolve to the most similar match, then the longest), `labels`
    (the sorted union of both) and `score` (the maximum similarity, or 0). Similarity is 1 minus the normalized
    character edit distance, ignoring punctuation and ASCII case.

    Null or empty texts have no words, and long texts are never truncated. Rows with a null id are dropped,
    rows are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    if any(len(_tokenize(notice.text)) < NGRAM_SIZE for notice in notices) or not all(
        map(_tokenize, phrases)
    ):
        raise ValueError(f"a notice needs {NGRAM_SIZE} words, and a phrase one")
    notices_df = _build_notice_table(docs_df.sparkSession, notices)
    texts_df = deduplicate_by_id(docs_df.select("doc_id", "text"))
    with Workspace(docs_df.sparkSession) as workspace:
        votes_df = workspace.table(_count_diagonal_votes(texts_df, notices_df, phrases))
        matches_df = _verify_candidates(
            texts_df,
            workspace.table(_build_candidate_spans(votes_df, notices_df)),
            notices_df,
            min_similarity,
        )
        result_df = votes_df.filter(F.isnull("notice")).select("doc_id", "summary.*")
        result_df = result_df.join(_resolve_overlaps(matches_df), "doc_id", "left")
        result_df = result_df.withColumn("notices", F.coalesce("notices", F.array()))
        labels = F.sort_array(F.array_union("mentions.label", "notices.label"))
        score = F.coalesce(F.array_max("notices.similarity"), F.lit(0.0))
        return workspace.result(
            result_df.withColumns({"labels": labels, "score": score})
        )
