"""Language identification with unigram models over a fixed byte-level subword vocabulary.

Each language assigns a probability to every subword piece. The likelihood of a text is the sum, over all
segmentations, of the product of the piece probabilities, computed with the forward algorithm (Kudo, 2018).
Pieces do not span whitespace, so the likelihood factorizes over words and each distinct word in a batch is
scored once. The probabilities are fitted by expectation-maximization (EM).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import lengths_to_offsets, owners, concat_ranges, segment_sums
from plyworks.llm.frames import (
    DICTIONARY_BATCH_BYTES,
    Batches,
    map_batches,
    map_text_batches,
    with_computed_columns,
)
from plyworks.llm.texts import Texts
from plyworks.llm.vocabularies import PieceTrie
from plyworks.sources.scratch import Workspace

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256  # with 50,000 pieces, caps the model sent to every task at 51 MB

_SMOOTHING = 1e-3  # fraction of each language's probability mass spread uniformly over all pieces
_MAX_WORD_BYTES = 32  # longer words are scored in chunks of this length to prevent likelihood underflow
_MAX_LATTICE_CELLS = 1 << 18  # maximum words times languages scored at once


def _build_vocabulary(texts: pa.Array) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the distinct words (each prefixed with a space), the word ID of every occurrence, and per-text offsets."""
    words, offsets = Texts.of(texts).lower().split()
    chunk_counts = -(-words.lengths // _MAX_WORD_BYTES)
    if chunk_counts.sum() > len(words):
        chunk_starts = (
            np.repeat(words.offsets[:-1], chunk_counts)
            + concat_ranges(0, chunk_counts) * _MAX_WORD_BYTES
        )
        words = Texts(words.data, np.append(chunk_starts, len(words.data)))
        offsets = lengths_to_offsets(chunk_counts)[offsets]
    distinct, word_ids = words.distinct()
    prefixed_words = Texts(
        np.insert(distinct.data, distinct.offsets[:-1], ord(" ")),
        lengths_to_offsets(distinct.lengths + 1),
    )
    return prefixed_words, word_ids, offsets


class _SegmentationLattice:
    """Lattice of all segmentations of the given words. A word of n bytes has n + 1 nodes, and each piece is an edge."""

    def __init__(self, trie: PieceTrie, words: Texts):
        node_offsets = lengths_to_offsets(words.lengths + 1)
        lengths = words.lengths
        self.size = node_offsets[-1]
        self.firsts = node_offsets[:-1]
        self.lasts = node_offsets[1:] - 1
        self.edges = (
            []
        )  # (word_ids, sources, targets, piece_ids) by ascending source; words are unique within an entry
        for position in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > position)
            starts = words.offsets[active] + position
            ends = words.offsets[active + 1]
            for length, matched, piece_ids in trie.matches(words.data, starts, ends):
                sources = self.firsts[active[matched]] + position
                self.edges.append(
                    (active[matched], sources, sources + length, piece_ids)
                )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram model. `probabilities` has one row per `trie` piece and one column per language."""

    trie: PieceTrie
    languages: Sequence[str]
    probabilities: np.ndarray

    def log_likelihoods(self, words: Texts) -> np.ndarray:
        """Return each word's log-likelihood, with one row per language and a final row for a uniform baseline."""
        piece_probs = np.pad(
            self.probabilities,
            ((0, 0), (0, 1)),
            constant_values=1 / len(self.probabilities),
        )
        log_probs = np.empty((piece_probs.shape[1], len(words)), np.float32)
        chunk_size = _MAX_LATTICE_CELLS // piece_probs.shape[1]
        for start in range(0, len(words), chunk_size):
            lattice = _SegmentationLattice(
                self.trie, words.part(start, start + chunk_size)
            )
            forward = np.zeros((lattice.size, piece_probs.shape[1]))
            forward[lattice.firsts] = 1
            for _, sources, targets, piece_ids in lattice.edges:
                forward[targets] = forward.take(targets, 0) + forward.take(
                    sources, 0
                ) * piece_probs.take(piece_ids, 0)
            log_probs[:, start : start + chunk_size] = np.log(forward[lattice.lasts]).T
        return log_probs

    def expected_counts(self, batches: Batches) -> Iterator[list]:
        """Compute expected piece counts per language from (language, word, count) rows by forward-backward (E-step)."""
        totals = np.zeros(self.probabilities.shape)
        for batch in batches:
            lattice = _SegmentationLattice(self.trie, Texts.of(batch["word"]))
            language_ids = batch["language"].to_numpy()
            forward, backward = np.zeros((2, lattice.size))
            forward[lattice.firsts] = 1
            for word_ids, sources, targets, piece_ids in lattice.edges:
                forward[targets] += (
                    forward[sources]
                    * self.probabilities[piece_ids, language_ids[word_ids]]
                )
            backward[lattice.lasts] = batch["count"].to_numpy() / forward[lattice.lasts]
            for word_ids, sources, targets, piece_ids in reversed(lattice.edges):
                suffix_weights = (
                    self.probabilities[piece_ids, language_ids[word_ids]]
                    * backward[targets]
                )
                backward[sources] += suffix_weights
                np.add.at(
                    totals.ravel(),
                    piece_ids * totals.shape[1] + language_ids[word_ids],
                    forward[sources] * suffix_weights,
                )
        yield [np.flatnonzero(totals), totals[totals != 0]]

    def predict(self, batch: pa.RecordBatch) -> list:
        if not self.languages:
            return [[UNDETERMINED_LANGUAGE] * len(batch), np.zeros(len(batch))]
        words, word_ids, offsets = _build_vocabulary(batch["text"])
        log_probs = np.stack(
            [
                segment_sums(row[word_ids], offsets, np.float64)
                for row in self.log_likelihoods(words)
            ]
        )
        scores = np.exp(log_probs[:-1].max(axis=0) - np.logaddexp.reduce(log_probs))
        has_letter = pc.match_substring_regex(
            batch["text"].cast(pa.string()), r"\pL"
        ).fill_null(False)
        predictions = pa.array(self.languages).take(log_probs[:-1].argmax(axis=0))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED_LANGUAGE),
            pc.if_else(has_letter, scores, 0.0),
        ]


def _count_words(batch: pa.RecordBatch) -> list:
    words, word_ids, offsets = _build_vocabulary(batch["text"])
    language_ids = batch["language"].to_numpy()[owners(offsets)]
    pair_keys, counts = np.unique(
        word_ids.astype(np.int64) * MAX_LANGUAGES + language_ids, return_counts=True
    )
    return [
        pair_keys % MAX_LANGUAGES,
        words.to_arrow().take(pair_keys // MAX_LANGUAGES),
        counts,
    ]


def train_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    examples_per_language: int = 5000,
    num_iterations: int = 3,
) -> LanguageModel:
    """Fit a model to (text, lang) rows. `pieces` must include all 256 single bytes.

    Languages with more than `examples_per_language` rows are downsampled to that many on average, using a hash
    of the text. Duplicate texts count once, and rows with a null in either column are ignored. Empty input
    produces a model with no languages.
    """
    if len({piece for piece in pieces if len(piece) == 1}) < 256:
        raise ValueError("the vocabulary must have a piece for every byte")
    labeled_docs = docs.select("text", F.col("lang").cast("string")).filter(
        F.isnotnull("lang")
    )
    language_counts = dict(
        labeled_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    uniform = np.full((len(pieces), len(language_counts)), 1 / len(pieces), np.float32)
    model = LanguageModel(
        PieceTrie(dict(enumerate(pieces))), list(language_counts), uniform
    )
    if not language_counts:
        return model

    language_id = (
        F.array_position(F.lit(list(language_counts)), F.col("lang")) - 1
    ).cast("int")
    is_sampled = (
        F.pmod(
            F.xxhash64("text"),
            F.get(F.lit(list(language_counts.values())), language_id),
        )
        < examples_per_language
    )
    sample = (
        labeled_docs.filter(is_sampled)
        .select(language_id.alias("language"), "text")
        .distinct()
    )
    partial_counts = map_text_batches(
        sample,
        _count_words,
        "language int, word binary, count bigint",
        size=DICTIONARY_BATCH_BYTES,
    )
    with Workspace(docs.sparkSession) as workspace:
        word_counts = workspace.table(
            partial_counts.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            )
        )
        for _ in range(num_iterations):
            cell_sums = (
                map_batches(word_counts, model.expected_counts, "cell int, uses double")
                .groupBy("cell")
                .sum("uses")
            )
            cell_sums, piece_counts = cell_sums.toArrow(), np.zeros(uniform.shape)
            piece_counts.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
            smoothed_probs = (1 - _SMOOTHING) * piece_counts / np.maximum(
                piece_counts.sum(axis=0), 1
            ) + _SMOOTHING * uniform
            model = replace(model, probabilities=smoothed_probs.astype(np.float32))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language as `lang_pred` and its posterior probability as `score`.

    The prior is uniform, and ties are broken by language name. The posterior also includes a uniform baseline
    model, so text unlike any known language scores near 0. Texts that are null or contain no letters get `und`
    with score 0, as does every text if the model has no languages. Long texts are not truncated. Duplicate
    rows and other columns are preserved, but existing `lang_pred` and `score` columns are replaced.
    """
    batch_bytes = DICTIONARY_BATCH_BYTES // (1 + len(model.languages) // 32)
    return with_computed_columns(
        docs, model.predict, "lang_pred string, score double", size=batch_bytes
    )
