"""Speculative byte-pair encoding (BPE): tokenize greedily, verify, and fall back to exact merging on failure.

The speculative pass uses greedy longest match. A token sequence is the correct encoding of its bytes if and
only if each adjacent pair is the correct encoding of that pair's bytes (Berglund and van der Merwe, 2023).
This check is vectorized over all pairs in a batch.
"""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from plyworks.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from plyworks.llm.byte_level import ByteLevelPreTokenizer, byte_alphabet
from plyworks.llm.frames import with_computed_columns
from plyworks.llm.texts import Texts
from plyworks.llm.tokenizing import TOKEN_ID_DTYPE
from plyworks.llm.vocabularies import PieceTrie

_NO_MERGE_RANK = np.iinfo(np.int32).max  # sentinel rank for a pair with no merge rule
_GUESS_BYTES = (
    64  # longer words skip the greedy pass, which would almost certainly be wrong
)
_BATCH_BYTES = (
    6 << 20
)  # text bytes per batch, within which words are deduplicated; uses ten times that in memory


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = list(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    )
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE is supported")


class BytePairCodec:
    """Byte-level BPE encoder and decoder that loads its vocabulary and merge rules from a tokenizers library file.

    Internally, an encoding has one entry per byte: the id of the token that starts at that byte, or -1.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        alphabet = byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pieces = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in vocab.items()
            if token not in special_tokens
        }
        id_to_bytes = pieces | {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._pieces = Texts.of(
            pa.array(
                [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)]
            )
        )
        self._byte_ids = np.array(
            [vocab[character] for character in sorted(alphabet, key=alphabet.get)]
        )
        self._specials = special_tokens
        self._cutter = ByteLevelPreTokenizer(list(special_tokens))

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        ).reshape(-1, 3)
        self._lefts, self._rights, self._results = merges.T.copy()
        self._pairs = pd.Index(self._lefts * len(self._pieces) + self._rights)
        self._made_at = np.full(len(self._pieces), -1)
        ranks = np.arange(len(merges))
        self._made_at[self._results] = ranks
        if (self._made_at[self._results] != ranks).any() or (
            self._made_at[merges[:, :2]].T >= ranks
        ).any():
            raise ValueError("each token must be made by one rule, after its parts")

        # A piece whose own bytes do not encode back to it is unreachable, so exclude it from greedy matching.
        reencoded_ids = np.append(
            self._merge(self._pieces, np.arange(len(self._pieces))), -1
        )[self._pieces.offsets[:-1]]
        self._trie = PieceTrie(
            {
                token_id: piece
                for token_id, piece in pieces.items()
                if reencoded_ids[token_id] == token_id
            }
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * len(self._pieces) + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def guess(self, words: Texts) -> np.ndarray:
        """Encode each word by greedy longest match."""
        encoding = np.full(len(words.data), -1)
        is_short = words.lengths <= _GUESS_BYTES
        starts = words.offsets[:-1][is_short]
        ends = words.offsets[1:][is_short]
        while (active := starts < ends).any():
            starts = starts[active]
            ends = ends[active]
            lengths = np.zeros(active.sum(), np.int64)
            for length, matched, token_ids in self._trie.matches(
                words.data, starts, ends
            ):
                encoding[starts[matched]], lengths[matched] = token_ids, length
            starts = starts + lengths
        return encoding

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the correct BPE encoding of its bytes.

        The merges that produced both tokens are undone in reverse order. A pair fails if, at any step, a rule would
        have merged across the token boundary before the next merge. Rank ties go to the leftmost merge.
        """
        is_compatible, pair_idx, next_rank = (
            np.ones(len(left), bool),
            np.arange(len(left)),
            _NO_MERGE_RANK,
        )
        while len(pair_idx):
            would_merge = self._rank(left, right) < next_rank
            is_compatible[pair_idx[would_merge]] = False
            last_rank = np.maximum(self._made_at[left], self._made_at[right])
            pair_idx, left, right, last_rank = (
                values[~would_merge & (last_rank >= 0)]
                for values in (pair_idx, left, right, last_rank)
            )
            undo_right = self._made_at[right] == last_rank
            left, right = np.where(undo_right, left, self._rights[last_rank]), np.where(
                undo_right, self._lefts[last_rank], right
            )
            next_rank = last_rank + undo_right
        return is_compatible

    def _merge(self, words: Texts, selected: np.ndarray) -> np.ndarray:
        """Run exact BPE on the selected words. Each iteration applies the lowest-rank merge in every word."""
        encoding = np.full(len(words.data), -1)
        lengths = words.lengths[selected]
        positions, word_idx = concat_ranges(
            words.offsets[selected], lengths
        ), np.repeat(selected, lengths)
        tokens, ranks, stale = (
            self._byte_ids[words.data[positions]],
            np.empty_like(positions),
            np.arange(len(positions)),
        )
        while len(tokens):
            next_idx = np.minimum(stale + 1, len(tokens) - 1)
            has_next = (next_idx > stale) & (word_idx[next_idx] == word_idx[stale])
            ranks[stale] = np.where(
                has_next, self._rank(tokens[stale], tokens[next_idx]), _NO_MERGE_RANK
            )

            offsets = run_offsets(word_idx)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            active = min_ranks != _NO_MERGE_RANK
            encoding[positions[~active]] = tokens[~active]

            merge_idx = np.flatnonzero(active & (ranks == min_ranks))
            run_lengths = np.diff(run_offsets(merge_idx - np.arange(len(merge_idx))))
            merge_idx = merge_idx[concat_ranges(0, run_lengths) % 2 == 0]
            tokens[merge_idx], active[merge_idx + 1] = (
                self._results[ranks[merge_idx]],
                False,
            )
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            tokens, ranks, positions, word_idx = (
                values[active] for values in (tokens, ranks, positions, word_idx)
            )
            stale = np.flatnonzero(ranks < 0)
        return encoding

    def _encode_words(self, words: Texts) -> Texts:
        encoding = self.guess(words)
        needs_fallback = words.lengths > _GUESS_BYTES
        byte_to_word = owners(words.offsets)
        tokens = encoding[encoding >= 0]
        word_idx = byte_to_word[encoding >= 0]
        pair_starts = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        needs_fallback[
            word_idx[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True
        encoding = np.where(
            needs_fallback[byte_to_word],
            self._merge(words, np.flatnonzero(needs_fallback)),
            encoding,
        )

        for token, token_id in self._specials.items():
            if (match_idx := words.to_arrow().index(token.encode()).as_py()) >= 0:
                start, end = words.offsets[match_idx : match_idx + 2]
                encoding[start], encoding[start + 1 : end] = token_id, -1
        ids = encoding[encoding >= 0].astype(TOKEN_ID_DTYPE)
        counts = segment_sums(encoding >= 0, words.offsets)
        return Texts(
            ids.view(np.uint8), lengths_to_offsets(counts) * TOKEN_ID_DTYPE.itemsize
        )

    def encode(self, texts: Texts) -> Texts:
        """Return the token ids of each text. Each distinct word is encoded only once."""
        texts = texts.repaired()
        words = self._cutter.words(texts)
        distinct_words, word_ids = words.distinct()
        encoded = Texts.concatenate(
            [self._encode_words(chunk) for chunk in distinct_words.parts(1 << 18)]
        )
        return encoded.joined(word_ids, np.searchsorted(words.offsets, texts.offsets))

    def decode(self, encoded: Texts) -> Texts:
        if (encoded.offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        ids = np.minimum(encoded.data.view(TOKEN_ID_DTYPE), len(self._pieces) - 1)
        return self._pieces.joined(
            ids, encoded.offsets // TOKEN_ID_DTYPE.itemsize
        ).repaired()


def _to_string_array(texts: Texts) -> pa.Array:
    return texts.to_arrow().view(pa.large_string())


def encode_texts(
    docs_df: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Replace the `text` column with `ids` (little-endian unsigned 32-bit token ids) and `n_tokens`.

    With `round_trip`, also add a `decoded` column, computed in the same worker, which `decode_ids` would not reuse.

    The ids match the tokenizers library with `add_special_tokens=False`; a special token that appears in the text
    maps to its id. Null or empty text produces no ids. Invalid UTF-8 is treated as U+FFFD. Nothing is truncated.
    All rows are preserved, including duplicates, as are other columns unless an output column overwrites them.
    """

    def encode_batch(batch: pa.RecordBatch) -> list:
        encoded = codec.encode(Texts.of(batch["text"]))
        columns = [encoded.lengths // TOKEN_ID_DTYPE.itemsize, encoded.to_arrow()]
        return (
            [*columns, _to_string_array(codec.decode(encoded))]
            if round_trip
            else columns
        )

    schema = "n_tokens bigint, ids binary" + (", decoded string" if round_trip else "")
    return with_computed_columns(
        docs_df, encode_batch, schema, size=_BATCH_BYTES, without=["text"]
    )


def decode_ids(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `text` column decoded from `ids`, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [_to_string_array(codec.decode(Texts.of(batch["ids"])))]

    return with_computed_columns(
        encoded_df, decode_batch, "text string", column="ids", size=1 << 20
    )
