"""Token ids from a file of the tokenizers library.

In all operators, a column of ids is binary: little-endian unsigned 32-bit integers, one after the other.
`np.frombuffer(ids, ID_TYPE)` reads it without a copy.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from plyworks.llm.arrays import lengths_to_offsets
from plyworks.llm.byte_level import byte_alphabet
from plyworks.llm.texts import Texts

TOKEN_ID_DTYPE = np.dtype("<u4")

# In UTF-8: a run of Latin-1 letters that ends the word, or is followed by some other ASCII character.
_LEADING_LETTERS_PATTERN = (
    r"(?s)^(?P<letters>(?:[A-Za-z]|\xC3[^\x97\xB7])+)(?P<rest>[^A-Za-z\x80-\xFF].*|)$"
)
_PROBE_TEXT = "Two WORDS,  it's\n12 b3\t. (École) Straße!? éx don't"


def _encode_distinct(
    texts: Texts, encode: Callable[[list[str]], list[list[int]]]
) -> pa.Array:
    """The ids of each text, by a function that is given every different text once."""
    (distinct, numbers), parts = texts.distinct(), []
    for part in distinct.parts(1 << 16):
        lists = encode(
            [
                text.decode(errors="replace")
                for text in part.to_arrow().to_numpy(zero_copy_only=False)
            ]
        )
        ids = np.fromiter(chain.from_iterable(lists), TOKEN_ID_DTYPE)
        parts.append(
            Texts(
                ids.view(np.uint8),
                lengths_to_offsets(list(map(len, lists))) * TOKEN_ID_DTYPE.itemsize,
            )
        )
    return Texts.concatenate(parts).to_arrow().take(numbers)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes whole texts without special tokens, truncation or padding, and closes each with `end_id`.

    `by_word` gives the same ids several times faster, for a byte-level tokenizer that puts text in lower
    case, drops white space and takes each run of letters as a word. Each different word of a batch is then
    encoded once, and plain letters go straight to the tokenizer's model.
    """

    definition: str
    end_id: int
    by_word: bool

    @classmethod
    def from_file(
        cls, path: str, end_id: int, by_word: bool = False
    ) -> "DocumentEncoder":
        encoder = cls(Path(path).read_text("utf-8"), end_id, by_word)
        probe = pa.array([_PROBE_TEXT])
        if by_word and not np.array_equal(
            encoder.encode(probe)[0], replace(encoder, by_word=False).encode(probe)[0]
        ):
            raise ValueError(
                f"{path} keeps case or white space, so it cannot be applied by word"
            )
        return encoder

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end_id, self.by_word)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, BPE):
            # Its cache of words is never freed, and a worker builds a tokenizer for each of its tasks.
            tokenizer.model._resize_cache(0)
        return tokenizer

    @property
    def greatest_id(self) -> int:
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _ids_of_letters(self, words: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        spelling = {byte: sign for sign, byte in byte_alphabet().items()}
        spelled = (word.lower().encode().decode("latin-1") for word in words)
        spelled = (
            word if word.isascii() else word.translate(spelling) for word in spelled
        )
        return [[token.id for token in tokenize(word)] for word in spelled]

    def _encode_by_word(self, texts: Texts) -> Texts:
        words, offsets = texts.repaired().split()
        words, numbers = words.distinct()
        letters, rest = pc.extract_regex(
            words.to_arrow(), _LEADING_LETTERS_PATTERN
        ).flatten()
        letters = _encode_distinct(Texts.of(letters), self._ids_of_letters)
        rest = _encode_distinct(
            Texts.of(pc.coalesce(rest, words.to_arrow())), self._ids
        )
        both = pc.binary_join_element_wise(
            letters, rest, pa.scalar(b"", pa.large_binary())
        )
        return Texts.of(both).joined(numbers, offsets)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, and the offsets of each text's ids. A null text is only the end id."""
        texts = Texts.of(column)
        encoded = (
            self._encode_by_word(texts)
            if self.by_word
            else Texts.of(_encode_distinct(texts, self._ids))
        )
        offsets = encoded.offsets // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            encoded.data.view(TOKEN_ID_DTYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))
