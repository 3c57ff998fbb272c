"""Vectorized byte-level pre-tokenization, which splits a batch of texts into words. It implements the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

as rules on adjacent characters, which NumPy evaluates ten times faster than a regex engine would.
"""

import re
import sys
from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, normalizers

from plyworks.llm.texts import Texts

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class, using the same Unicode version as the tokenizers library."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    all_chars = (
        np.r_[:0xD800, 0xE000 : len(classes)]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        filter_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str
        for start in range(0, len(all_chars), 1 << 14):
            classes[
                _to_code_points(filter_chars(all_chars[start : start + (1 << 14)]))
            ] = char_class
    return classes


def byte_alphabet() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Visible bytes represent themselves; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)).difference(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped)
    }


class ByteLevelPreTokenizer:
    """Splits valid UTF-8 into words. A special token is a single word and terminates the preceding text."""

    def __init__(self, special_tokens: Sequence[str]):
        self._classes = _build_char_class_table()
        self._specials = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or r"\A(?!)"
        )

    def words(self, texts: Texts) -> Texts:
        """Return the same bytes, split into one entry per word."""
        return Texts.concatenate([self._words(chunk) for chunk in texts.parts(1 << 18)])

    def _words(self, texts: Texts) -> Texts:
        decoded = texts.data.tobytes().decode()
        byte_offsets = np.append(
            np.flatnonzero(texts.data & 0xC0 != 0x80), len(texts.data)
        )
        code_points = _to_code_points(decoded + "\0\0")
        text_bounds = np.searchsorted(byte_offsets, texts.offsets).tolist()
        special_spans = [
            match.span()
            for start, end in zip(text_bounds, text_bounds[1:])
            for match in self._specials.finditer(decoded, start, end)
        ]
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[
            [*text_bounds, *(bound for span in special_spans for bound in span)]
        ] = True

        # A word is a run of one character class. The last whitespace character before a word becomes its
        # prefix if it is a space, and a separate word otherwise.
        classes = self._classes.take(code_points)
        is_start = is_boundary.copy()
        is_space = classes == _SPACE
        is_start[1:] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_start[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:]

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(contraction, 1):
                matches = matches[
                    (code_points[matches + distance] == ord(letter))
                    & ~is_boundary[matches + distance]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(contraction)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return Texts(
            texts.data, byte_offsets[np.flatnonzero(is_start[: len(byte_offsets)])]
        )
