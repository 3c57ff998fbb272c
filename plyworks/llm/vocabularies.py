"""Locate and load public tokenizer vocabularies, and match their pieces in text."""

import base64
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory` (default: $TOKENIZER_DIR). Executors do not need access to it."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def load_tiktoken_vocab(path: str) -> list[bytes]:
    """Load the pieces from a `.tiktoken` file, where each line holds a Base64-encoded piece and its rank."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    ]


class PieceTrie:
    """A trie of vocabulary pieces with vectorized prefix matching from many start positions."""

    def __init__(self, pieces: Mapping[int, bytes]):
        edges, terminal_nodes = {}, {}
        for piece_id, piece in pieces.items():
            node = -1
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges))
            terminal_nodes[node] = piece_id
        self._edges = pd.Index(np.fromiter(edges, np.int64, len(edges)))
        self._pieces = np.array(
            [terminal_nodes.get(node, -1) for node in range(len(edges))], np.int32
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (length, slice indices, piece IDs) for pieces that prefix the slices of `data`, shortest first."""
        active = np.flatnonzero(starts < ends)
        nodes = np.int64(-1)
        length = 0
        while len(active):
            nodes = self._edges.get_indexer(nodes * 256 + data[starts[active] + length])
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            piece_ids = self._pieces[nodes]
            yield length, active[piece_ids >= 0], piece_ids[piece_ids >= 0]
            has_more_bytes = starts[active] + length < ends[active]
            active = active[has_more_bytes]
            nodes = nodes[has_more_bytes]
