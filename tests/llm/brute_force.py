"""Brute-force reference implementations of the operators. Texts are passed as dicts keyed by document id."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np

ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, roots = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def shingles(text, shingle_size):
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def near_duplicates(texts, shingle_size, threshold):
    """Cluster texts by Jaccard similarity and return (doc_id, n_shingles, component_id, kept) rows."""
    shingle_sets, threshold = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }, Fraction(str(threshold))

    def is_similar(smaller, larger):
        if (
            not smaller
            or len(smaller) * threshold.denominator < len(larger) * threshold.numerator
        ):
            return False
        return (overlap := len(smaller & larger)) >= threshold * (
            len(smaller) + len(larger) - overlap
        )

    ids_by_size = sorted(shingle_sets, key=lambda doc_id: len(shingle_sets[doc_id]))
    roots = find_connected_components(
        shingle_sets,
        [
            pair
            for pair in combinations(ids_by_size, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def near_duplicate_vectors(rows, threshold):
    """Cluster (vec_id, embedding, label) rows by cosine similarity; return (vec_id, n_links, component_id, kept)."""
    groups, edges = defaultdict(dict), []
    for vec_id, vector, label in rows:
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            groups[label, len(vector)][vec_id] = np.array(
                vector, np.float64
            ) / np.linalg.norm(vector)
    for group in groups.values():
        edges += [
            (src, dst)
            for src, dst in combinations(group, 2)
            if group[src] @ group[dst] >= threshold
        ]
    roots = find_connected_components([row[0] for row in rows], edges)
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    return [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def repeated_window_masks(sequences, length):
    """Return a mask per sequence marking elements in any window that occurs more than once across all sequences."""

    def sliding_windows(sequence):
        return (sequence[i : i + length] for i in range(len(sequence) - length + 1))

    counts = Counter(
        window
        for sequence in sequences.values()
        for window in sliding_windows(sequence)
    )
    masks = {}
    for key, sequence in sequences.items():
        masks[key] = np.zeros(len(sequence), bool)
        for i, window in enumerate(sliding_windows(sequence)):
            if counts[window] > 1:
                masks[key][i : i + length] = True
    return masks


def mask_to_spans(mask):
    runs = [
        [index for index, _ in run]
        for is_set, run in groupby(enumerate(mask), lambda pair: pair[1])
        if is_set
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols, n_repeat_words = len(re.findall(r"[#*$%&|<>]", text or "")), int(
        repeated_window_masks({0: tuple(words)}, 3)[0].sum()
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def license_mentions(text, phrases):
    """Return the word count and the (word offset, label) of each phrase match."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )
    patterns = [(phrase.split(), label) for phrase, label in phrases.items()]
    offsets = range(len(words))
    matches = [
        (i, label)
        for i in offsets
        for phrase, label in patterns
        if words[i : i + len(phrase)] == phrase
    ]
    return len(words), matches


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()
