"""Unoptimized pure-Python reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def similar_pairs(
    rows: list[tuple], width: int, threshold_pct: int
) -> dict[tuple[int, int], float]:
    shingle_sets = [
        (doc_id, get_shingles(text, width))
        for doc_id, text, *_ in rows
        if doc_id is not None
    ]
    pairs = {}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        intersection_size = len(left_shingles & right_shingles)
        union_size = len(left_shingles) + len(right_shingles) - intersection_size
        if (
            left_id != right_id
            and intersection_size
            and 100 * intersection_size >= threshold_pct * union_size
        ):
            pairs[min(left_id, right_id), max(left_id, right_id)] = (
                intersection_size / union_size
            )
    return pairs


def find_connected_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def find_near_duplicate_groups(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    labels = find_connected_components(similar_pairs(rows, width, threshold_pct))
    return [
        (doc_id, len(get_shingles(text, width)), labels.get(doc_id, doc_id))
        for doc_id, text, *_ in rows
    ]


def repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Remove repeated substrings and return (doc_id, n_bytes, removed spans, remaining bytes) per row."""
    encoded_texts = [(text or "").encode() for _, text, *_ in rows]
    hash_counts = Counter(
        hash(data[start : start + window])
        for data in encoded_texts
        for start in range(len(data) - window + 1)
    )
    results = []
    for (doc_id, *_), data in zip(rows, encoded_texts, strict=True):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if hash_counts[hash(data[start : start + window])] > 1:
                removal_mask[start : start + window] = b"\1" * window
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [(run[0], run[-1] + 1) for run in removed_runs],
                remaining_bytes,
            )
        )
    return results
