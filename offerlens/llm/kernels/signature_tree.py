"""Jaccard set-similarity join using a dual-tree traversal of signature trees."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from typing import Self

import numpy as np
import pyarrow as pa

from offerlens.llm.kernels.batches import slice_batches
from offerlens.llm.kernels.shingles import shingle_sets

EDGE_SCHEMA = "doc_id long, other_id long, similarity double"

FANOUT = 4
MAX_BITS = 8192
_PAIRS_PER_STEP = 512


@dataclass(frozen=True)
class TreeLevel:
    """One level of a signature tree. The children of node i start at index FANOUT * i in the level below.

    bitmaps            bitwise OR of the token bitmaps of the sets under each node
    smallest, largest  minimum and maximum size of those sets
    slack              maximum number of tokens any of those sets lost to bit collisions
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    slack: np.ndarray

    @classmethod
    def of_sets(cls, sets: Sequence[np.ndarray]) -> Self:
        """Build one leaf per set. Tokens unique to one set cannot contribute to an overlap, so they get no bit."""
        sizes = np.array(list(map(len, sets)))
        _, token_indices, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        shared_token_ids = np.cumsum(token_counts > 1)
        is_shared = (token_counts > 1)[token_indices]
        width = min(MAX_BITS, (shared_token_ids[-1] // 64 + 1) * 64)
        rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
        bits = np.zeros((len(sets), width), bool)
        bits[rows, shared_token_ids[token_indices[is_shared]] % width] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        return cls(
            bitmaps,
            sizes,
            sizes,
            np.bincount(rows, minlength=len(sets)) - _popcount(bitmaps),
        )

    def __len__(self) -> int:
        return len(self.bitmaps)

    def take(self, indices: np.ndarray) -> Self:
        """Return the nodes at `indices`, in that order."""
        return TreeLevel(
            self.bitmaps[indices],
            self.smallest[indices],
            self.largest[indices],
            self.slack[indices],
        )

    def parents(self) -> Self:
        """Build the parent level by merging each run of FANOUT nodes."""
        offsets = np.arange(0, len(self), FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, offsets),
            np.minimum.reduceat(self.smallest, offsets),
            np.maximum.reduceat(self.largest, offsets),
            np.maximum.reduceat(self.slack, offsets),
        )

    def may_reach(self, other: Self, threshold: Fraction) -> np.ndarray:
        """Check element-wise whether the overlap upper bound meets the threshold for the nodes' smallest sets."""
        bitmap_bound = _popcount(self.bitmaps & other.bitmaps) + np.minimum(
            self.slack, other.slack
        )
        max_overlap = np.minimum(bitmap_bound, np.minimum(self.largest, other.largest))
        return _meets_threshold(max_overlap, self.smallest + other.smallest, threshold)


class SignatureTree:
    """A tree of the given height over a subset of the leaves, sorted to cluster sets of similar content and size."""

    def __init__(self, leaves: TreeLevel, members: np.ndarray, height: int):
        first_nonzero_word = (leaves.bitmaps[members] != 0).argmax(axis=1)
        self.members = members[
            np.lexsort((leaves.smallest[members], first_nonzero_word))
        ]
        self.levels = [leaves.take(self.members)]
        for _ in range(height):
            self.levels.append(self.levels[-1].parents())

    def sole_groups(self, groups: np.ndarray, height: int, default: int) -> np.ndarray:
        """Return the group shared by all sets under each node at `height`, or `default` if their groups differ."""
        leaf_groups = groups[self.members]
        offsets = np.arange(0, len(self.members), FANOUT**height)
        min_groups = np.minimum.reduceat(leaf_groups, offsets)
        return np.where(
            min_groups == np.maximum.reduceat(leaf_groups, offsets), min_groups, default
        )


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    sides: np.ndarray,
    groups: np.ndarray,
    threshold: Fraction,
    unite: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield (i, j, similarity) for pairs of non-empty sets in different `groups` that meet the threshold.

    If the boolean `sides` contains both values, only pairs with one set from each side are compared. With `unite`,
    each match merges the groups of its two sets, which preserves the connected components while yielding fewer
    edges than there are sets.
    """
    groups, leaves, height = (
        np.unique(groups, return_inverse=True)[1],
        TreeLevel.of_sets(sets),
        0,
    )
    while FANOUT**height < len(sets):
        height += 1
    trees = [
        SignatureTree(leaves, np.flatnonzero(side), height)
        for side in (~sides, sides)
        if side.any()
    ]
    for i, j in _find_candidate_pairs(trees[0], trees[-1], groups, threshold):
        if groups[i] != groups[j]:
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            total_size = len(sets[i]) + len(sets[j])
            if _meets_threshold(overlap, total_size, threshold):
                yield i, j, overlap / (total_size - overlap)
                if unite:
                    groups[groups == groups[j]] = groups[i]


def join_tiles(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction, unite: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the similarity edges in each tile. Rows (tile, side, component, doc_id, text) must be grouped by tile."""

    def iter_shingled_rows() -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            columns = (
                batch[name].to_pylist()
                for name in ("tile", "side", "component", "doc_id")
            )
            yield from zip(*columns, shingle_sets(batch["text"], width), strict=True)

    def iter_edges() -> Iterator[dict]:
        for _, tile_rows in groupby(
            (row for row in iter_shingled_rows() if len(row[-1])),
            key=lambda row: row[0],
        ):
            _, sides, components, doc_ids, sets = zip(*tile_rows, strict=True)
            for i, j, similarity in find_similar_pairs(
                sets, np.array(sides), np.array(components), threshold, unite
            ):
                min_id, max_id = sorted((doc_ids[i], doc_ids[j]))
                yield {"doc_id": min_id, "other_id": max_id, "similarity": similarity}

    for edges in batched(iter_edges(), 10_000):
        yield pa.RecordBatch.from_pylist(list(edges))


def _find_candidate_pairs(
    left: SignatureTree, right: SignatureTree, groups: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield the pairs of sets that survive pruning. Runs depth-first because `groups` may merge during iteration."""
    root = np.zeros(1, int)
    child_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    stack = [(len(left.levels) - 1, root, root)]
    while stack:
        height, left_nodes, right_nodes = stack.pop()
        groups_differ = (
            left.sole_groups(groups, height, -1)[left_nodes]
            != right.sole_groups(groups, height, -2)[right_nodes]
        )
        left_nodes = left_nodes[groups_differ]
        right_nodes = right_nodes[groups_differ]
        is_candidate = (
            left.levels[height]
            .take(left_nodes)
            .may_reach(right.levels[height].take(right_nodes), threshold)
        )
        left_nodes = left_nodes[is_candidate]
        right_nodes = right_nodes[is_candidate]
        if not height:
            yield from zip(
                left.members[left_nodes].tolist(),
                right.members[right_nodes].tolist(),
                strict=True,
            )
            continue
        left_nodes = (left_nodes[:, None] * FANOUT + child_offsets[0]).ravel()
        right_nodes = (right_nodes[:, None] * FANOUT + child_offsets[1]).ravel()
        in_bounds = (left_nodes < len(left.levels[height - 1])) & (
            right_nodes < len(right.levels[height - 1])
        )
        pair_indices = np.flatnonzero(
            in_bounds & (left_nodes <= right_nodes) if left is right else in_bounds
        )
        for start in range(0, len(pair_indices), _PAIRS_PER_STEP):
            step_indices = pair_indices[start : start + _PAIRS_PER_STEP]
            stack.append(
                (height - 1, left_nodes[step_indices], right_nodes[step_indices])
            )


def _meets_threshold(
    overlap: int | np.ndarray, total_size: int | np.ndarray, threshold: Fraction
) -> bool | np.ndarray:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
