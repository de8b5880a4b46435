"""An R-tree over the count vectors of sets (Zhang et al., "Exact set similarity search", 2017).

Tokens are hashed into groups, and each set is represented by its vector of per-group counts. The sum
of the element-wise minima of two vectors is an upper bound on the overlap of their sets. The upper
corner of a bounding box gives such a bound for every point inside it.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

_FANOUT = 8
_TOKENS_PER_GROUP = 2
_MIN_GROUPS, _MAX_GROUPS = 32, 2048

# An arbitrary large odd number that gives empty groups distinct checksums.
_GROUP_SALT = 0x2545F4914F6CDD1D


class CountTree:
    """A bulk-loaded R-tree. Each level stores the upper corner and minimum set size of each bounding box."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        n_groups = int(
            np.clip(self.sizes.mean() // _TOKENS_PER_GROUP, _MIN_GROUPS, _MAX_GROUPS)
        )
        self.points = np.array(
            [np.bincount(tokens % n_groups, minlength=n_groups) for tokens in sets],
            np.int32,
        )
        self.order = self._tile(np.arange(len(sets)))
        self.levels = [(self.points[self.order], self.sizes[self.order])]
        while len(self.levels[0][1]) > _FANOUT:
            upper_corners, min_sizes = self.levels[0]
            offsets = np.arange(0, len(min_sizes), _FANOUT)
            self.levels.insert(
                0,
                (
                    np.maximum.reduceat(upper_corners, offsets),
                    np.minimum.reduceat(min_sizes, offsets),
                ),
            )

    def candidates(self, probe: int, threshold: Fraction) -> np.ndarray:
        """Return the indices of sets whose similarity bound with the set at index `probe` meets `threshold`."""
        nodes = np.zeros(1, int)
        for upper_corners, min_sizes in self.levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(upper_corners)]
            max_overlap = np.minimum(upper_corners[nodes], self.points[probe]).sum(
                axis=1, dtype=np.int64
            )
            nodes = nodes[
                meets_jaccard_threshold(
                    max_overlap,
                    self.sizes[probe],
                    np.maximum(min_sizes[nodes], max_overlap),
                    threshold,
                )
            ]
        return self.order[nodes]

    def _tile(self, indices: np.ndarray) -> np.ndarray:
        """Order points into compact bounding boxes by splitting along the widest dimension into full subtrees."""
        if len(indices) <= _FANOUT:
            return indices
        points, subtree_size = self.points[indices], _FANOUT
        indices = indices[
            np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
        ]
        while subtree_size * _FANOUT < len(indices):
            subtree_size *= _FANOUT
        return np.concatenate(
            [
                self._tile(indices[start:][:subtree_size])
                for start in range(0, len(indices), subtree_size)
            ]
        )


def meets_jaccard_threshold(
    overlap: np.ndarray | int,
    size: int,
    other_size: np.ndarray | int,
    threshold: Fraction,
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least `threshold`, using exact integer arithmetic."""
    return overlap * threshold.denominator >= threshold.numerator * (
        size + other_size - overlap
    )


def group_signatures(tokens: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return one checksum per hash group, such that any two sets meeting `threshold` share at least one.

    If there are more groups than differing tokens, some group is identical in both sets (Arasu et
    al., "Efficient exact set-similarity joins", 2006). The group count comes from a fixed sequence
    and depends on the larger set, so signatures are generated for every count a match could require.
    """
    diff_bound = 2 * len(tokens) * (1 - threshold) / (1 + threshold)
    max_diff_to_smaller = int(diff_bound)
    max_diff_to_any = int(diff_bound / threshold)
    signatures, n_groups = [], 0
    while n_groups <= max_diff_to_any:
        n_groups += n_groups // 4 + 1
        if n_groups > max_diff_to_smaller:
            checksums = (np.arange(n_groups) + n_groups**2) * _GROUP_SALT
            np.add.at(checksums, tokens % n_groups, tokens)
            signatures.append(checksums)
    return np.concatenate(signatures)


def find_similar_pairs(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Yield (lower index, higher index, similarity) for every pair of sorted sets that meets `threshold`."""
    tree = CountTree(sets)
    for probe, tokens in enumerate(sets):
        candidates = tree.candidates(probe, threshold)
        for candidate in candidates[candidates < probe]:
            overlap = _intersection_size(tokens, sets[candidate])
            if meets_jaccard_threshold(
                overlap, len(tokens), len(sets[candidate]), threshold
            ):
                yield candidate, probe, overlap / (
                    len(tokens) + len(sets[candidate]) - overlap
                )


def merge_similar_classes(
    sets: Sequence[np.ndarray], classes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the `classes` of every similar pair of sorted sets, keeping the lower class id, and return the result.

    Pairs already in the same class are skipped, so a group of near-duplicates costs one check per member.
    """
    tree, classes = CountTree(sets), classes.copy()
    for probe, tokens in enumerate(sets):
        if (classes[:probe] == classes[probe]).all():
            continue
        candidates = tree.candidates(probe, threshold)
        candidates = candidates[
            (candidates < probe) & (classes[candidates] != classes[probe])
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if meets_jaccard_threshold(
                _intersection_size(tokens, sets[candidate]),
                len(tokens),
                len(sets[candidate]),
                threshold,
            ):
                min_class, max_class = sorted(classes[[probe, candidate]])
                classes[classes == max_class] = min_class
                candidates = candidates[classes[candidates] != min_class]
    return classes


def _intersection_size(tokens: np.ndarray, other_tokens: np.ndarray) -> int:
    return np.count_nonzero(
        other_tokens.take(np.searchsorted(other_tokens, tokens), mode="clip") == tokens
    )
