"""Top-k search with no random access (Fagin, Lotem and Naor, "Optimal aggregation algorithms", 2001).

Each term's posting list is sorted by descending impact and is only scanned sequentially. The postings
read so far give a lower bound on a document's score. The upper bound adds the next impact of each
list that may still contain the document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelsift.kernels.arrays import positions_in_runs

# The read size grows geometrically, so the score bounds are only recomputed a few times.
FIRST_READ = 32
_READ_GROWTH_FACTOR = 3


class TopKResult(NamedTuple):
    """The top `documents` in rank order, their exact `scores`, and the number of postings read."""

    documents: np.ndarray
    scores: np.ndarray
    n_read: int


@dataclass(frozen=True)
class ImpactLists:
    """Concatenated posting lists: list `i` has the `documents` and `impacts` from `offsets[i]` to `offsets[i + 1]`.

    Documents are numbered from 0, and `floors` holds a lower bound on each document's impacts.
    """

    offsets: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    floors: np.ndarray

    def top(self, list_ids: np.ndarray, weights: np.ndarray, k: int) -> TopKResult:
        """Return the `k` highest positive sums of weight times impact over `list_ids`. Lower document ids win ties.

        A document is *unresolved* while its bounds differ and its upper bound can still reach the
        current top k. Lists that may contain an unresolved document are scanned until no such document
        remains, at which point membership, order and scores are all final.
        """
        cursors = self.offsets[list_ids].astype(np.int64)
        ends = self.offsets[list_ids + 1]
        lower = np.zeros(len(self.floors), np.int64)
        seen_lists = seen_docs = np.zeros(0, np.int64)
        counts = np.minimum(ends - cursors, FIRST_READ)
        read_size = FIRST_READ
        while True:
            list_indices = np.repeat(np.arange(len(list_ids)), counts)
            positions = cursors[list_indices] + positions_in_runs(counts)
            np.add.at(
                lower,
                self.documents[positions],
                weights[list_indices] * self.impacts[positions],
            )
            cursors += counts
            frontier = np.where(
                cursors < ends, self.impacts.take(cursors, mode="clip"), 0
            )

            # Track a scanned posting only while its list could otherwise still contain the document.
            seen_lists = np.append(seen_lists, list_indices)
            seen_docs = np.append(seen_docs, self.documents[positions])
            is_relevant = frontier[seen_lists] >= self.floors[seen_docs]
            seen_lists = seen_lists[is_relevant]
            seen_docs = seen_docs[is_relevant]
            upper = lower + self._headroom(
                frontier, weights * frontier, seen_lists, seen_docs
            )

            top_docs = _top_k_documents(lower, k)
            is_unresolved = (upper > lower) & _can_reach_top_k(
                upper, lower, top_docs, k
            )
            if not is_unresolved.any():
                return TopKResult(
                    top_docs,
                    lower[top_docs],
                    int((cursors - self.offsets[list_ids]).sum()),
                )
            n_candidates = np.searchsorted(
                np.sort(self.floors[is_unresolved]), frontier, side="right"
            )
            needs_scan = n_candidates > np.bincount(
                seen_lists[is_unresolved[seen_docs]], minlength=len(list_ids)
            )
            read_size *= _READ_GROWTH_FACTOR
            counts = np.minimum(ends - cursors, read_size) * needs_scan

    def _headroom(
        self,
        frontier: np.ndarray,
        gains: np.ndarray,
        seen_lists: np.ndarray,
        seen_docs: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum score each document can still gain.

        Only lists where the document is unseen and whose next impact is at least its floor contribute.
        """
        descending_order = np.argsort(-frontier)
        n_eligible_lists = np.searchsorted(
            -frontier[descending_order], -self.floors, side="right"
        )
        headroom = np.append(0, np.cumsum(gains[descending_order]))[n_eligible_lists]
        np.subtract.at(headroom, seen_docs, gains[seen_lists])
        return headroom


def _top_k_documents(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the documents with the `k` highest positive scores, in rank order."""
    candidates = np.flatnonzero(scores > 0)
    if len(candidates) > k:
        candidates = candidates[
            scores[candidates] >= np.partition(scores[candidates], -k)[-k]
        ]
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _can_reach_top_k(
    upper: np.ndarray, lower: np.ndarray, top_docs: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of documents that can still make the top `k`. A lower id only needs to tie the k-th document."""
    if len(top_docs) < k:
        return upper > 0
    kth_doc = top_docs[-1]
    return np.append(
        upper[: kth_doc + 1] >= lower[kth_doc], upper[kth_doc + 1 :] > lower[kth_doc]
    )
