"""The no-random-access (NRA) top-k algorithm (Fagin, Lotem and Naor, 2003) over the posting lists of one shard."""

from typing import NamedTuple

import numpy as np

_DEPTH_GROWTH = 4


class PostingLists(NamedTuple):
    """Posting lists sorted by descending impact. List ``i`` spans ``starts[i]:ends[i]`` of ``docs`` and ``impacts``.

    A posting adds its impact times its list's weight to the score of its document. Documents are numbered from 0.
    """

    docs: np.ndarray
    impacts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    weights: np.ndarray

    def only(self, selection: np.ndarray) -> "PostingLists":
        """Return a subset of the lists without copying their postings."""
        return self._replace(
            starts=self.starts[selection],
            ends=self.ends[selection],
            weights=self.weights[selection],
        )


class TopKResult(NamedTuple):
    """The top documents in rank order, their exact scores, and the number of postings read to find them."""

    docs: np.ndarray
    scores: np.ndarray
    postings_read: int


def top_documents(postings: PostingLists, doc_count: int, k: int) -> TopKResult:
    """Return the ``k`` documents with the highest positive scores, breaking ties by lowest document number.

    Lists are scanned sequentially in batches of increasing size. A document's partial score is its lower bound. Its
    upper bound adds the next weighted impact of each list in which it has not been seen. A candidate is pruned once its
    upper bound ranks below the ``k``-th lower bound, and a list's scan stops once all remaining candidates have been
    seen in it. The search ends when every candidate's bounds are equal, so the ranking and scores are exact.
    """
    cursors = postings.starts
    is_active = np.ones(len(postings.starts), bool)
    depth = k
    lower = np.zeros(doc_count, np.int64)
    is_candidate = np.ones(doc_count, bool)
    seen_docs = seen_lists = np.empty(0, np.intp)
    while is_active.any():
        read_counts = np.minimum(postings.ends - cursors, depth) * is_active
        batch_lists = np.repeat(np.arange(len(read_counts)), read_counts)
        positions = (
            np.arange(len(batch_lists))
            + (cursors - read_counts.cumsum() + read_counts)[batch_lists]
        )
        batch_docs = postings.docs[positions].astype(np.intp)
        np.add.at(
            lower,
            batch_docs,
            postings.weights[batch_lists] * postings.impacts[positions],
        )
        seen_docs = np.concatenate([seen_docs, batch_docs])
        seen_lists = np.concatenate([seen_lists, batch_lists])
        cursors = cursors + read_counts
        depth = min(depth * _DEPTH_GROWTH, doc_count)

        list_bounds = (
            postings.weights
            * postings.impacts.take(cursors, mode="clip")
            * (cursors < postings.ends)
        )
        upper = lower + list_bounds.sum()
        np.subtract.at(upper, seen_docs, list_bounds[seen_lists])
        is_candidate &= upper > 0
        if len(current_top_docs := _select_top_k(lower, is_candidate, k)) == k:
            kth_doc = current_top_docs[-1]
            is_candidate[: kth_doc + 1] &= upper[: kth_doc + 1] >= lower[kth_doc]
            is_candidate[kth_doc + 1 :] &= upper[kth_doc + 1 :] > lower[kth_doc]

        keep_mask = is_candidate[seen_docs]
        seen_docs = seen_docs[keep_mask]
        seen_lists = seen_lists[keep_mask]
        is_active = (list_bounds > 0) & (
            np.bincount(seen_lists, minlength=len(read_counts))
            < np.count_nonzero(is_candidate)
        )
    top_docs = _select_top_k(lower, is_candidate & (lower > 0), k)
    return TopKResult(top_docs, lower[top_docs], int((cursors - postings.starts).sum()))


def _select_top_k(scores: np.ndarray, is_candidate: np.ndarray, k: int) -> np.ndarray:
    docs = np.flatnonzero(is_candidate)
    if len(docs) > k:
        docs = docs[scores[docs] >= np.partition(scores[docs], -k)[-k]]
    return docs[np.argsort(-scores[docs], kind="stable")[:k]]
