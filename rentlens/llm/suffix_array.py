"""A suffix array over the word ids of one shard, with vectorized search."""

import numpy as np

from rentlens.llm import ragged

# A phrase may be very frequent in both the shard and the query, so process occurrences in batches.
_OCCURRENCE_BATCH_SIZE = 2**19


class SuffixArray:
    """Suffix array over ``words``, with the sorted suffix positions in ``order``.

    Words are zero-based integer ids. Every text must end in a unique sentinel id, which prevents
    matches from crossing text boundaries.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.order = _sort_suffixes(words)

    def maximal_matches(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find all exact matches with ``query`` that cannot be extended left or right.

        A match at ``query[i]`` must have at least ``min_lengths[i]`` words. This minimum must be
        positive and constant within each query text. Negative ids match nothing, and each query
        text must end in one.
        Returns the matches' positions in ``words``, their positions in ``query`` and their lengths.
        """
        low, high = self._search(query, min_lengths)
        matched_pos = np.flatnonzero(low < high)
        counts = (high - low)[matched_pos]
        first_hits = [np.zeros((2, 0), np.int64)]
        last_hits = [np.zeros((2, 0), np.int64)]
        for chunk in ragged.chunks(counts, _OCCURRENCE_BATCH_SIZE):
            query_pos = np.repeat(matched_pos[chunk], counts[chunk])
            shard_pos = self.order[
                ragged.concat_ranges(low[matched_pos[chunk]], counts[chunk])
            ]
            hits, hit_lengths = (
                np.stack([query_pos, shard_pos - query_pos]),
                min_lengths[query_pos],
            )
            first_hits.append(
                hits[:, self.words[shard_pos - 1] != query[query_pos - 1]]
            )
            last_hits.append(
                hits[
                    :,
                    self.words[shard_pos + hit_lengths]
                    != query[query_pos + hit_lengths],
                ]
            )
        # A match is a run of hits at the same offset, so sorting aligns its first and last hits.
        (first_pos, offset), (last_pos, _) = (
            hits[:, np.lexsort(hits)]
            for hits in (np.hstack(first_hits), np.hstack(last_hits))
        )
        return (
            first_pos + offset,
            first_pos,
            last_pos - first_pos + min_lengths[first_pos],
        )

    def _search(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` matching each query suffix's first ``min_lengths`` words."""
        low = np.zeros(len(query), np.int64)
        high = np.where(query < 0, 0, len(self.order))
        active, depth = np.arange(len(query)), 0
        while len(
            active := active[
                (low[active] < high[active]) & (min_lengths[active] > depth)
            ]
        ):
            word_ids = query[active + depth]
            low[active] = self._bisect(low[active], high[active], depth, word_ids)
            high[active] = self._bisect(low[active], high[active], depth, word_ids + 1)
            depth += 1
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose word at ``depth`` is >= ``target``."""
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.words[self.order[middle] + depth] < target[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    order = np.arange(len(words))
    rank = np.empty(len(words), np.int64)
    active = np.arange(len(words))
    keys = words
    prefix_len = 1
    while len(active):
        sort_indices = np.argsort(keys)
        suffixes = order[active][sort_indices]
        keys = keys[sort_indices]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[active] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], active, 0))
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        active = active[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * len(words) + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order
