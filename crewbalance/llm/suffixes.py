"""An enhanced suffix array over a bounded batch of short segments (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class SuffixArray:
    """A suffix array and longest common prefix (LCP) array for selected suffixes of a batch of segments.

    Suffix i runs from `offset[i]` to the end of segment `owner[i]`. `lcp` is padded with a 0 at both ends,
    and is also 0 wherever adjacent suffixes share fewer than `min_length` leading bytes.
    """

    def __init__(
        self,
        segments: list[bytes],
        owner: np.ndarray,
        offset: np.ndarray,
        min_length: int,
    ) -> None:
        lengths = np.array([len(segment) for segment in segments])[owner] - offset
        width = int(lengths.max()) + 1
        padded = (
            np.array(segments, f"S{width + offset.max()}")
            .view(np.uint8)
            .reshape(len(segments), -1)
        )
        suffixes = sliding_window_view(padded, width, axis=1)
        order = np.lexsort((lengths, suffixes[owner, offset].view(f"S{width}").ravel()))
        self.owner = owner[order]
        self.offset = offset[order]
        lengths = lengths[order]

        sorted_suffixes = suffixes[self.owner, self.offset]
        mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
        mismatches[:, -1] = True
        prefix_lengths = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        self.lcp = np.concatenate(
            [[0], np.where(prefix_lengths >= min_length, prefix_lengths, 0), [0]]
        )

        # A suffix at the start of a segment has no preceding byte, so use a unique sentinel.
        preceding = padded[self.owner, self.offset - 1].astype(np.int64)
        preceding = np.where(self.offset > 0, preceding, -1 - np.arange(len(order)))
        self._left_changes = np.append(0, np.cumsum(preceding[1:] != preceding[:-1]))

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield `(start, end, length)` for each maximal repeat; the suffixes in [start, end) begin with it.

        A single stack-based scan traverses the LCP interval tree bottom-up. Every interval is right-maximal,
        and it is also left-maximal if its suffixes are preceded by at least two distinct bytes.
        """
        left_changes = self._left_changes.tolist()
        stack = [(0, 0)]
        indices = self._places_in_diverse_subtrees()
        for end, prefix_length in zip(indices.tolist(), self.lcp[indices].tolist()):
            start = end - 1
            while prefix_length < stack[-1][0]:
                length, start = stack.pop()
                if left_changes[start] != left_changes[end - 1]:
                    yield start, end, length
            if prefix_length > stack[-1][0]:
                stack.append((prefix_length, start))

    def subtrees(self) -> np.ndarray:
        """Return the top-level subtree boundaries. Suffixes in a subtree share their first `min_length` bytes."""
        return np.flatnonzero(self.lcp == 0)

    def _places_in_diverse_subtrees(self) -> np.ndarray:
        """Return the LCP indices within left-diverse subtrees, the only ones that can contain a maximal repeat."""
        bounds = self.subtrees()
        is_left_diverse = (
            self._left_changes[bounds[:-1]] != self._left_changes[bounds[1:] - 1]
        )
        return 1 + np.flatnonzero(np.repeat(is_left_diverse, np.diff(bounds)))
