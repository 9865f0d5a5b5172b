"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    """A segment with its prefix sums `before` and `after`. `lower` indexes the nearest earlier candidate with a smaller `before`."""

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, total) for each maximal scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, those to its left and right. Only segments with a
    positive total are returned, and none includes a zero-sum prefix or suffix.
    """
    prefix_sums = np.append(0.0, np.cumsum(scores))
    candidates: list[_Candidate] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start = position
        sum_before = prefix_sums[position]
        sum_after = prefix_sums[position + 1]
        lower_index = len(candidates) - 1
        while lower_index >= 0 and candidates[lower_index].before >= sum_before:
            lower_index = candidates[lower_index].lower
        while lower_index >= 0 and candidates[lower_index].after < sum_after:
            merged = candidates[lower_index]
            del candidates[lower_index:]
            start = merged.start
            sum_before = merged.before
            lower_index = merged.lower
        candidates.append(
            _Candidate(start, position + 1, sum_before, sum_after, lower_index)
        )
    return [
        (segment.start, segment.end, float(segment.after - segment.before))
        for segment in candidates
    ]
