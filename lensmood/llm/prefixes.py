"""Token-combination prefix filtering (Wang et al., 2016): any two similar sets share at least one signature.

Tokens are sorted by ascending frequency, bucketed into frequency classes, and hashed into groups within each
class. A signature is either a single rare token or k tokens from one group of the k-th class. A set that
shares no signature can contain at most k - 1 tokens of such a group, so each additional token is a guaranteed
mismatch. The prefix is extended until there are more mismatches than the threshold allows.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor


def compute_signatures(
    size: int,
    tokens: list[int],
    frequencies: list[int],
    threshold: Fraction,
    class_limits: Sequence[int],
) -> dict[int, int]:
    """Map each signature of a set to the largest matching set size for which it can be the first shared signature.

    `tokens` are the tokens that also occur in other sets, rarest first. The remaining `size - len(tokens)` are
    unique to this set and sort before them. Tokens with a frequency up to `class_limits[0]` are used singly,
    those up to `class_limits[1]` in pairs, and so on.

    Larger sets need more groups to limit the number of combinations. A pair of sets uses the grouping of the
    smaller set, whose size is rounded down to a power of two, so signatures are generated once for each such
    power that a matching set could have.
    """
    combination_sizes = [
        1 + bisect_left(class_limits, frequency) for frequency in frequencies
    ]
    min_overlap = math.ceil(threshold * size)
    max_match_sizes = {}
    for size_bits in range(min_overlap.bit_length(), size.bit_length() + 1):
        n_groups = _group_count(1 << size_bits - 1, threshold, len(class_limits))
        signatures_per_token = _iter_signature_combinations(
            tokens, combination_sizes, n_groups
        )
        for max_overlap, signatures in zip(
            range(len(tokens), min_overlap - 1, -1), signatures_per_token
        ):
            max_size = (
                max_overlap
                + max_overlap * threshold.denominator // threshold.numerator
                - size
            )
            for signature in signatures:
                max_match_sizes[signature] = max(
                    max_match_sizes.get(signature, max_size), max_size
                )
    return max_match_sizes


def _group_count(size: int, threshold: Fraction, n_frequent_classes: int) -> int:
    """Return about one group per prefix token, capped so that the extended prefix still fits in the set."""
    extra_tokens_per_group = max(sum(range(n_frequent_classes + 1)), 1)
    return min(
        math.floor((1 - threshold) * size) + 1,
        (math.ceil(threshold * size) - 1) // extra_tokens_per_group,
    )


def _iter_signature_combinations(
    tokens: list[int], combination_sizes: list[int], n_groups: int
) -> Iterator[list[int]]:
    """Yield the signatures that each token completes, if any. If `n_groups` is 0, each token is its own signature."""
    groups = defaultdict(list)
    for token, combination_size in zip(tokens, combination_sizes):
        if combination_size == 1 or not n_groups:
            yield [token]
            continue
        seen_tokens = groups[combination_size, token % n_groups]
        if len(seen_tokens) >= combination_size - 1:
            yield [
                reduce(xor, other_tokens, token)
                for other_tokens in combinations(seen_tokens, combination_size - 1)
            ]
        seen_tokens.append(token)
