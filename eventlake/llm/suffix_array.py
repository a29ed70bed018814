"""Suffix array construction by prefix doubling. See Manber and Myers, "Suffix arrays" (1993)."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, and their interval ids.

    Adjacent suffixes share an interval if their common prefix has at least ``depth`` tokens, so
    intervals with multiple suffixes cover exactly the repeated substrings of that length or more.
    """
    keys = tokens
    ranks = np.empty(len(tokens), np.int64)
    prefix_length = 1
    while True:
        suffixes = np.argsort(keys)
        sorted_keys = keys[suffixes]
        intervals = np.ones(len(tokens), np.int64)
        intervals[1:] += np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        if prefix_length >= depth:
            return suffixes, intervals
        step = min(prefix_length, depth - prefix_length)
        ranks[suffixes] = intervals
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:]
        prefix_length += step
