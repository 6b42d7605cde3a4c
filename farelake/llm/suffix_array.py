"""Suffix arrays by induced sorting, vectorised with numpy.

Suffixes are classified as L (larger than their right neighbour) or S (smaller).
The leftmost S suffixes of each run (LMS) are sorted through their substrings, and the
order of all other suffixes is induced from them in two linear scans. A scan visits
one bucket of equal first bytes at a time, so each step handles whole arrays.
"""

from __future__ import annotations

import numpy as np

from farelake.llm.tokens import prefix_hash, span_hash


def _append(buckets: list[list[np.ndarray]], text: np.ndarray, places: np.ndarray) -> None:
    """Add places to the bucket of their byte, in the given order."""
    if len(places):
        keys = text[places]
        order = np.argsort(keys, kind="stable")
        bounds = np.flatnonzero(np.diff(keys[order])) + 1
        for part in np.split(places[order], bounds):
            buckets[text[part[0]]].append(part)


def _filled(arrived: list[np.ndarray], text: np.ndarray, wanted: np.ndarray, byte: int) -> np.ndarray:
    """A bucket's places with those that it induces within itself, wave by wave."""
    waves = list(arrived)
    front = np.concatenate(waves) if waves else np.zeros(0, np.int64)
    while len(front):
        before = front[front > 0] - 1
        front = before[wanted[before] & (text[before] == byte)]
        waves.append(front)
    return np.concatenate(waves) if waves else front


def _induced(text: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """The order of all suffixes, induced from LMS suffixes in the given order."""
    starts: list[list[np.ndarray]] = [[] for _ in range(256)]
    _append(starts, text, lms)
    larges: list[list[np.ndarray]] = [[] for _ in range(256)]
    large = ~small
    larges[text[-1]].append(np.array([len(text) - 1]))
    upper = []
    for byte in range(256):
        own = _filled(larges[byte], text, large, byte)
        upper.append(own)
        seen = np.concatenate([own, *starts[byte]])
        before = seen[seen > 0] - 1
        _append(larges, text, before[large[before] & (text[before] > byte)])
    smalls: list[list[np.ndarray]] = [[] for _ in range(256)]
    result = []
    for byte in range(255, -1, -1):
        own = _filled(smalls[byte], text, small, byte)
        result.append(np.concatenate([upper[byte], own[::-1]]))
        seen = np.concatenate([own, upper[byte][::-1]])
        before = seen[seen > 0] - 1
        _append(smalls, text, before[small[before] & (text[before] < byte)])
    return np.concatenate(result[::-1])


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes of a byte array in order; with ``depth`` only by that many bytes at least."""
    if len(text) < 2:
        return np.arange(len(text))
    turns = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    at_turn = np.append(text[turns[:-1]] < text[turns[:-1] + 1], False)
    small = np.repeat(at_turn, np.diff(turns, prepend=-1))
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) < 2:
        return _induced(text, small, lms)
    # The first scan orders the LMS substrings; equal ones get equal names.
    order = _induced(text, small, lms)
    number = np.full(len(text), -1)
    number[lms] = np.arange(len(lms))
    order = number[order]
    order = order[order >= 0]
    ends = np.append(lms[1:] + 1, len(text))
    content = span_hash(prefix_hash(text), lms, ends) ^ (ends - lms).astype(np.uint64)
    content[-1] = ~content[-1]
    names = np.empty(len(lms), np.int64)
    names[order] = np.cumsum(np.append(False, content[order[1:]] != content[order[:-1]]))
    # Then the string of names is sorted, doubling the compared length each time. An LMS
    # substring has two bytes or more beyond those it shares with the next.
    step = 1
    while names[order[-1]] < len(lms) - 1 and (depth is None or 2 * step < depth):
        following = np.full(len(lms), -1)
        following[:-step] = names[step:]
        order = np.lexsort((following, names))
        changed = (names[order[1:]] != names[order[:-1]]) | (following[order[1:]] != following[order[:-1]])
        renamed = np.empty(len(lms), np.int64)
        renamed[order] = np.cumsum(np.append(False, changed))
        names, step = renamed, 2 * step
        if step >= len(lms):
            break
    return _induced(text, small, lms[order])


def repeats_predecessor(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``order``, whether its first ``length`` bytes equal those of the place before it.

    Every place must have ``length`` bytes left. Eight bytes are compared at a time.
    """
    eight = np.zeros(max(0, len(text) - 7), np.uint64)
    for i in range(8):
        eight |= text[i : len(text) - 7 + i].astype(np.uint64) << np.uint64(8 * i)
    same = np.ones(len(order), bool)
    same[:1] = False
    for at in [*range(0, length - 7, 8), length - 8]:
        same[1:] &= eight[order[1:] + at] == eight[order[:-1] + at]
    return same
