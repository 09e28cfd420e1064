"""Suffix arrays by induced sorting, with whole buckets handled by numpy at a time."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (bytes) in sorted order.

    Suffixes are classed as smaller or larger than their successor. The leftmost smaller
    ones are sorted by their substrings; all others follow from them in two passes.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = _smaller_than_next(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induced(text, smaller, lms)
    if len(lms) < 2:
        return order
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    ranked = order[is_lms[order]]
    names = np.empty(n, np.int64)
    names[ranked] = np.cumsum(_differs_from_previous(text, lms, ranked))
    return _induced(text, smaller, lms[_sorted_suffixes(names[lms])])


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before its successor; equal characters look further on."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = np.sign(np.diff(text.astype(np.int16)))
    step[-1] = -1  # the empty suffix sorts first
    place = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(place[::-1])[::-1]] > 0


def _induced(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order.

    A suffix precedes or follows as its successor does, so each bucket (first character)
    is filled from those before it, then the smaller ones from those behind it.
    """
    letters = np.unique(text).tolist()
    seeds = {c: lms[text[lms] == c] for c in letters}
    larger = _fill(text, ~smaller, letters, seeds, np.array([len(text) - 1]))
    rest = {c: part[::-1] for c, part in larger.items()}
    less = _fill(text, smaller, letters[::-1], rest, np.empty(0, np.int64))
    return np.concatenate([part for c in letters for part in (larger[c], less[c][::-1])])


def _fill(text: np.ndarray, wanted: np.ndarray, letters: list[int], others: dict[int, np.ndarray],
          start: np.ndarray) -> dict[int, np.ndarray]:
    """The ``wanted`` suffixes per bucket, in the order in which the buckets are passed.

    ``others`` are the bucket's remaining suffixes, passed after the wanted ones.
    """
    waiting: dict[int, list[np.ndarray]] = {c: [] for c in letters}
    for place in start:
        waiting[int(text[place])].append(np.array([place]))
    done = {}
    for c in letters:
        wave = np.concatenate([*waiting.pop(c), np.empty(0, np.int64)])
        waves = [wave]
        while len(wave):  # runs of one character stay in their bucket
            wave = wave[wave > 0] - 1
            wave = wave[wanted[wave] & (text[wave] == c)]
            waves.append(wave)
        done[c] = np.concatenate(waves)
        before = np.concatenate([done[c], others[c]])
        before = before[before > 0] - 1
        before = before[wanted[before] & (text[before] != c)]
        heads = text[before]
        before = before[np.argsort(heads, kind="stable")]
        found, counts = np.unique(heads, return_counts=True)
        for head, part in zip(found.tolist(), np.split(before, np.cumsum(counts)[:-1])):
            waiting[head].append(part)
    return done


def _differs_from_previous(text: np.ndarray, lms: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """For sorted leftmost-smaller substrings, whether each differs from the one before."""
    ends = np.full(len(text), len(text))
    ends[lms[:-1]] = lms[1:] + 1
    lengths = ends[ranked] - ranked
    differs = np.ones(len(ranked), bool)
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    # The last substring runs to the end of the text and equals no other.
    pairs = pairs[(ranked[pairs] != lms[-1]) & (ranked[pairs - 1] != lms[-1])]
    offset = 0
    while len(pairs):
        pairs = pairs[text[ranked[pairs] + offset] == text[ranked[pairs - 1] + offset]]
        offset += 1
        ended = lengths[pairs] == offset
        differs[pairs[ended]] = False
        pairs = pairs[~ended]
    return differs


def _sorted_suffixes(names: np.ndarray) -> np.ndarray:
    """Suffix order of the much shorter string of names, by doubling the compared length.

    Its alphabet is nearly as large as the string, so buckets would hold one entry each.
    """
    rank, step = names, 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:]
        pair = rank * (len(names) + 2) + following
        values, rank = np.unique(pair, return_inverse=True)
        rank += 1
        if len(values) == len(names):
            return np.argsort(rank)
        step *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Per text position, how many bytes its suffix shares with the one sorted before it.

    Values stop at ``limit``. The array is in text order (permuted), not in suffix order.
    """
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    shared = np.zeros(len(text), np.int64)
    previous = np.full(len(text), -1)
    previous[order[1:]] = order[:-1]
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    live = np.flatnonzero(previous >= 0)
    for offset in range(0, limit, 8):
        same = words[live + offset] == words[previous[live] + offset]
        whole = same.all(axis=1)
        shared[live] += np.where(whole, 8, np.argmin(same, axis=1))
        live = live[whole]
        live = live[np.maximum(live, previous[live]) + offset + 8 < len(text)]
    return np.minimum(np.minimum(shared, limit), len(text) - np.maximum(np.arange(len(text)), previous))
