"""Two-stage suffix sorting of chosen positions of a byte string, and common prefixes.

A suffix is *rising* if it is smaller than the suffix one byte further on.  Only rising suffixes
are compared with each other.  Every other suffix is its first byte followed by a smaller suffix,
so one scan over the buckets of first bytes, from the smallest, puts them into place.
"""

from __future__ import annotations

import numpy as np

from starmart.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def padded(data: np.ndarray, depth: int) -> np.ndarray:
    """``data`` with an end that closes every chain of falling suffixes and can be read past."""
    end = np.zeros(depth + 16, np.uint8)
    end[1] = 255
    return np.concatenate([data, end])


def _load(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as numbers that compare as the bytes do."""
    return np.ndarray(len(text) - 7, ">u8", text, strides=(1,))[at].astype(np.uint64)


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """``wanted`` positions (ascending) of a ``padded`` text, in the order of their suffixes.

    Suffixes that agree in their first ``depth`` bytes lie together, in any order.
    """
    if not len(wanted):
        return wanted
    # Where the next different byte lies decides whether a suffix rises.
    turns = np.flatnonzero(text[1:] != text[:-1])
    rises = text[turns + 1] > text[turns]
    rising = np.repeat(rises, np.diff(np.concatenate([[-1], turns])))
    # A falling suffix needs the one after it, up to the next rising one.
    stops = np.flatnonzero(rising)
    ends = stops[np.searchsorted(stops, wanted)]
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, wanted, 1)
    np.add.at(change, ends + 1, -1)
    needed = np.cumsum(change[:-1]) > 0
    falling = needed[: len(rising)] & ~rising
    sorted_rising = _compare(text, np.flatnonzero(needed[: len(rising)] & rising), depth)

    def before(at: np.ndarray) -> np.ndarray:
        at = at[at > 0] - 1
        return at[falling[at]]

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def deal(at: np.ndarray) -> None:
        first = text[at]
        order = np.argsort(first, kind="stable")
        cuts = np.cumsum(np.bincount(first, minlength=256))
        for byte in np.unique(first):
            waiting[byte].append(at[order[cuts[byte - 1] if byte else 0 : cuts[byte]]])

    out = []
    bounds = np.searchsorted(text[sorted_rising], np.arange(257))
    for byte in range(256):
        at = np.concatenate(waiting[byte]) if waiting[byte] else sorted_rising[:0]
        waiting[byte] = []
        while len(at):
            out.append(at)
            found = before(at)
            same = text[found] == byte
            deal(found[~same])
            at = found[same]
        at = sorted_rising[bounds[byte] : bounds[byte + 1]]
        out.append(at)
        deal(before(at))
    order = np.concatenate(out)
    keep = np.zeros(len(text), bool)
    keep[wanted] = True
    return order[keep[order]]


def _compare(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their next ``depth`` bytes, eight bytes at a time.

    ``group`` numbers the suffixes that are still equal; a group leaves once all ``depth`` bytes
    of its members have the same hash, as no further comparison can part them.
    """
    key = _load(text, at)
    order = np.argsort(key)
    at, key = at[order], key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    open_, read = np.arange(len(at)), 8
    while read < depth and len(open_):
        group = np.cumsum(new) - 1
        sizes = np.bincount(group)
        alone = sizes[group] == 1
        if read == 16:
            prints = fingerprints(text, at[open_], depth)
            starts = np.flatnonzero(new)
            alone |= (np.minimum.reduceat(prints, starts) == np.maximum.reduceat(prints, starts))[group]
        open_, group = open_[~alone], group[~alone]
        if not len(open_):
            break
        members = at[open_]
        key = _load(text, members + read)
        order = np.lexsort((key, group))
        at[open_], key, group = members[order], key[order], group[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
        read += 8
    return at


def fingerprints(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes (eight or more) from each position on."""
    out = np.zeros(len(at), np.uint64)
    for step in [*range(0, length - 8, 8), length - 8]:
        out = (out ^ _load(text, at + step)) * _STEP
        out ^= out >> np.uint64(29)
    return mix(out)


def same_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix of ``order``, whether it shares ``length`` bytes with the one before it."""
    same = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    for step in [*range(0, length - 8, 8), length - 8]:
        left = left[_load(text, order[left] + step) == _load(text, order[left - 1] + step)]
    same[left] = True
    return same
