"""Vectorized 64-bit hashes of words and shingles over many texts at once.

All texts of a slice are laid out as one array of code points.  A prefix sum
of ``code * BASE**position`` gives the hash of any span in constant time.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

BASE = 0x9E3779B97F4A7C15
SLICE_CHARS = 1 << 20

_U = np.uint64
_powers = (np.ones(1, _U), np.ones(1, _U))
_is_word = None


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64 output bits."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1) from mixed hashes."""
    return ((x >> _U(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _power_tables(n: int):
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_CHARS * 2)
        both = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            steps = np.full(size, base, _U)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=_U))
        _powers = tuple(both)
    return _powers


def slices(texts: list, limit: int = SLICE_CHARS):
    """Index ranges of ``texts`` that hold about ``limit`` characters each (a longer text stands alone)."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


class Layout:
    """The lower-cased texts of one slice as code points, with span hashes."""

    def __init__(self, texts: list):
        parts = [t.lower() if t else "" for t in texts]
        self.codes = np.frombuffer(("\n".join(parts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
        self.lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts = np.concatenate([[0], np.cumsum(self.lengths + 1)[:-1]]).astype(np.int64)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.codes) + 1, _U)
        np.cumsum((self.codes.astype(_U) + _U(1)) * _power_tables(len(sums))[0][:len(self.codes)], out=sums[1:])
        return sums

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = self._sums
        return mix((sums[end] - sums[start]) * _power_tables(len(sums))[1][start])

    def windows(self, size: int):
        """(hash, text index) of every span of ``size`` characters; a shorter text is one span, an empty one has none."""
        codes = np.concatenate([self.codes, np.zeros(size, self.codes.dtype)]).astype(_U) + _U(1)
        n = len(self.codes)
        hashes = codes[size - 1:n + size - 1].copy()
        for i in range(size - 2, -1, -1):
            hashes *= _U(BASE)
            hashes += codes[i:n + i]
        count = np.maximum(self.lengths - size + 1, 0)
        inside = np.repeat(np.tile([True, False], len(count)), np.stack([count, self.lengths + 1 - count], axis=1).reshape(-1))
        hashes, owner = mix(hashes[inside]), np.repeat(np.arange(len(count)), count)
        short = np.flatnonzero((self.lengths > 0) & (self.lengths < size))
        if len(short):
            start = self.starts[short]
            hashes = np.concatenate([hashes, self.spans(start, start + self.lengths[short])])
            owner = np.concatenate([owner, short])
        return hashes, owner

    def words(self, places: bool = False):
        """(hash, text index) of every run of letters and digits, in order; with ``places`` also its start and end."""
        global _is_word
        if _is_word is None:
            _is_word = np.array([chr(i).isalnum() for i in range(0xFFFF)] + [True])
        inside = np.zeros(len(self.codes) + 1, np.int8)
        inside[1:] = _is_word[np.minimum(self.codes, 0xFFFF)]
        edges = np.flatnonzero(np.diff(inside))
        start, end = edges[0::2], edges[1::2]
        found = self.spans(start, end), np.searchsorted(self.starts, start, side="right") - 1
        return (*found, start, end) if places else found


def word_shingles(words: np.ndarray, owner: np.ndarray, size: int):
    """(hash, text index) of every window of ``size`` words; a shorter text is one shingle of all its words."""
    weights = mix(np.arange(1, size + 1, dtype=_U) * _U(BASE)) | _U(1)
    n = len(words) - size + 1
    out_h, out_o = np.empty(0, _U), np.empty(0, np.int64)
    if n > 0:
        h = np.zeros(n, _U)
        for i in range(size):
            h += words[i:i + n] * weights[i]
        whole = owner[:n] == owner[size - 1:]
        out_h, out_o = mix(h[whole]), owner[:n][whole]
    ids, first, count = np.unique(owner, return_index=True, return_counts=True)
    short = count < size
    if short.any():
        place = np.arange(len(words)) - np.repeat(first, count)
        few = np.repeat(short, count)
        terms = words[few] * weights[np.minimum(place[few], size - 1)]
        ends = np.concatenate([[0], np.cumsum(count[short])[:-1]])
        out_h = np.concatenate([out_h, mix(np.add.reduceat(terms, ends) + count[short].astype(_U))])
        out_o = np.concatenate([out_o, ids[short]])
    return out_h, out_o


def numbered(hashes: np.ndarray, owner: np.ndarray):
    """Turn a multiset into a set: the n-th copy of a hash in a text becomes an element of its own.

    The Jaccard similarity of the resulting sets is the weighted Jaccard
    similarity of the original counts.
    """
    key = mix(hashes ^ mix(owner.astype(_U) + _U(BASE)))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key), bool)
    same[1:] = key[order][1:] == key[order][:-1]
    index = np.arange(len(key))
    copy = index - np.maximum.accumulate(np.where(same, 0, index))
    out = hashes[order]
    again = copy > 0
    out[again] = mix(out[again] + copy[again].astype(_U) * _U(BASE))
    return out, owner[order]


def tagged(hashes: np.ndarray, owner: np.ndarray, texts: int):
    """The hashes with their text index in the highest bits, and the number of lower bits; sorted, they lie text by text."""
    low = 64 - max(int(texts - 1).bit_length(), 1)
    return owner.astype(_U) << _U(low) | hashes >> _U(64 - low), low


def distinct(hashes: np.ndarray, owner: np.ndarray, texts: int):
    """(hash, text index) without repeats, text by text."""
    keys, low = tagged(hashes, owner, texts)
    keys.sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    return keys << _U(64 - low), (keys >> _U(low)).astype(np.int64)


def overlap(left, right, pairs: int) -> np.ndarray:
    """Jaccard similarity of each pair of sets, given as (hash, pair index) arrays; 0 for two empty sets."""
    keys, low = tagged(*map(np.concatenate, zip(left, right)), pairs)
    keys.sort()
    both = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> _U(low)).astype(np.int64), minlength=pairs)
    total = np.bincount(left[1], minlength=pairs) + np.bincount(right[1], minlength=pairs) - both
    return both / np.maximum(total, 1)
