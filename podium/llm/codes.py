"""Texts as arrays of numbers, for counting and comparing passages in bulk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: ASCII characters that separate words, and the space all of them become.
_SPACED = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
_P = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled (the finaliser of the SplitMix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def sliced(texts: list[str], most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``most`` characters each; a longer text stands alone."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def coded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each starts (and the last ends).

    Letters are in lower case, and each run of ASCII punctuation and white
    space is one space. Every text starts and ends with a space.
    """
    parts = [b" " + t.lower().encode("utf-8", "replace").translate(_SPACED) + b" " for t in texts]
    ends = np.cumsum([0, *map(len, parts)])
    codes = np.frombuffer(b"".join(parts), np.uint8)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    keep[ends[:-1]] = True
    kept = np.concatenate(([0], np.cumsum(keep)))
    return codes[keep], kept[ends]


def grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the ``q`` codes from each position on (``q`` - 1 positions fewer)."""
    total, width = None, 0
    block, size = codes.astype(np.uint64) + np.uint64(1), 1
    while q:  # blocks of 1, 2, 4 ... codes, joined as the bits of q tell
        if q & 1:
            if total is None:
                total = block
            else:
                n = len(block) - width
                total = total[:n] + block[width:] * _power(width) if n > 0 else block[:0]
            width += size
        q >>= 1
        if q:
            block = block[: max(0, len(block) - size)] + block[size:] * _power(size)
            size *= 2
    return mixed(total)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_P), n, 1 << 64))


def word_hashes(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of :func:`coded` texts, and each text's first word's number."""
    space = codes == 32
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    last = np.flatnonzero(~space[:-1] & space[1:]) + 1
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    lengths = last - first
    begin = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum(), dtype=np.int32)
    at -= np.repeat(begin.astype(np.int32), lengths)
    weighted = (_P ** np.arange(int(lengths.max()), dtype=np.uint64))[at]
    weighted *= codes[~space] + np.uint8(1)  # No byte of UTF-8 is 255.
    summed = np.add.reduceat(weighted, begin)
    return mixed(summed + lengths.astype(np.uint64)), np.searchsorted(first, starts)


def shingles(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and each text's first run's number (and the end).

    A text with fewer words, but one at least, has a single run of all of them.
    """
    hashes, first = word_hashes(*coded(texts))
    count = np.diff(first)
    runs = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    ends = np.concatenate(([0], np.cumsum(runs)))
    begin = np.arange(ends[-1]) - np.repeat(ends[:-1] - first[:-1], runs)
    stop = np.repeat(first[1:], runs)
    total = np.zeros(len(begin), np.uint64)
    padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
    for j in range(words):
        total = total * _P + np.where(begin + j < stop, padded[begin + j], np.uint64(0))
    return mixed(total), ends
