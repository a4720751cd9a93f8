"""Words and shingles of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r, with A-Z
lower-cased.  Hashes depend on the bytes alone, so every task and every run
gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
#: Texts are worked on together up to this many bytes, which bounds a task's memory; a longer text goes alone.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(count, base, dtype=np.uint64))])


def chunks(texts: Sequence[str | None], size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(position of the first text, texts as UTF-8) in chunks of about ``size`` bytes."""
    first, part, total = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if text else b""
        if part and total + len(data) > size:
            yield first, part
            first, part, total = i, [], 0
        part.append(data)
        total += len(data) + 1
    if part:
        yield first, part


def hash_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``segment_hashes`` reads the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data) - 1), out=sums[1:])
    return sums


def segment_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``; ``inverse`` is ``inverse_powers(len(sums))``."""
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def inverse_powers(count: int) -> np.ndarray:
    return _powers(_INVERSE, count - 1)


class Words:
    """Every word of some texts: ``owner`` (text number), ``start``, ``end`` in ``data``, and ``hash``."""

    def __init__(self, texts: Sequence[bytes], lower: bool = True):
        joined = b" " + b" ".join(texts) + b" "
        self.data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
        space = _SPACE[self.data]
        self.start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        self.end = np.flatnonzero(~space[:-1] & space[1:]) + 1
        sums = hash_sums(self.data)
        self.hash = segment_hashes(sums, self.start, self.end, inverse_powers(len(sums)))
        firsts = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.owner = np.searchsorted(firsts, self.start, side="right") - 1

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """(positions of one occurrence of each distinct word, for every word its number among them)."""
        _, first, number = np.unique(self.hash, return_index=True, return_inverse=True)
        return first, number


def shingle_sets(texts: Sequence[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text.

    Texts with fewer words than a shingle have their whole sequence as one;
    texts without words have none.
    """
    words = Words(texts)
    owner, hashes = words.owner, words.hash
    found = np.zeros(len(hashes), dtype=np.uint64)
    counts = np.bincount(owner, minlength=len(texts))
    ends = np.cumsum(counts)
    for place, factor in enumerate(_PLACE):
        found[:len(hashes) - place] += hashes[place:] * factor
    found = mix(found)
    sets = []
    for start, end in zip(ends - counts, ends):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(found[start:end - SHINGLE_WORDS + 1]))
        elif end > start:
            short = (hashes[start:end] * _PLACE[:end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
