"""Word shingles of a text as 64-bit hashes, computed over the whole text at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
#: A to Z in lower case, white space as a blank.
_PLAIN = bytes(32 if i in (9, 10, 11, 12, 13) else i for i in bytes(range(256)).lower())
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([pow(_BASE, i + 1, 2**64) for i in range(WORDS)], np.uint64)


def _powers(length: int, _known: dict[str, np.ndarray] = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    if not _known or len(_known["up"]) <= length:
        size = max(1 << 16, 1 << length.bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _known[name] = np.multiply.accumulate(steps)
    return _known["up"], _known["down"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run, an empty one none.

    Words are what stands between ASCII white space, with A to Z in lower case.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_PLAIN), np.uint8)
    gaps = np.concatenate(([-1], np.flatnonzero(data == 32), [len(data)]))
    begins, ends = gaps[:-1] + 1, gaps[1:]
    if not (filled := ends > begins).all():
        begins, ends = begins[filled], ends[filled]
    if not len(begins):
        return np.empty(0, np.uint64)
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[:len(data)], out=sums[1:])
    words = _mixed((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))
    run = min(WORDS, len(words))
    total = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        total += words[i:len(words) - run + 1 + i] * _STEPS[i]
    total = np.sort(_mixed(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
