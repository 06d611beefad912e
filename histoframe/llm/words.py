"""Words of whole texts as 64-bit hashes, found and computed for many texts at once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .shingles import _mixed, _powers

#: Bytes of text that are looked at together; a longer text is looked at alone, its words in such parts.
BLOCK = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_blocks(column: pa.Array, size: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as one block of UTF-8 bytes with A to Z in lower case and a line feed behind each text.

    Yields the number of the block's first text, the bytes and the place where each text starts. A missing
    text is empty.
    """
    first, held, waiting = 0, [], 0
    for i, text in enumerate(column):
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        if held and waiting + len(data) > size:
            yield first, *_block(held)
            first, held, waiting = i, [], 0
        held.append(data)
        waiting += len(data) + 1
    if held:
        yield first, *_block(held)


def _block(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    return _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)], starts


def find_words(data: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of bytes that are no ``gap`` (a table of 256 flags). The last byte must be one."""
    outside = gap[data]
    edges = np.flatnonzero(outside[1:] != outside[:-1]) + 1
    if not outside[0]:
        edges = np.concatenate(([0], edges))
    return edges[::2], edges[1::2]


def hash_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, the same wherever the word stands."""
    out = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        upto = max(at + 1, int(np.searchsorted(ends, begins[at] + BLOCK, "right")))
        low, high = begins[at], ends[upto - 1]
        if high - low > BLOCK:  # a single word
            out[at] = int.from_bytes(hashlib.blake2b(data[low:high].tobytes(), digest_size=8).digest(), "little")
        else:
            up, down = _powers(BLOCK)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(data[low:high] * up[:high - low], out=sums[1:])
            b, e = begins[at:upto] - low, ends[at:upto] - low
            out[at:upto] = _mixed((sums[e] - sums[b]) * down[b] + (e - b).astype(np.uint64))
        at = upto
    return out


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by its first word. Runs of no words have one hash."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - max(length, 1) + 1, length, np.uint64)
    for i in range(length):
        total += words[i:len(words) - length + 1 + i] * np.uint64(pow(_STEP, i + 1, 2**64))
    return _mixed(total)
