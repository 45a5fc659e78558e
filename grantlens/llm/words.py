"""Words as 64-bit hashes, for operators that count or compare them in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all of their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _B
    values = (values ^ (values >> np.uint64(32))) * _B
    return values ^ (values >> np.uint64(32))


class WordHashes(dict):
    """Word (bytes) -> unsigned 64-bit hash. Keeps recent words; starts afresh
    when it holds ``limit`` of them, so memory stays bounded."""

    def __init__(self, limit: int = 200_000):
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def hash_words(words: pa.Array) -> np.ndarray:
    """Unsigned 64-bit hashes of many different words at once. They are not those of
    ``WordHashes``."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    sizes = np.diff(offsets)
    codes = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64) + np.uint64(1)
    place = np.arange(len(codes)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    powers = np.cumprod(np.full(sizes.max(initial=0), _A), dtype=np.uint64)
    total = np.append(np.uint64(0), np.cumsum(codes * powers[place], dtype=np.uint64))
    ends = offsets - offsets[0]
    return mix(total[ends[1:]] - total[ends[:-1]])


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case."""
    return (text or b"").lower().split()


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words. Fewer words count as
    one run; no words give none."""
    if not len(words):
        return words
    run = min(size, len(words))
    n = len(words) - run + 1
    total = np.full(n, run, np.uint64)
    for i in range(run):
        total = total * _A + words[i : i + n]
    return np.unique(mix(total))
