"""Word shingles of whole texts as 64-bit hashes, computed on byte arrays.

Words are runs of bytes other than space and the control characters 9 to 13, with A-Z lowered.
The hash of a word is a difference of running sums over the bytes, so all words of many texts
come out of a few array operations.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

WIDTH = 5
#: Bytes that are hashed at once; longer texts are cut between words.
STEP_BYTES = 1 << 18

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_PLACE = _rng.integers(0, 2**64, WIDTH + 1, np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for every byte of a step."""
    power = lambda base: np.cumprod(np.full(STEP_BYTES + 2, base, np.uint64)) * np.uint64(pow(base, -1, 2**64))
    return power(_BASE), power(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start) of every word in at most ``STEP_BYTES`` bytes."""
    raw = np.frombuffer(data, np.uint8)
    edge = np.diff(np.concatenate([[True], _SPACE[raw], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    power, inverse = _powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * power[:len(raw)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts


def _words_of_long(data: bytes) -> np.ndarray:
    """Words of a text of any length, cut into steps between words."""
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + STEP_BYTES)
        if end < len(data):
            cut = max(data.rfind(bytes([c]), at, end) for c in (9, 10, 11, 12, 13, 32))
            if cut < at:  # one word longer than a step: hash its steps, then their hashes
                rest = [data.find(bytes([c]), end) for c in (9, 10, 11, 12, 13, 32)]
                stop = min([r for r in rest if r >= 0], default=len(data))
                parts = [_word_hashes(data[i:min(stop, i + STEP_BYTES)])[0][0] for i in range(at, stop, STEP_BYTES)]
                found.append(np.array([functools.reduce(lambda a, b: (int(a) * _BASE + int(b)) % 2**64, parts)], np.uint64))
                at = stop
                continue
            end = cut + 1
        found.append(_word_hashes(data[at:end])[0])
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order."""
    waiting: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        hashes, starts = _word_hashes(b" ".join(waiting))
        bounds = np.cumsum([len(w) + 1 for w in waiting])[:-1]
        yield from np.split(hashes, np.searchsorted(starts, bounds))
        waiting.clear()

    for text in texts:
        data = (text or "").encode().lower()
        if size + len(data) + 1 > STEP_BYTES and waiting:
            yield from flush()
            size = 0
        if len(data) >= STEP_BYTES:
            yield _words_of_long(data)
        else:
            waiting.append(data)
            size += len(data) + 1
    if waiting:
        yield from flush()


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``WIDTH`` words, in order; of the whole text when it has fewer."""
    if not len(words):
        return words
    width = min(WIDTH, len(words))
    n = len(words) - width + 1
    total = np.full(n, int(_PLACE[WIDTH]) * width % 2**64, np.uint64)
    for i in range(width):
        total += words[i:i + n] * _PLACE[i]
    return mix(total)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Ascending distinct shingle hashes of each text."""
    return (np.unique(shingles(words)) for words in word_hashes(texts))
