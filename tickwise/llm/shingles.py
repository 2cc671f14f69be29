"""Sets of word shingles as sorted 64-bit hashes, computed over whole byte arrays."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 18

U64 = np.uint64
_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
BASE = int(_random.integers(1 << 40, 1 << 62)) | 1
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, as far as they have been asked for."""

    def __init__(self, base: int):
        self.factors = U64(base), U64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, U64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, U64), np.full(size - 1, f)])) for f in self.factors
            )
        return self.up[:n], self.down[:n]


POWERS = Powers(BASE)


def find_words(text: bytes | memoryview) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and a hash for each run of bytes that aren't ASCII white space, A-Z read as a-z."""
    data, at, found = np.frombuffer(text, np.uint8), 0, []
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data) and not IS_SPACE[data[end]]:
            ahead = np.flatnonzero(IS_SPACE[data[end : end + BLOCK_BYTES]])
            end = end + int(ahead[0]) if len(ahead) else min(len(data), end + BLOCK_BYTES)
        block = data[at:end]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_SPACE[block], [True]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        up, down = POWERS(len(block) + 1)
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(BYTE_VALUES[block] * up[:-1])])
        hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))
        found.append((starts + at, ends + at, hashes))
        at = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64)
    starts, ends, hashes = (np.concatenate(part) for part in zip(*found, strict=True))
    return starts, ends, hashes


def shingle_set(text: bytes | memoryview) -> np.ndarray:
    """Sorted distinct hashes of the text's 5-word shingles.

    A text of fewer words has one shingle, all of its words; one without words has none.
    """
    _, _, words = find_words(text)
    width = min(len(words), SHINGLE_WORDS)
    if not width:
        return words
    n = len(words) - width + 1
    total = np.full(n, width, U64)
    for k in range(width):
        total = total * U64(0x9E3779B97F4A7C15) + words[k : k + n]
    return np.unique(mix(total))
