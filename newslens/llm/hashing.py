"""Vectorised 64-bit hashes of byte strings, words and word shingles.

``prefix_sums`` makes the hash of any substring a two-element lookup: byte
``i`` contributes ``code[byte] * BASE**i`` modulo 2**64, and dividing by
``BASE**start`` (``BASE`` is odd, so it has an inverse) makes equal strings
hash equally wherever they stand.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SHINGLE_WORDS = 5

#: Bytes of text hashed at a time; longer texts are cut between words.
CHUNK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_CODES = mix((np.arange(256, dtype=U64) + U64(1)) * U64(BASE))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def powers(of: int, n: int) -> np.ndarray:
    """``of ** i`` modulo 2**64 for ``i < n`` (kept and grown as needed)."""
    have = _powers.get(of)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK + 1024), of, U64)
        steps[0] = 1
        have = _powers[of] = np.multiply.accumulate(steps)
    return have[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """``n + 1`` running sums over ``n`` bytes, for :func:`substring_hash`."""
    out = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=out[1:])
    return out


def substring_hash(sums: np.ndarray, start, end) -> np.ndarray:
    """Hash of the bytes from ``start`` to ``end`` (arrays or slices)."""
    n = len(sums)
    return (sums[end] - sums[start]) * powers(INVERSE, n)[start]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of the lower-cased text, in order."""
    data = text.lower().encode("utf-8", "surrogatepass")
    parts, at = [], 0
    while at < len(data):
        end = at + CHUNK
        if end < len(data):
            cut = data.rfind(b" ", at, end)
            cut = data.find(b" ", end) if cut <= at else cut
            end = cut if cut > 0 else len(data)
        b = np.frombuffer(data, np.uint8, min(end, len(data)) - at, at)
        edge = np.diff(WORD_BYTES[b].view(np.int8), prepend=0, append=0)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        parts.append(mix(substring_hash(prefix_sums(b), first, last)))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, U64)


def shingles(text: str) -> np.ndarray:
    """One hash per run of five words, in order. A text of one to four words
    is one shingle; a text without words has none."""
    w = word_hashes(text)
    k = min(SHINGLE_WORDS, len(w))
    if not k:
        return w
    scale = powers(BASE, SHINGLE_WORDS + 1)[1:]
    out = np.full(len(w) - k + 1, k, U64)
    for j in range(k):
        out += w[j : len(w) - k + 1 + j] * scale[j]
    return mix(out)
