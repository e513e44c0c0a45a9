"""Words and word shingles of many texts as 64-bit hashes, computed on their bytes.

Words are separated by ASCII white space, and A-Z counts as a-z.  A word's
hash is a polynomial over its bytes; multiplying with the inverse of the power
at its start makes it independent of where it stands, so whole batches are
hashed by a few array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CHUNK = 250_000
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, _U)
    out[0] = 1
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * _U(pow(base, done, 1 << 64))
        done += more
    return out


_BYTES = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=_U)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTES[_SPACE] = 0


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    x = x + _U((seed * 0xD1342543DE82EF95 + 1) % 2 ** 64)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


class Shingler:
    """Gives the distinct shingles of ``size`` words of each text."""

    def __init__(self, size: int):
        self._size = size
        self._up = self._down = np.ones(1, _U)

    def _grow(self, n: int) -> None:
        if n > len(self._up):
            self._up, self._down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, byte positions) of all words; ``bounds`` are the first bytes of the texts."""
        hashes, places, start = [], [], 0
        while start < len(data):
            end = start + _CHUNK
            while end < len(data) and not _SPACE[data[end]]:
                blank = np.flatnonzero(_SPACE[data[end:end + 65_536]])
                end += int(blank[0]) if len(blank) else 65_536
            part = data[start:end]
            visible = ~_SPACE[part]
            first = visible.copy()
            first[1:] &= ~visible[:-1]
            own = bounds[(bounds >= start) & (bounds < start + len(part))] - start
            first[own] = visible[own]
            at = np.flatnonzero(first)
            if len(at):
                self._grow(len(part))
                sums = np.add.reduceat(_BYTES[part] * self._up[:len(part)], at)
                hashes.append(mix(sums * self._down[at]))
                places.append(at + start)
            start = end
        return (np.concatenate(hashes), np.concatenate(places)) if hashes else (np.zeros(0, _U), np.zeros(0, "i8"))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(shingles, counts): the sorted distinct shingles of all texts in a row, and how many each text has.

        A text with fewer words than a shingle has its whole sequence as one;
        a null text, or one without words, has none.
        """
        texts = texts.cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, "i8", len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(data, "u1")[offsets[0]:offsets[-1]] if data else np.zeros(0, "u1")
        offsets = offsets - offsets[0]
        words, places = self.words(data, offsets[:-1])
        ends = np.searchsorted(places, offsets)
        k, n = self._size, len(words)
        rolling = np.zeros(max(0, n - k + 1), _U)
        for j in range(k if n >= k else 0):
            rolling += mix(words[j:n - k + 1 + j], j + 1)
        rolling, out = mix(rolling), []
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            if b - a >= k:
                out.append(np.unique(rolling[a:b - k + 1]))
            elif b > a:
                out.append(mix(sum((mix(words[a + j:a + j + 1], j + 1) for j in range(b - a)), _U(b - a))))
            else:
                out.append(np.zeros(0, _U))
        return (np.concatenate(out) if out else np.zeros(0, _U)), np.array([len(s) for s in out], "i8")
