"""Words of many texts at once, as NumPy arrays.

A word is a maximal run of bytes other than space and the control characters 9 to 13. Texts of
an Arrow batch are joined into one buffer, so splitting, hashing and counting cost a few array
operations instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_BYTE_CODES[_SPACE] = 0
_BASE = U64(0x9E3779B97F4A7C15)
_HASHED_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit (the splitmix64 finaliser)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(n: int, known: list[np.ndarray] = [np.ones(1, dtype=U64)]) -> np.ndarray:
    if len(known[0]) < n:
        factors = np.full(max(n, 1024), _BASE, dtype=U64)
        factors[0] = 1
        known[0] = np.cumprod(factors, dtype=U64)
    return known[0]


class Words:
    """The words of a list of texts (``None`` counts as empty).

    ``hashes[i]`` identifies word ``i``; ``first[d]`` to ``first[d + 1]`` are the words of
    text ``d``. Two different words share a 64-bit hash with a chance of about 1 in 10^19.
    """

    def __init__(self, texts: list[str | None], lower: bool = False):
        encoded = [(t or "").encode("utf-8", "replace") for t in texts]
        self.buffer = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
        if lower:
            self.buffer = _LOWER[self.buffer]
        self.offsets = np.cumsum([0] + [len(t) + 1 for t in encoded])
        edges = np.flatnonzero(np.diff(_SPACE[self.buffer], prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=U64)
        i = 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + _HASHED_BYTES, "right")))
            begin, starts = self.starts[i], self.starts[i:j]
            part = self.buffer[begin : self.ends[j - 1]]
            place = np.arange(len(part)) - np.repeat(starts - begin, np.diff(starts, append=begin + len(part)))
            terms = _BYTE_CODES[part] * _powers(int(place.max()) + 1)[place]
            out[i:j] = mix(np.add.reduceat(terms, starts - begin))
            i = j
        return out

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def sum_bytes(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged (one boolean per buffer byte)."""
        running = np.concatenate(([0], np.cumsum(flags)))
        return running[self.offsets[1:]] - running[self.offsets[:-1]]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, position of the first word and text number of every window of ``n`` words."""
        owner = np.repeat(np.arange(len(self.first) - 1), self.counts())
        if len(owner) < n:
            return np.empty(0, dtype=U64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        at = np.flatnonzero(owner[: len(owner) - n + 1] == owner[n - 1 :])
        return chain([self.hashes[at + k] for k in range(n)]), at, owner[at]


def chain(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of hashes, sensitive to order."""
    out = parts[0]
    for part in parts[1:]:
        out = mix(out * _BASE + part)
    return out


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``limit`` bytes, so that array work on
    them stays small; a longer text gets a slice of its own."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        begin, total = 0, 0
        for i, n in enumerate(lengths):
            if i > begin and total + n > limit:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += n
        if begin < batch.num_rows:
            yield batch.slice(begin)
