"""Words of many texts at once: runs of bytes other than ASCII white space, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import functools

import numpy as np

#: ``[\x20\x09-\x0D]``; bytes.split() cuts at the same bytes.
SPACES = b" \t\n\r\x0b\x0c"
_SPACE = np.isin(np.arange(256), list(SPACES))
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Words are hashed in spans of about 2^SPAN_BITS bytes.
SPAN_BITS = 19
_BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd constant and of its inverse, modulo 2^64, for 2^bits positions."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        table = np.full(1 << bits, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of a list of texts, in order.

    ``hashes``: one per word; ``owner``: the text each word is in; ``starts``
    and ``ends``: its bytes in ``joined``, the texts joined by blanks.
    """

    def __init__(self, texts: list[bytes]):
        self.texts = len(texts)
        self.joined = b" ".join(texts) + b" "
        codes = np.frombuffer(self.joined, np.uint8)
        inside = np.zeros(len(codes) + 1, np.int8)
        inside[1:] = ~_SPACE[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.bounds = np.searchsorted(self.starts, firsts)
        self.sizes = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        self.hashes = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(self.starts):
            # A few words at a time, so that the numbers behind the hashes don't fill the memory for a very long text.
            base = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, base + (1 << SPAN_BITS), "right")))
            span = codes[base:self.ends[last - 1]]
            up, down = _powers(max(SPAN_BITS, len(span).bit_length()))
            terms = _VALUES[span]
            terms *= up[: len(span)]
            sums = np.add.reduceat(terms, edges[2 * first:2 * last - 1] - base)[::2]
            self.hashes[first:last] = mix(sums * down[self.starts[first:last] - base])
            first = last

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words inside one text, and the word each starts at."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.owner[:n] == self.owner[width - 1:])
        total = self.hashes[at]
        for i in range(1, width):
            total = mix(total) + self.hashes[at + i]
        return mix(total), at

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many words of each text are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]
