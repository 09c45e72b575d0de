"""Words and hashes of whole Arrow text columns, computed with numpy on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; a longer document is handled alone.
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


#: Maps A-Z to a-z and leaves other bytes as they are.
LOWER = _lower()

#: Bytes of words that white space separates.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of letters, digits and everything outside ASCII, in lower case.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: A random value for each byte.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


class _Powers:
    """Powers of the hash multiplier and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = (np.full(size, x, dtype=np.uint64) for x in (_MULTIPLIER, _INVERSE))
            for a in (self.up, self.down):
                a[0] = 1
                np.multiply.accumulate(a, out=a)
        return self.up, self.down


_POWERS = _Powers()


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each row in them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most `limit` bytes together, or one row."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, to
        at = to


def gathered(data: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of `data` that begin at `begin`, one after the other; indexes are made for a part of them at once."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    out = np.empty(ends[-1], dtype=data.dtype)
    for a, b in slices(ends, SLICE_BYTES // 4):
        at = np.repeat(begin[a:b] - ends[a:b], sizes[a:b])
        at += np.arange(ends[a], ends[b])
        out[ends[a] : ends[b]] = data[at]
    return out


def word_bounds(data: np.ndarray, offsets: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes marked in `word`, and the number of runs in each row."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    first[filled] = inside[filled + 1]
    ends = filled[1:] - 1
    last[ends] = inside[ends + 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, offsets))


def run_hashes(data: np.ndarray, starts: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of the bytes from each start up to the next one; bytes not marked in `counted` add nothing."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _POWERS.upto(len(data) + 1)
    values = _BYTE if counted is None else np.where(counted, _BYTE, np.uint64(0))
    terms = values[data]
    terms *= up[: len(data)]
    return mix(np.add.reduceat(terms, starts) * down[starts])


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of the bytes from i to j is (sums[j] - sums[i]) * down[i]; then `down`."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return sums, down


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every `size` consecutive words of a row, and the index of its first word. counts: words in each row."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_MULTIPLIER)
        total += words[k : len(words) - size + 1 + k]
    ends = np.repeat(np.cumsum(counts), counts)
    first = np.flatnonzero(np.arange(len(total)) + size <= ends[: len(total)])
    return mix(total[first]), first
