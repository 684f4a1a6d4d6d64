"""Words of whole texts as 64-bit hashes, computed column-wise with numpy.

A word is a maximal run of bytes other than space and U+0009 to U+000D. These
are single bytes in UTF-8, so texts are cut on their bytes without decoding.
A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time; each takes many times its size as numbers.
BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Words:
    """The words of a column of texts, in order.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. ``starts`` and ``ends`` are byte
    positions in ``data``; the words of text ``i`` are those numbered ``first[i]`` up
    to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets
        word = ~_SPACE[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        stops = word.copy()
        stops[:-1] &= ~word[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begins[inner] = word[inner]
        stops[inner - 1] = word[inner - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, equal for equal bytes."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(self.starts):
            low = self.starts[at]
            stop = max(at + 1, int(np.searchsorted(self.ends, low + BLOCK_BYTES, "right")))
            high = self.ends[stop - 1]
            terms = _BYTE_CODES[self.data[low:high]] * _powers(_BASE, high - low)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])
            begin = self.starts[at:stop] - low
            out[at:stop] = (sums[self.ends[at:stop] - low] - sums[begin]) * _powers(_INVERSE, high - low)[begin]
            at = stop
        return mix(out)


def text_batches(
    texts: pa.StringArray, change: Callable[[pa.Array], pa.Array] | None = None, most_rows: int = 1 << 16, most_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int, Words]]:
    """Cut a text column into row ranges of bounded size: (first row, end row, their words).

    A text longer than the bound is a range of its own. ``change`` is applied to the
    texts of a range before they are cut into words.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        stop = max(at + 1, min(int(np.searchsorted(sizes, before + most_bytes, "right")), at + most_rows))
        part = pc.fill_null(texts[at:stop], "")
        part = (change(part) if change else part).cast(pa.large_string())
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = part.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        yield at, stop, Words(data[ends[0] : ends[-1]], ends - ends[0])
        at = stop


def run_hashes(words: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """Hash every run of ``length`` consecutive word hashes; the result has one value for each start.

    Runs of doubled length are built from two halves, then joined by the binary
    digits of ``length``. Runs may cross texts: callers keep the starts they need.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    factor = np.uint64((0xD6E8FEB86659FD93 * (2 * seed + 1)) % 2**64)
    block, size, done, out = words, 1, 0, None
    while size <= length:
        if length & size:
            part = block[done : done + count]
            out = part if out is None else mix(out * factor + part)
            done += size
        if 2 * size <= length:
            block = mix(block[:-size] * factor + block[size:] + np.uint64(seed))
        size *= 2
    return mix(out + np.uint64(seed))


def texts_of_runs(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``length`` words that lie in one text, and that text's number."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    begin = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return begin + np.arange(len(text)), text
