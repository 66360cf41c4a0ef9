"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space and U+0009 to U+000D. Words and runs
of words get 64-bit hashes, so that tasks compare numbers instead of strings;
two different runs agree by chance once in about 10^19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_WORD_MULTIPLIER = 0xD6E8FEB86659FD93 | 1


def slices(batches, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about max_bytes and at most 4096 rows; a longer text stands alone."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            stop = min(stop, start + SLICE_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (one more entry than texts). A null has none."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


#: Powers are looked up as products of one of the first so many and one of every so many.
STEP = 4096


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a number modulo 2^64: the first 4096, and every 4096th up to size."""
    both = []
    for factor, count in ((base, STEP), (pow(base, STEP, 1 << 64), size // STEP + 1)):
        steps = np.full(count, factor, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, multiplier: int = _WORD_MULTIPLIER) -> np.ndarray:
    """A hash of values[start:end] for each pair of positions; equal runs get equal hashes."""
    near, far = _powers(multiplier, len(values))
    products = np.multiply.outer(far, near).ravel()[: len(values)]
    products *= values
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(products, out=sums[1:])
    near, far = _powers(pow(multiplier, -1, 1 << 64), len(values))
    return mix((sums[ends] - sums[starts]) * near[starts % STEP] * far[starts // STEP] + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold_case:
        values[65:91] = values[97:123]
    return values


#: Bytes of words as white space parts them, and of words of letters only.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.arange(256) >= 0x80
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class Words:
    """The words of a column of texts.

    starts, ends: byte positions of each word in data; first: the number of the
    first word of each text, with one more entry for the end.
    """

    def __init__(self, column: pa.Array, alphabet: np.ndarray = SPACED):
        self.data, self.offsets = text_bytes(column)
        inside = alphabet[self.data]
        borders = self.offsets[1:-1]
        borders = borders[(borders > 0) & (borders < len(inside))]
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[borders], after[borders - 1] = False, False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A hash of each word; fold_case reads A-Z as a-z."""
        return run_hashes(_byte_values(fold_case)[self.data], self.starts, self.ends, _MULTIPLIER)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words that start a window of so many words within one text, and the text of each."""
        counts = np.maximum(self.counts - size + 1, 0)
        texts = np.repeat(np.arange(len(counts)), counts)
        skipped = np.cumsum(counts) - counts
        return np.arange(len(texts)) - skipped[texts] + self.first[:-1][texts], texts


def distinct_runs(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of so many words of each text, in lower case for A-Z, as sorted 52-bit hashes.

    Returns the hashes of all texts and, for each text, where its own start (one
    more entry for the end). A text with fewer words counts as one run; without
    words it has none. A column may hold at most 4096 texts.
    """
    words = Words(column)
    hashes = words.hashes(fold_case=True)
    starts, texts = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    starts = np.concatenate([starts, words.first[short]])
    ends = np.concatenate([starts[: len(texts)] + size, words.first[short + 1]])
    texts = np.concatenate([texts, short])
    keys = (run_hashes(hashes, starts, ends) >> np.uint64(12)) | (texts.astype(np.uint64) << np.uint64(52))
    keys.sort()
    keys = keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]
    return keys & np.uint64((1 << 52) - 1), np.searchsorted(keys >> np.uint64(52), np.arange(len(column) + 1))
