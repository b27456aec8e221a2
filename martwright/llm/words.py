"""Tokenize a task's texts into flat arrays of word hashes, one cache-sized chunk at a time."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

# The multiplier is odd, so it has an inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
# Kana and ideographs are written without spaces, so each one counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into chunks of about `max_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window of `width` values, in time independent of it."""
    count = max(len(values) - width + 1, 0)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, len(values)), out=sums[1:])
    return mix64(
        (sums[width : width + count] - sums[:count])
        * _powers(_HASH_BASE_INVERSE, count)
    )


def group_into_lists(
    list_indices: np.ndarray, num_lists: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group values into `num_lists` lists by `list_indices`, which must be in ascending order."""
    offsets = np.searchsorted(list_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


@dataclass(frozen=True)
class WordBatch:
    """Word offsets and hashes for a batch of concatenated, newline-terminated texts."""

    points: np.ndarray  # Unicode code points
    text_bounds: np.ndarray  # text i is points[text_bounds[i]:text_bounds[i + 1] - 1]
    starts: np.ndarray  # word j is points[starts[j]:ends[j]]
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # text i contains words bounds[i] to bounds[i + 1] - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of `width` words that lies within a single text."""
        text_ids = self.owners
        return np.flatnonzero(
            text_ids[: max(len(text_ids) - width + 1, 0)] == text_ids[width - 1 :]
        )


class WordSplitter:
    """Tokenizer that splits on whitespace or, if `folded`, into lowercase alphanumeric words."""

    def __init__(self, folded: bool = False):
        points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = points.view("U1")
        is_word_char = (
            np.strings.isalnum(characters)
            if folded
            else ~np.strings.isspace(characters)
        )
        codes = points + 1
        if folded:
            uppercase = np.flatnonzero(np.strings.isupper(characters))
            codes[uppercase] = [ord(chr(point).lower()[0]) + 1 for point in uppercase]
        self._codes = codes * is_word_char
        self._powers = self._inverses = np.empty(0, np.uint64)

    def split(self, texts: list[str]) -> WordBatch:
        points = code_points("\n".join([*texts, ""]))
        codes = self._codes.take(points)
        is_word_char = codes != 0
        joinable = is_word_char & (
            (points < _CJK_CODE_POINTS.start) | (points >= _CJK_CODE_POINTS.stop)
        )
        continues_word = np.zeros(len(points) + 1, bool)
        continues_word[1:-1] = joinable[1:] & joinable[:-1]
        starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1
        if len(self._powers) < len(points):
            self._powers = _powers(_HASH_BASE, len(points))
            self._inverses = _powers(_HASH_BASE_INVERSE, len(points))
        # Separators have code 0, so they do not affect the hash of the preceding word.
        sums = np.add.reduceat(codes * self._powers[: len(points)], starts)
        hashes = mix64(sums * self._inverses[starts])
        text_bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, text_bounds)
        return WordBatch(points, text_bounds, starts, ends, hashes, bounds)

    def split_batch(self, texts: pa.Array) -> Iterator[WordBatch]:
        return (self.split(texts[chunk].to_pylist()) for chunk in iter_chunks(texts))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
