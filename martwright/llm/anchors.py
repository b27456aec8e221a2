"""MinHash LSH band keys built from character shingles, robust to edits elsewhere in the text.

Each text is split into a few overlapping zones. In each zone, a band's anchor is the minimum
shingle under that band's random permutation, so anchors depend on content rather than position.
Two texts share an anchor with probability equal to the Jaccard similarity of their zones. A band
key hashes one anchor per zone, so a common header or footer does not make unrelated texts collide.
"""

from bisect import bisect_right
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from martwright.llm.words import code_points, mix64, window_hashes

# (minimum text length, shingle width, number of bands). Long texts share short shingles by chance.
# Wider shingles are more likely to be affected by an edit, so they need more bands.
SCALES = ((0, 3, 64), (48, 4, 64), (128, 6, 96), (512, 8, 96), (8192, 12, 256))
NUM_ZONES = 4
ZONE_FRACTION = 0.35

# With this many draws per band, a single iteration rarely leaves a band without an anchor.
_DRAWS_PER_BAND = 8
_NO_ANCHOR = np.iinfo(np.uint64).max
_PASS_BITS = 20


def anchor_band_keys(text: Column, min_similarity: float) -> Column:
    """Return an array column containing the `band_keys` of each text."""

    @arrow_udf("array<long>")
    def band_keys_udf(texts: pa.Array) -> pa.Array:
        keys = [band_keys(text.as_py(), min_similarity) for text in texts]
        return pa.array(keys, pa.list_(pa.int64()))

    return band_keys_udf(text)


def band_keys(text: str, min_similarity: float) -> np.ndarray:
    """Compute band keys at the text's own scale and the scales of shorter texts it could match."""
    if not text:
        return np.empty(0, np.int64)
    min_scale, max_scale = (
        bisect_right(SCALES, length, key=lambda scale: scale[0]) - 1
        for length in (int(len(text) * min_similarity), len(text))
    )
    points = code_points(text)
    keys = [
        mix64(_compute_anchors(_hash_zone_shingles(points, width), num_bands)).sum(
            axis=0
        )
        for _, width, num_bands in SCALES[min_scale : max_scale + 1]
    ]
    return np.concatenate(keys).view(np.int64)


def _hash_zone_shingles(points: np.ndarray, width: int) -> np.ndarray:
    """Return one row of shingle hashes per zone. Repeats are numbered so each occurrence counts."""
    padded = np.zeros(len(points) + width - 1, np.uint64)
    padded[width // 2 : width // 2 + len(points)] = points + 1
    shingles = window_hashes(padded, width)
    size = ceil(len(points) * ZONE_FRACTION)
    starts = [
        zone * (len(points) - size) // (NUM_ZONES - 1) for zone in range(NUM_ZONES)
    ]
    zones = np.sort([shingles[start : start + size] for start in starts])
    positions = np.arange(size)
    is_first = np.ones(zones.shape, bool)
    is_first[:, 1:] = zones[:, 1:] != zones[:, :-1]
    repeats = positions - np.maximum.accumulate(is_first * positions, axis=1)
    return mix64(
        zones + (repeats * NUM_ZONES + np.arange(NUM_ZONES)[:, None]).astype(np.uint64)
    )


def _compute_anchors(zones: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute the minimum shingle rank for each zone and band (Dahlgaard et al., 2017).

    Each pass hashes every shingle to one band, with a rank higher than any from earlier passes.
    """
    min_ranks = np.full(NUM_ZONES * num_bands, _NO_ANCHOR, np.uint64)
    next_pass = 0
    step = ceil(_DRAWS_PER_BAND * num_bands / zones.shape[1])
    while min_ranks.max() == _NO_ANCHOR:
        passes = np.arange(next_pass, next_pass + step, dtype=np.uint64)[:, None, None]
        hashes = mix64(zones + passes)
        slots = (hashes % num_bands).astype(np.intp) + np.arange(NUM_ZONES)[
            :, None
        ] * num_bands
        ranks = passes << (64 - _PASS_BITS) | hashes >> _PASS_BITS
        np.minimum.at(min_ranks, slots.ravel(), ranks.ravel())
        next_pass += step
    return min_ranks.reshape(NUM_ZONES, num_bands)
