"""DartMinHash text signatures (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

A text is modeled as a set of word shingles weighted by occurrence count. Each unit of weight is a *region*, which
receives hash-generated darts as a Poisson process over time. Each dart maps to one signature coordinate, and the
signature keeps the earliest dart per coordinate. Two texts match in a coordinate with probability equal to their
weighted Jaccard similarity. For ``k`` coordinates the cost is one step per region plus about ``k log k`` darts, rather
than the product of the two.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartcast.llm.batches import (
    lengths_to_offsets,
    flatten_words,
    hash_words,
    run_indices_and_positions,
    scramble,
)

# Expected number of darts per region in the first period. Each later period doubles the total elapsed time.
_FIRST_PERIOD = 0.5
_NO_DART = np.iinfo(np.uint64).max
_PERIOD_BITS = 5


def hash_regions(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all region hashes and the region count per text. A shingle's n-th occurrence is its n-th region.

    Texts are lowercased and split on whitespace. A text with too few words, or none, produces a single shingle.
    """
    # Trim first: Arrow reads one character past trailing whitespace and keeps it in the word if it finds stale bytes.
    words, word_rows = flatten_words(
        pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(pc.utf8_lower(texts)))
    )
    encoded = words.dictionary_encode()
    word_counts = np.bincount(word_rows, minlength=len(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words) + len(texts) * shingle_words, np.uint64)
    padded[np.arange(len(words)) + word_rows * shingle_words] = hash_words(
        encoded.dictionary
    )[encoded.indices.to_numpy()]
    shifted = (
        padded[offset : len(padded) - shingle_words + 1 + offset]
        for offset in range(shingle_words)
    )
    weights = np.maximum(word_counts - shingle_words + 1, 1)
    text_idx, positions = run_indices_and_positions(weights)
    shingles = reduce(scramble, shifted)[
        lengths_to_offsets(word_counts + shingle_words)[text_idx] + positions
    ]

    for text_shingles in np.split(shingles, lengths_to_offsets(weights)[1:-1]):
        text_shingles.sort()
    is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
    indices = np.arange(len(shingles))
    return (
        scramble(shingles, indices - np.maximum.accumulate(indices * is_first)),
        weights,
    )


def _sample_poisson(hashes: np.ndarray, mean: float) -> np.ndarray:
    counts = np.arange(int(mean + 10 * math.sqrt(mean)) + 20)
    pmf = np.exp(
        counts * math.log(mean) - mean - np.cumsum(np.log(np.maximum(counts, 1)))
    )
    return np.searchsorted(np.cumsum(pmf), hashes * 2.0**-64)


def compute_signatures(
    regions: np.ndarray, weights: np.ndarray, num_coordinates: int
) -> np.ndarray:
    """Return one byte of the earliest dart's hash for each text and signature coordinate."""
    min_times = np.full((len(weights), num_coordinates), _NO_DART)
    text_idx = np.repeat(np.arange(len(weights)), weights)
    period = 0
    while len(regions):
        seeds = scramble(regions, period + 1)
        region_idx, dart_idx = run_indices_and_positions(
            _sample_poisson(seeds, _FIRST_PERIOD * 2 ** max(period - 1, 0))
        )
        darts = scramble(seeds[region_idx], dart_idx + 1)
        # A dart's low bits select its coordinate. Arrival times are ordered by period, then by the dart's high bits.
        coordinate = darts.astype(np.uint16).astype(np.int64) * num_coordinates >> 16
        times = darts >> np.uint64(_PERIOD_BITS) | np.uint64(
            period << 64 - _PERIOD_BITS
        )
        np.minimum.at(
            min_times.reshape(-1),
            text_idx[region_idx] * num_coordinates + coordinate,
            times,
        )
        is_incomplete = (min_times == _NO_DART).any(axis=1)[text_idx]
        regions = regions[is_incomplete]
        text_idx = text_idx[is_incomplete]
        period = period + 1
    return scramble(min_times).astype(np.uint8)
