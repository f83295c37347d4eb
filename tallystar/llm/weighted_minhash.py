"""Word shingling, TF-IDF weighting and weighted MinHash signatures for estimating weighted Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    hash_ranges,
    to_utf8_bytes,
    find_word_bounds,
)

# Sorted distinct shingles and their weights.
WeightedSet = tuple[np.ndarray, np.ndarray]

_BLOCK_SHINGLES = 512


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(hashes, offsets)`` of all lowercased ``width``-word shingles.

    A shorter text yields a single shingle, or none if it has no words.
    """
    data, offsets = to_utf8_bytes(pc.utf8_lower(texts))
    starts, ends, offsets = find_word_bounds(data, offsets)
    word_counts = np.diff(offsets)
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = concat_ranges(offsets[:-1], counts)
    shingle_ends = shingle_starts + np.repeat(np.minimum(word_counts, width), counts)
    return hash_ranges(
        hash_ranges(data, starts, ends), shingle_starts, shingle_ends
    ), lengths_to_offsets(counts)


def inverse_document_frequency(
    doc_freq: np.ndarray, texts: int, floor: float
) -> np.ndarray:
    """Compute ``log((texts + 1) / doc_freq)``, rescaled from ``floor`` up to 1 for a shingle unique to one text."""
    return 1 - (1 - floor) * np.log(doc_freq) / np.log(texts + 1)


def consistent_samples(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw ``num_samples`` hashed samples using improved consistent weighted sampling (Ioffe, 2010).

    Random variables are derived by hashing the shingle and sample index, so they are consistent across texts.
    """
    multipliers = (
        mix64(np.arange(1, 5 * num_samples + 1))
        .astype(np.uint32)
        .reshape(5, num_samples, 1)
        | 1
    )
    sample_indices = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf)
    samples = np.zeros(num_samples, np.int64)
    for start in range(0, len(shingles), _BLOCK_SHINGLES):
        block = slice(start, start + _BLOCK_SHINGLES)
        seeds = (
            mix64(shingles[block] + np.arange(5)[:, None]).astype(np.uint32)[:, None]
            | 1
        )
        draws = (multipliers * seeds >> 9).view(np.int32).astype(np.float32)
        draws += 0.5
        draws *= 2.0**-23
        r = -np.log(draws[0] * draws[1])
        c = -np.log(draws[2] * draws[3])
        beta = draws[4]
        t = np.floor(np.log(weights[block], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        argmin = log_a.argmin(axis=1)
        is_new_min = log_a[sample_indices, argmin] < min_log_a
        min_log_a[is_new_min] = log_a[sample_indices, argmin][is_new_min]
        samples[is_new_min] = (
            shingles[block][argmin] + t[sample_indices, argmin].astype(np.int64)
        )[is_new_min]
    return samples


def band_hashes(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one hash per LSH band, salted by position so that equal values in different bands hash differently."""
    return (
        mix64(mix64(samples) + np.arange(len(samples)))
        .reshape(num_bands, -1)
        .sum(axis=1)
    )


def weighted_jaccard(
    queries: Iterable[WeightedSet], candidates: Sequence[WeightedSet]
) -> Iterator[np.ndarray]:
    """Yield each query's similarity to all candidates: the sum of minimum weights over the sum of maximum weights."""
    offsets = lengths_to_offsets([len(shingles) for shingles, _ in candidates])
    all_shingles, all_weights = map(np.concatenate, zip(*candidates, strict=True))
    vocabulary, codes = np.unique(all_shingles, return_inverse=True)
    candidate_totals = row_sums(all_weights.astype(float), offsets)
    for shingles, weights in queries:
        indices = np.searchsorted(vocabulary[:-1], shingles)
        dense_weights = np.bincount(
            indices, weights * (vocabulary[indices] == shingles), len(vocabulary)
        )
        intersection = row_sums(np.minimum(dense_weights[codes], all_weights), offsets)
        yield intersection / (
            weights.sum(dtype=float) + candidate_totals - intersection
        )
