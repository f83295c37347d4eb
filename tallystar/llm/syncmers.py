"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer is a sequence of ``k`` code points. It is an *anchor* if its minimum-hash substring of length ``s`` is its
prefix or suffix. Selection depends only on the k-mer, so a passage has the same anchors regardless of its
position, and every window of ``2k - s - 1`` code points contains at least one.

Each anchor is encoded as six base64 digits: one for its distance from the previous anchor and five for its hash.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.llm.arrays import (
    to_binary_array,
    run_start_mask,
    to_code_points,
    mix64,
    to_list_array,
    offsets_to_row_indices,
    row_sums,
    hash_ranges,
    to_struct_array,
    to_utf8_bytes,
)
from tallystar.llm.columns import apply_arrow_kernel, text_of, with_struct_fields

KMER = 24
SMER = 4

_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_").encode(),
    np.uint8,
)
_BASE64_DECODE_TABLE = np.zeros(256, np.int64)
_BASE64_DECODE_TABLE[_BASE64_ALPHABET] = range(64)
_HASH_BITS = 30
_SHIFTS = range(_HASH_BITS, -1, -6)
_PASSAGES_SCHEMA = (
    "array<struct<start: bigint, other_start: bigint, length: bigint, anchors: bigint>>"
)


class Anchors(NamedTuple):
    """Anchors for a batch of texts, ordered by position. The anchors of text ``n`` start at ``offsets[n]``."""

    offsets: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values


def find_anchors(texts: pa.Array, k: int = KMER, s: int = SMER) -> Anchors:
    """Find the closed syncmers of each text, falling back to one whole-text anchor if there are none."""
    code_points, bounds = to_code_points(texts)
    smers = code_points.astype(np.int64)
    for offset in range(1, s):
        smers = smers[:-1] * (1 << 21 | 1) + code_points[offset:]
    smers = mix64(smers)
    window_min = _window_minimum(smers, k - s + 1)
    starts = np.flatnonzero(
        (window_min == smers[: len(window_min)]) | (window_min == smers[k - s :])
    )
    rows = offsets_to_row_indices(np.searchsorted(starts, bounds))
    in_bounds = starts + k <= bounds[rows + 1]
    starts, rows = starts[in_bounds], rows[in_bounds]

    fallback_rows = np.flatnonzero(np.bincount(rows, minlength=len(texts)) == 0)
    insert_at = np.searchsorted(rows, fallback_rows)
    ends = np.insert(starts + k, insert_at, bounds[fallback_rows + 1])
    starts = np.insert(starts, insert_at, bounds[fallback_rows])
    rows = np.insert(rows, insert_at, fallback_rows)
    hashes = hash_ranges(code_points, starts, ends) & (1 << _HASH_BITS) - 1
    return Anchors(
        np.searchsorted(rows, np.arange(len(texts) + 1)), starts - bounds[rows], hashes
    )


def encode(anchors: Anchors) -> pa.Array:
    deltas = np.diff(anchors.positions, prepend=0)
    row_starts = anchors.offsets[:-1]
    deltas[row_starts] = anchors.positions[row_starts]
    values = deltas << _HASH_BITS | anchors.hashes
    digits = np.stack(
        [_BASE64_ALPHABET.take(values >> shift & 63) for shift in _SHIFTS], axis=1
    )
    return to_binary_array(digits.ravel(), anchors.offsets * len(_SHIFTS)).cast(
        pa.string()
    )


def decode(fingerprints: pa.Array) -> Anchors:
    digits, offsets = to_utf8_bytes(fingerprints)
    values = _BASE64_DECODE_TABLE[digits.reshape(-1, len(_SHIFTS))] @ (
        1 << np.array(_SHIFTS)
    )
    offsets = offsets // len(_SHIFTS)
    cumulative_deltas = np.concatenate([[0], np.cumsum(values >> _HASH_BITS)])
    positions = cumulative_deltas[1:] - np.repeat(
        cumulative_deltas[offsets[:-1]], np.diff(offsets)
    )
    return Anchors(offsets, positions, values & (1 << _HASH_BITS) - 1)


def _sorted_keys(anchors: Anchors) -> tuple[np.ndarray, np.ndarray]:
    keys = offsets_to_row_indices(anchors.offsets) << _HASH_BITS | anchors.hashes
    order = np.argsort(keys, kind="stable")
    return keys[order], order


def align_anchors(
    left: Anchors, right: Anchors, k: int = KMER
) -> tuple[np.ndarray, pa.Array]:
    """Return the similarity and shared passages for each pair of texts.

    The n-th occurrence of an anchor is matched to its n-th occurrence in the other text. Consecutive matches with
    the same position shift form a passage. An isolated match is discarded as noise unless its shift is zero.
    Similarity is the fraction of both texts' anchors that belong to a passage.
    """
    (left_keys, left_order), (right_keys, right_order) = _sorted_keys(
        left
    ), _sorted_keys(right)
    index = np.arange(len(left_keys))
    candidates = (
        np.searchsorted(right_keys, left_keys)
        + index
        - np.maximum.accumulate(index * run_start_mask(left_keys))
    )
    is_match = np.append(right_keys, -1).take(candidates, mode="clip") == left_keys
    right_indices = np.full(len(left_keys), -1)
    right_indices[left_order[is_match]] = right_order[candidates[is_match]]

    matched = np.flatnonzero(right_indices >= 0)
    rows = offsets_to_row_indices(left.offsets)[matched]
    positions = left.positions[matched]
    shifts = right.positions[right_indices[matched]] - positions
    run_starts = np.flatnonzero(
        run_start_mask(rows, shifts, matched - np.arange(len(matched)))
    )
    run_lengths = np.diff(run_starts, append=len(matched))
    is_passage = (run_lengths > 1) | (shifts[run_starts] == 0)
    run_starts = run_starts[is_passage]
    run_lengths = run_lengths[is_passage]

    offsets = np.searchsorted(rows[run_starts], np.arange(len(left.offsets)))
    starts = positions[run_starts]
    ends = positions[run_starts + run_lengths - 1] + k
    passages = to_struct_array(
        start=starts,
        other_start=starts + shifts[run_starts],
        length=ends - starts,
        anchors=run_lengths,
    )
    total_anchors = np.diff(left.offsets) + np.diff(right.offsets)
    return 2 * row_sums(run_lengths, offsets) / np.maximum(
        total_anchors, 1
    ), to_list_array(passages, offsets)


def _validate_lengths(k: int, s: int) -> None:
    if not 0 < s < k < s + 64:
        raise ValueError("s must be positive, and k greater than s by 1 to 63")


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", k: int = KMER, s: int = SMER
) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from each full text, without a shuffle.

    Null texts are treated as empty. Identical texts have identical fingerprints, and a fingerprint is never empty.
    """
    _validate_lengths(k, s)
    result = apply_arrow_kernel(
        lambda texts: [encode(find_anchors(texts, k, s))],
        "fingerprint string",
        text_of(text_col),
    )
    return with_struct_fields(docs, result)


def match_fingerprints(
    pairs: DataFrame, left_col: str, right_col: str, k: int = KMER
) -> DataFrame:
    """Compare two fingerprint columns, adding ``likeness`` (similarity from 0 to 1) and shared ``passages``.

    The source texts are not needed. Passages use zero-based code point offsets; a passage that matches a whole text
    without syncmers has the nominal length ``k``. A null fingerprint matches nothing.
    """

    def match_batch(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, pa.Array]:
        return align_anchors(decode(left), decode(right), k)

    schema = f"likeness double, passages {_PASSAGES_SCHEMA}"
    return with_struct_fields(
        pairs,
        apply_arrow_kernel(match_batch, schema, text_of(left_col), text_of(right_col)),
    )


def compare_texts(
    docs: DataFrame,
    other_cols: Mapping[str, str],
    text_col: str = "text",
    k: int = KMER,
    s: int = SMER,
) -> DataFrame:
    """Fingerprint ``text_col`` and compare it with each of the other text columns in a single pass.

    ``other_cols`` maps output names to text columns. Adds ``fingerprint``, plus a struct
    ``(fingerprint, likeness, passages)`` for each output name.
    """
    _validate_lengths(k, s)

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> list[pa.Array]:
        anchors = find_anchors(texts, k, s)
        columns = [encode(anchors)]
        for other_anchors in (find_anchors(other, k, s) for other in other_texts):
            similarity, passages = align_anchors(anchors, other_anchors, k)
            columns.append(
                to_struct_array(
                    fingerprint=encode(other_anchors),
                    likeness=similarity,
                    passages=passages,
                )
            )
        return columns

    match_schema = (
        f"struct<fingerprint: string, likeness: double, passages: {_PASSAGES_SCHEMA}>"
    )
    schema = ", ".join(
        ["fingerprint string", *(f"`{name}` {match_schema}" for name in other_cols)]
    )
    return with_struct_fields(
        docs,
        apply_arrow_kernel(
            compare_batch, schema, *map(text_of, [text_col, *other_cols.values()])
        ),
    )
