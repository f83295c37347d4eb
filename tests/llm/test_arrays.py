import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.arrays import (
    row_sums,
    hash_ranges,
    slice_by_size,
    seeded_uniform,
    to_utf8_bytes,
    find_word_bounds,
)
from tallystar.llm.columns import WORD_PATTERN


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\t\x0b\x1c\xa0", max_size=12), min_size=1, max_size=6))
def test_find_word_bounds_splits_on_ascii_whitespace(texts):
    data, bounds = to_utf8_bytes(pa.array(["cut off", *texts])[1:])
    starts, ends, offsets = find_word_bounds(data, bounds)
    words = [data[start:end].tobytes().decode() for start, end in zip(starts, ends)]
    assert [words[low:high] for low, high in zip(offsets, offsets[1:])] == [
        re.findall(WORD_PATTERN, text) for text in texts
    ]


def test_hash_ranges_is_position_independent():
    first = hash_ranges(
        np.frombuffer(b"abcab\0ab", np.uint8),
        np.array([0, 3, 3, 1]),
        np.array([2, 5, 6, 3]),
    )
    second = hash_ranges(np.frombuffer(b"zab", np.uint8), np.array([1]), np.array([3]))
    assert first[0] == first[1] == second[0]
    assert len(set(first)) == 3


def test_slice_by_size_covers_all_rows_and_isolates_oversized_row():
    assert list(slice_by_size(np.array([4, 4, 30, 0, 9, 2]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_empty_rows_sum_to_zero():
    assert row_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_consecutive_seeds_produce_uniform_distribution():
    counts = np.histogram(seeded_uniform(np.arange(100_000)), 10, (0, 1))[0]
    assert counts.sum() == 100_000 and np.abs(counts - 10_000).max() < 400
