import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.arrays import mix64
from tallystar.llm.syncmers import (
    KMER,
    SMER,
    align_anchors,
    compare_texts,
    decode,
    encode,
    find_anchors,
    match_fingerprints,
    with_fingerprints,
)
from tallystar.operators.frames import literal_frame
from tests.llm.corpus import make_edge_case_rows, prose


def _closed_syncmers(text, k, s):
    smers = [text[i : i + s] for i in range(len(text))]
    codes = [
        sum(
            ord(char) * (2**21 + 1) ** power
            for power, char in enumerate(reversed(smer))
        )
        for smer in smers
    ]
    hashes = mix64(np.array(codes, np.int64)).tolist()
    windows = [hashes[i : i + k - s + 1] for i in range(len(text) - k + 1)]
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abé🙂", max_size=30), min_size=1, max_size=5))
def test_anchors_match_closed_syncmers_and_round_trip(texts):
    anchors = find_anchors(pa.array(texts), 7, 2)
    positions_by_text = np.split(anchors.positions, anchors.offsets[1:-1])
    assert [positions.tolist() for positions in positions_by_text] == [
        _closed_syncmers(text, 7, 2) or [0] for text in texts
    ]
    assert all(map(np.array_equal, decode(encode(anchors)), anchors))
    assert (align_anchors(anchors, anchors, 7)[0] == 1).all()


def test_anchors_have_bounded_gaps_and_expected_density():
    text = "".join(map(chr, np.random.default_rng(0).integers(97, 123, 50_000)))
    positions = find_anchors(pa.array([text])).positions
    assert np.diff(positions).max() <= KMER - SMER
    assert len(positions) / len(text) == pytest.approx(2 / (KMER - SMER + 1), rel=0.05)


def test_locates_shifted_passage_using_only_fingerprints(spark):
    passage, prefix_a, prefix_b = (
        prose("shared", 10),
        prose(1, 3, "fr") + "|",
        prose(2, 9, "de") + "#",
    )
    pair_df = literal_frame(
        spark,
        [(prefix_a + passage, prefix_b + passage + prose(3, 4))],
        "a string, b string",
    )
    pair_df = with_fingerprints(
        with_fingerprints(pair_df, "a").withColumnRenamed("fingerprint", "first"), "b"
    )
    match = match_fingerprints(pair_df.drop("a", "b"), "first", "fingerprint").first()
    [matched_passage] = match.passages
    assert matched_passage.other_start - matched_passage.start == len(prefix_b) - len(
        prefix_a
    )
    assert (
        0 <= matched_passage.start - len(prefix_a) < KMER
        and matched_passage.length > len(passage) - 2 * KMER
    )
    assert 0.4 < match.likeness < 0.7


def test_similarity_decreases_with_fraction_of_text_replaced():
    text, replacement = prose(1, 100), prose(2, 200)
    edited_texts = [
        text[: len(text) - num_chars] + replacement[:num_chars]
        for num_chars in (0, len(text) // 4, len(text) // 2, len(text))
    ]
    similarities, _ = align_anchors(
        find_anchors(pa.array([text] * 4)), find_anchors(pa.array(edited_texts))
    )
    assert similarities.tolist() == pytest.approx([1, 0.75, 0.5, 0], abs=0.04)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = compare_texts(odd_docs, {"itself": "text", "label": "lang"}).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        row.itself.likeness == 1 and row.itself.fingerprint == row.fingerprint
        for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    null_fingerprint_df = with_fingerprints(odd_docs).selectExpr(
        "fingerprint", "string(NULL) AS other"
    )
    assert {
        row.likeness
        for row in match_fingerprints(
            null_fingerprint_df, "fingerprint", "other"
        ).collect()
    } == {0}
    assert {
        row.likeness
        for row in match_fingerprints(null_fingerprint_df, "other", "other").collect()
    } == {0}
    assert with_fingerprints(no_docs).collect() == []
