import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.llm.queries import read_table, sampled_token_ids
from tallystar.llm.segmentation import (
    DEFAULT_MODEL,
    decode_ids,
    load_pieces,
    sample_batch,
    sample_segmentations,
)
from tallystar.operators.frames import literal_frame
from tests.llm.corpus import make_edge_case_rows, get_physical_plan


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def _enumerate_segmentations(text, processor, pieces):
    """Map every possible segmentation of ``text`` to its probability."""

    def segment(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:length]):
                yield from ((piece_id, *tail) for tail in segment(suffix[length:]))

    weights = {
        ids: np.exp(pieces.log_weights[list(ids)].sum())
        for ids in segment(f" {text}".replace(" ", "▁"))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def _sample_segmentations(texts, pieces, num_samples):
    return sample_batch(pa.array(texts), np.arange(len(texts)), pieces, num_samples)[
        0
    ].to_pylist()


def test_exhaustive_sampling_returns_each_segmentation_once(library, pieces):
    expected = _enumerate_segmentations("the cat", library, pieces)
    [samples] = _sample_segmentations(["the cat"], pieces, len(expected) + 3)
    assert len(samples) == len(expected)
    assert {
        tuple(sample["ids"]): np.exp(sample["log_probability"]) for sample in samples
    } == pytest.approx(expected)
    assert {sample["log_inclusion"] for sample in samples} == {0}


def test_distribution_matches_sampling_without_replacement(library, pieces):
    probabilities = _enumerate_segmentations("on it", library, pieces)
    num_trials = 40_000
    trials = _sample_segmentations(["on it"] * num_trials, pieces, 3)
    first_counts, second_counts = (
        Counter(tuple(samples[rank]["ids"]) for samples in trials) for rank in (0, 1)
    )
    importance_weights = Counter()
    for sample in (sample for samples in trials for sample in samples):
        importance_weights[tuple(sample["ids"])] += np.exp(
            sample["log_probability"] - sample["log_inclusion"]
        )
    for ids, prob in probabilities.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probabilities.items()
            if first_ids != ids
        )
        assert first_counts[ids] / num_trials == pytest.approx(prob, abs=0.008)
        assert second_counts[ids] / num_trials == pytest.approx(second_prob, abs=0.008)
        assert importance_weights[ids] / num_trials == pytest.approx(prob, abs=0.004)


@settings(deadline=None, database=None, max_examples=60)
@given(
    texts=st.lists(
        st.text(max_size=30) | st.text(" ▁\nthe🙂<s>", max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_round_trips(pieces, texts):
    batch_samples, round_trip = sample_batch(
        pa.array(texts), np.arange(len(texts)), pieces, 3
    )
    assert round_trip.all()
    for samples in batch_samples.to_pylist():
        assert len({tuple(sample["ids"]) for sample in samples}) == len(samples) > 0


def test_sentencepiece_decodes_samples_to_original_text(spark, small_dir, library):
    text_by_id = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    encoded_df = sampled_token_ids(spark, small_dir)
    assert "Exchange" not in get_physical_plan(encoded_df)
    decoded = {
        row.doc_id: [library.decode(sample.ids) for sample in row.samples]
        for row in encoded_df.collect()
    }
    assert decoded == {doc_id: [text, text] for doc_id, text in text_by_id.items()}


def test_sampling_depends_on_doc_id_not_partitioning(spark, small_dir, pieces):
    docs_df = read_table(spark, small_dir, "documents").filter("n_chars > 500")
    baseline_rows = sorted(sample_segmentations(docs_df, pieces).collect())
    assert baseline_rows == sorted(
        sample_segmentations(docs_df.repartition(7), pieces).collect()
    )
    rekeyed_rows = sorted(
        sample_segmentations(
            docs_df.withColumn("doc_id", F.col("doc_id") + 1), pieces
        ).collect()
    )
    assert all(
        baseline.samples != rekeyed.samples
        for baseline, rekeyed in zip(baseline_rows, rekeyed_rows)
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs, pieces):
    encoded_df = sample_segmentations(odd_docs, pieces)
    decoded = (
        decode_ids(
            encoded_df.select("doc_id", "round_trip", F.inline("samples")), pieces
        )
        .drop("ids")
        .collect()
    )
    expected = [
        (doc_id, text or "", True)
        for doc_id, text, _, _ in make_edge_case_rows()
        for _ in range(2 if text else 1)
    ]
    assert Counter(
        (row.doc_id, row.text, row.round_trip) for row in decoded
    ) == Counter(expected)
    assert sample_segmentations(no_docs, pieces).collect() == []


def test_decode_skips_special_and_invalid_token_ids(spark, library, pieces):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids_df = literal_frame(
        spark,
        [(None,), ([],), ([1, word_id, None, -5, 10**6, 2],), ([lead_byte_id],)],
        "ids array<int>",
    )
    assert [row.text for row in decode_ids(ids_df, pieces).collect()] == [
        None,
        "",
        "the",
        "\ufffd",
    ]
