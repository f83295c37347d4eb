"""Encode text as multiple distinct sampled SentencePiece segmentations, and decode token ids back to text.

Texts are not normalised, and out-of-vocabulary characters use byte fallback, so every segmentation decodes
to exactly the original text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.llm.arrays import (
    cell_sizes,
    lengths_to_offsets,
    to_list_array,
    slice_by_size,
    to_struct_array,
)
from tallystar.llm.columns import (
    broadcast_model,
    apply_arrow_kernel,
    limit_arrow_batch_size,
    named,
    text_of,
)
from tallystar.llm.lattice import PerturbedSearch, PieceVocabulary, log_inclusion

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_SAMPLES_SCHEMA = "samples array<struct<ids: array<int>, log_probability: double, log_inclusion: double>>, round_trip boolean"


def load_pieces(path: str | None = None, sharpness: float = 0.5) -> PieceVocabulary:
    """Load a SentencePiece model with byte fallback, by default from the ``TOKENIZER_DIR`` directory.

    A segmentation's weight is the product of its pieces' probabilities raised to the power ``sharpness``. BPE models
    store ranks rather than probabilities, so their probabilities are derived from the ranks using Zipf's law.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass the path of a SentencePiece model, or name its folder in TOKENIZER_DIR"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_token_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(zipf_weights / zipf_weights.sum())
    log_weights = np.full(len(model), scores.min())
    log_weights[ids] = scores
    piece_to_id = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(): piece_id
        for piece_id in ids
    }
    return PieceVocabulary.of(piece_to_id, byte_ids, sharpness * log_weights)


def sample_batch(
    texts: pa.Array, seeds: np.ndarray, vocabulary: PieceVocabulary, num_samples: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's sampled segmentations and whether they all decode to the original text."""
    search = PerturbedSearch(texts, seeds, vocabulary)
    samples = [search.next_sample() for _ in range(num_samples)]
    thresholds = search.next_keys()
    sample_exists = np.array([sample.keys > -np.inf for sample in samples])
    columns = []
    round_trip = np.ones(len(texts), bool)
    for sample, is_present in zip(samples, sample_exists, strict=True):
        ids = to_list_array(sample.ids, sample.offsets)
        log_probs = sample.log_probabilities
        columns.append(
            to_struct_array(
                ids=ids,
                log_probability=log_probs,
                log_inclusion=log_inclusion(log_probs, thresholds),
            )
        )
        round_trip &= ~is_present | pc.equal(
            vocabulary.spell(ids), texts.cast(pa.binary())
        ).to_numpy(zero_copy_only=False)
    rows, ranks = np.nonzero(sample_exists.T)
    samples_by_text = pa.concat_arrays(columns).take(ranks * len(texts) + rows)
    return (
        to_list_array(samples_by_text, lengths_to_offsets(sample_exists.sum(axis=0))),
        round_trip,
    )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    num_samples: int = 2,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row ``(key, samples, round_trip)`` per row of ``docs``, preserving order. Requires no shuffle.

    ``samples`` holds ``num_samples`` distinct segmentations of the whole text, sampled without replacement, or all of
    them if fewer exist. Each has its ``ids``, its ``log_probability`` among all segmentations, and ``log_inclusion``.
    Weighting the samples by ``exp(log_probability - log_inclusion)`` gives an unbiased estimate of any expectation over
    all segmentations. ``round_trip`` is true if every sample decodes to the original text.

    Sampling depends only on ``seed``, the row's nullable key and its text, so task retries and duplicate rows produce
    identical results. A null or empty text yields one sample with no ids. Other columns are ignored.
    """
    if num_samples < 1:
        raise ValueError("at least one sample is needed")
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_vocabulary = broadcast_model(docs.sparkSession, vocabulary)
    schema = StructType().add(key, docs.select(named(key)).schema[0].dataType)
    schema = StructType([*schema, *StructType.fromDDL(_SAMPLES_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[rows] for rows in slice_by_size(cell_sizes(batch["text"]))
            ):
                columns = sample_batch(
                    chunk["text"],
                    chunk["seed"].to_numpy(),
                    broadcast_vocabulary.value,
                    num_samples,
                )
                yield pa.record_batch([chunk["key"], *columns], schema=arrow_schema)

    row_seed = F.xxhash64(F.lit(seed).cast("bigint"), named(key).cast("string"))
    seeded_docs = docs.select(
        named(key).alias("key"), row_seed.alias("seed"), text_of(text).alias("text")
    )
    return seeded_docs.mapInArrow(encode, schema)


def decode_ids(
    df: DataFrame, vocabulary: PieceVocabulary, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Add or replace ``text`` with the decoded ``ids``, or null if the list is null.

    Null, control and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
    """
    broadcast_vocabulary = broadcast_model(df.sparkSession, vocabulary)
    decoded = apply_arrow_kernel(
        lambda id_lists: [broadcast_vocabulary.value.spell(id_lists)],
        "bytes binary",
        named(ids).cast("array<bigint>"),
    )
    return df.withColumn(
        text,
        F.when(
            named(ids).isNotNull(), F.make_valid_utf8(decoded["bytes"].cast("string"))
        ),
    )
