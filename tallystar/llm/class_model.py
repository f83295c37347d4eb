"""A class-based n-gram language model (Brown et al., 1992) for scoring documents by perplexity.

The probability of a token is P(class | preceding classes) * P(token | class). Text is split on ASCII whitespace,
A-Z is lowercased, and one end token is appended to each text.

Exchange clustering assigns frequent words individually. Rare words have too little context to cluster reliably, so
they are bucketed by suffix and assigned per bucket, which also gives out-of-vocabulary (OOV) words a class. Counts
are still stored per word, so the vocabulary table grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    cell_sizes,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    row_sums,
    hash_ranges,
    slice_by_size,
    to_struct_array,
    to_utf8_bytes,
)
from tallystar.llm.columns import (
    broadcast_model,
    apply_arrow_kernel,
    limit_arrow_batch_size,
    named,
    text_of,
    with_struct_fields,
)
from tallystar.llm.exchange import cluster_items, count_bigrams
from tallystar.operators.batches import sum_arrays
from tallystar.runtime import materialize

# Words are never empty, so the empty string is safe to use as the end token.
END_TOKEN = ""
# Additive smoothing constant for the unigram baseline.
BASELINE_PRIOR = 0.1
# Limits on the number and byte length of frequent words whose counts are broadcast. The rest are looked up by a join.
BROADCAST_WORDS = 1 << 18
BROADCAST_WORD_BYTES = 64

_SUFFIX_BYTES = 3
_TEXT_SLICE_BYTES = 1 << 21
_SLICES_PER_AGGREGATION = 16
_MAX_NGRAM_CELLS = 1 << 24


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return ``(distinct words, token indices into them, offsets)``, appending an end token to each text."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(texts, "", " "))
    )
    tokens = pc.ascii_lower(word_lists.flatten()).dictionary_encode()
    return (
        tokens.dictionary,
        tokens.indices.to_numpy(),
        lengths_to_offsets(cell_sizes(word_lists)),
    )


def _tokenize_batch(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    return (
        tokenize(batch["text"][rows])
        for rows in slice_by_size(cell_sizes(batch["text"]), _TEXT_SLICE_BYTES)
    )


@dataclass(frozen=True)
class ClusterItems:
    """The items to cluster: one per ``common`` word (end token first), followed by ``endings`` suffix buckets."""

    common: pa.Array
    endings: int

    def __len__(self) -> int:
        return len(self.common) + self.endings

    def of(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_bytes(words)
        lengths = np.minimum(np.diff(offsets), _SUFFIX_BYTES)
        bounds = lengths_to_offsets(lengths)
        buckets = (
            hash_ranges(
                data[concat_ranges(offsets[1:] - lengths, lengths)],
                bounds[:-1],
                bounds[1:],
            )
            % self.endings
        )
        common_ids = pc.index_in(words, self.common).fill_null(-1).to_numpy()
        return np.where(common_ids >= 0, common_ids, len(self.common) + buckets)


def encode_ngrams(
    symbols: np.ndarray, offsets: np.ndarray, order: int, base: int
) -> np.ndarray:
    """Encode the n-gram ending at each symbol as an integer in ``base``, left-padding texts with their last symbol."""
    lengths, starts = np.diff(offsets), offsets[:-1]
    codes = symbols.astype(np.int64)
    for lag in range(1, order):
        lagged = np.roll(symbols, lag).astype(np.int64)
        pad_lengths = np.minimum(lengths, lag)
        lagged[concat_ranges(starts, pad_lengths)] = np.repeat(
            symbols[offsets[1:] - 1], pad_lengths
        )
        codes += lagged * base**lag
    return codes


def smoothed_transitions(counts: np.ndarray) -> np.ndarray:
    """Return probabilities of the last axis conditioned on the others, using Witten-Bell interpolation."""
    lower_order = (
        smoothed_transitions(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    num_successors = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + num_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_successors
    )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: the ``vocabulary`` table ``(word, count)`` and arrays sized by the hyperparameters.

    ``class_tokens`` is the number of training tokens per class. ``unseen`` is the count each class reserves for OOV
    words: its number of singleton words, as in Good-Turing smoothing, plus one.
    """

    vocabulary: DataFrame
    distinct_tokens: int
    items: ClusterItems
    classes: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    unseen: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenized = (chunk for batch in batches for chunk in _tokenize_batch(batch))
    counts = (
        pa.table({"word": words, "part": np.bincount(token_ids)})
        for words, token_ids, _ in tokenized
    )
    while tables := list(islice(counts, _SLICES_PER_AGGREGATION)):
        yield from pa.concat_tables(tables).group_by(
            "word", use_threads=False
        ).aggregate([("part", "sum")]).to_batches()


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    eligible = vocabulary.filter(
        F.octet_length("word").between(1, BROADCAST_WORD_BYTES)
    )
    # Most words are rare, so filter by the minimum qualifying count to avoid ranking the long tail.
    counts = (
        eligible.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(limit)
        .toArrow()
    )
    cutoff_index = np.searchsorted(np.cumsum(counts["words"].to_numpy()), limit)
    min_count = (
        counts["count"][cutoff_index].as_py() if cutoff_index < counts.num_rows else 0
    )
    return (
        eligible.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def fit_class_model(
    docs: DataFrame,
    text: str = "text",
    classes: int = 48,
    order: int = 3,
    common_words: int = 16_000,
    endings: int = 4096,
    rounds: int = 8,
) -> ClassModel:
    """Fit the model on all tokens of all rows, including duplicate rows. Null text is treated as empty.

    The top ``common_words`` words are clustered individually and the rest in ``endings`` suffix buckets. Empty input
    produces a model in which every token is OOV and all classes are equally likely.
    """
    if classes**order > _MAX_NGRAM_CELLS:
        raise ValueError(f"classes ** order must not exceed {_MAX_NGRAM_CELLS}")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_of(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, part_sum bigint")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("part_sum").alias("count"))
    )
    distinct_tokens, num_tokens = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    items = ClusterItems(
        pa.array(
            [
                END_TOKEN,
                *_most_frequent_words(vocabulary, common_words)["word"].to_pylist(),
            ]
        ),
        endings,
    )

    def extract_bigrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words, token_ids, offsets in _tokenize_batch(batch):
            yield encode_ngrams(items.of(words)[token_ids], offsets, 2, len(items))

    class_ids = cluster_items(
        count_bigrams(texts, extract_bigrams, len(items), num_tokens),
        len(items),
        classes,
        rounds,
    )

    def count_class_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.bincount(
                encode_ngrams(
                    class_ids[items.of(words)][token_ids], offsets, order, classes
                ),
                None,
                classes**order,
            )
            for words, token_ids, offsets in _tokenize_batch(batch)
        )

    def count_singletons(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(class_ids[items.of(batch["word"])], minlength=classes)

    ngrams = sum_arrays(texts, count_class_ngrams, (classes,) * order)
    unseen = (
        sum_arrays(
            vocabulary.filter("count = 1").select("word"), count_singletons, (classes,)
        )
        + 1
    )
    class_tokens = ngrams.reshape(-1, classes).sum(axis=0)
    return ClassModel(
        vocabulary,
        distinct_tokens,
        items,
        class_ids,
        smoothed_transitions(ngrams),
        class_tokens,
        unseen,
    )


def score_documents(
    docs: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each input row.

    ``score`` is the log10 probability of the full text, and ``base_score`` is the same under an additively smoothed
    unigram model. ``n_known`` counts in-vocabulary tokens. Null or empty text is scored as a single end token. Rows
    with null or duplicate keys are scored normally, and other columns are ignored.
    """
    common = _most_frequent_words(model.vocabulary, BROADCAST_WORDS)
    common = pa.concat_tables(
        [common, model.vocabulary.filter(F.col("word") == END_TOKEN).toArrow()]
    ).combine_chunks()
    log_probs = np.log10(model.transitions / (model.class_tokens + model.unseen))
    model_broadcast = broadcast_model(
        docs.sparkSession, (common, model.items, model.classes, log_probs)
    )

    def score_common_words(texts: pa.Array) -> list:
        common, items, class_ids, log_probs = model_broadcast.value
        words, token_ids, offsets = tokenize(texts)
        counts = (
            common["count"]
            .take(pc.index_in(words, common["word"]))
            .fill_null(0)
            .to_numpy()
        )
        classes = class_ids[items.of(words)].astype(np.int32)[token_ids]
        scores = log_probs.take(
            encode_ngrams(classes, offsets, log_probs.ndim, len(log_probs))
        )
        scores += np.log10(np.maximum(counts, 1))[token_ids]
        base_scores = np.where(counts > 0, np.log10(counts + BASELINE_PRIOR), 0)[
            token_ids
        ]
        rare_indices = np.flatnonzero((counts == 0)[token_ids])
        rare_tokens = to_struct_array(
            word=words.take(token_ids[rare_indices]), word_class=classes[rare_indices]
        )
        rare_by_doc = to_list_array(rare_tokens, np.searchsorted(rare_indices, offsets))
        return [
            np.diff(offsets),
            row_sums(base_scores, offsets),
            row_sums(scores, offsets),
            rare_by_doc,
        ]

    schema = "n_tokens bigint, base double, score double, rare array<struct<word: string, word_class: int>>"
    input_df = docs.select(named(key).alias("key"), text_of(text).alias("text"))
    partial = with_struct_fields(
        input_df,
        apply_arrow_kernel(
            score_common_words, schema, F.col("text"), slice_size=_TEXT_SLICE_BYTES
        ),
    )
    partial = materialize(
        partial.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    # Frequent training words never reach this join. Adaptive query execution handles skew from hot OOV words.
    unseen = F.array(*map(F.lit, model.unseen.tolist()))[F.col("word_class")]
    rare_scores = (
        partial.select("row", F.inline("rare"))
        .join(model.vocabulary, "word", "left")
        .groupBy("row")
        .agg(
            F.count_if(F.isnull("count")).alias("unknown"),
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + BASELINE_PRIOR)).alias(
                "rare_base"
            ),
            F.sum(F.log10(F.coalesce("count", unseen))).alias("rare_score"),
        )
    )
    baseline_total = model.tokens + BASELINE_PRIOR * (model.distinct_tokens + 1)
    n_tokens = F.col("n_tokens")
    score = F.col("score") + F.zeroifnull("rare_score")
    return partial.join(rare_scores, "row", "left").select(
        F.col("key").alias(key),
        n_tokens,
        (n_tokens - F.zeroifnull("unknown")).alias("n_known"),
        (
            F.col("base")
            + F.zeroifnull("rare_base")
            - n_tokens * float(np.log10(baseline_total))
        ).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10), -score / n_tokens).alias("perplexity"),
    )
