"""Deduplicate passages across a corpus, keeping only the first occurrence of each sentence span.

A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?``, optionally followed by one closing
quote or bracket. Spans are compared word by word, ignoring whitespace differences.

A duplicate passage may start mid-sentence or contain no punctuation, so long sentences are split into *clauses* by
content-defined chunking. Each clause can be removed independently. A short sentence is a single clause.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    cell_sizes,
    run_start_mask,
    offsets_to_row_indices,
    hash_ranges,
    to_utf8_bytes,
    find_word_bounds,
)
from tallystar.llm.columns import (
    apply_arrow_kernel,
    named,
    text_of,
    unique_column_name,
    with_struct_fields,
)
from tallystar.llm.postings import find_shared_keys
from tallystar.runtime import materialize

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
_BYTES_PER_SPAN = 16
_MIN_HASH_VALUE = -(2**63)
_MAX_KEY = 2**63 - 1


@dataclass(frozen=True)
class SpanRule:
    """Size thresholds for the spans compared during deduplication.

    Each sentence boundary starts and ends a minimal span of at least ``sentences`` sentences and ``min_words``
    words; the word minimum prevents chance matches between very short sentences. Clauses have at most
    ``clause_words`` words, and each clause boundary starts and ends a span of exactly ``long_words`` words. A
    duplicate passage of ``clause_words + long_words`` words is therefore always detected, and at most one clause
    of it remains at either end.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    clause_words: int = 20

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.clause_words <= self.long_words:
            raise ValueError(
                "a span needs a sentence, and clause_words must lie between 1 and long_words"
            )


class Clauses:
    """Clause byte ranges for a batch of texts, with each span stored as the range of clauses it fully covers."""

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self.data, self.bounds = data, bounds = to_utf8_bytes(texts)
        starts, ends, word_offsets = find_word_bounds(data, bounds)
        word_hashes = hash_ranges(data, starts, ends)
        is_sentence_start = _sentence_boundaries(data, starts, ends, word_offsets)
        clause_bounds = _clause_boundaries(
            word_hashes, is_sentence_start, rule.clause_words
        )
        self.starts = starts[clause_bounds[:-1]]
        self.ends = ends[clause_bounds[1:] - 1]
        self.sentence_numbers = np.cumsum(is_sentence_start[clause_bounds[:-1]])
        self.offsets = np.searchsorted(clause_bounds, word_offsets)
        self.rows = offsets_to_row_indices(self.offsets)

        start_words, end_words = _find_spans(
            np.flatnonzero(is_sentence_start), clause_bounds, word_offsets, rule
        )
        self.span_starts = np.searchsorted(clause_bounds, start_words)
        self.span_ends = np.searchsorted(clause_bounds, end_words, "right") - 1
        self.span_rows = self.rows[self.span_starts]
        self.hashes = hash_ranges(word_hashes, start_words, end_words)

    def count_sentences(self, clause_mask: np.ndarray) -> np.ndarray:
        """Count the sentences in each text that have at least one clause selected by ``clause_mask``."""
        rows = self.rows[clause_mask][
            run_start_mask(self.sentence_numbers[clause_mask])
        ]
        return np.bincount(rows, minlength=len(self.offsets) - 1)

    def covered(self, seen_before: pa.ListArray) -> np.ndarray:
        """Flag clauses covered by a span that is in the text's ``seen_before`` list or occurs earlier in the text."""
        seen = seen_before.flatten().to_numpy() + np.repeat(
            np.arange(len(seen_before)), cell_sizes(seen_before)
        )
        codes = (
            pa.array(np.concatenate([seen, self.hashes + self.span_rows]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeat = ~run_start_mask(np.maximum.accumulate(codes))[len(seen) :]
        size = len(self.rows) + 1
        opened, closed = (
            np.bincount(bounds[is_repeat], minlength=size)
            for bounds in (self.span_starts, self.span_ends)
        )
        return np.cumsum(opened - closed)[:-1] > 0

    def cut(self, row: int, drop_mask: np.ndarray) -> tuple[str, list[dict[str, int]]]:
        """Return one text without the clauses in ``drop_mask``, along with the removed code point ranges."""
        low, high = self.offsets[row : row + 2]
        run_bounds = low + np.flatnonzero(
            np.diff(drop_mask[low:high], prepend=False, append=False)
        )
        splits = [self.bounds[row]]
        for run_start, run_end in run_bounds.reshape(-1, 2):
            prev_end = self.ends[run_start - 1] if run_start > low else self.bounds[row]
            next_start = (
                self.starts[run_end] if run_end < high else self.bounds[row + 1]
            )
            if run_start == low or run_end == high:
                splits += [prev_end, next_start]
            elif ord("\n") in self.data[self.ends[run_end - 1] : next_start]:
                splits += [prev_end, self.ends[run_end - 1]]
            else:
                splits += [self.starts[run_start], next_start]
        splits.append(self.bounds[row + 1])
        parts = [
            self.data[start:end].tobytes().decode()
            for start, end in zip(splits, splits[1:], strict=False)
        ]
        removed_ranges = (
            np.cumsum([len(part) for part in parts[:-1]]).reshape(-1, 2).tolist()
        )
        return "".join(parts[::2]), [
            {"start": start, "end": end} for start, end in removed_ranges
        ]


def _sentence_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that start a sentence, plus a trailing ``True`` that ends the last sentence."""
    last_byte = data[ends - 1]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:] = (
        _IS_SENTENCE_TERMINATOR[last_byte]
        | _IS_CLOSING_PUNCTUATION[last_byte]
        & _IS_SENTENCE_TERMINATOR[data[np.maximum(ends - 2, starts)]]
    )
    is_boundary[np.searchsorted(starts, np.flatnonzero(data == ord("\n")))] = True
    is_boundary[word_offsets] = True
    return is_boundary


def _clause_boundaries(
    word_hashes: np.ndarray, is_sentence_start: np.ndarray, width: int
) -> np.ndarray:
    """Return sentence boundaries, plus the minimum-hash positions of each ``width``-word window that has none."""
    ranks = np.where(is_sentence_start, _MIN_HASH_VALUE, np.append(word_hashes, 0))
    window_min = _sliding_extreme(
        np.minimum, np.pad(ranks, width - 1, constant_values=_MIN_HASH_VALUE), width
    )
    return np.flatnonzero(ranks == _sliding_extreme(np.maximum, window_min, width))


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values by repeatedly doubling the window."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = reducer(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _find_spans(
    sentence_bounds: np.ndarray,
    clause_bounds: np.ndarray,
    texts: np.ndarray,
    rule: SpanRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct spans as word ranges, given the sentence, clause and text boundaries."""
    num_words = sentence_bounds[-1]
    window_starts = (
        num_words - _sentence_window_ends(num_words - sentence_bounds[::-1], rule)[::-1]
    )
    window_ends = _sentence_window_ends(sentence_bounds, rule)
    starts = np.concatenate(
        [sentence_bounds, window_starts, clause_bounds, clause_bounds - rule.long_words]
    )
    ends = np.concatenate(
        [window_ends, sentence_bounds, clause_bounds + rule.long_words, clause_bounds]
    )
    in_same_text = np.searchsorted(texts, starts, "right") == np.searchsorted(
        texts, ends
    )
    spans = np.sort(
        (starts << 32 | ends)[in_same_text & (starts >= 0) & (ends <= num_words)]
    )
    return np.divmod(spans[run_start_mask(spans)], 1 << 32)


def _sentence_window_ends(bounds: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the end word index of the window starting at each boundary, or one past the end if it does not fit."""
    end_indices = np.maximum(
        np.arange(len(bounds)) + rule.sentences,
        np.searchsorted(bounds, bounds + rule.min_words),
    )
    return np.append(bounds, bounds[-1] + 1).take(end_indices, mode="clip")


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    key_col: str = "doc_id",
    text_col: str = "text",
    report: bool = True,
) -> DataFrame:
    """Remove from ``text_col`` every sentence or clause covered by a span already seen in any document.

    Documents are ordered by the integer ``key_col``, nulls last, with a text hash as the tiebreaker. Rows with the
    same key and text count as one document and get the same result. All rows are returned; null texts and texts
    with nothing to remove are unchanged. Whitespace is kept on one side of each removal, preferring a line break.

    If ``report`` is set, add or replace the columns ``sentences``, ``removed_sentences`` (fully or partially
    removed) and ``removed`` (the removed ``(start, end)`` ranges, as zero-based code point offsets).
    """
    temp_cols = [
        unique_column_name(docs, name) for name in ("position", "digest", "seen_before")
    ]
    position = F.coalesce(named(key_col).cast("bigint"), F.lit(_MAX_KEY))
    digest = F.xxhash64(text_of(text_col))
    keyed_docs = docs.select(
        position.alias("position"),
        digest.alias("digest"),
        text_of(text_col).alias("text"),
    )

    def hash_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        clauses = Clauses(texts, rule)
        return clauses.hashes, np.searchsorted(
            clauses.span_rows, np.arange(len(texts) + 1)
        )

    def deduplicate_batch(
        texts: pa.Array, is_null: pa.Array, seen_before: pa.Array
    ) -> list:
        clauses = Clauses(texts, rule)
        drop_mask = clauses.covered(seen_before)
        num_removed = clauses.count_sentences(drop_mask)
        edits = {
            row: clauses.cut(row, drop_mask) for row in np.flatnonzero(num_removed)
        }
        deduped = pc.replace_with_mask(
            texts,
            num_removed > 0,
            pa.array([edit[0] for edit in edits.values()], texts.type),
        )
        deduped = pc.if_else(is_null, None, deduped)
        removed = [edits[row][1] if row in edits else [] for row in range(len(texts))]
        return (
            [
                deduped,
                clauses.count_sentences(np.ones_like(drop_mask)),
                num_removed,
                removed,
            ]
            if report
            else [deduped]
        )

    total_bytes = keyed_docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[
        0
    ]
    duplicates = find_shared_keys(
        keyed_docs, hash_spans, total_bytes // _BYTES_PER_SPAN
    ).filter("NOT first")
    seen_hashes = materialize(
        duplicates.groupBy("position", "digest")
        .agg(F.collect_list("key"))
        .toDF(*temp_cols)
    )
    # The hash lists grow with the corpus, so avoid a broadcast and use a sort-merge join, which can spill to disk.
    joined = docs.withColumns({temp_cols[0]: position, temp_cols[1]: digest}).join(
        seen_hashes.hint("merge"), temp_cols[:2], "left"
    )
    report_fields = ", sentences bigint, removed_sentences bigint, removed array<struct<start: bigint, end: bigint>>"
    schema = f"`{text_col}` string" + report_fields * report
    result = apply_arrow_kernel(
        deduplicate_batch,
        schema,
        text_of(text_col),
        named(text_col).isNull(),
        F.col(temp_cols[2]),
    )
    return with_struct_fields(joined, result).drop(*temp_cols)
