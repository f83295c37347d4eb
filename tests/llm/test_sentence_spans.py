import random
import re
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest

from tallystar.llm.arrays import hash_ranges
from tallystar.llm.queries import read_table, texts_without_repeats
from tallystar.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import make_documents, make_edge_case_rows, prose, make_words


def _split_sentences(text):
    sentences = []
    for line in text.split("\n"):
        sentences.append([])
        for word in line.split():
            sentences[-1].append(word)
            if re.search(r"""[.!?]["')\]]?$""", word):
                sentences.append([])
    return [sentence for sentence in sentences if sentence]


@cache
def _word_hash(word):
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_ranges(data, np.array([0]), np.array([len(data)]))[0])


def _find_clause_boundaries(words, sentence_boundaries):
    hashes = list(map(_word_hash, words))
    boundaries = set(sentence_boundaries)
    for start, end in pairwise(sentence_boundaries):
        for window_start in range(start + 1, end - 19):
            min_hash = min(hashes[window_start : window_start + 20])
            boundaries.update(
                i
                for i in range(window_start, window_start + 20)
                if hashes[i] == min_hash
            )
    return sorted(boundaries)


def _brute_force_retained_words(rows):
    """Return the words left in each document after sequentially removing duplicate spans."""
    seen_spans, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words, sentence_boundaries = text.split(), list(
            accumulate(map(len, _split_sentences(text)), initial=0)
        )
        clause_boundaries, removed_positions = (
            _find_clause_boundaries(words, sentence_boundaries),
            set(),
        )
        spans = {
            (i, i + 30)
            for boundary in clause_boundaries
            for i in (boundary, boundary - 30)
            if 0 <= i <= len(words) - 30
        }
        for idx, boundary in enumerate(sentence_boundaries):
            candidate_ends, candidate_starts = (
                sentence_boundaries[idx:][3:],
                sentence_boundaries[idx::-1][3:],
            )
            spans.add(
                next(
                    ((boundary, end) for end in candidate_ends if end - boundary >= 20),
                    None,
                )
            )
            spans.add(
                next(
                    (
                        (start, boundary)
                        for start in candidate_starts
                        if boundary - start >= 20
                    ),
                    None,
                )
            )
        for start, end in sorted(spans - {None}):
            span = tuple(words[start:end])
            if span in seen_spans:
                inner_boundaries = [
                    boundary
                    for boundary in clause_boundaries
                    if start <= boundary <= end
                ]
                removed_positions.update(
                    range(inner_boundaries[0], inner_boundaries[-1])
                )
            seen_spans.add(span)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return retained_words


def _deduplicate_texts(spark, rows):
    return {
        row.doc_id: row.text
        for row in remove_repeated_spans(make_documents(spark, rows)).collect()
    }


def test_span_deduplication_matches_brute_force(spark, medium_dir):
    original_texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = texts_without_repeats(spark, medium_dir).collect()
    assert {
        row.doc_id: row.text.split() for row in rows
    } == _brute_force_retained_words(original_texts.items())
    assert 50 < sum(row.removed_sentences > 0 for row in rows) < len(rows) / 3
    for row in rows:
        text = original_texts[row.doc_id]
        assert row.sentences == len(_split_sentences(text))
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text


def test_keeps_shared_passage_only_in_document_with_smallest_id(spark):
    passage = prose("passage", 7, "fr") + " Fin."
    rows = [
        (doc_id, f"{prose(doc_id, 2, 'de')} {passage}\n{prose(-doc_id, 2)}")
        for doc_id in range(300, 0, -1)
    ]
    expected = {
        doc_id: text if doc_id == 1 else text.replace(" " + passage, "")
        for doc_id, text in rows
    }
    assert _deduplicate_texts(spark, rows) == expected


def test_keeps_short_duplicates_and_removes_long_unpunctuated_duplicates(spark):
    short_span = "Yes. No. Maybe so. All rights reserved."
    long_span = " ".join(make_words("long", 55))
    rows = [
        (doc_id, f"{short_span}\n{prose(doc_id, 3)}\n{long_span}") for doc_id in (1, 2)
    ]
    assert _deduplicate_texts(spark, rows) == {
        1: rows[0][1],
        2: f"{short_span}\n{prose(2, 3)}",
    }


@pytest.mark.parametrize("stop_chance", [0, 0.02, 0.1])
def test_always_detects_fifty_word_duplicate_inserted_mid_sentence(spark, stop_chance):
    rng, rows, parts_by_id = random.Random(0), [], {}
    for doc_id in range(0, 400, 2):
        passage = [
            word + "." * (rng.random() < stop_chance)
            for word in make_words(("pasted", doc_id), 50, "de")
        ]
        for target_id in (doc_id, doc_id + 1):
            prefix, suffix = (
                make_words((side, target_id), rng.randint(1, 60))
                for side in ("before", "behind")
            )
            parts_by_id[target_id] = prefix, passage, suffix
            rows.append((target_id, " ".join(prefix + passage + suffix)))
    for doc_id, text in _deduplicate_texts(spark, rows).items():
        prefix, passage, suffix = parts_by_id[doc_id]
        allowed_remainders = [
            passage[:head] + passage[50 - tail :]
            for head in range(21)
            for tail in range(21)
        ]
        assert text.split() in [
            prefix + remainder + suffix
            for remainder in (allowed_remainders if doc_id % 2 else [passage])
        ]


@pytest.mark.parametrize(
    "settings", [{"sentences": 0}, {"clause_words": 0}, {"clause_words": 31}]
)
def test_span_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        SpanRule(**settings)


def test_deduplicates_within_document_and_orders_null_ids_last(spark):
    passage = prose("twice", 4)
    filler = prose("between", 1)
    rows = [(None, passage), (5, f"{passage} {filler}\n{passage.replace(' ', '  ')}")]
    assert _deduplicate_texts(spark, rows) == {None: "", 5: f"{passage} {filler}"}


def test_edge_case_rows_without_duplicate_spans_are_unchanged(odd_docs, no_docs):
    deduplicated_df = remove_repeated_spans(odd_docs, report=False)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert sorted(
        (tuple(row[:4]) for row in deduplicated_df.collect()), key=repr
    ) == sorted(make_edge_case_rows(), key=repr)
    assert (
        remove_repeated_spans(odd_docs)
        .filter("removed_sentences > 0 OR size(removed) > 0")
        .isEmpty()
    )
    assert remove_repeated_spans(no_docs).collect() == []
