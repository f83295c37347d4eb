import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import class_model
from tallystar.llm.class_model import (
    END_TOKEN,
    fit_class_model,
    score_documents,
    tokenize,
)
from tallystar.llm.columns import WORD_PATTERN
from tallystar.llm.exchange import reassign_item, log_likelihood
from tallystar.llm.queries import document_perplexities, read_table
from tests.llm.corpus import make_documents, make_edge_case_rows

GRAMMAR = [
    ["the", "a", "this"],
    ["cat", "dog", "fox", "owl"],
    ["sees", "hears", "bites"],
    ["me", "us"],
]


def _tokenize(text):
    return [
        *re.findall(
            WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ),
        END_TOKEN,
    ]


@pytest.fixture(scope="module")
def grammar_model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choice(words) for words in GRAMMAR))
        for doc_id in range(400)
    ]
    return fit_class_model(make_documents(spark, rows), classes=8, endings=16)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aZÉ \n\t\x0b\x1c\x85\xa0", max_size=10), min_size=1, max_size=5)
)
def test_tokenize_lowercases_words_and_appends_end_token(texts):
    words, tokens, offsets = tokenize(pa.array(texts))
    assert [
        words.take(token_ids).to_pylist()
        for token_ids in np.split(tokens, offsets[1:-1])
    ] == list(map(_tokenize, texts))


def test_reassign_item_matches_full_recomputation():
    rng = np.random.default_rng(0)
    bigrams = rng.poisson(1.5, (12, 12)).astype(float)
    classes = rng.integers(4, size=12)

    def count_transitions(assignments):
        return np.eye(4)[assignments].T @ bigrams @ np.eye(4)[assignments]

    for item in range(12):
        log_likelihoods = [
            log_likelihood(
                count_transitions(np.where(np.arange(12) == item, target, classes))
            )
            for target in range(4)
        ]
        transitions = count_transitions(classes)
        membership = np.eye(4)[classes]
        successor_counts = bigrams[item] @ membership
        predecessor_counts = bigrams[:, item] @ membership
        classes[item] = reassign_item(
            transitions,
            classes[item],
            successor_counts,
            predecessor_counts,
            bigrams[item, item],
        )
        assert log_likelihoods[classes[item]] == pytest.approx(max(log_likelihoods))
        assert np.array_equal(transitions, count_transitions(classes))


def test_clustering_separates_parts_of_speech(spark, grammar_model):
    class_sets = [
        set(grammar_model.classes[grammar_model.items.of(pa.array(words))])
        for words in [*GRAMMAR, [END_TOKEN]]
    ]
    assert sum(map(len, class_sets)) == len(set().union(*class_sets))
    docs = make_documents(spark, [(1, "The owl bites us"), (2, "us bites the owl")])
    grammatical, ungrammatical = sorted(score_documents(docs, grammar_model).collect())
    assert grammatical.base_score == pytest.approx(ungrammatical.base_score)
    assert grammatical.score == pytest.approx(-math.log10(3 * 4 * 3 * 2), abs=0.25)
    assert ungrammatical.perplexity > 10 * grammatical.perplexity


@pytest.mark.parametrize("broadcast_words", [1, 1000])
def test_scores_match_transition_and_emission_probabilities(
    spark, grammar_model, monkeypatch, broadcast_words
):
    monkeypatch.setattr(class_model, "BROADCAST_WORDS", broadcast_words)
    model = grammar_model
    counts = dict(grammar_model.vocabulary.collect())
    classes = model.classes[model.items.of(pa.array(list(counts)))]
    assert np.allclose(model.transitions.sum(axis=-1), 1)
    assert np.array_equal(
        np.bincount(classes, list(counts.values()), 8), model.class_tokens
    )
    texts = ["a cat sees me", "a zebra zebra hears the dog", ""]
    for row in score_documents(
        make_documents(spark, enumerate(texts)), model
    ).collect():
        tokens = _tokenize(texts[row.doc_id])
        class_ids = model.classes[
            model.items.of(pa.array([END_TOKEN, END_TOKEN, *tokens]))
        ]
        expected = sum(
            math.log10(model.transitions[a, b, c] * counts.get(token, model.unseen[c]))
            - math.log10(model.class_tokens[c] + model.unseen[c])
            for token, a, b, c in zip(tokens, class_ids, class_ids[1:], class_ids[2:])
        )
        assert row.score == pytest.approx(expected)


def test_token_counts_are_exact_and_held_out_scores_beat_baseline(spark, large_dir):
    docs = read_table(spark, large_dir, "documents").select("doc_id", "text").collect()
    tokens_by_doc = {doc_id: _tokenize(text) for doc_id, text in docs}
    train_counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if zlib.crc32(str(doc_id).encode()) % 10
        for token in tokens
    )
    total = train_counts.total()
    rows = document_perplexities(spark, large_dir).collect()
    assert len(rows) == len(docs)
    for row in rows:
        token_counts = [train_counts[token] for token in tokens_by_doc[row.doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        probabilities = (np.array(token_counts) + 0.1) / (
            total + 0.1 * (len(train_counts) + 1)
        )
        assert row.base_score == pytest.approx(np.log10(probabilities).sum())
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.98


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = score_documents(
        odd_docs, fit_class_model(odd_docs, classes=4, rounds=2)
    ).collect()
    assert sorted(row.n_known for row in rows) == sorted(
        len(_tokenize(row[1])) for row in make_edge_case_rows()
    )
    assert all(-math.inf < row.score < 0 for row in rows)
    untrained_model = fit_class_model(no_docs, classes=4, rounds=1)
    for row in score_documents(odd_docs, untrained_model).collect():
        assert (row.n_known, row.perplexity) == (0, pytest.approx(4))
    assert score_documents(no_docs, untrained_model).collect() == []
