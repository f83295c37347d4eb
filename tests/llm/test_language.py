import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.llm.language import (
    fit_language_classifier,
    identify_languages,
    filter_by_language_score,
    plan_binary_classifiers,
)
from tallystar.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    make_words,
)


def _make_labelled_documents(spark, docs_per_language=20):
    return make_documents(
        spark,
        [
            (doc_id, prose(doc_id, 4, lang), lang)
            for lang in SYLLABLES
            for doc_id in range(docs_per_language)
        ],
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_language_classifier(_make_labelled_documents(spark))


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    held_out_df = predictions_df.filter("held_out AND lang_pred <> 'und'")
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert count > 250 and accuracy > 0.98
    assert predictions_df.filter("score NOT BETWEEN 0 AND 1").isEmpty()


def test_one_vs_one_classifiers_only_pair_languages_in_same_family(classifier):
    assert classifier.families == [["de", "en"], ["es", "fr"]]
    assert plan_binary_classifiers(classifier.families)[2:] == [
        {"de": 1, "en": -1},
        {"es": 1, "fr": -1},
    ]


def test_distinguishes_unlisted_dialects_differing_by_one_word(spark):
    markers = {"north": "ikkje", "south": "ikke", "east": "inte"}
    rows = [
        (
            doc_id,
            f" {marker} ".join(
                " ".join(make_words((dialect, doc_id, segment), 9))
                for segment in range(8)
            ),
            dialect,
        )
        for dialect, marker in markers.items()
        for doc_id in range(90)
    ]
    docs = make_documents(spark, rows)
    predictions_df = identify_languages(
        docs.filter("doc_id >= 70"), fit_language_classifier(docs.filter("doc_id < 70"))
    )
    assert predictions_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.95


def test_prediction_uses_full_text_without_shuffle(spark, classifier):
    docs = make_documents(
        spark, [(1, prose(1, 100, "en") + " " + prose(2, 3000, "es"))]
    )
    predictions_df = identify_languages(docs, classifier)
    assert predictions_df.first().lang_pred == "es"
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_training_sample_is_independent_of_partitioning_and_ids(spark):
    docs = _make_labelled_documents(spark, 60)
    first = fit_language_classifier(docs, sample_rows=40)
    second = fit_language_classifier(
        docs.repartition(5).withColumn("doc_id", F.lit(0)), sample_rows=40
    )
    assert np.array_equal(first.weights, second.weights)


@pytest.mark.parametrize(
    "filler", [prose(0, 4, "de"), "12 + 34", None], ids=["copy", "no letter", "null"]
)
def test_training_sample_ignores_duplicate_non_alphabetic_and_null_texts(spark, filler):
    docs = _make_labelled_documents(spark, 60)
    noisy_docs = docs.union(make_documents(spark, [(0, filler, "de")] * 20_000))
    first, second = (
        fit_language_classifier(df, sample_rows=40) for df in (docs, noisy_docs)
    )
    assert np.array_equal(first.weights, second.weights)


def test_handles_edge_case_rows(odd_docs, classifier):
    rows = identify_languages(odd_docs, fit_language_classifier(odd_docs)).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (row.score > 0)
    filtered_df = filter_by_language_score(
        odd_docs.withColumn("lang", F.lit(None)), classifier, min_score=0.3
    )
    assert filtered_df.columns == odd_docs.columns
    assert filtered_df.filter("doc_id = 5").first().lang == "en"
    assert filtered_df.filter("doc_id BETWEEN 1 AND 4").isEmpty()


def test_untrained_classifier_predicts_und_and_drops_only_texts_without_letters(
    odd_docs, no_docs, classifier
):
    untrained_classifier = fit_language_classifier(no_docs)
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(odd_docs, untrained_classifier).collect()
    } == {("und", 0)}
    assert filter_by_language_score(odd_docs, untrained_classifier).count() == 8
    assert identify_languages(no_docs, classifier).count() == 0


def test_single_language_classifier_always_predicts_that_language(spark):
    docs = make_documents(spark, [(1, prose(1, 3), "xx"), (2, prose(2, 3, "fr"), None)])
    predictions_df = identify_languages(docs, fit_language_classifier(docs))
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        ("xx", 1)
    }
