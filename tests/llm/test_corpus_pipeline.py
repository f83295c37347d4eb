from collections import Counter

import pytest

import corpus_pipeline
from tallystar.llm.segmentation import decode_ids, load_pieces
from tests.llm.corpus import SYLLABLES, make_documents, prose
from tests.support import collect_sorted_rows


def _run_stages(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        results[name] = docs = spark.read.parquet(str(folder / name))
    return results


def _collect_texts(df):
    return {row.doc_id: row.text for row in df.select("doc_id", "text").collect()}


def test_stages_handle_injected_defects_and_preserve_clean_documents(spark, tmp_path):
    languages = list(SYLLABLES)
    clean_texts = {
        doc_id: prose(doc_id, 20, languages[doc_id % 4]) for doc_id in range(80)
    }
    shared_passage = prose("passage", 8)
    overlapping_texts = {
        doc_id: f"{prose(doc_id, 10)}\n{shared_passage}" for doc_id in (100, 104)
    }
    duplicate_texts = {
        200: clean_texts[0],
        204: clean_texts[4].replace(". ", ". Inserted ", 1),
    }
    texts = (
        clean_texts | overlapping_texts | duplicate_texts | {300: "1234 !!!", 304: None}
    )
    docs = make_documents(
        spark,
        [
            (doc_id, text, languages[doc_id % 4], f"s{doc_id % 3}")
            for doc_id, text in texts.items()
        ],
    )
    results = _run_stages(spark, docs, tmp_path)

    assert all(df.dtypes == docs.dtypes for df in list(results.values())[:-1])
    assert (
        _collect_texts(results["language_id"])
        == clean_texts | overlapping_texts | duplicate_texts
    )
    assert _collect_texts(results["near_dedup"]) == clean_texts | overlapping_texts
    assert _collect_texts(
        results["substring_dedup"]
    ) == clean_texts | overlapping_texts | {104: prose(104, 10)}
    assert results["substring_dedup"].filter("n_chars <> length(text)").isEmpty()
    source_counts = Counter(row.source for row in results["mix_sources"].collect())
    shares = [
        source_counts[source] / source_counts.total() for source in ("s0", "s1", "s2")
    ]
    assert shares == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.03)
    decoded_df = decode_ids(
        results["sentencepiece"].selectExpr("doc_id", "samples[1].ids AS ids"),
        load_pieces(),
    )
    assert collect_sorted_rows(
        decoded_df.select("doc_id", "text")
    ) == collect_sorted_rows(results["mix_sources"].select("doc_id", "text"))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, odd_docs, name, stage
):
    result = stage(spark, odd_docs, "")
    assert result.dtypes == odd_docs.dtypes
    assert result.filter("doc_id = 5").count() >= 1


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "samples", "round_trip"] and result.count() == 0
