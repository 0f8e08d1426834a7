"""Test the pipeline stages in sequence on a synthetic corpus with injected edge cases."""

import pytest

import corpus_pipeline
from aulario.sources.folders import materialize
from tests.llm.support import documents, prose, with_clashing_columns

PASSAGE = prose("passage", 70)
CLEAN_DOCS = [
    (n, prose(n, 80, lang), lang, "hot" if n % 3 else f"site{n % 4}")
    for n, lang in enumerate(["en", "en", "en", "fr", "de"] * 60)
]
BAD_DOCS = [
    (1000, None, "en", "hot"),
    (1001, "", None, None),
    (1002, "12 34 %%", "en", "hot"),
    (1003, CLEAN_DOCS[0][1], "en", "hot"),
    (1004, CLEAN_DOCS[1][1] + " one more", "en", "hot"),
    (1005, f"{prose('a', 90)} {PASSAGE}", None, None),
    (1006, f"{PASSAGE} {prose('b', 90)}", "en", "hot"),
    (1007, prose("long", 30_000), "en", "hot"),
    (None, prose("no id", 80), "en", "hot"),
    CLEAN_DOCS[2],
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs = with_clashing_columns(documents(spark, CLEAN_DOCS + BAD_DOCS))
    docs.write.parquet(str(folder / "documents.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def after(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    rows_by_stage = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def get_ids(rows):
    return {row[0] for row in rows}


def test_language_id_drops_texts_with_no_detected_language(after):
    assert get_ids(CLEAN_DOCS + BAD_DOCS) - get_ids(after["language_id"]) == {
        1000,
        1001,
        1002,
    }
    assert [row.lang for row in after["language_id"] if row.doc_id == 1005] == ["en"]


def test_near_dedup_keeps_one_document_per_duplicate_group(after):
    assert get_ids(after["language_id"]) - get_ids(after["near_dedup"]) == {1003, 1004}
    assert len(after["near_dedup"]) == len(get_ids(after["near_dedup"]))


def test_substring_dedup_removes_only_later_occurrence(after):
    before = {row.doc_id: row.text for row in after["near_dedup"]}
    (changed,) = (
        row for row in after["substring_dedup"] if row.text != before[row.doc_id]
    )
    assert changed.doc_id == 1006 and changed.text.endswith(prose("b", 90))
    assert changed.n_chars == len(changed.text) < len(before[1006]) - len(PASSAGE) / 2
    assert get_ids(after["substring_dedup"]) == set(before)


def test_mixing_downsamples_largest_source(after):
    def hot_source_fraction(rows):
        return sum(row.source == "hot" for row in rows) / len(rows)

    assert set(after["mixing"]) < set(after["substring_dedup"])
    assert (
        hot_source_fraction(after["mixing"])
        < hot_source_fraction(after["substring_dedup"]) - 0.1
    )


def test_run_packs_exactly_the_sampled_documents(spark, corpus, after):
    assert get_ids(after["packing"]) == get_ids(after["mixing"])
    actual = corpus_pipeline.run(spark, corpus).collect()
    assert {row[:5] for row in actual} == {row[:5] for row in after["packing"]}


def test_downstream_stages_handle_null_and_empty_texts(spark):
    docs = documents(spark, [*BAD_DOCS[:2], (2, None), (3, ""), CLEAN_DOCS[0]]).drop(
        "n_chars"
    )
    actual = {
        name: stage(spark, docs, "").collect()
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    assert (
        set(actual["near_dedup"])
        == set(actual["substring_dedup"])
        == set(docs.collect())
    )
    assert set(actual["mixing"]) <= set(docs.collect())
    assert [row.length for row in actual["packing"] if row.doc_id] == [1] * 4


def test_run_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
