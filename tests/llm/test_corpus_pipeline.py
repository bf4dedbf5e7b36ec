"""Test the pipeline on a synthetic corpus with documents for each stage to filter out."""

import corpus_pipeline
from flowtable.llm.queries import read_table
from flowtable.plans.workspace import materialize
from tests.helpers import to_multiset
from tests.llm.corpus import generate_text, write_corpus


def test_each_stage_filters_expected_documents_and_the_rest_are_packed(spark, tmp_path):
    clean = [
        (seed, generate_text(seed, 120 + seed), "north", "books") for seed in range(80)
    ]
    low_quality = [
        (100, None, None, None),
        (101, generate_text(101).replace(" ", "### "), "north", "books"),
    ]
    unknown_language = [
        (
            200,
            generate_text(200).translate(str.maketrans("sktralov", "wqxzyhpg")),
            None,
            "books",
        )
    ]
    duplicates = [
        clean[0],
        (300, clean[1][1], "north", "web"),
        (301, f"{clean[2][1]} Ja.", "north", "books"),
    ]
    folder = write_corpus(
        tmp_path,
        clean + low_quality + unknown_language + duplicates,
        extra_columns=["kept", "score", "id"],
    )

    docs = read_table(spark, folder, "documents")
    remaining_by_stage = [unknown_language + duplicates, duplicates, []]
    for (_, stage), not_yet_filtered in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == read_table(spark, folder, "documents").dtypes
        assert to_multiset(docs) == to_multiset(
            (*row, "extra", "extra", "extra") for row in clean + not_yet_filtered
        )
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, folder).collect()
    } == set(range(80))


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
