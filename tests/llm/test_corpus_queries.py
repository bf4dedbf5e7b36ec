"""Test the built-in corpus queries against reference SQL, on empty tables and with conflicting column names."""

import re

import pytest

from flowtable.llm import queries
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_EMBEDDINGS,
    EDGE_CASE_PAGES,
    write_corpus,
)

PER_DOCUMENT_QUERIES = [
    queries.document_languages,
    queries.document_likelihoods,
    queries.near_duplicate_groups,
    queries.quality_verdicts,
    queries.licence_report,
    queries.sentence_piece_ids,
]
ALL_QUERIES = [
    *PER_DOCUMENT_QUERIES,
    queries.packed_pieces,
    queries.tokens_per_line,
    queries.nearest_vectors,
    queries.page_main_texts,
]

CLASHING_NAMES = (
    "id row node size text vector score kept held_out words labels start length offset ids rank digest parts group "
    "n_tokens n_words n_chars distance component_id prediction sketch x0 key0 _carried0 odd.name"
).split()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.document_likelihoods, queries.WORD_FREQUENCY_SCORES_SQL),
        (queries.quality_verdicts, queries.TEXT_STATISTICS_SQL),
        (queries.licence_report, queries.SHORT_NOTICES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, corpus, corpus_database, query, sql):
    expected = corpus_database.sql(sql)
    actual = corpus_database.from_arrow(
        query(spark, corpus).select(*expected.columns).toArrow()
    )
    assert actual.types == expected.types and len(actual)
    assert_same_rows(actual.fetchall(), expected.fetchall())


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_query_handles_edge_case_rows_and_conflicting_column_names(
    spark, tmp_path, query
):
    result = query(
        spark,
        write_corpus(
            tmp_path,
            EDGE_CASE_DOCUMENTS,
            EDGE_CASE_EMBEDDINGS,
            EDGE_CASE_PAGES,
            CLASHING_NAMES,
        ),
    )
    rows = result.collect()
    assert rows and not any("extra" in list(row) for row in rows)
    assert len(set(result.columns)) == len(result.columns)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result)
    )
    if query in PER_DOCUMENT_QUERIES:
        assert_same_rows(
            [row[:1] for row in rows], [row[:1] for row in EDGE_CASE_DOCUMENTS]
        )
