"""Test reports against reference SQL and on empty tables, and test the pipeline end to end."""

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    write_corpus,
)
from tests.rows import collect_sorted
from tillroll.llm import reports, reports_sql
from tillroll.llm.corpus import checkpoint_to_storage, tokenizer_file


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reports.exact_copies, reports_sql.EXACT_DUPLICATES),
        (reports.near_copies, reports_sql.NEAR_DUPLICATES),
    ],
    ids=["exact_copies", "near_copies"],
)
def test_report_matches_sql_on_sample_data(spark, data_dir, report, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table().sort_by("doc_id")
    actual = report(spark, data_dir).toArrow().sort_by("doc_id")
    assert (
        actual.schema.types == expected.schema.types
        and actual.to_pylist() == expected.to_pylist()
    )


@pytest.mark.parametrize(
    "report",
    [*reports.REPORTS, corpus_pipeline.run],
    ids=lambda function: function.__name__,
)
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    result = report(spark, write_corpus(tmp_path, [], []))
    assert result.columns[0] == "doc_id" and result.collect() == []


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("exact_dedup", 3), ("near_dedup", 1), ("decontamination", 0), ("bpe", 0)],
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark, tmp_path, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    corpus_dir = write_corpus(tmp_path, [], [(None, None), (1, random_text(1, 30))])
    assert (
        len(stage(spark, documents(spark, edge_case_rows()), corpus_dir).collect())
        == len(edge_case_rows()) - dropped
    )


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    item = random_text("item", 30)
    clean_rows = [(doc_id, random_text(doc_id, 100), "la") for doc_id in range(20)]
    clean_rows += [
        (doc_id, random_text(doc_id, 100, "абвгдежзик"), "ru")
        for doc_id in range(20, 40)
    ]
    clean_rows += [
        (40, random_text("unlabelled", 20_000), None),
        (None, random_text("no id", 50), "la"),
    ]
    dropped_by_stage = {
        "language_id": [(50, None, "la"), (51, "", None), (52, "12 34 !!", "ru")],
        "exact_dedup": [clean_rows[0], (53, clean_rows[1][1].replace(" ", "\n"), "la")],
        "near_dedup": [(54, replace_words(clean_rows[2][1], 50), "la")],
        "decontamination": [
            (
                55,
                f"{random_text('before', 200)} {item} {random_text('after', 200)}",
                "la",
            )
        ],
    }
    rows = clean_rows + [row for group in dropped_by_stage.values() for row in group]
    corpus_dir = write_corpus(tmp_path, [], [(1, item)])
    docs = documents(spark, rows, "doc_id bigint, text string, lang string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_storage(stage(spark, docs, corpus_dir))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert docs.columns == ["doc_id", "text", "lang", *CONFLICTING_COLUMN_NAMES]
        assert sorted(
            collect_sorted(docs, "doc_id", "text", "lang"), key=str
        ) == sorted(rows, key=str)

    reference_tokenizer = Tokenizer.from_file(tokenizer_file(reports.BYTE_TOKENIZER))
    expected = {
        doc_id: (reference_tokenizer.encode(text).ids, text)
        for doc_id, text, _ in clean_rows
    }
    result = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert {row.doc_id: (row.ids, row.text) for row in result.collect()} == expected
