"""Test that filtering by text and selecting by key both preserve extra columns."""

import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from tests.llm.texts import documents
from tillroll.llm.batches import filter_texts
from tillroll.llm.corpus import document_key, select_documents_by_key

EXTRA_COLUMNS = {
    "nested": [
        "map('k', array(doc_id, null)) AS tags",
        "struct(doc_id, array(struct(1 AS c)) AS b) AS s",
    ],
    "times": [
        "TIMESTAMP '0001-01-01' AS t",
        "TIMESTAMP_NTZ '9999-12-31 23:59:59' AS n",
        "INTERVAL 3 DAY AS d",
    ],
    "names": ["1 AS `a.b`", "2 AS `a b`", "3 AS twice", "4 AS twice", "5 AS DOC"],
    "nulls": [
        "null AS nothing",
        "CAST(null AS decimal(38, 9)) AS amount",
        "CAST(null AS struct<a: int>) AS s",
    ],
    "variant": ["parse_json('{\"a\": [1, null]}') AS meta"],
    "months": [
        "INTERVAL 3 YEAR AS age",
        "map('k', array(named_struct('a', INTERVAL '-1-2' YEAR TO MONTH))) AS ages",
    ],
    "bytes": ["X'FF00' AS raw", "CAST(X'FF61' AS string) AS broken"],
}


def by_text(docs: DataFrame) -> DataFrame:
    return filter_texts(docs, lambda texts: pc.not_equal(texts, "goes"))


def by_key(docs: DataFrame) -> DataFrame:
    return select_documents_by_key(
        docs, docs.filter("doc_id != 2").select(document_key())
    )


@pytest.mark.parametrize("keep", [by_text, by_key])
@pytest.mark.parametrize("kind", EXTRA_COLUMNS)
def test_preserves_extra_columns(spark, keep, kind):
    docs = documents(spark, [(1, "stays"), (2, "goes"), (3, None)]).selectExpr(
        "*", *EXTRA_COLUMNS[kind]
    )
    filtered_df = keep(docs)
    assert filtered_df.dtypes == docs.dtypes
    actual, expected = (
        df.selectExpr("hex(CAST(struct(*) AS string))")
        for df in (filtered_df, docs.filter("doc_id != 2"))
    )
    assert sorted(actual.collect()) == sorted(expected.collect())
