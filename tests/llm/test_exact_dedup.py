"""Test block-based exact deduplication against a reference that groups by full text."""

import random
import re
from collections import defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, format_string, when

from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    edge_case_rows,
)
from tests.rows import collect_sorted
from tillroll.llm import exact_dedup
from tillroll.llm.corpus import (
    document_key,
    select_documents_by_key,
    read_documents,
    checkpoint_to_storage,
)


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    results = []
    for ids in groups.values():
        keep_id = min(ids, key=lambda doc_id: (doc_id is None, doc_id))
        results += [(doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids]
    return sort_rows(results)


def test_distinguishes_texts_differing_in_one_block_or_length(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("aaaé \n", k=rng.randrange(9))))
        for doc_id in range(1500)
    ]
    assert collect_sorted(
        exact_dedup.find_exact_duplicates(documents(spark, rows), block_bytes=2)
    ) == reference_exact_dedup(rows)


def test_handles_edge_case_rows(spark):
    long_text = edge_case_rows()[-1][1]
    rows = [
        *edge_case_rows(),
        (90, long_text.replace(" ", "\r\n")),
        (91, long_text + "."),
    ]
    rows += [(92, "no break"), (93, "no break")]
    assert collect_sorted(
        exact_dedup.find_exact_duplicates(documents(spark, rows), block_bytes=1 << 16)
    ) == reference_exact_dedup(rows)


def test_hot_key_gets_same_id_across_tasks(spark, cluster_like):
    id_col = col("id")
    unique_text = format_string("same head, %d", id_col)
    text = when(id_col % 3 == 0, "same head, same tail").when(
        id_col % 3 == 1, unique_text
    )
    docs = spark.range(18_000, numPartitions=8).select(
        id_col.alias("doc_id"), text.alias("text")
    )
    assert collect_sorted(
        exact_dedup.find_exact_duplicates(docs, block_bytes=11)
    ) == reference_exact_dedup(collect_sorted(docs))


def test_keeps_one_unmodified_row_per_group(spark):
    docs = documents(
        spark,
        [
            (3, "a  b"),
            (3, "a  b"),
            (4, "a\tb"),
            (None, "a b"),
            (None, "c"),
            (5, None),
            (6, ""),
        ],
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df) == [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in [(None, "c"), (3, "a  b"), (5, None)]
    ]


@pytest.mark.parametrize("hot", [[], [1]])
def test_blocks_are_shuffled_once(spark, data_dir, monkeypatch, hot):
    monkeypatch.setattr(exact_dedup, "materialize", Mock(wraps=lambda df: df))
    exact_dedup._assign_value_ids(
        exact_dedup._split_into_blocks(read_documents(spark, data_dir), 8), hot
    )
    (materialized_df,) = exact_dedup.materialize.call_args.args
    assert (
        materialized_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_selected_rows_are_shuffled_once(spark, data_dir, cluster_like):
    docs = read_documents(spark, data_dir)
    selected_df = select_documents_by_key(
        docs, checkpoint_to_storage(docs.select(document_key()))
    )
    # One exchange for the rows, and one for the keys.
    assert (
        selected_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError, match="at least one byte"):
        exact_dedup.find_exact_duplicates(documents(spark, []), block_bytes=0)
