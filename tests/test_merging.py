"""Tests that merge cost scales with batch size: files without matching keys are neither read nor rewritten."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.rows import create_df, max_partition_rows, collect_as_dict, collect_sorted
from tillroll.operators.merging import MergedTable, sum_per_key

SCHEMA = "key bigint, n bigint"


def test_merge_skips_files_without_matching_keys(spark, warehouse):
    table = MergedTable(
        warehouse, "sums", SCHEMA, sum_per_key("key"), sorted_by="key", file_rows=10
    )
    table.merge(
        spark.range(0, 400, 2).select(
            col("id").alias("key"), lit(1).cast("bigint").alias("n")
        ),
        "base",
    )
    files = warehouse.version("sums").sorted_files
    skipped_files = [
        Path(warehouse.root, "sums", file)
        for file, (min_key, _) in files.items()
        if min_key not in (20, 300)
    ]
    original_contents = [file.read_bytes() for file in skipped_files]
    assert (len(files), len(skipped_files)) == (20, 18)

    for file in skipped_files:
        file.write_bytes(b"unreadable for the test")
    batch_df = create_df(spark, SCHEMA, [(22, 5), (301, 5), (-1, 5), (2**63 - 1, 5)])
    table.merge(batch_df, "small")
    assert collect_as_dict(table.read_keys(batch_df), "key", "n") == {
        22: 6,
        301: 5,
        -1: 5,
        2**63 - 1: 5,
    }
    for file, content in zip(skipped_files, original_contents, strict=True):
        file.write_bytes(content)

    assert collect_sorted(table.read().agg(F.count("*"), F.sum("n"))) == [(203, 220)]
    assert len(files.keys() & warehouse.version("sums").sorted_files.keys()) == 18
    assert not any(
        str(skipped_files[0]).startswith(directory)
        for directory in warehouse.superseded("sums")
    )


def test_keys_are_aggregated_across_files_and_pending_batches(spark, warehouse):
    schema = "key bigint, part int, n bigint"
    rng = random.Random(1)
    expected_counts = Counter()
    table = MergedTable(
        warehouse,
        "sums",
        schema,
        sum_per_key("key", "part"),
        "key",
        max_pending=1,
        file_rows=3,
    )
    for batch_id, batch_size in enumerate([60, 3, 3, 0, 4, 2]):
        keys = [(rng.randrange(12), rng.randrange(5)) for _ in range(batch_size)]
        table.merge(create_df(spark, schema, [(*key, 1) for key in keys]), batch_id)
        expected_counts.update(keys)
    rows = sorted((*key, count) for key, count in expected_counts.items())
    assert collect_sorted(table.read()) == rows
    assert collect_sorted(table.read_keys(create_df(spark, "key bigint", [(7,)]))) == [
        row for row in rows if row[0] == 7
    ]


def test_large_key_lookup_has_bounded_partition_size(spark, warehouse, task_rows):
    table = MergedTable(
        warehouse, "sums", SCHEMA, sum_per_key("key"), sorted_by="key", max_pending=1
    )
    for batch_id in range(2):
        table.merge(
            create_df(spark, SCHEMA, [(key, 1) for key in range(10_000)]), batch_id
        )
    matched_df = table.read_keys(
        create_df(
            spark,
            "key bigint",
            [(key,) for key in [*range(5, 10_005), *[7] * 4000, None]],
        )
    )
    assert collect_as_dict(matched_df, "key", "n") == dict.fromkeys(range(5, 10_000), 2)
    assert max_partition_rows(matched_df) <= task_rows


@pytest.mark.parametrize("few_per_key", [False, True])
def test_files_and_pending_batches_are_looked_up_in_one_join(
    spark, warehouse, few_per_key
):
    table = MergedTable(
        warehouse, "sums", SCHEMA, sum_per_key("key"), sorted_by="key", max_pending=2
    )
    for batch_id in range(3):
        table.merge(create_df(spark, SCHEMA, [(1, 1), (2, 1), (3, 1)]), batch_id)
    keys_df = create_df(spark, "key bigint", [(1,), (1,), (3,), (4,), (None,)])
    for one_join, expected_joins in ((True, 1), (False, 2)):
        matched_df = table.read_keys(keys_df, few_per_key, one_join)
        assert (
            matched_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("Join LeftSemi")
            == expected_joins
        )
        assert collect_sorted(matched_df) == [(1, 3), (3, 3)]


def test_preaggregated_batch_is_reaggregated_only_on_overlap_with_stored_rows(
    spark, warehouse
):
    aggregate_calls = []

    def aggregate_spy(df):
        aggregate_calls.append(df)
        return sum_per_key("key")(df)

    table = MergedTable(warehouse, "sums", SCHEMA, aggregate_spy, sorted_by="key")
    for batch_id, (keys, expected_calls) in enumerate(
        [([1, 3], 0), ([7], 0), ([3, 9], 1)]
    ):
        table.merge(
            create_df(spark, SCHEMA, [(key, 1) for key in keys]), batch_id, folded=True
        )
        assert len(aggregate_calls) == expected_calls
    assert collect_as_dict(table.read(), "key", "n") == {1: 1, 3: 2, 7: 1, 9: 1}
