"""Tests for correctness and skew handling in distributed joins, ranking and connected components."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    least,
    lit,
    ntile,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from tests.rows import create_df, collect_as_dict, collect_sorted
from tillroll.integrity.admission import BROKEN_RULE_COLUMN, validate_rows
from tillroll.integrity.schema import Field, Table, Unique
from tillroll.operators import ranking, sizing, skew
from tillroll.operators.components import connected_components
from tillroll.sources.scratch import held, materialize

ROWS = 30_000


def largest_partition_share(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted(
            df.select(spark_partition_id().alias("p")).groupBy("p").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id)
    return spark.range(ROWS, numPartitions=8).select(key.alias("key"))


def test_hot_keys_include_null(skewed):
    assert set(skew.find_hot_keys(skewed, "key")) == {7, None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, cluster_like, skewed, how):
    lookup_df = create_df(
        spark,
        "key bigint, label string",
        [(7, "a"), (7, "b"), (4, "c"), (None, "d"), (-1, "e")],
    )
    assert collect_sorted(
        skew.lookup_join(skewed, lookup_df, "key", how)
    ) == collect_sorted(skewed.join(lookup_df, "key", how))


def test_salted_join_supports_mixed_integer_types_and_struct_keys(
    spark, cluster_like, skewed
):
    lookup_df = create_df(spark, "key bigint, label string", [(7, "a"), (2**40, "b")])
    assert (
        skew.lookup_join(
            skewed.select(col("key").cast("int")), lookup_df, "key"
        ).count()
        == ROWS // 3 + 1
    )
    struct_key_dfs = (df.withColumn("key", struct("key")) for df in (skewed, lookup_df))
    assert skew.lookup_join(*struct_key_dfs, "key").count() == ROWS // 3 + 1


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, cluster_like, skewed
):
    lookup_df = spark.range(ROWS).select(col("id").alias("key"), "id")
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(skew.lookup_join(skewed, lookup_df, "key", "left"))
        < 0.3
    )


def test_only_small_lookups_are_broadcastable(spark):
    assert skew.fits_broadcast(spark.range(1000))
    assert not skew.fits_broadcast(spark.range(10**9))


def test_small_key_set_is_broadcast_once_its_size_is_known(spark, skewed):
    keys_df = spark.range(5_000_000).filter("id = 7").toDF("key")
    filtered_df = skew.filter_by_keys(skewed, keys_df, "key", "left_anti")
    assert not skew.fits_broadcast(keys_df)
    assert (
        "BroadcastHashJoin" in filtered_df._jdf.queryExecution().sparkPlan().toString()
    )
    assert filtered_df.count() == ROWS * 2 // 3 - 1


def test_row_numbers_are_consecutive_across_partitions_and_duplicates(
    cluster_like, skewed
):
    numbered_rows = collect_sorted(
        ranking.add_row_number(skewed, ["key"], "position", start=5), "position", "key"
    )
    assert numbered_rows == [
        (position, key)
        for position, (key,) in enumerate(collect_sorted(skewed), start=5)
    ]


def test_identical_rows_are_not_sorted_in_one_partition(spark, cluster_like):
    duplicates_df = spark.range(ROWS, numPartitions=8).select(
        (col("id") * 0).alias("key")
    )
    assert (
        largest_partition_share(
            ranking.add_row_number(duplicates_df, ["key"], "position")
        )
        <= 0.5
    )


@pytest.mark.parametrize("count", [3, 10, 27])
def test_ntile_totals_match_window_ntile(spark, cluster_like, count):
    df = spark.range(count).select(floor(sqrt("id")).alias("n"))
    deciles_df = df.withColumn("group", ntile(10).over(Window.orderBy(desc("n"))))
    expected_df = deciles_df.groupBy("group").agg(
        F.count("*"), F.sum("n"), F.min("n"), F.max("n")
    )
    assert collect_sorted(
        ranking.ntile_totals(df, "n", 10, descending=True)
    ) == collect_sorted(expected_df)


def test_running_totals_accumulate_across_partitions(spark, cluster_like):
    rng = random.Random(3)
    rows = [
        (rng.choice([5, 5, rng.randrange(12)]), seq, rng.randrange(-50, 100))
        for seq in range(2000)
    ]
    totals_df = ranking.running_total(
        create_df(spark, "key int, turn int, n int", rows),
        "key",
        ["turn"],
        "n",
        "total",
    )
    expected = [
        total
        for key in range(12)
        for total in accumulate(n for k, _, n in rows if k == key)
    ]
    assert [row[-1] for row in collect_sorted(totals_df)] == expected


def test_long_ranges_are_expanded_across_partitions(spark, cluster_like):
    ranges_df = create_df(
        spark, "low bigint, high bigint", [(1, 1), (2, 4), (5, 10_000)]
    )
    expanded_df = ranking.expand_ranges(ranges_df, "low", "high", "n")
    assert collect_sorted(expanded_df, "n") == [(n,) for n in range(1, 10_001)]
    assert largest_partition_share(expanded_df) < 0.3


def test_unique_constraint_deduplicates_hot_key_without_partition_skew(
    spark, cluster_like
):
    table = Table(
        "people",
        "",
        (Field("id", "bigint", ""), Field("phone", "bigint", "")),
        unique=(Unique("phone"),),
    )
    df = spark.range(ROWS, numPartitions=8).withColumn(
        "phone", least("id", lit(ROWS // 3))
    )
    validated_df = materialize(
        validate_rows(df, table, parents={}).withColumn("task", spark_partition_id())
    )
    assert collect_sorted(
        validated_df.filter(col(BROKEN_RULE_COLUMN).isNull()), "id"
    ) == [(n,) for n in range(ROWS // 3 + 1)]
    assert (
        max(size for _, size in collect_sorted(validated_df.groupBy("task").count()))
        < ROWS / 2
    )


def test_connected_components_match_in_memory_reference(spark):
    rng = random.Random(5)
    path_edges = list(pairwise(rng.sample(range(-200, 200), 400)))
    star_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = path_edges + star_edges + random_edges + path_edges[:5] + [(9999, 9999)]

    component_by_node = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    nodes_by_leader = {}
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    for node, leader in collect_as_dict(components_df, "node", "leader").items():
        nodes_by_leader.setdefault(leader, set()).add(node)
    assert set(map(frozenset, nodes_by_leader.values())) == set(
        component_by_node.values()
    )


def test_task_count_does_not_recount_materialized_rows(spark, task_rows, monkeypatch):
    df = spark.range(200 * task_rows).filter("id % 2 = 0")
    expected = max(100, spark.sparkContext.defaultParallelism)
    assert sizing.task_count(df) == expected
    with held(df.select("id")) as materialized_df:
        monkeypatch.setattr(
            type(materialized_df), "count", lambda _: pytest.fail("counted again")
        )
        assert sizing.task_count(materialized_df) == expected
