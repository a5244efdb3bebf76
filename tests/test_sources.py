"""Tests for warehouse tables, scratch storage, delimited files and deliveries."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.rows import create_df, collect_sorted
from tillroll.sources import delimited, scratch
from tillroll.sources.deliveries import write_deliveries
from tillroll.sources.tables import SCHEMAS
from tillroll.sources.warehouse import PUBLISH_MARKER_FILE, Warehouse


def test_table_can_be_overwritten_by_query_that_reads_it(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(3))
    warehouse.rewrite("numbers", lambda df: df.select((col("id") * 10).alias("tens")))
    assert collect_sorted(Warehouse(spark, warehouse.root).read("numbers"), "tens") == [
        (0,),
        (10,),
        (20,),
    ]
    assert collect_sorted(original_df) == [(0,), (1,), (2,)]


def test_failed_rewrite_preserves_previous_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.rewrite(
            "numbers", lambda df: df.filter(assert_true(col("id") < 2).isNull())
        )
    assert warehouse.read("numbers").count() == 3
    assert warehouse.rewrite("numbers", lambda df: df.filter("id > 0")).count() == 2


def test_files_without_publish_marker_are_ignored(spark, warehouse):
    spark.range(3).write.parquet(f"{warehouse.root}/numbers/00000001-stopped")
    Path(
        f"{warehouse.root}/numbers/00000001-stopped/{PUBLISH_MARKER_FILE}.draft"
    ).write_text('{"num')
    assert not warehouse.exists("numbers")
    with pytest.raises(LookupError):
        warehouse.read("numbers")


def test_append_is_idempotent_per_batch_id_until_table_is_replaced(spark, warehouse):
    warehouse.declare("numbers", "id int comment 'A number'", "Numbers")
    for batch_id in ("a", "b", "a", None, None):
        warehouse.append("numbers", spark.range(2), batch_id)
    df = warehouse.read("numbers")
    assert df.count() == 8
    assert (df.dtypes, df.schema["id"].metadata) == (
        [("id", "int")],
        {"comment": "A number"},
    )
    assert warehouse.version("numbers").comment == "Numbers"
    warehouse.replace("numbers", spark.range(1))
    warehouse.append("numbers", spark.range(2), "a")
    assert warehouse.read("numbers").count() == 3


def test_current_version_does_not_read_superseded_directories(spark, warehouse):
    old_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", spark.range(2))
    warehouse.append("numbers", spark.range(2))
    current_df = warehouse.read("numbers")
    (superseded_dir,) = warehouse.superseded("numbers")
    assert all(superseded_dir in file for file in old_df.inputFiles())
    assert not any(superseded_dir in file for file in current_df.inputFiles())


def test_replace_where_preserves_unmatched_rows(spark, warehouse):
    warehouse.replace(
        "history", create_df(spark, "month int, n int", [(1, 1), (2, 2), (None, 3)])
    )
    result_df = warehouse.replace_where(
        "history", create_df(spark, "month int, n int", [(2, 9)]), col("month") == 2
    )
    assert collect_sorted(result_df) == [(None, 3), (1, 1), (2, 9)]


def test_partitioned_table_supports_appends(spark, warehouse):
    df = create_df(spark, "n int, month int", [(1, 1), (2, 2)])
    warehouse.replace("months", df, partition_by=["month"])
    warehouse.append("months", df)
    assert collect_sorted(warehouse.read("months").filter("month = 2")) == [
        (2, 2),
        (2, 2),
    ]


def test_register_exposes_empty_and_appended_tables_to_sql(spark, warehouse):
    df = create_df(spark, "n int, month bigint", [(1, 1), (2, 2)])
    warehouse.replace("months", df.limit(0), partition_by=["month"])
    assert warehouse.register("months", "named_months").dtypes == df.dtypes
    warehouse.replace("months", df, partition_by=["month"])
    warehouse.append("months", df)
    warehouse.register("months", "named_months")
    assert collect_sorted(
        spark.sql("SELECT sum(n) AS n FROM named_months WHERE month = 2")
    ) == [(4,)]


def test_export_writes_header_semicolons_and_crlf(spark, warehouse):
    warehouse.export(
        "report",
        create_df(spark, "n int, text string", [(2, 'a;"b"'), (1, " я ")]).orderBy("n"),
    )
    (file,) = Path(warehouse.exported("report")).glob("*.csv")
    assert file.read_bytes().decode() == 'n;text\r\n1; я \r\n2;"a;""b"""\r\n'


@pytest.mark.parametrize("multiline", [True, False])
def test_malformed_lines_are_returned_separately(spark, tmp_path, multiline):
    # The last three lines are intentionally malformed.
    lines = [
        "id_o;user_id;price;o_date",
        '1;2;"3,5";01.02.2016',
        ";;;",
        "x;2;3;4",
        "1;2",
        "1;2;3;4;5",
    ]
    (tmp_path / "orders.csv").write_text("\r\n".join(lines) + "\r\n")
    valid_df, malformed_df = delimited.load_delimited(
        spark, str(tmp_path), SCHEMAS["order_export"], multiline
    )
    assert collect_sorted(valid_df) == [
        (None, None, None, None),
        (1, 2, "3,5", "01.02.2016"),
    ]
    assert [line.strip() for (line,) in collect_sorted(malformed_df)] == sorted(
        lines[3:]
    )


def test_write_deliveries_writes_each_row_once_and_allows_empty_deliveries(spark):
    paths = write_deliveries(spark.range(2, numPartitions=1), count=3)
    assert [
        collect_sorted(spark.read.schema("id long").parquet(path)) for path in paths
    ] == [[(0,)], [(1,)], []]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
