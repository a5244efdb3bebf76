"""Tests for incremental streaming results, covering late data, duplicates and failure recovery."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import arrow_table, day, create_df, max_partition_rows, collect_sorted
from tillroll.operators import buyers
from tillroll.session import STATE_STORE_SETTINGS
from tillroll.sources.tables import SCHEMAS
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.alerts import HeavyOrders, LimitAlerts
from tillroll.streaming.live import follow
from tillroll.streaming.orders import (
    BuyerSessionsJob,
    DailyRevenueJob,
    ExportIngest,
    NewBuyerMonthlyJob,
    RfmScoresJob,
)
from tillroll.streaming.upkeep import MAX_PENDING_BATCHES, UpsertTable


class LandingZone:
    """Input directory that receives Parquet files for streaming jobs."""

    def __init__(self, root_dir):
        self._folder = root_dir
        self._numbers = count()
        self.path = str(root_dir)
        for name in SCHEMAS:
            (root_dir / f"{name}.parquet").mkdir(parents=True)

    def deliver(self, **tables: list) -> None:
        for name, rows in tables.items():
            file = self._folder / f"{name}.parquet" / f"{next(self._numbers)}.parquet"
            pq.write_table(arrow_table(SCHEMAS[name], rows), file)

    def feed(self, job, **tables: list) -> list[tuple]:
        self.deliver(**tables)
        job.catch_up(self.path)
        return collect_sorted(job.result())

    def rows_read(self, job, **tables: list) -> int:
        """Write the input files, run the job and return the number of rows read, including repeated scans."""
        self.deliver(**tables)
        query = job.start(self.path, availableNow=True)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)


@pytest.fixture
def inbox(tmp_path):
    return LandingZone(tmp_path / "inbox")


@pytest.fixture
def feed_with_a_stop(inbox, monkeypatch):
    """Return a helper that runs a job, injects a failure after it publishes a given table, and restarts it."""
    original_publish = Warehouse._publish

    def run_with_restart(job, stop_after: str, **tables: list) -> list[tuple]:
        def publish_then_fail(self, name, *args):
            original_publish(self, name, *args)
            if name == stop_after:
                raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Warehouse, "_publish", publish_then_fail)
            inbox.feed(job, **tables)
        return inbox.feed(job)

    return run_with_restart


def test_replayed_batch_is_ingested_once(warehouse, inbox):
    # The last two rows are intentionally invalid.
    rows = [(1, 1, "100,5", "1.2.2016"), (2, 1, "49,99", "1.2.2016"), (3, 1, "100", "")]
    job = ExportIngest(warehouse)
    assert collect_sorted(job.result()) == [] == inbox.feed(job)
    inbox.feed(job, order_export=rows)
    # Delete the commit log to simulate a failure between writing the batch and committing it.
    for commit_file in Path(
        warehouse.root, "checkpoints", job.name, "commits"
    ).iterdir():
        commit_file.unlink()
    assert inbox.feed(job) == [(1, 1, 100.5, day("2016-02-01"))]
    reasons = collect_sorted(job.quarantined(), "id_o", "reason")
    assert reasons == [(2, "price_out_of_band"), (3, "missing_date")]


@pytest.mark.parametrize("stop_after", ["daily_revenue", "seen_orders"])
def test_orders_are_deduplicated_across_restarts(
    warehouse, inbox, feed_with_a_stop, stop_after
):
    job = DailyRevenueJob(warehouse)
    order = (1, 1, 100, "2017-06-01")
    assert feed_with_a_stop(job, stop_after, order_log=[order, order]) == [
        (day("2017-06-01"), 1, 100, 100)
    ]
    next_batch = [order, (1, 1, 101, "2017-06-01"), (2, 1, 60, "2016-01-01")]
    assert inbox.feed(job, order_log=next_batch) == [
        (day("2016-01-01"), 1, 60, 60),
        (day("2017-06-01"), 2, 201, 101),
    ]


@pytest.mark.parametrize("stop_after", ["new_buyer_months", "buyer_months"])
def test_late_order_updates_first_purchase_month(
    warehouse, inbox, feed_with_a_stop, stop_after
):
    job = NewBuyerMonthlyJob(warehouse)
    assert inbox.feed(job, order_log=[(1, 1, 100, "2017-06-05")]) == [
        (day("2017-06-01"), 1, 100, 1, 100, 1)
    ]
    updated_metrics = feed_with_a_stop(
        job, stop_after, order_log=[(2, 1, 70, "2017-01-05")]
    )
    assert updated_metrics == [
        (day("2017-01-01"), 1, 70, 1, 70, 1),
        (day("2017-06-01"), 1, 100, 0, 0, 0),
    ]


def test_monthly_metrics_scan_orders_once(warehouse, inbox, task_rows):
    job = NewBuyerMonthlyJob(warehouse)
    orders = [(1, user, 100, "2017-06-05") for user in [*range(2000), *[7] * 4000]]
    for _ in range(2):
        assert inbox.rows_read(job, order_log=orders) == len(orders)
    assert collect_sorted(job.result()) == [
        (day("2017-06-01"), 12_000, 1_200_000, 12_000, 1_200_000, 2000)
    ]


def test_monthly_metrics_handle_late_duplicate_and_incomplete_orders(warehouse, inbox):
    job, (january, march, june) = NewBuyerMonthlyJob(warehouse), (
        day(f"2017-0{month}-01") for month in (1, 3, 6)
    )
    incomplete = [
        (None, 1, 100, january),
        (9, None, 100, january),
        (9, 1, None, january),
        (9, 1, 100, None),
    ]
    assert inbox.feed(job, order_log=[*incomplete, (9, 1, 49, january)]) == []
    inbox.feed(job, order_log=[(1, 1, 100, march), (2, 1, 200, june), (3, 2, 50, june)])
    metrics = inbox.feed(
        job,
        order_log=[
            (1, 1, 100, march),
            (2, 1, 200, june),
            (2, 1, 200, june),
            *incomplete,
        ],
    )
    assert metrics == [(march, 2, 200, 2, 200, 1), (june, 4, 650, 1, 50, 1)]
    metrics = inbox.feed(job, order_log=[(4, 1, 60, january), (5, 2, 70, march)])
    assert metrics == [
        (january, 1, 60, 1, 60, 1),
        (march, 3, 270, 1, 70, 1),
        (june, 4, 650, 0, 0, 0),
    ]


def test_late_order_merges_two_sessions(warehouse, inbox, feed_with_a_stop):
    job, (first, middle, last) = BuyerSessionsJob(warehouse), (
        day("2017-01-01", n) for n in (0, 90, 180)
    )
    assert len(inbox.feed(job, order_log=[(1, 1, 100, first), (2, 1, 100, last)])) == 2
    assert feed_with_a_stop(job, "buying_spells", order_log=[(3, 1, 100, middle)]) == [
        (1, first, last, 3, 300)
    ]


def test_refund_clears_limit_alert(spark, warehouse, inbox, feed_with_a_stop):
    job = LimitAlerts(
        warehouse, create_df(spark, "card_accounts", [(1, 1000), (2, 1000)])
    )
    assert inbox.feed(
        job, card_transactions=[(1, 1, 0, 0, 705), (2, 2, 0, 0, 700)]
    ) == [(1, 705, 71)]
    next_batch = [(3, 1, 0, 0, -1), (4, 2, 0, 0, 100)]
    assert feed_with_a_stop(job, "limit_alerts", card_transactions=next_batch) == [
        (2, 800, 80)
    ]


def test_basket_lines_can_arrive_before_and_after_their_order(
    spark, warehouse, inbox, feed_with_a_stop
):
    job = HeavyOrders(warehouse, create_df(spark, "product_values", [(1, 1, 1, "5")]))
    assert (
        feed_with_a_stop(job, "order_weights", basket_lines=[(1, 1, 1, 2, 0.0)]) == []
    )
    assert feed_with_a_stop(
        job, "heavy_orders", order_log=[(1, 9, None, None)] * 2
    ) == [(1, 9, 10)]
    assert inbox.feed(job, basket_lines=[(1, 1, 1, -1, 0.0)]) == []


def test_orders_and_basket_lines_are_scanned_once(spark, warehouse, inbox):
    job = HeavyOrders(warehouse, create_df(spark, "product_values", [(1, 1, 1, "5")]))
    for order_id in (1, 2):
        assert (
            inbox.rows_read(
                job,
                order_log=[(order_id, 9, None, None)],
                basket_lines=[(1, order_id, 1, 2, 0.0)],
            )
            == 2
        )
    assert collect_sorted(job.result()) == [(1, 9, 10), (2, 9, 10)]


def test_heavy_orders_handle_duplicate_incomplete_and_negative_lines(
    spark, warehouse, inbox, cluster_like, task_rows
):
    # The second product's weight is intentionally invalid.
    job = HeavyOrders(
        warehouse, create_df(spark, "product_values", [(1, 1, 1, "5"), (2, 2, 1, "-5")])
    )

    def make_lines(*rows: tuple) -> list[tuple]:
        return [(1, *row, 0.0) for row in rows]

    order_user_ids = [
        (1, 7),
        (1, 8),
        (2, 7),
        (3, 7),
        (4, None),
        (None, 7),
        *[(5, 7)] * 4000,
    ]
    first_batch = make_lines(
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 3),
        (3, 1, 2),
        (4, 1, 2),
        (None, 1, 2),
        (5, 1, None),
        (5, None, 2),
    )
    alerts = inbox.feed(
        job,
        order_log=[(*ids, None, None) for ids in order_user_ids],
        basket_lines=first_batch,
    )
    assert alerts == [(1, 7, 10), (1, 8, 10), (2, 7, 15), (3, 7, 10)]
    next_batch = make_lines(
        (1, 1, -2),
        (1, 1, 1),
        (2, 1, -1),
        (3, 2, 4),
        (None, 1, -2),
        *[(5, 1, -1)] * 4000,
    )
    assert inbox.feed(job, order_log=[(1, 9, None, None)], basket_lines=next_batch) == [
        (2, 7, 10),
        (3, 7, 10),
    ]
    alerts = inbox.feed(
        job,
        order_log=[(4, 7, None, None)],
        basket_lines=make_lines((1, 1, 2), (2, 1, -1), (5, 1, 4002)),
    )
    assert alerts == [
        (1, 7, 15),
        (1, 8, 15),
        (1, 9, 15),
        (3, 7, 10),
        (4, 7, 10),
        (5, 7, 10),
    ]


def test_follow_resumes_from_previous_run(spark, warehouse, inbox):
    for expected in ("312", "323"):
        inbox.deliver(
            order_log=[(1, 1, 15_000, "2017-12-01"), (2, 1, 100, "2018-01-01")]
        )
        assert collect_sorted(
            follow(spark, "rfm_scores", inbox.path, warehouse.root), "rfm_code"
        ) == [(expected,)]


def test_rfm_scores_survive_restart_and_use_rocksdb_without_session_config(
    spark, warehouse, feed_with_a_stop
):
    for config_key in STATE_STORE_SETTINGS:
        spark.conf.unset(config_key)
    (scores,) = feed_with_a_stop(
        RfmScoresJob(warehouse), "rfm_scores", order_log=[(1, 1, 15_000, "2017-12-01")]
    )
    assert scores[2:5] == (1, 15_000, "312")
    assert (
        "RocksDB"
        in Path(warehouse.root, "checkpoints/rfm_scores/offsets/0").read_text()
    )


def test_backlog_is_batched_without_accumulating_batch_ids_or_scratch_files(
    spark, warehouse, inbox
):
    job = NewBuyerMonthlyJob(warehouse)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(scratch_dir.glob("*/*"))
    for buyer_id in range(3):
        inbox.deliver(order_log=[(buyer_id, buyer_id, 100, "2017-06-05")])
    job.catch_up(inbox.path, batch_bytes=1)
    assert collect_sorted(job.result()) == [(day("2017-06-01"), 3, 300, 3, 300, 3)]
    assert (
        warehouse.version("buyer_months").batches == [2]
        and set(scratch_dir.glob("*/*")) == initial_paths
    )


def test_pending_upserts_are_periodically_compacted(spark, warehouse):
    table = UpsertTable(warehouse, "latest", "key int, n int", "key")
    for batch_id in range(MAX_PENDING_BATCHES + 2):
        table.upsert(
            create_df(spark, "key int, n int", [(batch_id % 2, batch_id)]), batch_id
        )
    table.upsert(create_df(spark, "key int, n int", [(5, 5)]), 3)
    assert {n for _, n in collect_sorted(table.read())} == {
        MAX_PENDING_BATCHES,
        MAX_PENDING_BATCHES + 1,
    }
    assert warehouse.read("latest").count() == 2


def test_first_month_updates_use_bounded_partition_sizes(
    warehouse, inbox, task_rows, monkeypatch
):
    max_partition_sizes = []
    original_with_first_month = buyers.with_first_month

    def spy_with_first_month(months_df):
        max_partition_sizes.append(max_partition_rows(months_df))
        return original_with_first_month(months_df)

    monkeypatch.setattr(buyers, "with_first_month", spy_with_first_month)
    job = NewBuyerMonthlyJob(warehouse)
    march_orders = [(user, user, 100, "2016-03-05") for user in range(6000)]
    inbox.feed(job, order_log=march_orders + march_orders[:1] * 4000)
    assert inbox.feed(
        job, order_log=[(user, user, 50, "2016-01-05") for user in range(1000, 7000)]
    ) == [
        (day("2016-01-01"), 6000, 300_000, 6000, 300_000, 6000),
        (day("2016-03-01"), 10_000, 1_000_000, 5000, 500_000, 1000),
    ]
    # Allow some skew: hash partitioning does not distribute buyers perfectly evenly.
    assert 0 < max(max_partition_sizes) <= 1.25 * task_rows
