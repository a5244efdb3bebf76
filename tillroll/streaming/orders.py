"""Streaming jobs that process incoming orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tillroll import milestones
from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import MONEY_TYPE, rounded_integer_ratio
from tillroll.operators import buyers, cleaning, new_buyers, repeat, rfm, sales
from tillroll.operators.merging import MergedTable, sum_per_key
from tillroll.operators.sizing import repartition_by_key, reduce_by_key, task_count
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.literals import create_empty_df
from tillroll.sources.orders import VALID_PRICE_BAND
from tillroll.sources.scratch import held
from tillroll.sources.tables import SCHEMAS
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.upkeep import UpsertTable, IncrementalMergeJob, IncrementalJob


def _orders(order_log: DataFrame) -> DataFrame:
    return cleaning.clean_prices(cleaning.typed_orders(order_log), VALID_PRICE_BAND)


def _aggregate_buyer_months(orders: DataFrame) -> DataFrame:
    return buyers.aggregate_by_buyer_period(
        orders, "month_start", truncate_to_month("order_date")
    )


class ExportIngest(IncrementalJob):
    """Parses and validates incoming export rows, appending valid rows to a table and quarantining the rest.

    Both outputs are partitions of ``export_rows``, which Spark's file sink commits together exactly once per batch.
    """

    name = "export_ingest"
    inputs = ("order_export",)

    def transform(self, order_export: DataFrame) -> DataFrame:
        outcome = when(col("rejected").isNull(), "accepted").otherwise("quarantined")
        return cleaning.validate_export(order_export, VALID_PRICE_BAND).withColumn(
            "outcome", outcome
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet").partitionBy("outcome").option("path", self._folder)
        )

    def result(self) -> DataFrame:
        return self._stored("accepted").select(*cleaning.ORDER_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the rejected rows with their original values and a rejection ``reason``."""
        return self._stored("quarantined").select("rejected.*")

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.root}/export_rows"

    def _stored(self, outcome: str) -> DataFrame:
        spark = self.warehouse.spark
        empty_df = self.transform(create_empty_df(spark, SCHEMAS["order_export"]))
        df = (
            spark.read.schema(empty_df.schema).parquet(self._folder)
            if HadoopFileSystem(spark).exists(self._folder)
            else empty_df
        )
        return df.filter(col("outcome") == outcome)


class DailyRevenueJob(IncrementalMergeJob):
    """Maintains daily order counts and revenue, deduplicating redelivered rows.

    Duplicates can arrive at any time, so every distinct order is stored. Each batch looks up only its own order IDs.
    """

    name = "daily_revenue"
    inputs = ("order_log",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._seen = self.merged_table(
            "seen_orders", cleaning.ORDER_SCHEMA, lambda df: df, "order_id"
        )
        schema = f"order_date date, orders bigint, revenue {MONEY_TYPE}"
        self._days = MergedTable(
            warehouse, "daily_revenue", schema, sum_per_key("order_date")
        )

    def transform(self, order_log: DataFrame) -> DataFrame:
        return _orders(order_log)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(
            batch_df.distinct().join(
                self._seen.read_keys(batch_df), batch_df.columns, "left_anti"
            )
        ) as new_orders:
            # Commit the seen orders last, so a retry after a partial failure finds the same new orders.
            self._days.merge(sales.daily_sales(new_orders), batch_id)
            self._seen.merge(new_orders, batch_id)

    def result(self) -> DataFrame:
        return self._days.read().withColumn(
            "mean_order", rounded_integer_ratio("revenue", "orders")
        )


class RfmScoresJob(IncrementalMergeJob):
    """Maintains each buyer's RFM code and status as of a given date. The state is one row of totals per buyer."""

    name = "rfm_scores"
    inputs = ("order_log",)
    stateful = True

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: date = milestones.LOG_END,
        bands: rfm.RfmBands = rfm.STANDARD_BANDS,
    ):
        super().__init__(warehouse)
        self._as_of, self._bands = as_of, bands
        schema = f"user_id bigint, last_date date, orders bigint, spend {MONEY_TYPE}, rfm_code string, status string"
        self._scores = UpsertTable(warehouse, "rfm_scores", schema, "user_id")

    def transform(self, order_log: DataFrame) -> DataFrame:
        totals = buyers.buyer_totals(
            _orders(order_log).filter(col("order_date") <= self._as_of)
        )
        return rfm.score(
            totals.select("user_id", "last_date", "orders", "spend"),
            self._as_of,
            self._bands,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scores.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._scores.read()


class NewBuyerMonthlyJob(IncrementalMergeJob):
    """Maintains monthly total and new-buyer metrics, correcting them when a late order changes a buyer's first month.

    Each batch recomputes only the contribution of the buyers it contains. Only their stored first months are
    reaggregated: a later stored month can never become a first month, so its contribution is unchanged.
    """

    name = "new_buyer_months"
    inputs = ("order_log",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._buyers = self.merged_table(
            "buyer_months",
            f"user_id bigint, month_start date, orders bigint, revenue {MONEY_TYPE}",
            sum_per_key("user_id", "month_start"),
            sorted_by="user_id",
        )
        self._months = MergedTable(
            warehouse,
            "new_buyer_months",
            f"month_start date, all_orders bigint, all_revenue {MONEY_TYPE}, "
            f"new_orders bigint, new_revenue {MONEY_TYPE}, new_users bigint",
            sum_per_key("month_start"),
        )

    def transform(self, order_log: DataFrame) -> DataFrame:
        return _orders(order_log)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            held(batch_df.drop("order_id")) as orders,
            held(reduce_by_key(orders, "user_id", _aggregate_buyer_months)) as incoming,
            held(self._first_months(incoming)) as existing,
        ):
            num_tasks = task_count(existing, incoming)
            merged = self._buyers.fold(
                repartition_by_key(
                    existing.drop("first_month").unionByName(incoming),
                    "user_id",
                    num_tasks,
                )
            )
            old_metrics, new_metrics = map(
                new_buyers.new_buyer_months, (existing, buyers.with_first_month(merged))
            )
            retractions = old_metrics.withColumns(
                {column: -col(column) for column in old_metrics.columns[1:]}
            )
            # Commit the buyer table last, so a retry after a partial failure computes the same delta.
            self._months.merge(new_metrics.unionByName(retractions), batch_id)
            self._buyers.merge(incoming, batch_id, folded=True)

    def result(self) -> DataFrame:
        return self._months.read()

    def _first_months(self, incoming: DataFrame) -> DataFrame:
        """Return the stored first-month row for each buyer in the batch."""
        months = buyers.with_first_month(
            self._buyers.read_keys(incoming, few_per_key=True, one_join=True)
        )
        return months.filter(col("month_start") == col("first_month"))


class BuyerSessionsJob(IncrementalMergeJob):
    """Sessionizes each buyer's orders. A late order can extend a session or merge two sessions.

    A buyer's sessions are stored in one row. Sessions are months apart, so the array stays small at any order volume.
    """

    name = "buying_spells"
    inputs = ("order_log",)

    def __init__(self, warehouse: Warehouse, max_gap_days: int = 90):
        super().__init__(warehouse)
        self._max_silence_days = max_gap_days
        session_type = f"struct<first_date date, last_date date, orders bigint, revenue {MONEY_TYPE}>"
        self._buyers = UpsertTable(
            warehouse,
            "buying_spells",
            f"user_id bigint, spells array<{session_type}>",
            "user_id",
        )

    def transform(self, order_log: DataFrame) -> DataFrame:
        return _orders(order_log)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self._buyers.read_keys(batch_df).select("user_id", inline("spells"))
        incoming = repeat.partial_sessions(batch_df, self._max_silence_days)
        sessions = repeat.merge_sessions(
            existing.unionByName(incoming), self._max_silence_days
        )
        session = struct("first_date", "last_date", "orders", "revenue")
        self._buyers.upsert(
            sessions.groupBy("user_id").agg(collect_list(session).alias("spells")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._buyers.read().select("user_id", inline("spells"))
