"""Streaming alert jobs for high credit limit utilization and heavy orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from tillroll.operators import baskets, cards, cleaning
from tillroll.operators.merging import sum_per_key
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import held, materialize
from tillroll.sources.warehouse import Warehouse
from tillroll.steps import run_concurrently
from tillroll.streaming.upkeep import UpsertTable, IncrementalMergeJob


class LimitAlerts(IncrementalMergeJob):
    """Tracks cardholders whose limit utilization exceeds a threshold. The state is one total per account.

    Each batch upserts the alert status of the affected accounts, so a refund can clear an alert.
    """

    name = "limit_alerts"
    inputs = ("card_transactions",)
    lookups = ("card_accounts",)
    stateful = True

    def __init__(
        self,
        warehouse: Warehouse,
        accounts: DataFrame,
        threshold_pct: int = cards.ALERT_PCT,
    ):
        super().__init__(warehouse)
        self._accounts = accounts
        self._above_pct = threshold_pct
        schema = "id_client bigint, spent bigint, used_pct bigint, alerting boolean"
        self._verdicts = UpsertTable(warehouse, "limit_alerts", schema, "id_client")

    def transform(self, transactions: DataFrame) -> DataFrame:
        return cards.net_spend_by_account(transactions)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        utilization = cards.utilization(self._accounts, batch_df).drop("limit_sum")
        self._verdicts.upsert(
            utilization.withColumn("alerting", col("used_pct") > self._above_pct),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._verdicts.read().filter("alerting").drop("alerting")


class HeavyOrders(IncrementalMergeJob):
    """Flags heavy orders by joining orders to basket lines, regardless of which arrives first.

    A stream-stream join would keep every line in state indefinitely. Instead, this job stores each order's
    running weight and owners, and rejoins them only for orders in the batch that are or were heavy.
    A later line with a negative quantity can therefore clear a flag.
    """

    name = "heavy_orders"
    inputs = ("order_log", "basket_lines")
    lookups = ("product_values",)

    def __init__(
        self,
        warehouse: Warehouse,
        product_values: DataFrame,
        min_weight_kg: int = baskets.HEAVY_KG,
    ):
        super().__init__(warehouse)
        self._product_weights = materialize(baskets.product_weights(product_values))
        self._is_heavy = col("weight_kg") >= min_weight_kg
        self._owners = self.merged_table(
            "order_owners",
            "order_id bigint, user_id bigint",
            lambda df: df.distinct(),
            sorted_by="order_id",
        )
        self._weights = self.merged_table(
            "order_weights",
            f"order_id bigint, weight_kg {baskets.WEIGHT}",
            sum_per_key("order_id"),
            "order_id",
        )
        schema = f"order_id bigint, user_id bigint, weight_kg {baskets.WEIGHT}"
        self._flags = UpsertTable(
            warehouse, "heavy_orders", schema, "order_id", "user_id"
        )

    def transform(self, order_log: DataFrame, basket_lines: DataFrame) -> DataFrame:
        owners = baskets.order_owners(cleaning.typed_orders(order_log))
        return owners.unionByName(
            basket_lines.select("id_o", "id_prod", "q"), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch; otherwise every use rereads all columns from both inputs' files.
        with held(batch_df) as materialized_df:
            run_concurrently(
                self.warehouse.spark,
                lambda: self._owners.merge(
                    baskets.order_owners(materialized_df), batch_id
                ),
                lambda: self._weights.merge(
                    baskets.known_weights(materialized_df, self._product_weights),
                    batch_id,
                ),
            )
            with (
                held(self._concerned(materialized_df)) as affected_orders,
                held(
                    self._owners.read_keys(affected_orders, few_per_key=True)
                ) as owners,
            ):
                # Skip hot key detection: an order's owners come from one task and would all get the same salt.
                self._flags.upsert(
                    lookup_join(owners, affected_orders, "order_id", hot=[]), batch_id
                )

    def result(self) -> DataFrame:
        return self._flags.read().filter(self._is_heavy)

    def _concerned(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored weights of orders in the batch that are heavy or need their flag cleared."""
        order_ids = batch_df.select(coalesce("order_id", "id_o").alias("order_id"))
        # Product weights are non-negative, so only a negative quantity can clear a flag.
        negative_qty_order_ids = batch_df.filter(col("q") < 0).select(
            col("id_o").alias("order_id")
        )
        active_flags = self._flags.read_keys(negative_qty_order_ids).filter(
            self._is_heavy
        )
        flag_counts = active_flags.groupBy("order_id").agg(count("*").alias("flags"))
        weights = self._weights.read_keys(order_ids, one_join=True).join(
            flag_counts, "order_id", "left"
        )
        return weights.filter(self._is_heavy | col("flags").isNotNull()).drop("flags")
