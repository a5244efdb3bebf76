"""Jobs that clean the order log and maintain its derived tables."""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillroll.functions.dates import truncate_to_month, shift_month
from tillroll.functions.money import MONEY_TYPE
from tillroll.operators import buyers, cleaning, outliers, sales, sketches
from tillroll.operators.merging import MergedTable, greatest_per_key
from tillroll.sources.bucketed import save_bucketed
from tillroll.sources.deliveries import write_deliveries
from tillroll.sources.orders import (
    DEFAULT_RETAIL_SOURCE,
    RetailOrderSource,
    logged_orders,
    read_raw_order_log,
)
from tillroll.sources.tables import fingerprint
from tillroll.sources.warehouse import Warehouse
from tillroll.steps import DataQualityError, run_concurrently

TOTALS_SCHEMA = f"user_id bigint, orders bigint, spend {MONEY_TYPE}, first_date date, last_date date"


def order_log_cleanup_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Publish the log without price outliers and bulk accounts, and export its monthly report and audits."""
    warehouse = Warehouse(spark, output_dir)
    orders, _ = run_concurrently(
        spark,
        lambda: warehouse.replace("clean_orders", retail.orders(spark, data_dir)),
        lambda: warehouse.export(
            "rows_with_nulls",
            read_raw_order_log(spark, data_dir).filter(~cleaning.is_complete()),
        ),
    )
    monthly = warehouse.replace("monthly_sales", sales.monthly_sales_and_ids(orders))
    report = sales.monthly_order_report(monthly)
    warehouse.export_all(
        order_id_audit=sales.id_uniqueness(monthly), monthly_report=report
    )
    return report


def publish_orders_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view: str = "orders_by_month",
) -> DataFrame:
    """Write the logged orders partitioned by month, so reports can use partition pruning.

    The table is registered in the catalog as ``view``.
    """
    orders = logged_orders(spark, data_dir).select("*", truncate_to_month("order_date"))
    # Rebalance to write few files per month while still splitting months too large for one task.
    rebalanced = orders.hint("rebalance", "month_start")
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace("orders_by_month", rebalanced, partition_by=["month_start"])
    return warehouse.register("orders_by_month", view)


def publish_orders_by_buyer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    retail: RetailOrderSource = DEFAULT_RETAIL_SOURCE,
) -> DataFrame:
    """Write the retail orders to a new catalog table bucketed by buyer, and return it.

    Shuffling once here lets RFM, cohort, segment and repeat-purchase queries on this table avoid
    shuffling by buyer. Bulk accounts are excluded, so the buckets have little skew.
    """
    table = table or f"orders_by_buyer_{uuid.uuid4().hex[:8]}"
    return save_bucketed(
        retail.orders(spark, data_dir),
        "user_id",
        table,
        Warehouse(spark, output_dir).root,
    )


def merge_order_delivery(
    warehouse: Warehouse, orders: DataFrame, batch_id: str
) -> DataFrame:
    """Upsert typed orders into ``current_orders``, keyed by order id, and return that table.

    Keeps the row with the latest date, breaking ties by highest price and then user id, so the merge is
    idempotent and independent of delivery order. Rows with nulls go to ``incomplete_orders``.
    """
    keep_latest = greatest_per_key("order_id", by=["order_date", "price", "user_id"])
    table = MergedTable(
        warehouse,
        "current_orders",
        cleaning.ORDER_SCHEMA,
        keep_latest,
        sorted_by="order_id",
    )
    warehouse.ensure(
        "incomplete_orders", cleaning.ORDER_SCHEMA, "Delivered rows that hold a null"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            "incomplete_orders", orders.filter(~cleaning.is_complete()), batch_id
        ),
        lambda: table.merge(orders.filter(cleaning.is_complete()), batch_id),
    )
    return table.read()


def upsert_delivery(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> DataFrame:
    """Upsert the order log from one delivery directory into ``current_orders``, keyed by order id."""
    orders = read_raw_order_log(spark, delivery_dir)
    batch_id = fingerprint(spark, delivery_dir, "order_log")
    return merge_order_delivery(Warehouse(spark, output_dir), orders, batch_id)


def order_log_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``current_orders`` by upserting the log one delivery at a time, then replaying the first delivery."""
    warehouse = Warehouse(spark, output_dir)
    for name in ("current_orders", "incomplete_orders"):
        warehouse.declare(name, cleaning.ORDER_SCHEMA)
    delivery_paths = write_deliveries(read_raw_order_log(spark, data_dir))
    for path in [*delivery_paths, delivery_paths[0]]:
        merge_order_delivery(
            warehouse, spark.read.schema(cleaning.ORDER_SCHEMA).parquet(path), path
        )
    return warehouse.read("current_orders")


def _increment_date_range(batch_id: str) -> tuple[date, date]:
    """Parse the inclusive start and end dates from an increment's batch id."""
    start, end = map(date.fromisoformat, batch_id.split()[0].split(".."))
    return start, end


def add_to_user_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start: date = date.min,
    end: date = date.max,
) -> DataFrame:
    """Add the orders from ``start`` to ``end`` to the stored per-buyer totals, and return the updated totals.

    An already applied date range is skipped if its orders are unchanged. A range whose orders changed, or that
    overlaps another, raises ``DataQualityError``. Reads only the orders in the range and the stored files
    containing their buyers.
    """
    orders = logged_orders(spark, data_dir)
    if start > date.min:
        orders = orders.filter(col("order_date") >= start)
    if end < date.max:
        orders = orders.filter(col("order_date") <= end)

    warehouse = Warehouse(spark, output_dir)
    applied = warehouse.version("user_totals").batches
    overlapping = [
        batch
        for batch in applied
        if _increment_date_range(batch)[0] <= end
        and start <= _increment_date_range(batch)[1]
    ]
    # Cache new increments: each is used three times and may need a full log scan. The initial load may cover most
    # of the log, so it is read twice instead. An overlapping range is only read to compare checksums.
    if applied and not overlapping:
        orders.persist()
    try:
        (checksum,) = orders.agg(
            F.sum(xxhash64(*cleaning.ORDER_COLUMNS).cast("decimal(38,0)"))
        ).first()
        batch_id = f"{start}..{end} {checksum}"
        for applied_id in overlapping:
            if applied_id != batch_id:
                first, last = _increment_date_range(applied_id)
                raise DataQualityError(
                    f"{start}..{end} meets {first}..{last}, which was added with other orders or dates"
                )
        table = MergedTable(
            warehouse,
            "user_totals",
            TOTALS_SCHEMA,
            buyers.combine_totals,
            sorted_by="user_id",
        )
        table.merge(buyers.buyer_totals(orders), batch_id, folded=True, keys=orders)
    finally:
        orders.unpersist()
    return table.read()


def incremental_user_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_increment: date = date(2017, 10, 1),
    increments: int = 3,
) -> DataFrame:
    """Build per-buyer totals from an initial load and monthly increments.

    Simulates a restart after the first increment, which is replayed and skipped. The last increment is open-ended.
    """
    starts = [shift_month(first_increment, n) for n in range(increments)]
    ends = [start - timedelta(days=1) for start in starts]
    base_range, first_range, *later_ranges = zip(
        [date.min, *starts], [*ends, date.max], strict=True
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.declare(
        "user_totals", TOTALS_SCHEMA, "Each buyer's orders and spend so far"
    )
    for run_ranges in ([base_range, first_range], [first_range, *later_ranges]):
        for date_range in run_ranges:
            add_to_user_totals(spark, data_dir, warehouse.root, *date_range)
    return warehouse.read("user_totals")


def iterative_price_trimming(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deviations: float = 3.0,
) -> DataFrame:
    """Trim price outliers until none is left, publish the remaining orders and return the iteration log."""
    priced_orders = read_raw_order_log(spark, data_dir).filter(
        cleaning.is_complete() & (col("price") > 0)
    )
    trimmed_orders, iteration_stats = outliers.trim_prices(priced_orders, deviations)
    warehouse = Warehouse(spark, output_dir)
    _, trimming_log = run_concurrently(
        spark,
        lambda: warehouse.replace("trimmed_orders", trimmed_orders),
        lambda: warehouse.replace("trimming_log", iteration_stats),
    )
    return trimming_log


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly cardinality sketches and use them to estimate distinct buyers per month, per year and overall."""
    monthly = sketches.build_monthly_buyer_sketches(logged_orders(spark, data_dir))
    return sketches.estimate_distinct_buyers(
        Warehouse(spark, output_dir).replace("buyer_sketches", monthly)
    )
