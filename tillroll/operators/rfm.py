"""RFM segmentation: score buyers by recency, frequency and monetary value, each from 1 (worst) to 3 (best)."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, datediff, desc, lit, when

from tillroll.functions.money import money_sum, percent, round_to_whole
from tillroll.operators.buyers import buyer_totals, aggregate_by_buyer, total_measures
from tillroll.operators.periods import unpartitioned_window


@dataclass(frozen=True)
class RfmBands:
    """RFM score thresholds and the codes that qualify as VIP."""

    best_recency_days: int = 45
    fair_recency_days: int = 90
    best_orders_from: int = 5
    fair_orders_from: int = 2
    best_spend_above: int = 20_000
    fair_spend_from: int = 10_000
    vip_codes: tuple[str, ...] = ("333", "233", "323")

    def code(self, recency_days: Column, orders: Column, spend: Column) -> Column:
        """Return the recency, frequency and monetary scores as a three-digit string."""
        conditions = (
            (
                recency_days <= self.best_recency_days,
                recency_days <= self.fair_recency_days,
            ),
            (orders >= self.best_orders_from, orders >= self.fair_orders_from),
            (spend > self.best_spend_above, spend >= self.fair_spend_from),
        )
        return concat(
            *(
                when(is_best, "3").when(is_fair, "2").otherwise("1")
                for is_best, is_fair in conditions
            )
        )

    def status(self, code: Column) -> Column:
        """Map an RFM code to 'VIP', 'LOST' (lowest recency score) or 'REGULAR'."""
        return (
            when(code.isin(*self.vip_codes), "VIP")
            .when(code.startswith("1"), "LOST")
            .otherwise("REGULAR")
        )


STANDARD_BANDS = RfmBands()


def recency_days(as_of: date, last_date_col: str = "last_date") -> Column:
    """Return the number of days from a buyer's last order to ``as_of``."""
    return datediff(lit(as_of), last_date_col).alias("recency_days")


def score(
    totals: DataFrame, as_of: date, bands: RfmBands = STANDARD_BANDS
) -> DataFrame:
    """Add ``rfm_code`` and ``status`` to buyer totals aggregated up to ``as_of``."""
    with_code = totals.withColumn(
        "rfm_code", bands.code(recency_days(as_of), col("orders"), col("spend"))
    )
    return with_code.withColumn("status", bands.status(col("rfm_code")))


def rfm_scores(
    orders: DataFrame,
    as_of: date,
    bands: RfmBands = STANDARD_BANDS,
    max_orders: int | None = None,
) -> DataFrame:
    """Return each buyer's RFM measures, code and status. Orders after ``as_of`` are ignored."""
    scored = score(buyer_totals(orders, as_of, max_orders), as_of, bands)
    return scored.select(
        "user_id", recency_days(as_of), "orders", "spend", "rfm_code", "status"
    )


def code_totals(scores: DataFrame) -> DataFrame:
    """Aggregate ``users`` and unrounded ``revenue`` per RFM code (at most 27 codes)."""
    return scores.groupBy("rfm_code", "status").agg(
        count("*").alias("users"), money_sum("spend").alias("revenue")
    )


def rfm_summary(totals: DataFrame) -> DataFrame:
    """Compute each code's share of buyers and revenue from :func:`code_totals`, with subtotals per status.

    Subtotals sum the rounded values so that the printed report reconciles. The highest-revenue status sorts first.
    """
    revenue_pct = percent(
        "revenue", round_to_whole(F.sum("revenue").over(unpartitioned_window())), 3
    )
    code_shares = totals.select(
        "rfm_code",
        "status",
        "users",
        percent("users", F.sum("users").over(unpartitioned_window()))
        .cast("decimal(9,2)")
        .alias("users_pct"),
        round_to_whole("revenue").alias("revenue"),
        revenue_pct.cast("decimal(9,3)").alias("revenue_pct"),
    )
    status_window = Window.partitionBy("status")
    return code_shares.withColumns(
        {
            "status_revenue": F.sum("revenue").over(status_window),
            "status_revenue_pct": F.sum("revenue_pct")
            .over(status_window)
            .cast("decimal(9,3)"),
        }
    ).orderBy(desc("status_revenue_pct"), desc("users_pct"), "rfm_code")


def status_migration(
    orders: DataFrame,
    earlier: date,
    later: date,
    bands: RfmBands = STANDARD_BANDS,
    max_orders: int | None = None,
) -> DataFrame:
    """Aggregate buyers and their spend between two dates by status transition.

    A buyer's status is 'NONE' before their first order.
    """

    def get_status(as_of: date, prefix: str) -> Column:
        order_count = col(f"{prefix}orders")
        spend = col(f"{prefix}spend")
        code = bands.code(recency_days(as_of, f"{prefix}last_date"), order_count, spend)
        return (
            when(order_count > 0, bands.status(code))
            .otherwise("NONE")
            .alias(f"{prefix}status")
        )

    measures = (*total_measures(earlier, "from_"), *total_measures(later, "to_"))
    buyers = aggregate_by_buyer(orders, *measures, max_orders=max_orders).filter(
        col("to_orders") > 0
    )
    return buyers.groupBy(get_status(earlier, "from_"), get_status(later, "to_")).agg(
        count("*").alias("users"),
        money_sum(col("to_spend") - col("from_spend")).alias("revenue"),
    )
