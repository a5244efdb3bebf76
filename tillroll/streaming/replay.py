"""Replay historical tables through a streaming job to test it before deployment.

The input tables are split into deliveries that arrive one at a time. The job stops after each delivery and
resumes from its checkpoint, simulating scheduled runs.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.deliveries import DEFAULT_DELIVERY_COUNT, write_deliveries
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import read_table, get_table_path
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.alerts import HeavyOrders, LimitAlerts
from tillroll.streaming.orders import (
    BuyerSessionsJob,
    DailyRevenueJob,
    ExportIngest,
    NewBuyerMonthlyJob,
    RfmScoresJob,
)
from tillroll.streaming.upkeep import IncrementalJob


def replay(
    spark: SparkSession,
    job_cls: type[IncrementalJob],
    data_dir: str,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay all input rows through a new job instance and return its final result."""
    job = job_cls.on_tables(Warehouse(spark), data_dir)
    fs = HadoopFileSystem(spark)
    landing_dir = new_scratch_path(spark, "inbox")
    staged_deliveries = {
        name: write_deliveries(read_table(spark, data_dir, name), num_deliveries)
        for name in job.inputs
    }
    for index in range(num_deliveries):
        for name, folders in staged_deliveries.items():
            fs.make_folder(get_table_path(landing_dir, name))
            for file in fs.names(f"{folders[index]}/part-*"):
                fs.move(
                    f"{folders[index]}/{file}",
                    f"{get_table_path(landing_dir, name)}/{index}-{file}",
                )
        job.catch_up(landing_dir)
    return job.result()


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate incoming export rows, writing each accepted or quarantined row exactly once."""
    return replay(spark, ExportIngest, data_dir)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily order counts and revenue from a stream with late and duplicate orders."""
    return replay(spark, DailyRevenueJob, data_dir)


def stream_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each buyer's RFM code and status as orders arrive."""
    return replay(spark, RfmScoresJob, data_dir)


def stream_new_buyer_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly new-buyer metrics, handling late orders that change a buyer's first month."""
    return replay(spark, NewBuyerMonthlyJob, data_dir)


def stream_buying_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each buyer's purchase sessions, ending a session after more than 90 days of inactivity."""
    return replay(spark, BuyerSessionsJob, data_dir)


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cardholders whose limit utilization exceeds 70 percent as transactions arrive."""
    return replay(spark, LimitAlerts, data_dir)


def stream_heavy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming orders to incoming basket lines and flag orders weighing 10 kg or more."""
    return replay(spark, HeavyOrders, data_dir)
