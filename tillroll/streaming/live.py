"""Run a streaming job on directories where an upstream system writes Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.alerts import HeavyOrders, LimitAlerts
from tillroll.streaming.orders import (
    BuyerSessionsJob,
    DailyRevenueJob,
    ExportIngest,
    NewBuyerMonthlyJob,
    RfmScoresJob,
)
from tillroll.streaming.upkeep import BATCH_BYTES

JOBS = {
    job.name: job
    for job in (
        ExportIngest,
        DailyRevenueJob,
        RfmScoresJob,
        NewBuyerMonthlyJob,
        BuyerSessionsJob,
        LimitAlerts,
        HeavyOrders,
    )
}


def follow(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Process the files that have arrived since a streaming job last ran and return its current result.

    If ``every`` is set to a trigger interval such as '5 minutes', run until the query is stopped. A backlog is
    processed in micro-batches of about ``batch_bytes`` per input.
    """
    if job not in JOBS:
        raise ValueError(
            f"no streaming job is named {job!r}; there are {', '.join(JOBS)}"
        )
    streaming_job = JOBS[job].on_tables(Warehouse(spark, output_dir), data_dir)
    if every:
        streaming_job.start(
            data_dir, batch_bytes, processingTime=every
        ).awaitTermination()
    else:
        streaming_job.catch_up(data_dir, batch_bytes)
    return streaming_job.result()
