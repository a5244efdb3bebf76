"""Split a stored table into batches (deliveries) to feed an incremental job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.scratch import new_scratch_path, setting

DEFAULT_DELIVERY_COUNT = 3


def write_deliveries(df: DataFrame, count: int = DEFAULT_DELIVERY_COUNT) -> list[str]:
    """Write rows round-robin to ``count`` scratch Parquet directories in one pass, and return their paths.

    Each delivery spans the full date range, so later ones contain late-arriving rows and duplicates of earlier rows.
    """
    base_dir = new_scratch_path(df.sparkSession, "deliveries")
    deliveries_df = df.withColumn(
        "delivery", pmod(monotonically_increasing_id(), lit(count))
    )
    # Allow more concurrent writers than deliveries; otherwise each task sorts all of its rows by delivery.
    with setting(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(count + 1)
    ):
        deliveries_df.write.partitionBy("delivery").parquet(base_dir)
    fs = HadoopFileSystem(df.sparkSession)
    delivery_dirs = [f"{base_dir}/delivery={index}" for index in range(count)]
    for delivery_dir in delivery_dirs:
        fs.make_folder(delivery_dir)
    return delivery_dirs
