"""Bucketed tables. Unlike other tables, they are saved to the catalog, where Spark stores bucketing metadata."""

import uuid

from pyspark.sql import DataFrame


def save_bucketed(
    df: DataFrame, bucket_key: str, table_name: str, base_dir: str
) -> DataFrame:
    """Create an external table in a new directory under ``base_dir``, with one sorted file per bucket.

    The number of buckets equals the number of shuffle partitions. Fails if the table already exists.
    """
    spark = df.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(num_buckets, bucket_key)
        .write.bucketBy(num_buckets, bucket_key)
        .sortBy(bucket_key)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=f"{base_dir}/{table_name}/{uuid.uuid4().hex}"
    )
    return spark.table(table_name)
