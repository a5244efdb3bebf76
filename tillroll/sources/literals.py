"""Build small DataFrames, such as lookup tables, from literal values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty. Column comments are preserved."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with ``rows`` inlined as literals in the query plan, to avoid starting Python workers."""
    fields = to_struct_type(schema).fields
    row_structs = [
        struct(
            *(
                lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, fields, strict=True)
            )
        )
        for row in rows
    ]
    if not row_structs:
        return create_empty_df(spark, schema)
    return spark.range(1, numPartitions=1).select(inline(array(row_structs)))
