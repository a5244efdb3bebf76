"""Helpers for running NumPy code on executors over text batches with a bounded size in bytes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StructField,
    StructType,
    YearMonthIntervalType,
)

import tillroll
from tillroll.llm.corpus import sanitized_text
from tillroll.llm.ragged import slices_by_size
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.scratch import new_scratch_path

# A text that exceeds this limit gets its own batch.
BATCH_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_applications_with_library: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    if spark.sparkContext.applicationId in _applications_with_library:
        return
    package_dir = Path(tillroll.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_path = f"{new_scratch_path(spark, 'library')}.zip"
    HadoopFileSystem(spark).write_bytes(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(HadoopFileSystem(spark).qualified(zip_path))
    _applications_with_library.add(spark.sparkContext.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch as a sequence of list, NumPy or Arrow columns."""
    _ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_record_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(to_record_batches, schema)


def split_batches(batches: Batches, max_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches so that each has at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Iterate over rows as dicts. Intended for rows that each represent a file, a block or many texts."""
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    key: Column | str = "doc_id",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of texts and return each row's ``key`` and output columns, without a shuffle."""
    texts_df = docs_df.select(key, sanitized_text().alias("text"))

    def transform_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches, batch_bytes):
            yield batch.column(0), *func(batch["text"])

    return map_batches(
        texts_df,
        transform_batches,
        f"{column_ddl(texts_df, texts_df.columns[0])}, {schema}",
    )


def _arrow_compatible_type(data_type: DataType) -> DataType:
    """Recursively replace year-month interval types, which PySpark cannot convert to Arrow, with integers."""
    match data_type:
        case YearMonthIntervalType():
            return IntegerType()
        case ArrayType():
            return ArrayType(
                _arrow_compatible_type(data_type.elementType), data_type.containsNull
            )
        case MapType():
            return MapType(
                _arrow_compatible_type(data_type.keyType),
                _arrow_compatible_type(data_type.valueType),
                data_type.valueContainsNull,
            )
        case StructType():
            return StructType(
                [
                    StructField(
                        f.name,
                        _arrow_compatible_type(f.dataType),
                        f.nullable,
                        f.metadata,
                    )
                    for f in data_type
                ]
            )
    return data_type


def filter_texts(
    docs_df: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, preserving all columns, without a shuffle."""
    column_aliases = [f"column_{i}" for i in range(len(docs_df.columns))]
    df = docs_df.select("*", sanitized_text()).toDF(*column_aliases, "text")
    incompatible_types = {
        field.name: field.dataType
        for field in df.schema
        if _arrow_compatible_type(field.dataType) != field.dataType
    }
    df = df.withColumns(
        {
            name: col(name).cast(_arrow_compatible_type(data_type))
            for name, data_type in incompatible_types.items()
        }
    )

    def filter_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches, batch_bytes):
            yield batch.select(column_aliases).filter(predicate(batch["text"])).columns

    filtered_df = map_batches(df, filter_batches, df.select(column_aliases).schema)
    return filtered_df.withColumns(
        {
            name: col(name).cast(data_type)
            for name, data_type in incompatible_types.items()
        }
    ).toDF(*docs_df.columns)


def column_ddl(df: DataFrame, name: str) -> str:
    """Return a column's name and type as DDL, for declaring a pass-through column in an output schema."""
    return f"{name} {df.schema[name].dataType.simpleString()}"
