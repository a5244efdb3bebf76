"""Read and write the CSV dialect used by the shop's systems and spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.sources.literals import to_struct_type
from tillroll.sources.scratch import materialize

# CSV dialect: UTF-8, semicolon delimiter, double quotes escaped by doubling, one header row, CRLF line endings.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": True,
}
LINE_SEPARATOR = "\r\n"

# Keep output files small: a multiline CSV file is not splittable, so a single task has to read it.
ROWS_PER_FILE = 2_000_000

CORRUPT_RECORD_COLUMN = "unfit_line"


def write_delimited(df: DataFrame, output_dir: str) -> None:
    """Write CSV files to a new directory, preserving sort order and leading and trailing whitespace."""
    df.write.options(
        **CSV_OPTIONS,
        lineSep=LINE_SEPARATOR,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(output_dir)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema, capturing corrupt records in ``unfit_line``.

    Empty strings are read as null. Materialize all columns of the result, as Spark only detects corrupt records in
    the columns a query reads. ``multiline`` allows line breaks inside values, but makes files unsplittable.
    """
    read_schema = StructType(
        [*to_struct_type(schema), StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    reader = spark.read.schema(read_schema).options(
        **CSV_OPTIONS,
        multiLine=multiline,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    return reader.csv(path)


def load_delimited(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV files once against ``schema`` and return the valid rows and the corrupt records separately."""
    parsed_df = materialize(read_delimited(spark, path, schema, multiline))
    is_valid = col(CORRUPT_RECORD_COLUMN).isNull()
    return parsed_df.filter(is_valid).drop(CORRUPT_RECORD_COLUMN), parsed_df.filter(
        ~is_valid
    ).select(CORRUPT_RECORD_COLUMN)
