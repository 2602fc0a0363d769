"""Read and write CSV files with headers using Spark's built-in CSV source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StringType, StructField, StructType

from wardlens.operators.columns import normalize_columns

# CSV field values that are treated as null.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Limit export file size, since each multiline CSV file is read by a single task.
RECORDS_PER_FILE = 1_000_000

# Set to false when no raw field contains a line break, so Spark can split large files.
MULTI_LINE_SETTING = "spark.wardlens.csv.multiLine"


def null_if_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def can_split_files(spark: SparkSession) -> bool:
    """Return whether multiline parsing is disabled, which makes raw CSV files splittable."""
    return spark.conf.get(MULTI_LINE_SETTING, "true").lower() == "false"


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as strings with normalized column names. Mismatched headers are an error."""
    multi_line = not can_split_files(spark)
    raw_df = normalize_columns(
        spark.read.csv(
            path, header=True, escape='"', multiLine=multi_line, enforceSchema=False
        )
    )
    return raw_df.select(
        *[null_if_missing(raw_df[name]).alias(name) for name in raw_df.columns]
    )


def read_text_csv(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read a CSV export as strings, with empty fields as null. The header must match ``names``."""
    schema = StructType([StructField(name, StringType()) for name in names])
    return spark.read.csv(
        path, schema, header=True, escape='"', multiLine=True, enforceSchema=False
    )


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export and cast it to ``schema``, treating missing-value tokens as null."""
    raw_df = read_text_csv(spark, path, schema.names)
    typed_columns = [
        null_if_missing(raw_df[f.name]).try_cast(f.dataType).alias(f.name)
        for f in schema
    ]
    return raw_df.select(*typed_columns)


def write_csv(table: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files with headers. Nulls become empty fields and whitespace is preserved."""
    # Quote empty values in single-column output, since readers skip blank lines.
    empty_value = '""' if len(table.columns) == 1 else ""
    if empty_value:
        table = table.fillna("")
    table.write.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        path,
        mode=mode,
        header=True,
        escape='"',
        emptyValue=empty_value,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
