"""Inspect the records, headers and schema drift of each downloaded file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from wardlens.functions.labels import first_matching_label
from wardlens.operators.checks import FAIL, PASS, WARN
from wardlens.operators.rows import filter_not_null
from wardlens.runtime import files
from wardlens.schemas import RAW_COLUMNS
from wardlens.sources.csv_text import parse_files, read_records

# Hospital directory header aliases used by some deliveries, mapped to canonical column names.
DIRECTORY_RENAMES = {"facility_name": "hospital_name", "city_town": "city"}


def url_matches_dataset(dataset: str) -> Column:
    """Return a predicate matching the dataset's download URLs by file name, in any delivery."""
    return col("download_url").endswith(f"/{dataset}.csv")


def broken_files(downloads_df: DataFrame) -> DataFrame:
    """Return malformed files with their full text and the parse error in ``problem``."""
    malformed_df = filter_not_null(parse_files(downloads_df), "problem")
    return malformed_df.select("file_id", "download_url", "problem", "csv_text")


def scan_files(
    downloads_df: DataFrame,
    column_names: Sequence[str],
    quarantine_dir: str,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return valid files' records as strings and overwrite ``broken_files`` with malformed files."""
    quarantine_path = files.child_path(quarantine_dir, "broken_files")
    broken_files(downloads_df).write.mode("overwrite").parquet(quarantine_path)
    records_df = read_records(parse_files(downloads_df), column_names, renames)
    return records_df.withColumnsRenamed(
        {"_file_id": "file_id", "_record_no": "record_no"}
    )


def count_header_variants(downloads_df: DataFrame) -> DataFrame:
    """Count readable files by URL, raw header and normalised column name."""
    readable_df = parse_files(downloads_df).filter(isnull("problem"))
    header_variants = inline(arrays_zip("header", "names")).alias(
        "raw_header", "column_name"
    )
    return (
        readable_df.select("download_url", header_variants)
        .groupBy("download_url", "raw_header", "column_name")
        .agg(count("*").alias("file_count"))
    )


def check_schemas(
    downloads_df: DataFrame, expected_columns: Mapping[str, Sequence[str]] = RAW_COLUMNS
) -> DataFrame:
    """Validate each file of a known dataset against its expected columns.

    A file fails if it is malformed or lacks ``facility_id``; any other mismatch is a warning.
    """
    dataset = first_matching_label(
        (url_matches_dataset(name), name) for name in expected_columns
    )
    matched_df = filter_not_null(downloads_df.withColumn("dataset", dataset), "dataset")
    expected_names = coalesce(
        *[
            when(col("dataset") == name, lit(list(cols)))
            for name, cols in expected_columns.items()
        ]
    )
    short_record_widths = F.filter("widths", lambda width: width < size("header"))
    result_columns = {
        "missing_columns": _listed(array_except(expected_names, "names")),
        "unexpected_columns": _listed(array_except("names", expected_names)),
        "record_count": size("widths").cast("long"),
        "short_records": size(short_record_widths).cast("long"),
    }
    is_readable = isnull("problem")
    status_rules = [
        (~is_readable | ~array_contains("names", "facility_id"), FAIL),
        (sort_array("names") != sort_array(expected_names), WARN),
        (col("short_records") > 0, WARN),
    ]
    return (
        parse_files(matched_df)
        .withColumns(
            {name: when(is_readable, value) for name, value in result_columns.items()}
        )
        .select(
            "file_id",
            "dataset",
            first_matching_label(status_rules, default=PASS).alias("status"),
            *result_columns,
        )
    )


def _listed(names: Column) -> Column:
    return array_join(sort_array(names), ",")
