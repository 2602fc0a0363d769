"""Export ingested datasets as plain CSV, for consumers that cannot read the raw zone.

An export is a directory of part files that share a header and whose names sort in record order.
The parent directory of the exports is a valid raw input for the transform stage.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    size,
)

from wardlens.errors import ConfigurationError
from wardlens.operators.columns import union_all
from wardlens.operators.joins import join_group_aggregates
from wardlens.operators.rows import keep_last
from wardlens.plans.extract.landing import read_audit_log
from wardlens.runtime import files
from wardlens.runtime.session import run_concurrently
from wardlens.runtime.small import empty_table
from wardlens.runtime.workspace import materialize
from wardlens.schemas import BIGINT, TEXT, columns
from wardlens.sources.csv_files import null_if_missing, read_text_csv, write_csv
from wardlens.sources.stored import VersionedTable

RECORD_SUMMARY_SCHEMA = columns(
    dataset=TEXT,
    row_seq=BIGINT,
    output_file=TEXT,
    column_count=BIGINT,
    facility_id=TEXT,
    filled_fields=BIGINT,
    text_length=BIGINT,
)

# Spark part file names contain the partition ID and a file counter within that partition.
_PART_FILE_PATTERN = r"\Apart-([0-9]+)-.*[-.]c([0-9]+)\.csv"


@dataclass(frozen=True)
class RawExport:
    """The location and column names of an exported dataset."""

    dataset: str
    output_file: str
    path: str
    names: Sequence[str]


def export_raw_datasets(
    spark: SparkSession, raw_dir: str, output_dir: str
) -> list[RawExport]:
    """Export each dataset whose latest load succeeded to its ``output_file``, in source order.

    Previous exports are overwritten, except those of failed datasets. If a target path holds
    anything other than a previous export, an error is raised and nothing is exported. Datasets
    that share a file name each get a subdirectory.
    """
    latest_loads = keep_last(read_audit_log(spark, raw_dir), ["dataset"], "loaded_at")
    successful_loads = (
        latest_loads.filter("status = 'success'")
        .select("dataset", "output_file")
        .collect()
    )
    name_counts = Counter(load.output_file for load in successful_loads)
    paths = {
        dataset: _reserve_export_path(
            spark,
            (
                output_dir
                if name_counts[name] == 1
                else files.child_path(output_dir, dataset)
            ),
            name,
        )
        for dataset, name in successful_loads
    }

    def export_dataset(load: Row) -> RawExport:
        records = VersionedTable(spark, files.child_path(raw_dir, load.dataset)).read()
        sorted_records = records.orderBy("_file_id", "_record_no").drop(
            "_file_id", "_record_no"
        )
        write_csv(sorted_records, paths[load.dataset])
        return RawExport(*load, paths[load.dataset], sorted_records.columns)

    return run_concurrently(spark, export_dataset, sorted(successful_loads))


def summarize_records(spark: SparkSession, exports: Sequence[RawExport]) -> DataFrame:
    """Read the exports back, and return each record's row number, ID and completeness statistics.

    Records are numbered within their part file and offset by the row counts of the preceding
    parts, which avoids another sort.
    """
    if not exports:
        return empty_table(spark, RECORD_SUMMARY_SCHEMA)
    records = materialize(
        union_all(_read_record_stats(spark, export) for export in exports)
    )
    part_key = ["dataset", "part"]
    part_stats = records.groupBy(*part_key).agg(
        count("*").alias("rows"), F.max("serial").alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy("dataset").orderBy("part"))
    offsets = part_stats.select(
        *part_key, (cumulative_rows - col("last")).alias("shift")
    )
    with_offsets = join_group_aggregates(records, offsets, part_key, how="inner")
    return with_offsets.withColumn("row_seq", expr("serial + shift")).select(
        *RECORD_SUMMARY_SCHEMA.names
    )


def _reserve_export_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Reserve and return an export path. A sibling marker file lets later runs overwrite it."""
    path = files.child_path(output_dir, name)
    marker = files.child_path(output_dir, f"_{name}.export")
    if not files.exists(spark, marker):
        if files.exists(spark, path):
            raise ConfigurationError(
                f"{path} is not an earlier export, and is left as it is"
            )
        files.write_text(spark, marker, "")
    return path


def _read_record_stats(spark: SparkSession, export: RawExport) -> DataFrame:
    fields = {name: null_if_missing(col(name)) for name in export.names}
    non_null_values = array_compact(array(*fields.values()))
    return read_text_csv(spark, export.path, export.names).select(
        lit(export.dataset).alias("dataset"),
        lit(export.output_file).alias("output_file"),
        lit(len(fields)).cast("long").alias("column_count"),
        lit(fields.get("facility_id")).cast("string").alias("facility_id"),
        size(non_null_values).cast("long").alias("filled_fields"),
        length(concat_ws("", *fields.values())).cast("long").alias("text_length"),
        _part_number().alias("part"),
        monotonically_increasing_id().alias("serial"),
    )


def _part_number() -> Column:
    partition_id, file_index = (
        regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group).cast("long")
        for group in (1, 2)
    )
    return shiftleft(partition_id, 32) + file_index
