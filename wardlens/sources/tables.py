"""Locate and read input tables by name from a directory."""

import logging
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    struct,
)

from wardlens.errors import MissingInputError
from wardlens.operators.columns import (
    conform_columns,
    require_columns,
    coalesce_renamed_columns,
)
from wardlens.runtime import files
from wardlens.schemas import DIRECTORY, RAW_COLUMNS, SPENDING
from wardlens.sources.csv_files import can_split_files, read_raw_csv
from wardlens.sources.stored import VersionedTable

log = logging.getLogger(__name__)

# These datasets are deduplicated to each hospital's first row, so row_seq records the file order.
ORDERED_DATASETS = (DIRECTORY, SPENDING)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``<name>.parquet``, a landed dataset or ``<name>.csv``, in that order."""
    return read_tables(spark, folder, [name])[name]


def read_tables(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    renames: Mapping[str, str] | None = None,
    required_cols: Mapping[str, Collection[str]] | None = None,
) -> dict[str, DataFrame]:
    """Read tables by name, raising a single error that lists any missing tables.

    ``renames`` maps columns renamed by the publisher to the names the jobs expect. A column absent
    from all landed files is read as null, unless it is listed in ``required_cols`` for its table.
    """
    renames, required_cols = renames or {}, required_cols or {}
    tables = {
        name: _find_table(spark, folder, name, renames, required_cols.get(name, ()))
        for name in names
    }
    missing = [name for name, table in tables.items() if table is None]
    if missing:
        raise MissingInputError(f"Missing in {folder}: {', '.join(missing)}")
    return tables


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether :func:`read_table` would find the table, without opening any files."""
    paths = [
        files.child_path(folder, f"{name}.{extension}")
        for extension in ("parquet", "csv")
    ]
    landed_table = VersionedTable(spark, files.child_path(folder, name))
    return any(files.exists(spark, path) for path in paths) or landed_table.exists()


def _find_table(
    spark: SparkSession,
    folder: str,
    name: str,
    renames: Mapping[str, str],
    required_cols: Collection[str],
) -> DataFrame | None:
    parquet_path = files.child_path(folder, f"{name}.parquet")
    if files.exists(spark, parquet_path):
        return coalesce_renamed_columns(spark.read.parquet(parquet_path), renames)
    landed_table = VersionedTable(spark, files.child_path(folder, name))
    if landed_table.exists():
        return _conform_landed_records(
            coalesce_renamed_columns(landed_table.read(), renames), name, required_cols
        )
    csv_path = files.child_path(folder, f"{name}.csv")
    if files.exists(spark, csv_path):
        return _conform_csv_records(
            coalesce_renamed_columns(read_raw_csv(spark, csv_path), renames), name
        )
    return None


def _conform_landed_records(
    df: DataFrame, name: str, required_cols: Collection[str]
) -> DataFrame:
    if name not in RAW_COLUMNS:
        return df
    require_columns(
        df, [column for column in RAW_COLUMNS[name] if column in required_cols], name
    )
    if missing := [column for column in RAW_COLUMNS[name] if column not in df.columns]:
        log.warning(
            "No landed file of %s has %s; they are read as null",
            name,
            ", ".join(missing),
        )
    if name not in ORDERED_DATASETS:
        return conform_columns(df, RAW_COLUMNS[name])
    sequenced_df = df.withColumn("row_seq", struct("_file_id", "_record_no"))
    return conform_columns(sequenced_df, ["row_seq", *RAW_COLUMNS[name]])


def _conform_csv_records(df: DataFrame, name: str) -> DataFrame:
    """Add ``row_seq`` where needed, and rebalance unsplittable input to parallelize later work."""
    row_seq = struct(
        input_file_name().alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("record"),
    )
    conformed_df = df.withColumn("row_seq", row_seq) if name in ORDERED_DATASETS else df
    return (
        conformed_df
        if can_split_files(df.sparkSession)
        else conformed_df.hint("rebalance")
    )
