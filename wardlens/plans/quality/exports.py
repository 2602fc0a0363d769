"""Reconcile the CSV exports used by dashboards with the typed tables the quality gate validates."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when, xxhash64

from wardlens.functions.aggregates import sum_or_zero
from wardlens.functions.labels import first_matching_label
from wardlens.operators.checks import FAIL, PASS, WARN
from wardlens.operators.columns import union_with_label
from wardlens.plans.transform.publish import SOURCE_DATASETS, ProcessedZone
from wardlens.sources.csv_files import MISSING_TOKENS, read_text_csv


def reconcile_exports(
    zone: ProcessedZone, table_names: Iterable[str] = tuple(SOURCE_DATASETS)
) -> DataFrame:
    """Compare each published table with its export; missing, extra or changed rows give ``FAIL``.

    ``ambiguous_cells`` counts exported strings such as ``N/A`` that CSV readers parse as null; a
    nonzero count gives ``WARN``. Tables are compared by a sum of row hashes to avoid shuffling rows.
    """
    return union_with_label(
        {name: _reconcile(zone, name) for name in table_names}, "table_name"
    )


def _reconcile(zone: ProcessedZone, table_name: str) -> DataFrame:
    stored_df = zone.read(table_name).drop("row_seq")
    exported_df = read_text_csv(
        zone.spark, zone.export_path(table_name), stored_df.columns
    )
    cells = [
        coalesce(col(column).cast("string"), lit("")) for column in stored_df.columns
    ]
    null_tokens = [token for token in MISSING_TOKENS if token]
    metrics = [
        xxhash64(*cells).cast("decimal(28, 0)").alias("hash"),
        sum(cell.isin(null_tokens).cast("int") for cell in cells).alias("ambiguous"),
    ]
    union_df = union_with_label(
        {"stored": stored_df.select(metrics), "exported": exported_df.select(metrics)},
        "side",
    )

    is_exported = col("side") == "exported"
    checksum_diff = sum_or_zero(when(is_exported, col("hash")).otherwise(-col("hash")))
    ambiguous_count = sum_or_zero(when(is_exported, col("ambiguous")))
    return union_df.agg(
        count_if(~is_exported).alias("stored_rows"),
        count_if(is_exported).alias("exported_rows"),
        ambiguous_count.alias("ambiguous_cells"),
        first_matching_label(
            [(checksum_diff != 0, FAIL), (ambiguous_count > 0, WARN)], default=PASS
        ).alias("status"),
    )
