"""Deduplicate the hospital directory and detect conflicting values in other datasets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from wardlens.functions.aggregates import varies
from wardlens.functions.text import normalize_case_and_spaces
from wardlens.operators.columns import union_with_label
from wardlens.operators.joins import salted_join
from wardlens.operators.rows import filter_not_null
from wardlens.plans.transform.cleaning import pad_ids
from wardlens.runtime import files
from wardlens.runtime.workspace import materialize
from wardlens.sources.stored import VersionedTable

DIRECTORY_COMPARISON_COLUMNS = (
    "hospital_name",
    "state",
    "hospital_ownership",
    "hospital_overall_rating",
)
CROSS_DATASET_COMPARISON_COLUMNS = ("hospital_name", "state")


def deduplicate(directory: DataFrame, target_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write and return each hospital's first row (``kept``) and all other raw rows (``dropped``).

    Each kept row includes the hospital's row count and a flag for conflicting values.
    """
    spark = directory.sparkSession
    first_rows = (
        filter_not_null(pad_ids(directory), "facility_id")
        .groupBy("facility_id")
        .agg(
            F.min(struct("row_seq", *DIRECTORY_COMPARISON_COLUMNS)).alias("first"),
            count("*").alias("copies"),
            varies(struct(*DIRECTORY_COMPARISON_COLUMNS)).alias("has_conflict"),
        )
        .select("facility_id", "first.*", "copies", "has_conflict")
    )
    deduplicated = VersionedTable(spark, files.child_path(target_dir, "kept")).replace(
        first_rows
    )
    dropped_rows = directory.join(deduplicated, "row_seq", "left_anti")
    return deduplicated, VersionedTable(
        spark, files.child_path(target_dir, "dropped")
    ).replace(dropped_rows)


def find_source_conflicts(
    measure_tables: Mapping[str, DataFrame], hospitals: DataFrame
) -> DataFrame:
    """Find names and states in the raw measure datasets that differ from the directory.

    The comparison ignores case and spacing. Rows are pre-aggregated so that each distinct variant
    is compared only once.
    """
    compare_cols = CROSS_DATASET_COMPARISON_COLUMNS
    source_rows = union_with_label(
        {
            name: pad_ids(df).select("facility_id", *compare_cols)
            for name, df in measure_tables.items()
        }
    )
    variant_counts = materialize(
        filter_not_null(source_rows, "facility_id")
        .groupBy(*source_rows.columns)
        .count()
    )
    directory_rows = hospitals.select(
        "facility_id", struct(*compare_cols).alias("listed")
    )
    comparisons = [
        struct(
            lit(col_name).alias("column_name"),
            col(col_name).alias("source_value"),
            col("listed")[col_name].alias("directory_value"),
        )
        for col_name in compare_cols
    ]
    source_value = col("source_value")
    directory_value = col("directory_value")
    return (
        salted_join(variant_counts, directory_rows, on=["facility_id"], how="inner")
        .select("dataset", "facility_id", "count", inline(array(*comparisons)))
        .filter(
            (source_value != directory_value)
            & (
                normalize_case_and_spaces(source_value)
                != normalize_case_and_spaces(directory_value)
            )
        )
        .groupBy("dataset", "facility_id", "column_name", source_value, directory_value)
        .agg(F.sum("count").alias("row_count"))
    )
