"""Key integrity checks on facility IDs in the raw datasets, run before any transformation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from wardlens import schemas
from wardlens.functions.aggregates import sum_or_zero
from wardlens.functions.labels import first_matching_label
from wardlens.functions.numeric import percent
from wardlens.operators import joins
from wardlens.operators.checks import FAIL, PASS, WARN
from wardlens.operators.columns import union_with_label
from wardlens.operators.rows import filter_not_null
from wardlens.plans.quality.suites import (
    MAX_DUPLICATE_FRACTION,
    MIN_RAW_ROWS,
    ORPHAN_LIMIT_PCT,
)
from wardlens.plans.transform.cleaning import pad_ids
from wardlens.runtime.session import run_concurrently
from wardlens.runtime.small import create_small_dataframe

# The column that forms a composite key with facility_id. Other datasets have one row per hospital.
MEASURE_KEYS = {
    schemas.READMISSIONS: "measure_name",
    schemas.TIMELY_CARE: "measure_id",
    schemas.OUTCOMES: "measure_id",
}


def check_sources(
    raw_tables: Mapping[str, DataFrame],
    min_rows: Mapping[str, int] = MIN_RAW_ROWS,
    max_duplicate_fraction: float = MAX_DUPLICATE_FRACTION,
    orphan_limit_pct: float = ORPHAN_LIMIT_PCT,
) -> DataFrame:
    """Check each raw dataset: fail on too few rows, warn on too many duplicate or orphan keys."""
    min_rows_df = create_small_dataframe(
        raw_tables[schemas.DIRECTORY].sparkSession,
        [(name, min_rows[name]) for name in raw_tables],
        schemas.columns(dataset=schemas.TEXT, min_rows=schemas.BIGINT),
    )
    status_rules = [
        (col("row_count") < col("min_rows"), FAIL),
        (col("duplicate_fraction") > max_duplicate_fraction, WARN),
        (col("orphan_pct") >= orphan_limit_pct, WARN),
    ]
    metric_cols = [
        "row_count",
        "min_rows",
        "duplicate_rows",
        "duplicate_fraction",
        "orphan_pct",
    ]
    return (
        min_rows_df.join(_compute_duplicate_stats(raw_tables), "dataset", "left")
        .join(_compute_orphan_rates(raw_tables), "dataset", "left")
        .fillna(0)
        .select(
            "dataset",
            *metric_cols,
            first_matching_label(status_rules, default=PASS).alias("status")
        )
    )


def find_unlisted_hospitals(
    directory_df: DataFrame, measure_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find IDs that report measures but are not in the directory, with row counts per dataset."""
    ids_df = union_with_label(
        {name: _select_facility_ids(df) for name, df in measure_tables.items()}
    )
    return joins.orphan_keys(
        ids_df, _select_facility_ids(directory_df), "facility_id", "dataset"
    )


def find_heavy_hitters(
    measure_tables: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find IDs that account for at least ``min_share`` of a dataset's rows and would skew its metrics.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second pass
    counts them and groups all other IDs into one bucket, which avoids shuffling every distinct ID.
    """
    id_tables = {name: _select_facility_ids(df) for name, df in measure_tables.items()}

    def count_candidates(ids_df: DataFrame) -> DataFrame:
        candidates = ids_df.freqItems(["facility_id"], min_share / 2).first()[0]
        candidate_id = when(col("facility_id").isin(candidates), col("facility_id"))
        return ids_df.groupBy(candidate_id.alias("facility_id")).agg(
            count("*").alias("estimated_rows")
        )

    spark = next(iter(id_tables.values())).sparkSession
    counts_df = union_with_label(
        dict(
            zip(
                id_tables, run_concurrently(spark, count_candidates, id_tables.values())
            )
        )
    )
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("dataset"))
    return filter_not_null(
        counts_df.withColumn("total_rows", total_rows), "facility_id"
    ).filter(col("estimated_rows") / col("total_rows") >= min_share)


def _compute_duplicate_stats(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    key_tables = {
        name: pad_ids(df).select("facility_id", _measure_key_column(name))
        for name, df in raw_tables.items()
    }
    rows_per_key = col("count")
    duplicate_rows = sum_or_zero(when(rows_per_key > 1, rows_per_key))
    return (
        union_with_label(
            {name: df.groupBy(*df.columns).count() for name, df in key_tables.items()}
        )
        .groupBy("dataset")
        .agg(
            F.sum(rows_per_key).alias("row_count"),
            duplicate_rows.alias("duplicate_rows"),
            (duplicate_rows / F.sum(rows_per_key)).alias("duplicate_fraction"),
        )
    )


def _compute_orphan_rates(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    known_ids_df = (
        _select_facility_ids(raw_tables[schemas.DIRECTORY])
        .distinct()
        .withColumn("is_known", lit(True))
    )
    return (
        union_with_label(
            {name: _select_facility_ids(df) for name, df in raw_tables.items()}
        )
        .distinct()
        .join(known_ids_df, "facility_id", "left")
        .groupBy("dataset")
        .agg(percent(count_if(isnull("is_known")), count("*")).alias("orphan_pct"))
    )


def _select_facility_ids(raw_df: DataFrame) -> DataFrame:
    return pad_ids(filter_not_null(raw_df, "facility_id")).select("facility_id")


def _measure_key_column(dataset: str) -> Column:
    key = (
        col(MEASURE_KEYS[dataset])
        if dataset in MEASURE_KEYS
        else lit(None).cast("string")
    )
    return key.alias("measure")
