"""Exploratory aggregations by hospital, measure and hospital type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lower, trim

from wardlens import lookups
from wardlens.functions import aggregates
from wardlens.functions.numeric import percent
from wardlens.operators import distribution, joins, rows
from wardlens.plans.dashboards.analyses import RATIO
from wardlens.plans.inputs import Inputs
from wardlens.plans.scorecards.care import SCORE_COLUMN
from wardlens.plans.transform.master import (
    build_master,
    first_spending,
    rollup_readmissions,
)

DISCHARGES_DESC_ORDER = ("-total_discharges", "facility_id")


def attach_group_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each outcome row whose hospital is worse than the national rate on any measure."""
    is_worse = lower(trim("compared_to_national")).eqNullSafe("worse").alias("is_worse")
    outcomes_df = Inputs(spark, data_dir).outcomes.select(
        "facility_id", "measure_id", is_worse
    )
    return joins.attach_group_flag(
        outcomes_df, "facility_id", "is_worse", "is_ever_worse"
    )


def left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join care and outcome row counts to the hospital directory on ``facility_id``."""
    inputs = Inputs(spark, data_dir)
    sources = {"care_rows": inputs.timely_care, "outcome_rows": inputs.outcomes}
    count_dfs = [
        df.groupBy("facility_id").agg(count("*").alias(name))
        for name, df in sources.items()
    ]
    hospitals_df = inputs.hospitals.select("facility_id", "hospital_name", "state")
    return joins.salted_join(hospitals_df, *count_dfs, on=["facility_id"])


def inner_join_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join readmission rows to listed hospitals, adding region, ownership and rating."""
    inputs = Inputs(spark, data_dir)
    detail_df = inputs.readmissions.select("facility_id", "measure_name", RATIO)
    hospitals_df = inputs.listed.select(
        "facility_id", "hhs_region", "ownership_category", "star_rating"
    )
    return joins.salted_join(detail_df, hospitals_df, on=["facility_id"], how="inner")


def group_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hospitals with a null readmission ratio in any diagnosis group."""
    by_hospital = Inputs(spark, data_dir).readmissions.groupBy("facility_id")
    return by_hospital.agg(aggregates.group_any(isnull(RATIO)).alias("has_gap"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the spending data, keeping the first row for each hospital."""
    return first_spending(Inputs(spark, data_dir).spending)


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total cases and the count, mean, min and max of rates for each outcome measure."""
    return (
        Inputs(spark, data_dir)
        .outcomes.groupBy("measure_id")
        .agg(
            count(SCORE_COLUMN).alias("rates"),
            F.sum("cases").alias("cases"),
            aggregates.exact_mean(SCORE_COLUMN).alias("avg_rate"),
            F.min(SCORE_COLUMN).alias("min_rate"),
            F.max(SCORE_COLUMN).alias("max_rate"),
        )
    )


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median rate of each outcome measure."""
    outcomes_df = Inputs(spark, data_dir).outcomes
    return distribution.group_percentiles(
        outcomes_df, ["measure_id"], SCORE_COLUMN, {"median_rate": 0.5}
    )


def group_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of each care measure's scores."""
    care_df = Inputs(spark, data_dir).timely_care
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return distribution.group_percentiles(
        care_df, ["measure_id"], SCORE_COLUMN, quartiles
    )


def group_true_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the penalised share by hospital type, among hospitals that report readmissions."""
    inputs = Inputs(spark, data_dir)
    by_type = build_master(inputs.hospitals, inputs.readmissions).groupBy(
        "hospital_type"
    )
    return by_type.agg(
        aggregates.true_fraction("is_penalized").alias("penalized_share")
    )


def group_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the for-profit share among all hospitals of each type."""
    for_profit_share = aggregates.category_fraction("ownership_category", "For-Profit")
    by_type = Inputs(spark, data_dir).hospitals.groupBy("hospital_type")
    return by_type.agg(for_profit_share.alias("for_profit_share"))


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and suppressed rows for each care measure."""
    suppressed_count = count_if(col("score") == lookups.SUPPRESSED).alias(
        "suppressed_rows"
    )
    by_measure = Inputs(spark, data_dir).timely_care.groupBy("measure_id")
    return by_measure.agg(count("*").alias("row_count"), suppressed_count)


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of hospitals reporting each care measure."""
    by_measure = Inputs(spark, data_dir).timely_care.groupBy("measure_id")
    return by_measure.agg(F.count_distinct("facility_id").alias("hospitals"))


def having_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospitals with at least four readmission ratios, all below 1 (better than expected)."""
    reported_df = rows.filter_not_null(
        Inputs(spark, data_dir).readmissions, "facility_id", RATIO
    )
    return rows.having_all(reported_df, ["facility_id"], col(RATIO) < 1, 4)


def share_of_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of hospitals of each type within each state."""
    hospitals_df = Inputs(spark, data_dir).hospitals
    type_counts_df = distribution.share_of_partition(
        hospitals_df, ["state"], ["hospital_type"]
    )
    return type_counts_df.withColumn(
        "pct_of_state", percent("row_count", "partition_count")
    )


def global_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hospital a national size quartile by discharges, where 1 is the largest."""
    return rows.global_ntile(
        _get_discharge_totals(spark, data_dir),
        4,
        DISCHARGES_DESC_ORDER,
        "size_quartile",
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all hospitals that report readmissions by total discharges, descending."""
    return rows.sort_rows(
        _get_discharge_totals(spark, data_dir), *DISCHARGES_DESC_ORDER
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 hospitals with the most discharges."""
    return rows.top_k(
        _get_discharge_totals(spark, data_dir), 25, *DISCHARGES_DESC_ORDER
    )


def _get_discharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    rollup_df = rollup_readmissions(Inputs(spark, data_dir).readmissions)
    return rollup_df.select("facility_id", "total_discharges")
