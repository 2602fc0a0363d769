"""Cross-dataset scorecards with one row per directory hospital. Inputs are aggregated before joining."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from wardlens.functions.numeric import percent
from wardlens.operators.distribution import attach_ranks
from wardlens.operators.rows import filter_not_null
from wardlens.plans.scorecards.care import (
    build_key_measure_aggregates,
    key_measure_scorecard,
)
from wardlens.plans.scorecards.safety import safety_scorecard
from wardlens.runtime.workspace import materialize

# Direction of each composite score component: 1 if higher is better, -1 if lower is better.
COMPONENT_DIRECTIONS = {
    "star_rating": 1,
    "avg_excess_readmission_ratio": -1,
    "ed_wait_minutes": -1,
    "left_unseen_pct": -1,
    "head_ct_pct": 1,
    "staff_vaccination_pct": 1,
    "sepsis_bundle_pct": 1,
}


def quality_composite(deduplicated_master: DataFrame, care: DataFrame) -> DataFrame:
    """Score each hospital from 0 to 100 as the mean national percent rank of its non-null components.

    Using ranks makes the score independent of units and robust to outliers.
    """
    metrics = deduplicated_master.join(
        key_measure_scorecard(care), "facility_id", "left"
    )
    signed_components = [
        (col(name) * sign).alias(name) for name, sign in COMPONENT_DIRECTIONS.items()
    ]
    rank_columns = {name: f"{name}_standing" for name in COMPONENT_DIRECTIONS}
    ranked = attach_ranks(
        materialize(metrics.select("facility_id", *signed_components)), [], rank_columns
    )
    component_count = sum(
        isnotnull(name).cast("long") for name in rank_columns.values()
    )
    rank_sum = sum(coalesce(name, lit(0.0)) for name in rank_columns.values())
    return ranked.select(
        "facility_id",
        component_count.alias("components"),
        percent(rank_sum, component_count).alias("composite_score"),
    )


def build_hospital_scorecard(
    deduplicated_master: DataFrame, care: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Join rating, readmission, spending, key care and safety metrics into one row per hospital."""
    care_metrics = (
        filter_not_null(care, "facility_id")
        .groupBy("facility_id")
        .agg(count("*").alias("care_rows"), *build_key_measure_aggregates())
    )
    # Each column is non-null if and only if the hospital has a row in the corresponding measure dataset.
    presence_columns = [
        "diagnosis_groups_reported",
        "above_national_median",
        "care_rows",
        "measures_worse",
    ]
    return (
        deduplicated_master.join(care_metrics, "facility_id", "left")
        .join(safety_scorecard(outcomes), "facility_id", "left")
        .select(
            "facility_id",
            "hospital_name",
            "state",
            "star_rating",
            "quality_tier",
            "avg_excess_readmission_ratio",
            "is_penalized",
            "mspb_score",
            "ed_wait_minutes",
            "sepsis_bundle_pct",
            "ed_volume",
            "mortality_rate",
            "harm_rate",
            "measures_worse",
            sum(isnotnull(name).cast("long") for name in presence_columns).alias(
                "datasets_reporting"
            ),
        )
    )
