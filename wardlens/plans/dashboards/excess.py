"""Excess readmission counts and their statistical significance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, when

from wardlens.functions.aggregates import sum_or_zero
from wardlens.functions.labels import first_matching_label
from wardlens.functions.numeric import clamp
from wardlens.operators.distribution import group_percentiles
from wardlens.operators.rows import filter_not_null
from wardlens.plans.quality.suites import RATE_BOUNDS
from wardlens.runtime.workspace import materialize

# Z-score control limits, corresponding to 2.5% and 0.1% in each tail of a normal distribution.
ALERT_LIMIT = 1.96
ALARM_LIMIT = 3.09

# Z-scores are winsorized at these percentiles before estimating overdispersion.
TRIM_PERCENTILES = {"low": 0.1, "high": 0.9}


def compute_readmission_burden(
    readmissions: DataFrame, hospital_directory: DataFrame
) -> DataFrame:
    """Compute excess readmissions (predicted minus expected) per state and condition.

    ``avoidable_readmissions`` sums only hospitals with a positive excess, giving the reduction if
    they met their expected rate. Rows with a suppressed or out-of-range rate are skipped.
    """
    discharges = col("number_of_discharges")
    predicted = col("predicted_readmission_rate")
    expected = col("expected_readmission_rate")
    hospitals = (
        filter_not_null(readmissions, "facility_id", "measure_name")
        .filter(
            (discharges > 0)
            & predicted.between(*RATE_BOUNDS)
            & expected.between(*RATE_BOUNDS)
        )
        .groupBy("facility_id", "measure_name")
        .agg(
            F.sum(discharges).alias("discharges"),
            F.sum(discharges * (predicted - expected) / 100).alias("excess"),
        )
    )
    avoidable = sum_or_zero(when(col("excess") > 0, col("excess")))
    return (
        hospitals.join(hospital_directory.select("facility_id", "state"), "facility_id")
        .groupBy("state", "measure_name")
        .agg(
            count("*").alias("hospitals"),
            F.sum("discharges").alias("discharges"),
            F.sum("excess").alias("net_excess_readmissions"),
            avoidable.alias("avoidable_readmissions"),
            (1000 * avoidable / F.sum("discharges")).alias("avoidable_per_1000"),
        )
    )


def compute_readmission_funnel(readmissions: DataFrame) -> DataFrame:
    """Compute each hospital's observed and expected readmissions and its funnel plot band.

    Flagging any ratio above 1 penalizes small hospitals for random variation. ``z_score`` adjusts
    for hospital size and for overdispersion relative to Poisson variance, following Spiegelhalter,
    "Handling over-dispersion of performance indicators" (2005).
    """
    observed = col("number_of_readmissions")
    discharges = col("number_of_discharges")
    expected_rate = col("expected_readmission_rate")
    has_valid_counts = (discharges > 0) & observed.between(0, discharges)
    hospitals = materialize(
        filter_not_null(readmissions, "facility_id")
        .filter(
            has_valid_counts & (expected_rate > 0) & expected_rate.between(*RATE_BOUNDS)
        )
        .groupBy("facility_id")
        .agg(
            F.sum(observed).alias("observed"),
            F.sum(discharges * expected_rate / 100).alias("expected"),
        )
        .withColumn("z_score", 2 * (sqrt("observed") - sqrt("expected")))
    )
    z_score = col("z_score")
    bands = [
        (z_score > ALARM_LIMIT, "far above"),
        (z_score > ALERT_LIMIT, "above"),
        (z_score < -ALARM_LIMIT, "far below"),
        (z_score < -ALERT_LIMIT, "below"),
    ]
    adjusted = hospitals.withColumn(
        "z_score", z_score / _estimate_overdispersion(hospitals)
    )
    return adjusted.withColumn(
        "band", first_matching_label(bands, default="as expected")
    )


def _estimate_overdispersion(hospitals: DataFrame) -> float:
    """Return the root mean square of the winsorized z-scores, floored at 1 (no overdispersion)."""
    bounds = group_percentiles(hospitals, [], "z_score", TRIM_PERCENTILES).first()
    if bounds.low is None:
        return 1.0
    winsorized = clamp("z_score", bounds.low, bounds.high)
    return max(hospitals.agg(sqrt(avg(winsorized * winsorized))).first()[0], 1.0)
