"""Detect multivariate anomalies: hospitals whose metrics are in range but jointly implausible.

Measures are correlated: a hospital with low mortality tends to have few readmissions and a high
rating. A latent factor model captures this, and hospitals are scored by their Mahalanobis distance
under it. Univariate outliers are covered by the outlier report. Here they still count as extreme,
but are capped so that they add no more to the distance than an ordinary value can.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from wardlens.operators.checks import RangeCheck
from wardlens.operators.rows import filter_not_null, global_row_number
from wardlens.plans.models.factors import fit_and_predict_scores
from wardlens.plans.models.features import SCORE_LIMIT, standardize_scores
from wardlens.plans.models.scoring import ROUNDING_PRECISION
from wardlens.plans.quality.suites import SUITES
from wardlens.plans.transform.publish import DETAIL_TABLE, MASTER_TABLE
from wardlens.runtime.workspace import materialize


def rank_anomalous_hospitals(
    listed_master: DataFrame, readmissions: DataFrame, measure_values: DataFrame
) -> DataFrame:
    """Rank hospitals that report a measure and pass the range checks, most anomalous first.

    ``anomaly_score`` approximates a z-score regardless of the number of measures. The output also
    includes the most anomalous measure, with its reported standardised score and the score
    predicted from the other measures.
    """
    valid_hospitals = materialize(
        listed_master.join(
            _get_out_of_range_ids(readmissions, DETAIL_TABLE),
            "facility_id",
            "left_anti",
        )
        .filter(~coalesce(_is_out_of_range(MASTER_TABLE), lit(False)))
        .select("facility_id", "hospital_name", "state", "star_rating")
    )
    ratings = filter_not_null(valid_hospitals, "star_rating").select(
        "facility_id", lit("directory/rating"), "star_rating"
    )
    predictions = fit_and_predict_scores(
        standardize_scores(measure_values.union(ratings))
    )
    is_clipped = F.abs("score") >= SCORE_LIMIT
    distance_term = least("misfit", when(is_clipped, SCORE_LIMIT**2))
    squared_residual = F.round("surprise", ROUNDING_PRECISION)
    profiles = predictions.groupBy("facility_id").agg(
        count("*").alias("measures_reported"),
        greatest(F.sum(distance_term), lit(0.0)).alias("squared_distance"),
        F.max(struct(squared_residual, "measure", "score", "expected")).alias("oddest"),
    )

    # Wilson-Hilferty: the cube root of chi-squared over its degrees of freedom is roughly normal.
    variance = 2 / (9 * col("measures_reported"))
    cube_root = cbrt(col("squared_distance") / col("measures_reported"))
    scored = valid_hospitals.join(profiles, "facility_id").select(
        "facility_id",
        "hospital_name",
        "state",
        "measures_reported",
        F.round((cube_root - 1 + variance) / sqrt(variance), ROUNDING_PRECISION).alias(
            "anomaly_score"
        ),
        col("oddest.measure").alias("oddest_measure"),
        F.round("oddest.score", ROUNDING_PRECISION).alias("reported_score"),
        F.round("oddest.expected", ROUNDING_PRECISION).alias("expected_score"),
    )
    return global_row_number(
        materialize(scored), ["-anomaly_score", "facility_id"], "anomaly_rank"
    )


def _is_out_of_range(table_name: str) -> Column:
    range_checks = [
        check for check in SUITES[table_name] if isinstance(check, RangeCheck)
    ]
    return greatest(
        *[~col(check.column).between(check.low, check.high) for check in range_checks]
    )


def _get_out_of_range_ids(df: DataFrame, table_name: str) -> DataFrame:
    return df.filter(_is_out_of_range(table_name)).select("facility_id").distinct()
