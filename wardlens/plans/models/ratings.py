"""Estimate star ratings from reported measures and evaluate them with cross-validation."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    pmod,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from wardlens.functions.aggregates import indicator, pearson_correlation
from wardlens.functions.numeric import clamp
from wardlens.lookups import CATEGORY_OWNERS
from wardlens.operators.joins import join_group_aggregates, salted_join
from wardlens.operators.rows import filter_not_null
from wardlens.plans.models.scoring import (
    ROUNDING_PRECISION,
    EvaluationResult,
    linear_score,
)
from wardlens.runtime.session import run_concurrently
from wardlens.runtime.workspace import materialize

LOWEST, HIGHEST = 1, 5
MIN_RATED_HOSPITALS = 10

# Ridge penalty as an equivalent number of hospitals, so regularization weakens as the data grows.
PRIOR_HOSPITALS = 10

# Correlations within this many standard errors of zero are ignored and the rest are shrunk.
# Otherwise, spurious correlations from many uninformative measures would outweigh a predictive one.
SIGNIFICANCE_STD_ERRORS = 2


def estimate_ratings(
    listed_df: DataFrame, scores_df: DataFrame, num_folds: int = 5
) -> EvaluationResult:
    """Estimate each hospital's rating from its ownership and standardized measure scores.

    A hospital's scores are pooled into one feature, weighted by each measure's correlation with
    the ratings, so any number of measures is supported. Ridge regression then predicts the rating.

    Hospitals are assigned to folds by ID hash, and both steps are fitted on the other folds only.
    All predictions are out-of-fold, so the error on rated hospitals is free of target leakage.
    """
    valid_rating = when(col("star_rating").between(LOWEST, HIGHEST), col("star_rating"))
    fold = pmod(xxhash64("facility_id"), lit(num_folds)).cast("int")
    hospitals_df = materialize(
        listed_df.select(
            "facility_id",
            "ownership_category",
            valid_rating.alias("star_rating"),
            fold.alias("fold"),
        )
    )
    ownership_flags = [
        indicator("ownership_category", name).cast("double") for name in CATEGORY_OWNERS
    ]
    fold_features = [
        array(coalesce(get("pooled", i), lit(0.0)), *ownership_flags)
        for i in range(num_folds)
    ]
    features_df = materialize(
        hospitals_df.join(
            _compute_pooled_scores(scores_df, hospitals_df, num_folds),
            "facility_id",
            "left",
        ).select(
            "facility_id",
            "star_rating",
            "fold",
            array(*fold_features).alias("inputs_by_fold"),
        )
    )
    estimate = _predict_out_of_fold(
        filter_not_null(features_df, "star_rating"), num_folds, 1 + len(ownership_flags)
    )
    estimates_df = features_df.withColumn(
        "inputs", get("inputs_by_fold", "fold")
    ).select("facility_id", "star_rating", estimate.alias("estimated_rating"))
    return EvaluationResult(estimates_df, _evaluate_estimates(estimates_df))


def _compute_pooled_scores(
    scores_df: DataFrame, hospitals_df: DataFrame, num_folds: int
) -> DataFrame:
    """Compute each hospital's expected standardized rating for every held-out fold.

    Each measure is modeled as a noisy observation of the rating.
    """

    def correlation_excluding_fold(fold: int) -> Column:
        is_training = col("fold") != fold
        training_cols = [
            when(is_training, col(name)) for name in ("score", "star_rating")
        ]
        corr = pearson_correlation(*training_cols)
        sample_size = count_if(is_training)
        shrinkage_factor = 1 - try_divide(
            lit(SIGNIFICANCE_STD_ERRORS**2), sample_size * corr * corr
        )
        shrunk_corr = corr * greatest(shrinkage_factor, lit(0.0))
        return F.round(coalesce(shrunk_corr, lit(0.0)), ROUNDING_PRECISION)

    def pool_excluding_fold(fold: int) -> Column:
        correlation = col("correlations")[fold]
        weight = correlation / greatest(1 - correlation * correlation, lit(1e-6))
        pooled_score = F.sum(weight * col("score")) / (1 + F.sum(weight * correlation))
        return F.round(pooled_score, ROUNDING_PRECISION)

    rated_df = filter_not_null(hospitals_df, "star_rating")
    correlations_df = (
        salted_join(scores_df, rated_df, on=["facility_id"], how="inner")
        .groupBy("measure")
        .agg(
            array(*map(correlation_excluding_fold, range(num_folds))).alias(
                "correlations"
            )
        )
    )
    by_hospital = join_group_aggregates(
        scores_df, correlations_df, ["measure"], how="inner"
    ).groupBy("facility_id")
    return by_hospital.agg(
        array(*map(pool_excluding_fold, range(num_folds))).alias("pooled")
    )


def _predict_out_of_fold(
    rated_df: DataFrame, num_folds: int, num_features: int
) -> Column:
    """Return the out-of-fold prediction column, or null if too few hospitals are rated to train."""
    fold_sizes = dict(rated_df.groupBy("fold").count().collect())
    total_rows = sum(fold_sizes.values())
    if total_rows < MIN_RATED_HOSPITALS:
        return lit(None).cast("double")

    def fit_excluding_fold(fold: int) -> list[float]:
        training_rows = total_rows - fold_sizes.get(fold, 0)
        if not training_rows:
            return [(LOWEST + HIGHEST) / 2, *[0.0] * num_features]
        training_df = rated_df.filter(col("fold") != fold)
        ridge = LinearRegression(
            labelCol="star_rating",
            solver="normal",
            regParam=PRIOR_HOSPITALS / training_rows,
        )
        features = array_to_vector(col("inputs_by_fold")[fold])
        model = ridge.fit(training_df.withColumn("features", features))
        return [model.intercept, *model.coefficients.toArray().tolist()]

    weights_by_fold = lit(
        run_concurrently(rated_df.sparkSession, fit_excluding_fold, range(num_folds))
    )
    prediction = linear_score(weights_by_fold[col("fold")], "inputs")
    return clamp(F.round(prediction, ROUNDING_PRECISION), LOWEST, HIGHEST)


def _evaluate_estimates(estimates_df: DataFrame) -> dict[str, float | None]:
    error = col("estimated_rating") - col("star_rating")
    metrics_df = estimates_df.agg(
        count("star_rating").alias("rated_hospitals"),
        sqrt(avg(error * error)).alias("held_out_rmse"),
        stddev_pop("star_rating").alias("rating_stddev"),
    )
    return metrics_df.first().asDict()
