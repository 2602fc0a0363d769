"""Forecast hospital readmission penalties from prior fiscal years."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lag,
    lit,
    log,
    row_number,
)

from wardlens.functions.aggregates import exact_mean, true_fraction
from wardlens.functions.numeric import clamp
from wardlens.plans.history.records import aggregate_by_hospital_year
from wardlens.plans.models.scoring import (
    ROUNDING_PRECISION,
    EvaluationResult,
    linear_score,
)
from wardlens.runtime.workspace import materialize

# Real ratios stay within these bounds. Values outside them are filing errors and are clipped.
TYPICAL_RATIO_RANGE = (0.8, 1.2)

# L2 regularisation is weighted as this many hospital-years, so its effect shrinks with more data.
PRIOR_ROWS = 5


def forecast_penalties(results: DataFrame) -> EvaluationResult:
    """Predict the penalty probability in the latest year for each hospital with a prior year.

    Features use only prior years, which avoids target leakage. A logistic regression is trained on
    the earlier years, and the latest year's labels are held out for evaluation.
    """
    hospital_years = materialize(_with_history_features(results))
    latest_year = hospital_years.agg(F.max("fiscal_year")).first()[0]
    features_df = hospital_years.filter("has_history").withColumn(
        "features", array_to_vector(col("history"))
    )
    scored = _fit_and_predict(
        features_df.filter(col("fiscal_year") < latest_year),
        features_df.filter(col("fiscal_year") == latest_year),
    )
    forecasts = scored.select(
        "facility_id",
        "fiscal_year",
        "is_penalized",
        F.round("chance", ROUNDING_PRECISION).alias("penalty_probability"),
    )
    return EvaluationResult(
        forecasts, {"fiscal_year": latest_year, **_evaluate_forecasts(forecasts)}
    )


def _with_history_features(results: DataFrame) -> DataFrame:
    ratio = clamp("excess_readmission_ratio", *TYPICAL_RATIO_RANGE)
    agg_exprs = {
        "worst": F.max(ratio),
        "mean": exact_mean(ratio),
        "breadth": log(count("*")),
    }
    hospital_years = aggregate_by_hospital_year(
        results.filter(ratio.isNotNull()),
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    year_window = Window.partitionBy("facility_id").orderBy("fiscal_year")
    prior_years_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    lag_features = [lag(name).over(year_window) for name in agg_exprs]
    historical_means = [avg(name).over(prior_years_window) for name in agg_exprs]
    return hospital_years.withColumns(
        {
            "label": col("is_penalized").cast("double"),
            "has_history": row_number().over(year_window) > 1,
            "history": array(*lag_features, *historical_means),
        }
    ).drop(*agg_exprs)


def _fit_and_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    row_count, penalized_count = train_df.agg(
        count("*"), count_if("is_penalized")
    ).first()
    if penalized_count in (0, row_count):
        # Fitting requires both classes, so fall back to the Laplace-smoothed base rate.
        return test_df.withColumn(
            "chance", lit((penalized_count + 1) / (row_count + 2))
        )
    model = LogisticRegression(regParam=PRIOR_ROWS / row_count, maxIter=30).fit(
        train_df
    )
    log_odds = linear_score(
        lit([model.intercept, *map(float, model.coefficients)]), "history"
    )
    return test_df.withColumn("chance", 1 / (1 + exp(-log_odds)))


def _evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    with_labels = forecasts.withColumn("label", col("is_penalized").cast("double"))
    metrics = with_labels.agg(
        count("*").alias("hospitals"),
        true_fraction("is_penalized").alias("penalized_share"),
        avg("penalty_probability").alias("mean_probability"),
        avg((col("penalty_probability") - col("label")) ** 2).alias("brier_score"),
    ).first()
    auc = None
    if metrics.hospitals and 0 < metrics.penalized_share < 1:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="penalty_probability"
        )
        auc = evaluator.evaluate(with_labels)
    return {**metrics.asDict(), "area_under_roc": auc}
