"""Multiple linear regression of spending on star rating, readmissions and ownership."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, covar_pop

from wardlens.functions.aggregates import indicator, varies
from wardlens.plans.models.features import has_valid_metrics
from wardlens.runtime.small import create_small_dataframe
from wardlens.schemas import BIGINT, NUMBER, TEXT, columns

FIT_SCHEMA = columns(
    term=TEXT, coefficient=NUMBER, training_rows=BIGINT, r_squared=NUMBER
)

# Predictors whose correlation matrix has an eigenvalue below this are treated as collinear.
_SINGULARITY_TOLERANCE = 1e-12


def fit_spending(listed_master_df: DataFrame) -> DataFrame:
    """Return the least-squares coefficient of each term, or nulls if the fit is degenerate.

    The exact solution is derived from means and covariances computed in a single aggregation.
    """
    predictors = {
        "star_rating": col("star_rating"),
        "avg_excess_readmission_ratio": col("avg_excess_readmission_ratio"),
        "for_profit": indicator("ownership_category", "For-Profit"),
        "government": indicator("ownership_category", "Government"),
    }
    variables = [*predictors.values(), col("mspb_score")]
    pairs = combinations_with_replacement(variables, 2)
    moments = (
        listed_master_df.filter(has_valid_metrics())
        .agg(
            count("*").alias("rows"),
            array(*map(varies, variables)).alias("varying"),
            array(*map(avg, variables)).alias("means"),
            array(*[covar_pop(*pair) for pair in pairs]).alias("covariances"),
        )
        .first()
    )
    term_names = ["intercept", *predictors]
    coefficients, r_squared = _solve_least_squares(moments) or (
        [None] * len(term_names),
        None,
    )
    rows = [
        (name, value, moments.rows, r_squared)
        for name, value in zip(term_names, coefficients)
    ]
    return create_small_dataframe(listed_master_df.sparkSession, rows, FIT_SCHEMA)


def _solve_least_squares(moments: Row) -> tuple[list[float], float] | None:
    """Return the coefficients (intercept first) and R-squared. The last variable is the target."""
    if not all(moments.varying):
        return None
    means = np.array(moments.means)
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = moments.covariances
    covariance += np.triu(covariance, 1).T
    stddevs = np.sqrt(covariance.diagonal())
    correlation = covariance / np.outer(stddevs, stddevs)

    predictor_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(predictor_corr)[0] < _SINGULARITY_TOLERANCE:
        return None
    standardized_slopes = np.linalg.solve(predictor_corr, target_corr)
    slopes = standardized_slopes * stddevs[-1] / stddevs[:-1]
    intercept = means[-1] - slopes @ means[:-1]
    return [float(intercept), *slopes.tolist()], float(
        standardized_slopes @ target_corr
    )
