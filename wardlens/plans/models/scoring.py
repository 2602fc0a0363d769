"""Apply fitted models and report their evaluation metrics."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_prepend, lit, zip_with

from wardlens.runtime import files

log = logging.getLogger(__name__)

# Round fitted values so that results do not depend on task completion order.
ROUNDING_PRECISION = 6


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    quality: dict[str, float | None]

    def report(self, output_dir: str) -> None:
        """Log the quality, and overwrite ``quality.json`` in a folder with it."""
        path = files.child_path(output_dir, "quality.json")
        files.write_text(
            self.predictions.sparkSession, path, json.dumps(self.quality) + "\n"
        )
        log.info("Saved %s: %s", path, self.quality)


def linear_score(weights: Column, features_col: str) -> Column:
    """Apply a fitted linear model as an expression. ``weights`` starts with the intercept."""
    terms = zip_with(
        weights, array_prepend(features_col, 1.0), lambda weight, x: weight * x
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
