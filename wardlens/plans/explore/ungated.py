"""Apply the quality gate's check types to the care and outcome datasets it does not cover."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.checks import (
    RangeCheck,
    ForeignKeyCheck,
    MinRowCountCheck,
    NullRateCheck,
    Rule,
    UniqueKeyCheck,
    run_checks,
    with_statuses,
)
from wardlens.operators.columns import union_with_label
from wardlens.plans.inputs import Inputs
from wardlens.plans.quality.suites import (
    MAX_NULL_FRACTION,
    MIN_RAW_ROWS,
    ORPHAN_LIMIT_PCT,
)
from wardlens.runtime.workspace import materialize
from wardlens.schemas import DIRECTORY, OUTCOMES, TIMELY_CARE

# Care scores are percentages or wait times in minutes (up to a day); outcome scores are percentages.
MAX_VALID_SCORE = {TIMELY_CARE: 1440, OUTCOMES: 100}

SUITES = {
    dataset: (
        MinRowCountCheck(MIN_RAW_ROWS[dataset]),
        NullRateCheck(MAX_NULL_FRACTION),
        UniqueKeyCheck(("facility_id", "measure_id")),
        RangeCheck("score_numeric", 0, max_score),
        ForeignKeyCheck("facility_id", DIRECTORY, "facility_id", ORPHAN_LIMIT_PCT),
    )
    for dataset, max_score in MAX_VALID_SCORE.items()
}


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dataset meets its minimum row count."""
    return _run_suites(MinRowCountCheck, Inputs(spark, data_dir))


def check_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns in each dataset that exceed the null rate threshold."""
    return _run_suites(NullRateCheck, Inputs(spark, data_dir))


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dataset with a duplicate ``(facility_id, measure_id)`` key."""
    return _run_suites(UniqueKeyCheck, Inputs(spark, data_dir))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-of-range scores in each dataset."""
    return _run_suites(RangeCheck, Inputs(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of each dataset's hospitals missing from the hospital directory."""
    return _run_suites(ForeignKeyCheck, Inputs(spark, data_dir))


def quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks and add the per-dataset and overall statuses."""
    return with_statuses(materialize(_run_suites(Rule, Inputs(spark, data_dir))))


def _run_suites(kind: type[Rule], data: Inputs) -> DataFrame:
    tables = {
        TIMELY_CARE: data.timely_care,
        OUTCOMES: data.outcomes,
        DIRECTORY: data.hospitals,
    }
    results = {
        name: run_checks(
            tables[name], [rule for rule in suite if isinstance(rule, kind)], tables
        )
        for name, suite in SUITES.items()
    }
    return union_with_label(results).drop("detail")
