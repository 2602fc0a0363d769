"""Default data quality thresholds and check suites. Pass custom rules to a job to override them."""

from collections.abc import Mapping

from wardlens import schemas
from wardlens.errors import ConfigurationError
from wardlens.operators.checks import (
    RangeCheck,
    ForeignKeyCheck,
    MinRowCountCheck,
    NullRateCheck,
    Rule,
    UniqueKeyCheck,
)
from wardlens.plans.transform.publish import (
    DETAIL_TABLE,
    MASTER_TABLE,
    STATE_SUMMARY_TABLE,
)

# Thresholds for null values and duplicate-key rows (fractions), and for orphan IDs (percent).
MAX_NULL_FRACTION = 0.30
MAX_DUPLICATE_FRACTION = 0.01
ORPHAN_LIMIT_PCT = 5

# Plausible ranges for a diagnosis group's excess readmission ratio and its rates (percent).
RATIO_BOUNDS = (0.3, 3.0)
RATE_BOUNDS = (0, 50)

# Minimum row count expected for each raw dataset in a complete national extract.
MIN_RAW_ROWS = {
    schemas.DIRECTORY: 4_000,
    schemas.READMISSIONS: 10_000,
    schemas.TIMELY_CARE: 50_000,
    schemas.SPENDING: 3_000,
    schemas.OUTCOMES: 10_000,
}

# Checks for each published table, in report order.
SUITES = {
    MASTER_TABLE: (
        MinRowCountCheck(4_000),
        NullRateCheck(MAX_NULL_FRACTION),
        UniqueKeyCheck(("facility_id",)),
        RangeCheck("star_rating", 1, 5),
        RangeCheck("avg_excess_readmission_ratio", 0.5, 2.0),
        RangeCheck("mspb_score", 0.5, 2.0),
        RangeCheck("readmission_rate", 0, 1),
    ),
    DETAIL_TABLE: (
        MinRowCountCheck(10_000),
        NullRateCheck(MAX_NULL_FRACTION),
        RangeCheck("excess_readmission_ratio", *RATIO_BOUNDS),
        RangeCheck("predicted_readmission_rate", *RATE_BOUNDS),
        RangeCheck("expected_readmission_rate", *RATE_BOUNDS),
        ForeignKeyCheck("facility_id", MASTER_TABLE, "facility_id", ORPHAN_LIMIT_PCT),
    ),
    STATE_SUMMARY_TABLE: (
        MinRowCountCheck(50),
        NullRateCheck(MAX_NULL_FRACTION),
        UniqueKeyCheck(("state",)),
        RangeCheck("avg_star_rating", 1, 5),
        RangeCheck("pct_penalized", 0, 1),
        RangeCheck("avg_mspb_score", 0.5, 2.0),
    ),
}


def build_suites_with_min_rows(min_rows: Mapping[str, int]) -> dict[str, list[Rule]]:
    """Return the default suites with minimum row counts overridden, e.g. for a regional extract."""
    unknown_tables = sorted(set(min_rows) - set(SUITES))
    if unknown_tables:
        raise ConfigurationError(f"Not validated tables: {', '.join(unknown_tables)}")

    def apply_override(name: str, rule: Rule) -> Rule:
        return (
            MinRowCountCheck(min_rows[name])
            if isinstance(rule, MinRowCountCheck) and name in min_rows
            else rule
        )

    return {
        name: [apply_override(name, rule) for rule in rules]
        for name, rules in SUITES.items()
    }
