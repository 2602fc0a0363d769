"""Quality gate that validates the published tables before dashboards load them."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from wardlens.errors import QualityGateError
from wardlens.operators.checks import FAIL, PASS, Rule, run_checks, with_statuses
from wardlens.operators.columns import union_all
from wardlens.plans.quality.report import report_path, write_report
from wardlens.plans.quality.suites import SUITES
from wardlens.plans.transform.publish import ProcessedZone
from wardlens.runtime.session import run_concurrently
from wardlens.runtime.small import create_small_dataframe
from wardlens.schemas import BIGINT, NUMBER, TEXT, columns

log = logging.getLogger(__name__)

CHECK_RESULT_SCHEMA = columns(
    dataset=TEXT,
    check_no=BIGINT,
    check_name=TEXT,
    status=TEXT,
    observed=NUMBER,
    detail=TEXT,
)

# (check name, status, observed value, detail message)
CheckResult = tuple[str, str, float | None, str]


@dataclass(frozen=True)
class QualityGateResult:
    """The gate's overall status (``PASS`` or ``FAIL``) and one result row per check."""

    status: str
    checks: DataFrame

    def raise_on_failure(self) -> None:
        """Raise ``QualityGateError`` listing the failed checks, if any. Warnings do not raise."""
        if self.status == FAIL:
            failed_checks = self.checks.filter(self.checks.status == FAIL).collect()
            raise QualityGateError(
                "; ".join(f"{row.dataset}: {row.detail}" for row in failed_checks)
            )


def run_quality_gate(
    spark: SparkSession,
    processed_dir: str,
    suites: Mapping[str, Sequence[Rule]] = SUITES,
) -> QualityGateResult:
    """Run each table's check suite and write the report, whether the checks pass or fail.

    If a table is missing, the gate fails fast and leaves any existing report unchanged.
    """
    zone = ProcessedZone(spark, processed_dir)
    table_exists = {name: zone.has(name) for name in suites}
    file_checks = [
        (name, 1, *build_existence_result(f"{name}.csv", exists))
        for name, exists in table_exists.items()
    ]
    all_tables_exist = all(table_exists.values())
    suite_dfs = _plan_suites(zone, suites) if all_tables_exist else []

    results_df = with_statuses(
        union_all(
            [
                create_small_dataframe(spark, file_checks, CHECK_RESULT_SCHEMA),
                *suite_dfs,
            ]
        )
    )
    table_order = list(suites)
    checks = sorted(
        results_df.collect(),
        key=lambda row: (table_order.index(row.dataset), row.check_no),
    )
    for check in checks:
        log.info("%s %s: %s", check.status, check.dataset, check.detail)
    status = checks[0].overall_status if checks else PASS
    log.info("Overall status: %s", status)
    if all_tables_exist:
        write_report(spark, report_path(processed_dir), checks, status)
    return QualityGateResult(
        status, create_small_dataframe(spark, checks, results_df.schema)
    )


def build_existence_result(file_name: str, exists: bool) -> CheckResult:
    """Build the ``file_exists`` check result for a required file."""
    if exists:
        return "file_exists", PASS, None, f"File found: {file_name}"
    return "file_exists", FAIL, None, f"File MISSING: {file_name}"


def _plan_suites(
    zone: ProcessedZone, suites: Mapping[str, Sequence[Rule]]
) -> list[DataFrame]:
    """Build each suite's results, numbered from 2 to follow the table's existence check."""
    tables = dict(zip(suites, run_concurrently(zone.spark, zone.read, suites)))

    def plan_suite(name: str) -> DataFrame:
        results_df = run_checks(tables[name], suites[name], tables)
        check_no = (monotonically_increasing_id() + 2).alias("check_no")
        return results_df.select(
            lit(name).alias("dataset"), check_no, *CHECK_RESULT_SCHEMA.names[2:]
        )

    return run_concurrently(
        zone.spark, plan_suite, [name for name, rules in suites.items() if rules]
    )
