"""Declarative data-quality rules.

Rules compile to aggregate expressions. All rules that aggregate the table's rows directly share one
scan and need no shuffle; each key constraint adds one aggregation of the key columns.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    inline,
    isnan,
    isnull,
    lit,
    nanvl,
    posexplode,
    size,
    struct,
    when,
    zip_with,
)

from wardlens.functions.aggregates import sum_or_zero, true_fraction
from wardlens.functions.labels import first_matching_label
from wardlens.functions.numeric import percent
from wardlens.operators.columns import union_all
from wardlens.operators.rows import filter_not_null

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

Parents = Mapping[str, DataFrame]


def build_check_result(
    name: Column | str,
    status: Column | str,
    detail: Column | str,
    observed: Column | None = None,
    min_max: tuple[Column | None, Column | None] = (None, None),
) -> Column:
    """Build a struct column holding one check result."""
    return struct(
        lit(name).alias("check_name"),
        lit(status).alias("status"),
        lit(observed).cast("double").alias("observed"),
        lit(min_max[0]).cast("double").alias("actual_min"),
        lit(min_max[1]).cast("double").alias("actual_max"),
        lit(detail).alias("detail"),
    )


def warn_if(condition: Column) -> Column:
    """Return ``WARN`` where the condition is true, otherwise ``PASS``."""
    return first_matching_label([(condition, WARN)], default=PASS)


class Rule(ABC):
    """Base class for data-quality checks. A missing column produces a warning, not an exception."""

    def measured_on(self, df: DataFrame, parents: Parents) -> DataFrame:
        """Return the DataFrame that :meth:`findings` is aggregated over."""
        return df

    @abstractmethod
    def findings(self, df: DataFrame, parents: Parents) -> Column:
        """Return an aggregate expression for an array of :func:`build_check_result` structs."""


@dataclass(frozen=True)
class MinRowCountCheck(Rule):
    """Fails when the table has fewer rows than ``minimum``."""

    minimum: int

    def findings(self, df: DataFrame, parents: Parents) -> Column:
        row_count = count("*")
        status = first_matching_label([(row_count < self.minimum, FAIL)], default=PASS)
        detail = format_string(f"Expected >= {self.minimum:,}, got %,d", row_count)
        return array(build_check_result("row_count", status, detail, row_count))


@dataclass(frozen=True)
class NullRateCheck(Rule):
    """Warns for each column whose fraction of null or NaN values is strictly above ``threshold``."""

    threshold: float

    def findings(self, df: DataFrame, parents: Parents) -> Column:
        threshold_pct = f"{self.threshold:.0%}"
        template = f"Column '%s' is %.1f%% null (threshold: {threshold_pct}%)"

        def build_warning(name: Column, rate: Column) -> Column:
            detail = format_string(template, name, rate * 100)
            result = build_check_result(
                concat(lit("null_rate_"), name), WARN, detail, rate
            )
            return when(rate > self.threshold, result)

        rates = array(*[self._rate(name, dtype) for name, dtype in df.dtypes])
        warnings = array_compact(zip_with(lit(df.columns), rates, build_warning))
        pass_result = build_check_result(
            "null_rates", PASS, f"All columns below {threshold_pct} null threshold"
        )
        return when(size(warnings) > 0, warnings).otherwise(array(pass_result))

    @staticmethod
    def _rate(name: str, dtype: str) -> Column:
        is_missing = (
            isnull(name) | isnan(name) if dtype in ("float", "double") else isnull(name)
        )
        return true_fraction(is_missing)


@dataclass(frozen=True)
class RangeCheck(Rule):
    """Warns when a value is outside the inclusive bounds."""

    column: str
    low: float
    high: float

    def findings(self, df: DataFrame, parents: Parents) -> Column:
        name = f"range_{self.column}"
        if self.column not in df.columns:
            return array(
                build_check_result(name, WARN, f"Column '{self.column}' not found")
            )
        value = nanvl(col(self.column).cast("double"), lit(None))
        violations = count_if(~value.between(self.low, self.high))
        min_max = F.min(value), F.max(value)
        formatted = [
            when(x.isNull(), "nan").otherwise(format_string("%.2f", x)) for x in min_max
        ]
        template = (
            f"%,d values outside [{self.low}, {self.high}] (actual range: [%s, %s])"
        )
        detail = format_string(template, violations, *formatted)
        return array(
            build_check_result(
                name, warn_if(violations > 0), detail, violations, min_max
            )
        )


@dataclass(frozen=True)
class UniqueKeyCheck(Rule):
    """Warns on duplicate keys, counting every row that has one. Nulls compare as equal.

    The key consists of whichever ``columns`` exist in the table.
    """

    columns: tuple[str, ...]

    def measured_on(self, df: DataFrame, parents: Parents) -> DataFrame:
        key_cols = self._key(df)
        return (
            df.groupBy(*key_cols).agg(count("*").alias("_copies")) if key_cols else df
        )

    def findings(self, df: DataFrame, parents: Parents) -> Column:
        key_cols = self._key(df)
        if not key_cols:
            detail = f"Key columns not found: {list(self.columns)}"
            return array(build_check_result("duplicates", WARN, detail))
        duplicates = sum_or_zero(when(col("_copies") > 1, col("_copies")))
        detail = format_string(
            "%,d duplicate rows on key %s", duplicates, lit(str(key_cols))
        )
        return array(
            build_check_result(
                "duplicates", warn_if(duplicates > 0), detail, duplicates
            )
        )

    def _key(self, df: DataFrame) -> list[str]:
        return [name for name in self.columns if name in df.columns]


@dataclass(frozen=True)
class ForeignKeyCheck(Rule):
    """Warns when ``limit_pct`` percent or more of the distinct keys are not in a parent table."""

    column: str
    parent: str
    parent_column: str
    limit_pct: float

    def measured_on(self, df: DataFrame, parents: Parents) -> DataFrame:
        if not self._applies(df, parents):
            return df
        keys = filter_not_null(df, self.column).select(col(self.column).alias("key"))
        parent_keys = (
            parents[self.parent].select(col(self.parent_column).alias("key")).distinct()
        )
        return keys.distinct().join(
            parent_keys.withColumn("is_known", lit(True)), "key", "left"
        )

    def findings(self, df: DataFrame, parents: Parents) -> Column:
        name = f"ref_integrity_{self.parent}"
        if not self._applies(df, parents):
            return array(
                build_check_result(name, WARN, "Columns not found for integrity check")
            )
        orphan_count = count_if(isnull("is_known"))
        orphan_pct = coalesce(percent(orphan_count, count("*")), lit(0.0))
        template = "%,d orphan keys (%.1f%%) not found in %s"
        detail = format_string(template, orphan_count, orphan_pct, lit(self.parent))
        return array(
            build_check_result(
                name, warn_if(orphan_pct >= self.limit_pct), detail, orphan_pct
            )
        )

    def _applies(self, df: DataFrame, parents: Parents) -> bool:
        return (
            self.column in df.columns
            and self.parent_column in parents[self.parent].columns
        )


def run_checks(
    df: DataFrame, rules: Sequence[Rule], parents: Parents | None = None
) -> DataFrame:
    """Return check results in one partition, in rule order. ``parents`` holds referenced tables."""
    parents = parents or {}
    exprs_by_source: dict[DataFrame, list[Column]] = {}
    for rule_no, rule in enumerate(rules):
        findings = rule.findings(df, parents)
        rule_expr = struct(lit(rule_no).alias("rule_no"), findings.alias("all"))
        exprs_by_source.setdefault(rule.measured_on(df, parents), []).append(rule_expr)
    results = union_all(
        source.agg(array(*exprs).alias("rules"))
        for source, exprs in exprs_by_source.items()
    )
    return (
        results.select(inline("rules"))
        .select("rule_no", posexplode("all").alias("finding_no", "finding"))
        # One partition is safe: there are only a few results per rule and column at any table size.
        .coalesce(1)
        .orderBy("rule_no", "finding_no")
        .select("finding.*")
    )


def with_statuses(checks: DataFrame) -> DataFrame:
    """Add each dataset's worst status and an overall status, which ignores warnings.

    Runs in a single task, since each rule produces only a few results regardless of table size.
    """
    failed = bool_or(col("status") == FAIL)
    warned = bool_or(col("status") == WARN)
    window = Window.partitionBy("dataset")
    worst = first_matching_label(
        [(failed.over(window), FAIL), (warned.over(window), WARN)], default=PASS
    )
    overall = first_matching_label(
        [(failed.over(Window.partitionBy(lit(0))), FAIL)], default=PASS
    )
    return checks.coalesce(1).withColumns(
        {"dataset_status": worst, "overall_status": overall}
    )
