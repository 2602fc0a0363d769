"""Test the main tables' physical plans for scan counts, shuffle counts and JVM-only execution."""

import re

import pytest

from wardlens.plans.history.merges import ReadmissionHistory
from wardlens.plans.inputs import Inputs
from wardlens.plans.transform import publish
from wardlens.reports import discover_reports
from wardlens.sources.tables import read_table, read_tables

SLOW_OPERATORS = [
    "EvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "collect_list",
]


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Yield a function that returns a report's physical plan with auto-broadcast disabled."""

    def explain(name):
        result = discover_reports()[name](spark, sample_dir)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, flags=re.MULTILINE))


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("clean_hospitals", 1, 0),
        ("clean_timely_care", 1, 0),
        ("clean_spending", 1, 0),
        ("check_file_schemas", 1, 0),
        ("scan_raw_csv", 1, 0),
        ("score_outliers", 1, 0),
        ("readmission_rollup", 1, 1),
        ("key_measure_scorecard", 1, 1),
        ("clean_readmissions", 2, 2),
        ("hospital_master", 3, 3),
        ("top_hospitals", 3, 3),
        ("dashboard_filter_totals", 3, 4),
        ("penalty_by_state", 2, 4),
    ],
)
def test_plan_has_expected_scan_and_shuffle_counts(plan, name, scans, shuffles):
    plan_text = plan(name)
    assert (count("Scan parquet", plan_text), count("Exchange", plan_text)) == (
        scans,
        shuffles,
    )
    assert not [operator for operator in SLOW_OPERATORS if operator in plan_text]
    assert not count("Window", plan_text) and "SinglePartition" not in plan_text


def test_unused_columns_are_pruned(plan):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan("spending_by_state"))
    assert sorted(re.sub(r":\w+", "", schema) for schema in read_schemas) == [
        "facility_id,state",
        "row_seq,facility_id,score",
    ]


def test_filters_are_pushed_down(plan):
    assert re.search(r"PushedFilters: .*In\(measure_id", plan("key_measure_scorecard"))
    assert re.search(
        r"PushedFilters: .*StringEndsWith\(download_url", plan("scan_raw_csv")
    )


def test_top_k_limit_is_applied_before_shuffle(plan):
    assert count("TakeOrderedAndProject", plan("top_hospitals"))
    assert "row_number(), 5, Partial" in plan("state_leaders")


@pytest.fixture
def metered(spark):
    """Return a function that instruments a DataFrame to count its scans, including eager ones."""

    def instrument(df):
        row_count = df.count()
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count

    return instrument


def test_publish_scans_readmissions_twice(
    spark, sample_dir, tmp_path, metered, monkeypatch
):
    raw_tables = read_tables(spark, sample_dir, publish.REQUIRED_COLUMNS)
    raw_tables["readmissions"], get_scan_count = metered(raw_tables["readmissions"])
    monkeypatch.setattr(publish, "read_tables", lambda *_: raw_tables)
    publish.publish(spark, sample_dir, str(tmp_path))
    assert get_scan_count() == 2


def test_merge_scans_batch_once(spark, sample_dir, tmp_path, metered):
    batch, get_scan_count = metered(
        read_table(spark, sample_dir, "readmission_releases")
    )
    ReadmissionHistory(spark, str(tmp_path)).merge(batch, 0)
    assert get_scan_count() == 1


@pytest.mark.parametrize(
    "name, scans",
    [("score_outliers", 2), ("measure_percentile_ranks", 2), ("quality_composite", 1)],
)
def test_largest_table_scan_count_is_within_limit(
    spark, sample_dir, metered, monkeypatch, name, scans
):
    timely_care, get_scan_count = metered(Inputs(spark, sample_dir).timely_care)
    monkeypatch.setattr(Inputs, "timely_care", timely_care)
    discover_reports()[name](spark, sample_dir).toArrow()
    assert 1 <= get_scan_count() <= scans
