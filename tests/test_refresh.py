"""Test full and incremental refreshes against a rebuild from scratch."""

from pathlib import Path

import pytest

from tests import brute_force, made_up
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from wardlens.cli import main
from wardlens.errors import ExtractionError
from wardlens.plans.extract.landing import Delivery, read_audit_log
from wardlens.plans.refresh.full import FullRefreshJob
from wardlens.plans.refresh.queries import full_refresh
from wardlens.plans.transform.cleaning import flag_penalties
from wardlens.plans.transform.publish import (
    DETAIL_TABLE,
    MASTER_TABLE,
    STATE_SUMMARY_TABLE,
    ProcessedZone,
    publish,
)
from wardlens.plans.transform.summaries import summarise_states
from wardlens.schemas import RAW_COLUMNS


@pytest.fixture(scope="module")
def parsed_dir(messy_dir, tmp_path_factory):
    """Parse the messy downloads into source tables using plain Python."""
    tables = {
        dataset: [
            dict(zip(columns, row))
            for _, url, file in brute_force.read_downloaded_files(messy_dir)
            if url == made_up.dataset_url(dataset)
            for row in file.rows(*columns)
        ]
        for dataset, columns in RAW_COLUMNS.items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("parsed"), **tables)


def test_full_refresh_builds_state_summary_from_files(spark, messy_dir, parsed_dir):
    summary_df = (
        full_refresh(spark, messy_dir)
        .filter("gate_status = 'FAIL'")
        .drop("gate_status")
    )
    assert_matches_sql(summary_df, "state_summary", parsed_dir)


def test_restarted_run_skips_completed_stages(
    spark, messy_dir, empty_dir, parsed_dir, tmp_path
):
    job = FullRefreshJob(spark, str(tmp_path), "march")
    job.extract(Delivery.read(spark, messy_dir))
    load_count = read_audit_log(spark, job.raw_dir).count()

    assert main(["refresh", empty_dir, str(tmp_path), "--run-id", "march"]) == 1
    published_files = sorted(Path(job.processed_dir).rglob("*.parquet"))
    job.transform()
    assert sorted(Path(job.processed_dir).rglob("*.parquet")) == published_files
    assert read_audit_log(spark, job.raw_dir).count() == load_count
    summary_df = ProcessedZone(spark, job.processed_dir).read(STATE_SUMMARY_TABLE)
    assert_matches_sql(summary_df, "state_summary", parsed_dir)


def test_nothing_is_published_if_a_required_dataset_fails(spark, tmp_path):
    valid_files = ["Facility ID\n1"]
    tables = made_up.make_delivery_tables(
        hospital_general_info=valid_files,
        readmissions=[""],
        medicare_spending=valid_files,
    )
    delivery = Delivery.read(spark, made_up.write_tables(tmp_path / "in", **tables))
    job = FullRefreshJob(spark, str(tmp_path), "march")
    with pytest.raises(
        ExtractionError, match=r"readmissions \(.*\), timely_effective_care \("
    ):
        job.run(delivery)
    assert not Path(job.processed_dir).exists()


def test_update_recomputes_flags_and_summary_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    zone = ProcessedZone(spark, str(tmp_path))
    table_names = [MASTER_TABLE, DETAIL_TABLE, STATE_SUMMARY_TABLE]
    published = publish(spark, messy_dir, zone.path, table_names)
    columns = {name: df.columns for name, df in published.items()}
    assert main(["update", messy_dir, zone.path]) == 0
    first_run_rows = {name: collect_rows(zone.read(name)) for name in table_names}
    assert_rows(
        flag_penalties(zone.read(DETAIL_TABLE).drop("is_penalized")),
        first_run_rows[DETAIL_TABLE],
    )
    assert_rows(
        summarise_states(zone.read(MASTER_TABLE)), first_run_rows[STATE_SUMMARY_TABLE]
    )

    assert main(["update", messy_dir, zone.path]) == 0
    for name in table_names:
        assert zone.has(name) and zone.read(name).columns == columns[name]
        assert_rows(zone.read(name), first_run_rows[name])
