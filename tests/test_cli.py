"""End-to-end tests for the CLI commands, using real input and output directories."""

import re
import shutil
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_rows, run_sql
from wardlens.cli import main
from wardlens.plans.extract.pages import ResumableExtraction
from wardlens.plans.history.merges import CurrentDirectory, ReadmissionHistory
from wardlens.plans.transform.publish import DETAIL_TABLE, MASTER_TABLE, publish
from wardlens.reports import discover_reports
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import read_table


def test_reports_lists_each_report_with_one_line_description(capsys):
    assert main(["reports"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_reports())
    assert all(description.endswith(".") for description in descriptions.values())


def test_report_catalog_is_complete():
    catalog = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    expected = [
        name
        for name, func in discover_reports().items()
        if "explore" not in func.__module__
    ]
    assert sorted(re.findall(r"^\| `(\w+)`", catalog, flags=re.MULTILINE)) == sorted(
        expected
    )


def test_report_writes_output_and_preserves_existing_files(spark, messy_dir, tmp_path):
    (tmp_path / "notes.txt").touch()
    assert main(["report", "orphan_keys", messy_dir, str(tmp_path)]) == 0
    assert_matches_sql(
        read_table(spark, str(tmp_path), "orphan_keys"), "orphan_keys", messy_dir
    )
    assert (tmp_path / "notes.txt").exists()


def test_missing_input_exits_nonzero_and_logs_table_name(spark, tmp_path, caplog):
    assert main(["report", "clean_spending", str(tmp_path), str(tmp_path)]) == 1
    assert "medicare_spending" in caplog.text


def test_unknown_report_is_rejected(tmp_path):
    with pytest.raises(SystemExit):
        main(["report", "nothing", str(tmp_path), str(tmp_path)])


def test_sql_command_queries_published_tables(spark, messy_dir, tmp_path):
    processed_dir = str(tmp_path / "processed")
    output_dir = str(tmp_path / "out")
    publish(spark, messy_dir, processed_dir, [MASTER_TABLE, DETAIL_TABLE])
    statement = "SELECT COUNT(*) AS n FROM hospital_master"
    assert (
        main(["sql", "size", statement, processed_dir, output_dir, "--format", "csv"])
        == 0
    )
    expected = str(len(run_sql("hospital_master", messy_dir)))
    assert_rows(read_table(spark, output_dir, "size"), [(expected,)])


def test_extract_ingests_single_dataset_by_name(spark, messy_dir, tmp_path):
    assert main(["extract", messy_dir, str(tmp_path), "--dataset", "torn"]) == 1
    assert main(["extract", messy_dir, str(tmp_path), "--dataset", "readmissions"]) == 0
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "loads.audit",
        "readmissions",
    ]


def test_extract_pages_ingests_and_reports_incomplete_resources(
    spark, messy_dir, tmp_path, caplog
):
    assert main(["extract-pages", messy_dir, str(tmp_path)]) == 1
    assert "resource(s) are incomplete" in caplog.text
    progress_df = ResumableExtraction(spark, str(tmp_path / "paged")).progress()
    assert_matches_sql(progress_df, "paged_extract_resume", messy_dir)


def test_screen_writes_directory_and_readmissions_outputs(spark, messy_dir, tmp_path):
    assert main(["screen", messy_dir, str(tmp_path)]) == 0
    deduplicated_df = read_table(spark, str(tmp_path / "directory"), "kept")
    assert_matches_sql(deduplicated_df, "deduplicate_hospitals", messy_dir)
    checked_df = spark.read.parquet(str(tmp_path / "checked_readmissions"))
    assert checked_df.count() == len(run_sql("clean_readmissions", messy_dir))


def test_merge_commands_are_idempotent(spark, messy_dir, tmp_path):
    directory_path = str(tmp_path / "directory")
    results_path = str(tmp_path / "results")
    for _ in range(2):
        assert main(["merge-directory", messy_dir, messy_dir, directory_path]) == 0
        assert main(["merge-results", messy_dir, results_path, "0"]) == 0
    current = CurrentDirectory(spark, directory_path)
    history = ReadmissionHistory(spark, results_path)
    assert_matches_sql(current.read(), "hospital_directory_upsert", messy_dir)
    assert_matches_sql(history.read(), "readmission_history_merge", messy_dir)


def test_stream_processes_available_input_files(spark, messy_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(Path(messy_dir) / "readmission_releases.parquet", input_dir)
    command = ["stream", "penalty-rates", str(input_dir), str(tmp_path / "job")]
    assert main(command) == 1
    assert main([*command, "--raw-dir", messy_dir]) == 0
    rates_df = VersionedTable(spark, str(tmp_path / "job" / "rates")).read()
    assert_matches_sql(rates_df, "stream_penalty_by_state", messy_dir)
