"""Run the jobs from a shell or through spark-submit. The exit status is 1 when a job fails."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import ConfigurationError, ExtractionError, WardlensError
from wardlens.plans.dashboards.exports import export_extracts, register_views
from wardlens.plans.extract import publisher
from wardlens.plans.extract.landing import Delivery, ingest_all, ingest_one
from wardlens.plans.extract.pages import ResumableExtraction, log_failures
from wardlens.plans.extract.raw_exports import export_raw_datasets
from wardlens.plans.history.merges import CurrentDirectory, ReadmissionHistory
from wardlens.plans.history.snapshots import QuarterlySnapshots
from wardlens.plans.identity.duplicates import deduplicate
from wardlens.plans.inputs import Inputs
from wardlens.plans.quality.gate import run_quality_gate
from wardlens.plans.quality.quarantine import split_readmissions
from wardlens.plans.quality.suites import build_suites_with_min_rows
from wardlens.plans.refresh.full import FullRefreshJob
from wardlens.plans.refresh.incremental import upsert_results, get_latest_year_results
from wardlens.plans.transform.publish import ProcessedZone, publish
from wardlens.reports import discover_reports
from wardlens.runtime import files
from wardlens.runtime.session import build_session
from wardlens.runtime.small import create_small_dataframe
from wardlens.schemas import (
    DIRECTORY,
    LISTING_FEED,
    REQUEST_LOG,
    RESULT_FEED,
    TEXT,
    columns,
)
from wardlens.sources.csv_files import write_csv
from wardlens.sources.tables import read_table
from wardlens.streaming.checks import DailyChecksJob
from wardlens.streaming.directory import CurrentRatingsJob
from wardlens.streaming.downloads import LandDownloadsJob
from wardlens.streaming.penalties import ChronicAlertsJob, PenaltyRatesJob
from wardlens.streaming.records import CleanReadmissionsJob

log = logging.getLogger("wardlens")

Job = Callable[[SparkSession, argparse.Namespace], None]

STREAMING_JOBS = {
    "land-downloads": LandDownloadsJob,
    "current-ratings": CurrentRatingsJob,
    "chronic-alerts": ChronicAlertsJob,
    "daily-checks": DailyChecksJob,
}
STREAMING_JOBS_WITH_DIRECTORY = {
    "clean-readmissions": CleanReadmissionsJob,
    "penalty-rates": PenaltyRatesJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the requested job and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "reports":
        print(
            "\n".join(
                f"{name}: {report.__doc__}"
                for name, report in discover_reports().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    log.setLevel(args.log_level)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except WardlensError as error:
        log.error("%s", error)
        return 1
    return 0


def _download(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download the public datasets, or the given paginated resources, to a delivery directory."""
    if args.resource:
        resources_df = create_small_dataframe(
            spark, zip(args.resource), columns(resource_id=TEXT)
        )
        publisher.download_pages(resources_df, args.delivery_dir, args.page_url)
    else:
        publisher.download(
            publisher.build_default_registry(spark), args.delivery_dir, args.catalog_url
        )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest all datasets in a delivery, skipping failures, or ingest a single dataset."""
    delivery = Delivery.read(spark, args.delivery_dir)
    if args.dataset:
        ingest_one(delivery, args.dataset, args.raw_dir)
    else:
        ingest_all(delivery, args.raw_dir)


def _export_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export each raw dataset as CSV, using its file name from the registry."""
    export_raw_datasets(spark, args.raw_dir, args.target_dir)


def _extract_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new pages from a delivery's request log, and fail if any pages are missing."""
    extraction = ResumableExtraction(spark, files.child_path(args.raw_dir, "paged"))
    requests_df = read_table(spark, args.delivery_dir, REQUEST_LOG)
    progress_df = extraction.run(requests_df)
    log_failures(requests_df, args.raw_dir)
    if incomplete_count := progress_df.filter(
        progress_df.status == "incomplete"
    ).count():
        for page in (
            extraction.incomplete(requests_df).orderBy("resource_id").toLocalIterator()
        ):
            log.error("%s is incomplete from offset %d: %s", *page)
        raise ExtractionError(
            f"{incomplete_count} resource(s) are incomplete. Their pages so far are landed; run again when "
            "more have arrived"
        )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the raw datasets and publish the four analysis-ready tables."""
    publish(
        spark,
        args.raw_dir,
        args.processed_dir,
        keep_order=True,
        renames=dict(args.rename),
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the published tables and save the report. Warnings do not fail the job."""
    run_quality_gate(
        spark, args.processed_dir, build_suites_with_min_rows(dict(args.min_rows))
    ).raise_on_failure()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the ten dashboard extracts from the published tables."""
    export_extracts(spark, args.processed_dir, args.extracts_dir)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract, publish and validate. Pass the ID of an interrupted run to resume it."""
    run_id = args.run_id or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    log.info("Run id: %s", run_id)
    delivery = Delivery.read(spark, args.delivery_dir)
    job = FullRefreshJob(spark, args.warehouse_dir, run_id, dict(args.rename))
    job.run(
        delivery, build_suites_with_min_rows(dict(args.min_rows))
    ).raise_on_failure()


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the latest year of the readmission feed into the published tables."""
    latest_year_df = get_latest_year_results(
        read_table(spark, args.feed_dir, RESULT_FEED)
    )
    upsert_results(ProcessedZone(spark, args.processed_dir), latest_year_df)


def _quarantine_invalid_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine duplicate hospital directory rows and invalid readmission rows."""
    inputs = Inputs(spark, args.raw_dir)
    _, duplicates_df = deduplicate(
        inputs.raw(DIRECTORY), files.child_path(args.target_dir, "directory")
    )
    _, rejected_df = split_readmissions(
        inputs.readmissions, inputs.hospitals, args.target_dir
    )
    log.info(
        "Set apart %d directory and %d readmission rows",
        duplicates_df.count(),
        rejected_df.count(),
    )


def _merge_directory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge release records into the current hospital directory, seeded from the raw table."""
    directory = CurrentDirectory(spark, args.table_dir)
    if not directory.exists():
        directory.start(Inputs(spark, args.raw_dir).listed)
    directory.merge(read_table(spark, args.feed_dir, LISTING_FEED))


def _merge_readmissions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one batch of the readmission feed into the multi-year history table."""
    batch_df = read_table(spark, args.feed_dir, RESULT_FEED)
    ReadmissionHistory(spark, args.table_dir).merge(batch_df, args.batch_id)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the point-in-time hospital snapshots as of the end of past quarters."""
    feeds = [
        read_table(spark, args.feed_dir, name) for name in (LISTING_FEED, RESULT_FEED)
    ]
    QuarterlySnapshots(spark, args.table_dir).rebuild(*feeds, args.quarter)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in an input directory."""
    if args.name in STREAMING_JOBS:
        job = STREAMING_JOBS[args.name](spark, args.job_dir)
    elif args.raw_dir:
        directory_df = Inputs(spark, args.raw_dir).listed
        job = STREAMING_JOBS_WITH_DIRECTORY[args.name](
            spark, args.job_dir, directory_df
        )
    else:
        raise ConfigurationError(f"{args.name} needs the directory: give --raw-dir")
    job.start(job.feed(args.inbox_dir), args.every).awaitTermination()


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a directory of input tables and save the result under the report name."""
    _save_result(discover_reports()[args.name](spark, args.data_dir), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on hospital_master and readmissions_detail, and save the result under a given name."""
    register_views(spark, args.processed_dir)
    _save_result(spark.sql(args.statement), args)


def _save_result(df: DataFrame, args: argparse.Namespace) -> None:
    output_path = files.child_path(args.output_dir, f"{args.name}.{args.format}")
    if args.format == "csv":
        write_csv(df, output_path)
    else:
        df.write.mode("overwrite").parquet(output_path)
    log.info("Saved %s", output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlens", description=__doc__)
    log_levels = ["DEBUG", "INFO", "WARNING", "ERROR"]
    parser.add_argument(
        "--log-level", default="INFO", choices=log_levels, type=str.upper
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, job: Job, *arguments: str, choices: Sequence[str] = ()):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="one of: %(choices)s"
            )
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    download_parser = add_command("download", _download, "delivery_dir")
    download_parser.add_argument(
        "--resource", action="append", help="a paged resource; may be repeated"
    )
    download_parser.add_argument("--catalog-url", default=publisher.CATALOG_URL)
    download_parser.add_argument("--page-url", default=publisher.PAGE_URL)
    add_command("extract", _extract, "delivery_dir", "raw_dir").add_argument(
        "--dataset"
    )
    add_command("extract-pages", _extract_pages, "delivery_dir", "raw_dir")
    add_command("export-raw", _export_raw, "raw_dir", "target_dir")
    add_command("screen", _quarantine_invalid_rows, "raw_dir", "target_dir")
    _add_rename_option(add_command("publish", _publish, "raw_dir", "processed_dir"))
    _add_min_rows_option(add_command("validate", _validate, "processed_dir"))
    add_command("export", _export, "processed_dir", "extracts_dir")
    refresh_parser = add_command("refresh", _refresh, "delivery_dir", "warehouse_dir")
    refresh_parser.add_argument("--run-id")
    _add_rename_option(refresh_parser)
    _add_min_rows_option(refresh_parser)

    add_command("update", _update, "feed_dir", "processed_dir")
    add_command("merge-directory", _merge_directory, "raw_dir", "feed_dir", "table_dir")
    merge_parser = add_command(
        "merge-results", _merge_readmissions, "feed_dir", "table_dir"
    )
    merge_parser.add_argument(
        "batch_id", type=int, help="give the same number when repeating a batch"
    )
    backfill_parser = add_command("backfill", _backfill, "feed_dir", "table_dir")
    backfill_parser.add_argument(
        "--quarter", action="append", help="such as 2025Q1; without any, all"
    )
    stream_names = [*STREAMING_JOBS, *STREAMING_JOBS_WITH_DIRECTORY]
    stream_parser = add_command(
        "stream", _run_stream, "inbox_dir", "job_dir", choices=stream_names
    )
    stream_parser.add_argument(
        "--raw-dir", help="where the directory is, for the jobs that need it"
    )
    stream_parser.add_argument(
        "--every", help="such as '10 minutes'; without it, catch up and stop"
    )

    subparsers.add_parser("reports", help="List the reports and what each is for.")
    _add_format_option(
        add_command(
            "report",
            _run_report,
            "data_dir",
            "output_dir",
            choices=list(discover_reports()),
        )
    )
    _add_format_option(
        add_command("sql", _run_sql, "name", "statement", "processed_dir", "output_dir")
    )
    return parser


def _add_rename_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("FOUND", "EXPECTED"),
        help="a raw column that stands for another, such as facility_name hospital_name",
    )


def _add_min_rows_option(parser: argparse.ArgumentParser) -> None:
    def parse_min_rows(value: str) -> tuple[str, int]:
        table_name, min_rows = value.split("=")
        return table_name, int(min_rows)

    parser.add_argument(
        "--min-rows",
        type=parse_min_rows,
        action="append",
        default=[],
        metavar="TABLE=ROWS",
        help="the fewest rows with which a table passes, if not those of a national delivery",
    )


def _add_format_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
