"""Test streaming jobs with corrections, late records and failures between write and commit."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tests import brute_force, made_up
from tests.compare import assert_matches_sql, assert_rows
from wardlens.errors import ConfigurationError
from wardlens.plans.inputs import Inputs
from wardlens.plans.transform.cleaning import clean_hospitals
from wardlens.schemas import DIRECTORY
from wardlens.sources.stored import KeyedTable
from wardlens.streaming import checks, queries
from wardlens.streaming.checks import DailyChecksJob
from wardlens.streaming.directory import CurrentRatingsJob
from wardlens.streaming.downloads import LandDownloadsJob
from wardlens.streaming.penalties import ChronicAlertsJob, PenaltyRatesJob
from wardlens.streaming.records import CleanReadmissionsJob

READMISSIONS_TABLE = "readmission_releases"
RATIO_COLUMN = "excess_readmission_ratio"

# Synthetic facility IDs.
MANY_IDS = [f"{n:06}" for n in range(3000)]


def run_with_injected_failure(make_job, feed_df, inbox_dir):
    """Stream the feed out of order, fail between the second batch's write and commit, and restart."""
    batch_index = pmod(xxhash64(monotonically_increasing_id()), lit(2))
    feed_df.filter(batch_index == 0).write.mode("append").parquet(inbox_dir)
    make_job().catch_up(inbox_dir)
    feed_df.filter(batch_index == 1).write.mode("append").parquet(inbox_dir)

    failing_job = make_job()
    failing_job.process = lambda *args: (make_job().process(*args), 1 / 0)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        failing_job.catch_up(inbox_dir)

    restarted_job = make_job()
    restarted_job.catch_up(inbox_dir)
    return restarted_job


def expected_landing_totals(data_dir):
    totals = {}
    for _, url, file in brute_force.read_downloaded_files(data_dir):
        ids = file.rows("facility_id") if file else []
        file_counts = (bool(file), not file, len(ids), ids.count((None,)))
        totals[url] = [a + b for a, b in zip(totals.get(url, [0] * 4), file_counts)]
    return [(url, *counts) for url, counts in totals.items()]


@pytest.mark.parametrize(
    "kind, feed, sql",
    [
        (CleanReadmissionsJob, READMISSIONS_TABLE, "stream_clean_readmissions"),
        (DailyChecksJob, READMISSIONS_TABLE, "stream_quality_windows"),
        (PenaltyRatesJob, READMISSIONS_TABLE, "stream_penalty_by_state"),
        (ChronicAlertsJob, READMISSIONS_TABLE, "stream_chronic_alerts"),
        (CurrentRatingsJob, "hospital_releases", "stream_hospital_directory"),
    ],
)
def test_batch_replay_causes_no_data_loss_or_duplicates(
    spark, messy_dir, tmp_path, kind, feed, sql
):
    inputs = Inputs(spark, messy_dir)
    static_dfs = (
        [inputs.listed] if kind in (CleanReadmissionsJob, PenaltyRatesJob) else []
    )
    job_dir = str(tmp_path / "job")
    inbox_dir = str(tmp_path / "inbox")
    job = run_with_injected_failure(
        lambda: kind(spark, job_dir, *static_dfs), inputs.raw(feed), inbox_dir
    )
    assert not job.result().isEmpty()
    assert_matches_sql(job.result(), sql, messy_dir)


def test_compaction_preserves_results(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(checks, "KeyedTable", partial(KeyedTable, compact_every=1))
    result_df = queries.stream_quality_windows(spark, messy_dir)
    assert_matches_sql(result_df, "stream_quality_windows", messy_dir)


@pytest.mark.parametrize(
    "kind, name",
    [
        (PenaltyRatesJob, READMISSIONS_TABLE),
        (ChronicAlertsJob, READMISSIONS_TABLE),
        (CurrentRatingsJob, "hospital_releases"),
    ],
)
def test_small_batch_reads_state_only_for_affected_hospitals(
    spark, sample_dir, tmp_path, kind, name
):
    inputs = Inputs(spark, sample_dir)
    inbox_dir = str(tmp_path / "inbox")
    job = kind(
        spark,
        str(tmp_path / "job"),
        *([inputs.listed] if kind is PenaltyRatesJob else []),
    )
    corrections_df = (
        inputs.raw(name).limit(10).withColumn("record_id", col("record_id") + 10**12)
    )
    progress = []
    for batch_df in (inputs.raw(name), corrections_df):
        batch_df.write.mode("append").parquet(inbox_dir)
        query = job.start(job.feed(inbox_dir))
        query.awaitTermination()
        progress.append(query.lastProgress)
    state_reads = [
        batch.stateOperators[0].customMetrics["rocksdbGetCount"] for batch in progress
    ]
    assert (
        progress[1].numInputRows == 10
        and 0 < state_reads[1] <= 20 < 500 < state_reads[0]
    )


@pytest.mark.parametrize("kind", [DailyChecksJob, CleanReadmissionsJob])
def test_deduplicates_boundary_record_ids_across_batches(spark, raw, tmp_path, kind):
    record_ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1]
    records_df = raw(
        READMISSIONS_TABLE,
        *[{"record_id": record_id, RATIO_COLUMN: "9"} for record_id in record_ids],
    )
    inbox_dir = str(tmp_path / "inbox")
    for _ in range(3):
        records_df.union(records_df).coalesce(1).write.mode("append").parquet(inbox_dir)

    static_dfs = (
        [clean_hospitals(raw(DIRECTORY))] if kind is CleanReadmissionsJob else []
    )
    job = kind(spark, str(tmp_path / "job"), *static_dfs)
    query = job.start(job.feed(inbox_dir, max_bytes_per_batch=1))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    if kind is DailyChecksJob:
        assert_rows(
            job.result(), [(made_up.BASE_TIMESTAMP.date(), 66, 11, 0, 0, 11, "WARN")]
        )
    else:
        assert_rows(job.result().select("record_id"), zip(record_ids))


def test_each_file_is_landed_or_quarantined_exactly_once(spark, messy_dir, tmp_path):
    feed_df = Inputs(spark, messy_dir).raw("csv_downloads")
    job_dir = str(tmp_path / "job")
    inbox_dir = str(tmp_path / "inbox")
    job = run_with_injected_failure(
        lambda: LandDownloadsJob(spark, job_dir), feed_df, inbox_dir
    )
    assert_rows(job.result(), expected_landing_totals(messy_dir))

    files = brute_force.read_downloaded_files(messy_dir)
    expected_names = [
        (file_id, *row)
        for file_id, _, file in files
        if file
        for row in file.rows("hospital_name")
    ]
    assert_rows(job.records().select("file_id", "fields.hospital_name"), expected_names)
    quarantined_df = (
        job.quarantined().join(feed_df, ["file_id", "csv_text"]).select("file_id")
    )
    assert_rows(quarantined_df, [(file_id,) for file_id, _, file in files if not file])


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_backfill_lands_all_downloads(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows(
        queries.stream_land_downloads(spark, data_dir),
        expected_landing_totals(data_dir),
    )


def test_second_backfill_is_rejected_to_prevent_duplicates(spark, raw, tmp_path):
    job = LandDownloadsJob(spark, str(tmp_path))
    feed_df = raw("csv_downloads")
    job.backfill(feed_df)
    with pytest.raises(ConfigurationError, match="already"):
        job.backfill(feed_df)


def test_alerts_are_opened_revised_and_withdrawn(spark, raw, tmp_path):
    job = ChronicAlertsJob(spark, str(tmp_path / "job"), 2)
    inbox_dir = str(tmp_path / "inbox")
    batches = [
        [(1, "HF", "1.1"), (2, "PN", "1.3")],
        [(3, "AMI", "1.5")],
        [(9, "HF", "0.8")],
        [(4, "HF", "1.4")],
    ]
    for batch in batches:
        columns = [
            "facility_id",
            "fiscal_year",
            "record_id",
            "measure_name",
            RATIO_COLUMN,
        ]
        records = [dict(zip(columns, ("7", 2025, *record))) for record in batch]
        raw(READMISSIONS_TABLE, *records).write.mode("append").parquet(inbox_dir)
        job.catch_up(inbox_dir)
    events_df = job.events().select("batch_id", "event", "avg_err")
    assert_rows(
        events_df, [(0, "opened", 1.2), (1, "revised", 1.3), (2, "withdrawn", 1.2)]
    )
    assert job.result().isEmpty()


def run_batch(job, batch_df):
    """Run one micro-batch and return the number of state store reads, each a call into Python."""
    inbox_dir = job.location("inbox")
    batch_df.write.mode("append").parquet(inbox_dir)
    query = job.start(job.feed(inbox_dir))
    query.awaitTermination()
    return query.lastProgress.stateOperators[0].customMetrics["rocksdbGetCount"]


def test_rating_state_updates_are_batched_across_hospitals(spark, raw, tmp_path):
    release_dates = [date(2025, month, 1) for month in (1, 4, 7)]
    columns = ["facility_id", "record_id", "release_date", "hospital_overall_rating"]
    record_ids = {key: 2**62 + 10 * i + 1 for i, key in enumerate(MANY_IDS)}
    initial_rows = [
        (key, base_id + i, release_dates[i], f"{i + 1}")
        for key, base_id in record_ids.items()
        for i in (0, 2)
    ]
    late_id, corrected_id, stale_id = MANY_IDS[:3]
    updates = [
        (late_id, -(2**63), release_dates[1], "2"),
        (corrected_id, 2**63 - 1, release_dates[2], None),
        (stale_id, 0, release_dates[2], "5"),
    ]
    job = CurrentRatingsJob(spark, str(tmp_path))
    for rows in (initial_rows, initial_rows + updates):
        batch_df = raw("hospital_releases", *[dict(zip(columns, row)) for row in rows])
        assert run_batch(job, batch_df) < len(MANY_IDS) / 2

    expected = {
        key: (release_dates[2], base_id + 2, 3.0, release_dates[0], 1.0)
        for key, base_id in record_ids.items()
    }
    expected[late_id] = (
        release_dates[2],
        record_ids[late_id] + 2,
        3.0,
        release_dates[1],
        2.0,
    )
    expected[corrected_id] = (release_dates[2], 2**63 - 1, None, release_dates[0], 1.0)
    result_df = job.result().drop("hospital_name", "state")
    assert_rows(result_df, [(key, *values) for key, values in expected.items()])


def test_state_bucket_count_is_fixed_by_initial_shuffle_partitions(spark, tmp_path):
    large_session = spark.newSession()
    large_session.conf.set("spark.sql.shuffle.partitions", "1000")
    initial_buckets = CurrentRatingsJob(spark, str(tmp_path / "old")).state_buckets()
    assert (
        CurrentRatingsJob(large_session, str(tmp_path / "old")).state_buckets()
        == initial_buckets
    )
    assert (
        CurrentRatingsJob(large_session, str(tmp_path / "new")).state_buckets()
        > initial_buckets
    )


def make_readmission_releases(raw, rows):
    columns = ["record_id", "facility_id", "fiscal_year", "measure_name", RATIO_COLUMN]
    return raw(READMISSIONS_TABLE, *[dict(zip(columns, row)) for row in rows])


def test_penalty_state_updates_are_batched_across_hospitals(
    spark, raw, table, tmp_path
):
    unmatched_id, null_state_id, corrected_id, *other_ids = MANY_IDS
    hospital_states = [
        (null_state_id, None),
        (corrected_id, "TX"),
        *[(key, "TX") for key in other_ids],
    ]
    job = PenaltyRatesJob(
        spark,
        str(tmp_path),
        table("facility_id string, state string", *hospital_states),
    )
    initial_rows = [(i, key, 2025, "HF", "1.1") for i, key in enumerate(MANY_IDS)]
    updates = [
        (10_000, corrected_id, 2025, "HF", "0.9"),
        (10_001, corrected_id, 2024, "HF", None),
        (10_002, unmatched_id, 2024, "HF", "1.2"),
    ]
    for rows in (initial_rows, initial_rows + updates):
        assert run_batch(job, make_readmission_releases(raw, rows)) < len(MANY_IDS) / 2
    expected = [
        (2025, None, 1, 1),
        (2025, "TX", len(other_ids) + 1, len(other_ids)),
        (2024, "TX", 1, 0),
    ]
    assert_rows(job.result().drop("penalty_rate_pct"), expected)


def test_alert_state_updates_are_batched_across_hospital_years(spark, raw, tmp_path):
    job = ChronicAlertsJob(spark, str(tmp_path), 1)
    hospital_years = [
        (facility_id, year) for facility_id in MANY_IDS for year in (2024, 2025)
    ]
    initial_rows = [(i, *key, "HF", "1.1") for i, key in enumerate(hospital_years)]
    for rows in (
        initial_rows,
        [*initial_rows, (10_000, *hospital_years[0], "HF", None)],
    ):
        assert run_batch(job, make_readmission_releases(raw, rows)) < len(MANY_IDS) / 2
    events_df = (
        job.events()
        .filter("batch_id = 1")
        .select("facility_id", "fiscal_year", "event")
    )
    assert_rows(events_df, [(*hospital_years[0], "withdrawn")])
    assert_rows(job.result(), [(*key, 1, 1.1, 1.1) for key in hospital_years[1:]])


def test_correction_recomputes_only_affected_year(spark, raw, table, tmp_path):
    directory_df = table("facility_id string, state string", ("000007", "TX"))
    job = PenaltyRatesJob(spark, str(tmp_path), directory_df)
    original_process, years_by_batch = job.process, {}

    def spy_on_process(batch_df, batch_id):
        rows = batch_df.collect()
        years_by_batch[batch_id] = {row.fiscal_year for row in rows}
        original_process(spark.createDataFrame(rows, batch_df.schema), batch_id)

    job.process = spy_on_process
    run_batch(
        job,
        make_readmission_releases(
            raw, [(year, "7", year, "HF", "1.1") for year in (2023, 2024, 2025)]
        ),
    )
    run_batch(
        job,
        make_readmission_releases(
            raw, [(10_000, "7", 2024, "HF", "0.9"), (1, "7", 2025, "HF", "0.9")]
        ),
    )
    assert years_by_batch == {0: {None, 2023, 2024, 2025}, 1: {None, 2024}}
    expected = [(2023, "TX", 1, 1), (2024, "TX", 1, 0), (2025, "TX", 1, 1)]
    assert_rows(job.result().drop("penalty_rate_pct"), expected)


def get_stateful_row_counts(query):
    """Return the stateful operator's shuffled input and output row counts for the last batch."""
    node = query._jsq.streamingQuery().lastExecution().executedPlan()
    counts = []
    for node_suffix, metric in [
        ("WithState", "numOutputRows"),
        ("Exchange", "shuffleRecordsWritten"),
    ]:
        while not node.nodeName().endswith(node_suffix):
            node = node.children().head()
        counts.append(node.metrics().apply(metric).value())
    return counts[::-1]


def test_alert_records_are_packed_in_stateful_operator_input_and_output(
    spark, raw, tmp_path
):
    job = ChronicAlertsJob(spark, str(tmp_path / "job"))
    inbox_dir = str(tmp_path / "inbox")
    keys = [
        (facility_id, 2025, f"group {i}")
        for facility_id in ("7", "8")
        for i in range(1000)
    ]
    rows = [(2**62 + i, *key, "1.25") for i, key in enumerate(keys)]
    rows += [(2**62 + 2000, *keys[-1], "1.0"), (2**62 + 2001, *keys[0], None)]
    make_readmission_releases(raw, rows).coalesce(1).write.parquet(inbox_dir)
    query = job.start(job.feed(inbox_dir))
    query.awaitTermination()
    assert_rows(job.result(), [("000007", 2025, 999, 1.25, 1.25)])
    input_count, output_count = get_stateful_row_counts(query)
    assert 0 < input_count <= 2 and 0 < output_count < len(rows) / 20
