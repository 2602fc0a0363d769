"""Ingest rows from the request log of a paginated JSON API.

The log has one row per attempt. Pagination is sequential, but its result can be computed in
parallel: it stops at the lowest expected offset that has no full page. That offset is an
aggregate, so all pages of all resources are processed at once.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from wardlens.functions.dates import utc_date
from wardlens.functions.documents import objects_in, parse_json
from wardlens.functions.labels import first_matching_label
from wardlens.operators.distribution import describe_groups
from wardlens.operators.joins import Join, choose_join_strategy
from wardlens.operators.rows import (
    filter_not_null,
    keep_first,
    keep_last,
    top_k_per_group,
)
from wardlens.plans.extract.failures import (
    PAGE_KEY,
    classify_failure,
    get_failed_attempts,
)
from wardlens.runtime import files
from wardlens.runtime.workspace import materialize
from wardlens.schemas import BIGINT, TEXT, columns
from wardlens.sources.http import MAX_ATTEMPTS, PAGE_SIZE
from wardlens.sources.stored import BatchLog, VersionedTable

log = logging.getLogger(__name__)

ROW_POSITION_SCHEMA = columns(resource_id=TEXT, page_offset=BIGINT, row_in_page=BIGINT)
PAYLOAD_SCHEMA = columns(
    facility_id=TEXT, measure_id=TEXT, score=TEXT, sample_size=TEXT
)
PROGRESS_SCHEMA = columns(
    resource_id=TEXT,
    status=TEXT,
    pages_landed=BIGINT,
    rows_landed=BIGINT,
    next_offset=BIGINT,
)


def ingest_resources(
    requests: DataFrame,
    raw_dir: str,
    page_size: int = PAGE_SIZE,
    max_attempts: int = MAX_ATTEMPTS,
    payload_schema: StructType = PAYLOAD_SCHEMA,
) -> tuple[DataFrame, DataFrame]:
    """Ingest the fully fetched resources, and return their rows and the failed resources.

    Each page uses the first successful response among its first ``max_attempts`` requests. A
    resource fails at the first page that has no such response, or whose response is not a JSON
    array. Every failed attempt is written to the failure log (see :func:`get_failure_log`).
    """
    spark = requests.sparkSession
    attempts, pages, stop_offsets = _read_from_start(requests, page_size, max_attempts)
    join = choose_join_strategy(pages)
    get_failure_log(spark, raw_dir).replace(
        get_failed_attempts(attempts, stop_offsets, max_attempts)
    )

    selected_pages = _filter_pages_through_stop(
        pages, stop_offsets.filter("is_complete"), join
    )
    rows_table = VersionedTable(spark, files.child_path(raw_dir, "paged_rows"))
    rows = rows_table.replace(_rows(requests, selected_pages, join, payload_schema))

    reason = first_matching_label(
        [(col("is_answered"), "not a JSON array")], default="no answer"
    )
    failed_resources = stop_offsets.filter(~col("is_complete")).select(
        "resource_id", col("stop_offset").alias("page_offset"), reason.alias("reason")
    )
    failures_table = VersionedTable(spark, files.child_path(raw_dir, "paged_failures"))
    failures = failures_table.replace(failed_resources)
    if count := failures.count():
        log.warning(
            "%d resources failed; they are listed in %s", count, failures_table.path
        )
    return rows, failures


def get_failure_log(spark: SparkSession, raw_dir: str) -> VersionedTable:
    """Return the table of failed requests from the latest paginated extraction into a raw zone."""
    return VersionedTable(spark, files.child_path(raw_dir, "failed_requests"))


def log_failures(
    requests: DataFrame,
    raw_dir: str,
    page_size: int = PAGE_SIZE,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Write and return the failure log for an extraction from offset 0, without ingesting rows."""
    attempts, _, stop_offsets = _read_from_start(requests, page_size, max_attempts)
    failure_log = get_failure_log(requests.sparkSession, raw_dir)
    return failure_log.replace(
        get_failed_attempts(attempts, stop_offsets, max_attempts)
    )


@dataclass(frozen=True)
class ResumableExtraction:
    """A paginated extraction that checkpoints its progress and resumes on the next run.

    Each run writes its pages to a separate directory and commits its progress last. If it fails
    before the commit, readers ignore the directory and the next run overwrites it.
    """

    spark: SparkSession
    path: str
    page_size: int = PAGE_SIZE
    members: StructType = PAYLOAD_SCHEMA

    def run(self, requests: DataFrame, request_budget: int | None = None) -> DataFrame:
        """Ingest newly available pages, and return the progress of every resource.

        Any attempt can supply a page. If set, ``request_budget`` limits the number of requests
        processed per resource.
        """
        attempts = _replace_body_with_length(requests)
        if request_budget is not None:
            group_keys = ["resource_id"]
            attempts = top_k_per_group(
                attempts, group_keys, request_budget, ["request_id"], "n"
            )
        previous_progress = materialize(self._progress_of(requests))
        pending = filter_not_null(previous_progress, "next_offset").select(
            "resource_id", "next_offset"
        )
        resource_join = choose_join_strategy(previous_progress)

        valid_request_id = when(isnotnull("elements"), col("request_id"))
        responses = filter_not_null(
            keep_first(attempts, PAGE_KEY, valid_request_id), "elements"
        )
        candidates = resource_join(responses, pending, on=["resource_id"], how="inner")
        pages = materialize(
            _filter_expected_offsets(candidates, col("next_offset"), self.page_size)
        )
        start_offsets = pending.withColumnRenamed("next_offset", "page_offset")
        stop_offsets = materialize(
            _find_stop_offsets(pages, start_offsets, self.page_size)
        )
        selected_pages = _filter_pages_through_stop(pages, stop_offsets, resource_join)

        rows = _rows(
            requests, selected_pages, choose_join_strategy(pages), self.members
        )
        self._landed.write(rows, self._progress.version())
        return self._progress.replace(
            _update_progress(previous_progress, stop_offsets, selected_pages)
        )

    def progress(self) -> DataFrame:
        """Return each resource's status, ingested page and row counts, and next offset."""
        return self._progress.read_or_empty(PROGRESS_SCHEMA)

    def incomplete(self, requests: DataFrame) -> DataFrame:
        """Return each incomplete resource's next page and the ``cause`` of its last failure."""
        pending = filter_not_null(self.progress(), "next_offset")
        next_pages = pending.select(
            "resource_id", col("next_offset").alias("page_offset")
        )
        last_attempts = keep_last(
            _replace_body_with_length(requests), PAGE_KEY, "request_id"
        )
        joined = next_pages.join(last_attempts, PAGE_KEY, "left")
        return joined.select(*PAGE_KEY, classify_failure().alias("cause"))

    def rows(self) -> DataFrame:
        """Return all rows ingested by committed runs."""
        schema = StructType([*ROW_POSITION_SCHEMA, *self.members])
        return self._landed.read(schema, before=self._progress.version()).drop(
            "batch_id"
        )

    @property
    def _progress(self) -> VersionedTable:
        return VersionedTable(self.spark, files.child_path(self.path, "progress"))

    @property
    def _landed(self) -> BatchLog:
        return BatchLog(self.spark, files.child_path(self.path, "rows"))

    def _progress_of(self, requests: DataFrame) -> DataFrame:
        existing = self.progress()
        new_resources = (
            requests.select("resource_id")
            .distinct()
            .join(existing, "resource_id", "left_anti")
        )
        unstarted = new_resources.select(
            "resource_id", lit("incomplete"), lit(0), lit(0), lit(0)
        )
        return existing.union(unstarted)


def compute_response_metrics(requests: DataFrame) -> DataFrame:
    """Aggregate requests, retries, rows and latency by UTC day and status (null for a timeout)."""
    keys = ["request_day", "http_status"]
    dated_requests = requests.withColumn("request_day", utc_date("requested_at"))
    metrics = describe_groups(
        dated_requests.withColumn("elements", _response_array_length()),
        keys,
        "elapsed_ms",
        {"median_ms": 0.5, "p95_ms": 0.95},
        sums={"rows_returned": coalesce("elements", lit(0))},
        distinct="resource_id",
    )
    first_attempt_counts = (
        keep_first(dated_requests, PAGE_KEY, "request_id")
        .groupBy(struct(*keys).alias("group"))
        .count()
    )
    return metrics.join(
        first_attempt_counts, struct(*keys) == col("group"), "left"
    ).select(
        *keys,
        col("row_count").alias("requests"),
        (col("row_count") - coalesce("count", lit(0))).alias("retries"),
        col("distinct_count").alias("resources"),
        "rows_returned",
        "median_ms",
        "p95_ms",
    )


def _is_success() -> Column:
    return col("http_status") < 400


def _response_array_length() -> Column:
    """Return the array length of a successful JSON array response, or null otherwise."""
    return when(_is_success(), array_size(parse_json("response_body", "array<string>")))


def _replace_body_with_length(requests: DataFrame) -> DataFrame:
    """Replace each response body with its array length, so page selection shuffles no bodies."""
    return requests.select(
        *PAGE_KEY,
        "request_id",
        "http_status",
        _response_array_length().alias("elements"),
    )


def _read_from_start(
    requests: DataFrame, page_size: int, max_attempts: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return attempts within the retry limit, each page's first success, and the stop offsets."""
    aligned = _filter_expected_offsets(
        _replace_body_with_length(requests), lit(0), page_size
    )
    attempts = materialize(
        top_k_per_group(aligned, PAGE_KEY, max_attempts, ["request_id"], "attempt_no")
    )
    pages = materialize(
        keep_first(attempts.filter(_is_success()), PAGE_KEY, "request_id")
    )
    start_offsets = requests.select(
        "resource_id", lit(0).alias("page_offset")
    ).distinct()
    return (
        attempts,
        pages,
        materialize(_find_stop_offsets(pages, start_offsets, page_size)),
    )


def _filter_expected_offsets(
    responses: DataFrame, first_offset: Column, page_size: int
) -> DataFrame:
    """Keep responses at page-aligned offsets from ``first_offset`` onwards."""
    offset = col("page_offset")
    aligned = responses.filter((offset >= first_offset) & (offset % page_size == 0))
    return aligned.select(*PAGE_KEY, "request_id", "http_status", "elements")


def _find_stop_offsets(
    pages: DataFrame, start_offsets: DataFrame, page_size: int
) -> DataFrame:
    """Find where pagination stops for each resource, and whether it ends on a short last page."""
    is_full = coalesce(col("elements") >= page_size, lit(False))
    next_offsets = pages.filter(is_full).select(
        "resource_id", col("page_offset") + page_size
    )
    return (
        start_offsets.union(next_offsets)
        .join(pages, PAGE_KEY, "left")
        .filter(~is_full)
        .groupBy("resource_id")
        .agg(
            F.min("page_offset").alias("stop_offset"),
            min_by(isnotnull("request_id"), "page_offset").alias("is_answered"),
            min_by(isnotnull("elements"), "page_offset").alias("is_complete"),
        )
    )


def _filter_pages_through_stop(
    pages: DataFrame, stop_offsets: DataFrame, join: Join
) -> DataFrame:
    limits = stop_offsets.select("resource_id", "stop_offset")
    joined = join(pages, limits, on=["resource_id"], how="inner")
    return joined.filter(col("page_offset") <= col("stop_offset"))


def _rows(
    requests: DataFrame, pages: DataFrame, join: Join, payload_schema: StructType
) -> DataFrame:
    successful_requests = requests.filter(_is_success())
    responses = join(
        successful_requests, pages.select("request_id"), on=["request_id"], how="inner"
    )
    # Parse the whole page at once; fall back to per-element parsing if an element is not an object.
    parsed_page = parse_json("response_body", ArrayType(payload_schema).simpleString())
    parsed_elements = transform(
        objects_in("response_body"), lambda text: from_json(text, payload_schema)
    )
    elements = posexplode(coalesce(parsed_page, parsed_elements)).alias(
        "index", "element"
    )
    row_in_page = col("index").cast("long").alias("row_in_page")
    return responses.select(*PAGE_KEY, elements).select(
        *PAGE_KEY, row_in_page, "element.*"
    )


def _update_progress(
    previous_progress: DataFrame, stop_offsets: DataFrame, pages: DataFrame
) -> DataFrame:
    new_counts = pages.groupBy("resource_id").agg(
        F.count("*").alias("new_pages"), F.sum("elements").alias("new_rows")
    )
    next_offset = when(~col("is_complete"), col("stop_offset"))
    return (
        previous_progress.join(stop_offsets, "resource_id", "left")
        .join(new_counts, "resource_id", "left")
        .fillna(0, ["new_pages", "new_rows"])
        .select(
            "resource_id",
            first_matching_label(
                [(next_offset.isNull(), "complete")], default="incomplete"
            ).alias("status"),
            (col("pages_landed") + col("new_pages")).alias("pages_landed"),
            (col("rows_landed") + col("new_rows")).alias("rows_landed"),
            next_offset.alias("next_offset"),
        )
    )
