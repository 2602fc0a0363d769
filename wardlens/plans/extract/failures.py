"""Classify failed requests to the paginated API and report their retry outcomes.

Each attempt has an ``http_status`` and, if it returned a JSON array, its length in ``elements``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, isnull, lit, when

from wardlens.functions.labels import map_code_to_label, first_matching_label
from wardlens.operators.joins import choose_join_strategy

PAGE_KEY = ["resource_id", "page_offset"]

# Error message for each failure cause.
FAILURE_CAUSES = {
    "timeout": "the service did not answer in time",
    "client_error": "the service refused the request",
    "server_error": "the service failed",
    "invalid_body": "the answer is not one JSON array",
    "not_recorded": "the request is due, but is not in the log",
}


def classify_failure() -> Column:
    """Return the ``FAILURE_CAUSES`` key for an attempt, or null if it succeeded."""
    status = col("http_status")
    return first_matching_label(
        [
            (isnull("request_id"), "not_recorded"),
            (status.isNull(), "timeout"),
            (status >= 500, "server_error"),
            (status >= 400, "client_error"),
            (isnull("elements"), "invalid_body"),
        ]
    )


def get_failed_attempts(
    attempts_df: DataFrame, stop_offsets_df: DataFrame, max_attempts: int
) -> DataFrame:
    """Return the failed attempts for each resource, up to and including its ``stop_offset``.

    ``attempts_df`` holds the first ``max_attempts`` attempts per page, numbered by ``attempt_no``.
    ``gave_up`` marks the failure that aborts the resource's extraction. The exponential backoff
    starts at two seconds; it is only reported, since the requests have already been made.
    """
    attempt_no = col("attempt_no")
    first_ok_attempt = F.min(when(col("http_status") < 400, attempt_no)).over(
        Window.partitionBy(*PAGE_KEY)
    )
    executed_df = attempts_df.withColumn(
        "is_made", first_ok_attempt.isNull() | (attempt_no <= first_ok_attempt)
    ).filter("is_made")
    joined_df = choose_join_strategy(stop_offsets_df)(
        executed_df.filter(isnull("elements")), stop_offsets_df, on=["resource_id"]
    )
    in_range_df = joined_df.filter("page_offset <= stop_offset")
    failures_df = in_range_df.unionByName(
        _get_unrecorded_attempts(attempts_df, stop_offsets_df, max_attempts),
        allowMissingColumns=True,
    )

    is_terminal = col("cause").isin("invalid_body", "not_recorded") | (
        attempt_no == max_attempts
    )
    status_text = concat(lit("HTTP "), col("http_status").cast("string"))
    return failures_df.withColumn("cause", classify_failure()).select(
        *PAGE_KEY,
        attempt_no,
        "request_id",
        "http_status",
        "cause",
        is_terminal.alias("gave_up"),
        when(~is_terminal, F.pow(lit(2), attempt_no).try_cast("long")).alias(
            "retry_wait_seconds"
        ),
        concat_ws(": ", status_text, map_code_to_label("cause", FAILURE_CAUSES)).alias(
            "error"
        ),
    )


def _get_unrecorded_attempts(
    attempts_df: DataFrame, stop_offsets_df: DataFrame, max_attempts: int
) -> DataFrame:
    """Return the next attempt for each unanswered page that has not reached ``max_attempts``."""
    unanswered_df = (
        stop_offsets_df.filter("NOT is_answered")
        .select("resource_id", "stop_offset")
        .toDF(*PAGE_KEY)
    )
    by_page = unanswered_df.join(attempts_df, PAGE_KEY, "left").groupBy(*PAGE_KEY)
    next_attempts_df = by_page.agg((count("attempt_no") + 1).alias("attempt_no"))
    return next_attempts_df.filter(col("attempt_no") <= max_attempts)
