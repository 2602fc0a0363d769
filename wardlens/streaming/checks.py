"""Daily data quality checks on the readmission feed, exact despite duplicate and late records.

Records are deduplicated with bitmaps: 64 consecutive record IDs share one 64-bit word, and a
redelivery sets a bit that is already set. This makes the distinct counts a regular streaming
aggregation, with far less state than a list of IDs would require.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, lit, when

from wardlens.functions.dates import utc_date
from wardlens.functions.text import parse_number
from wardlens.operators.checks import warn_if
from wardlens.plans.history.records import is_late
from wardlens.plans.quality.suites import MAX_NULL_FRACTION, RATIO_BOUNDS
from wardlens.schemas import BIGINT, DATE, READMISSION_RELEASES, TEXT, columns
from wardlens.sources.stored import KeyedTable, VersionedTable
from wardlens.streaming.job import FeedJob

COUNT_COLUMNS = ("deliveries", "records", "late_records", "null_ratios", "out_of_range")

BITMAP_WORD_COUNTS_SCHEMA = columns(
    issue_day=DATE, word=BIGINT, **dict.fromkeys(COUNT_COLUMNS, BIGINT)
)
DAILY_CHECKS_SCHEMA = columns(
    issue_day=DATE, **dict.fromkeys(COUNT_COLUMNS, BIGINT), status=TEXT
)


class DailyChecksJob(FeedJob):
    """Maintains null, out-of-range, redelivery and late-record counts per UTC issue date."""

    schema = READMISSION_RELEASES

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._words = KeyedTable(
            spark,
            self.location("words"),
            BITMAP_WORD_COUNTS_SCHEMA,
            ["issue_day", "word"],
        )
        self._days = VersionedTable(spark, self.location("days"))

    def plan(self, feed: DataFrame) -> DataFrame:
        """Compute running counts for each issue date and bitmap word that a micro-batch updates."""
        ratio = col("ratio")
        return (
            feed.withColumn("ratio", parse_number("excess_readmission_ratio"))
            .groupBy(
                utc_date("issued_at").alias("issue_day"),
                _bitmap_word_index().alias("word"),
            )
            .agg(
                count("*").alias("deliveries"),
                _count_distinct_records_where(lit(True)).alias("records"),
                _count_distinct_records_where(is_late()).alias("late_records"),
                _count_distinct_records_where(ratio.isNull()).alias("null_ratios"),
                _count_distinct_records_where(~ratio.between(*RATIO_BOUNDS)).alias(
                    "out_of_range"
                ),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the bitmap counts and recompute daily totals from the earliest changed date on."""
        earliest_day = (
            self._words.upsert(batch, batch_id).agg(F.min("issue_day")).first()[0]
        )
        if earliest_day is None:
            return
        is_unaffected = col("issue_day") < earliest_day
        recomputed_df = _aggregate_daily_checks(
            self._words.read().filter(~is_unaffected)
        )
        self._days.replace(self.result().filter(is_unaffected).union(recomputed_df))

    def result(self) -> DataFrame:
        """Return one row per day. Late records count toward their issue date."""
        return self._days.read_or_empty(DAILY_CHECKS_SCHEMA)


def _bitmap_word_index() -> Column:
    return expr("record_id >> 6")


def _count_distinct_records_where(condition: Column) -> Column:
    """Count the distinct records matching ``condition`` within one bitmap word."""
    bit_mask = expr("1L << int(record_id & 63)")
    return bit_count(bit_or(when(condition, bit_mask).otherwise(0))).cast("long")


def _aggregate_daily_checks(counts_df: DataFrame) -> DataFrame:
    daily_df = counts_df.groupBy("issue_day").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )
    too_many_nulls = col("null_ratios") / col("records") > MAX_NULL_FRACTION
    return daily_df.withColumn(
        "status", warn_if(too_many_nulls | (col("out_of_range") > 0))
    )
