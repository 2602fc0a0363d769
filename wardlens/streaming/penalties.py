"""Incremental penalty rates and chronic-readmission alerts from results and their corrections.

Both jobs keep each hospital's latest results in the state store. They compute before and after
metrics only for the hospital-years that a micro-batch changes, and write updates from the delta.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, first, lit, struct, when

from wardlens.functions.aggregates import exact_mean, group_any
from wardlens.functions.labels import first_matching_label, flag_above
from wardlens.functions.numeric import percent
from wardlens.operators.rows import filter_not_null, keep_last
from wardlens.plans.dashboards.analyses import CHRONIC_MIN_CONDITIONS, RATIO
from wardlens.plans.history.records import RESULT_KEY
from wardlens.plans.transform.cleaning import parse_readmissions
from wardlens.runtime import files
from wardlens.schemas import BIGINT, INT, NUMBER, READMISSION_RELEASES, TEXT, columns
from wardlens.sources.stored import VersionedTable
from wardlens.streaming.job import FeedJob
from wardlens.streaming.state import track_latest_record_changes

HOSPITAL_YEAR_KEY = ["facility_id", "fiscal_year"]
YEAR_MEASURE_KEY = ["fiscal_year", "measure_name"]

LISTINGS_SCHEMA = columns(facility_id=TEXT, state=TEXT)

PENALTY_RATES_SCHEMA = columns(
    fiscal_year=INT,
    state=TEXT,
    total_hospitals=BIGINT,
    penalized_count=BIGINT,
    penalty_rate_pct=NUMBER,
)

ALERT_EVENTS_SCHEMA = columns(
    facility_id=TEXT,
    fiscal_year=INT,
    event=TEXT,
    conditions_reported=BIGINT,
    avg_err=NUMBER,
    worst_err=NUMBER,
)


class PenaltyRatesJob(FeedJob):
    """Maintains the percentage of listed hospitals penalized per fiscal year and state.

    The hospital directory supplied on the first run is unioned into the stream once, as one record
    per hospital with a null fiscal year. Later batches do not need to reread it.
    """

    schema = READMISSION_RELEASES

    def __init__(self, spark: SparkSession, path: str, directory_df: DataFrame):
        super().__init__(spark, path)
        self._listed = directory_df.select(*LISTINGS_SCHEMA.names)
        self._rates = VersionedTable(spark, self.location("rates"))

    def plan(self, feed_df: DataFrame) -> DataFrame:
        listings_path = self.location("listings")
        marker_path = self.location("listings.complete")
        if not files.exists(self.spark, marker_path):
            self._listed.write.mode("append").parquet(listings_path)
            files.write_text(self.spark, marker_path, "")
        listings_df = self.spark.readStream.schema(LISTINGS_SCHEMA).parquet(
            listings_path
        )
        records_df = _select_results(feed_df).unionByName(
            listings_df.withColumn("record_id", lit(0)), allowMissingColumns=True
        )
        return track_latest_record_changes(
            records_df,
            ["facility_id"],
            YEAR_MEASURE_KEY,
            self.state_buckets(),
            section="fiscal_year",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # The directory listing is each hospital's only group with a null fiscal year.
        listing = when(col("fiscal_year").isNull(), struct("state"))
        hospital_window = Window.partitionBy("facility_id").orderBy(
            asc_nulls_first("fiscal_year")
        )
        deltas_df = (
            batch_df.groupBy(*HOSPITAL_YEAR_KEY, "state")
            .agg(
                _any_match_delta(lit(True)).alias("total_hospitals"),
                _any_match_delta(flag_above(RATIO)).alias("penalized_count"),
            )
            .withColumn("listing", first(listing).over(hospital_window))
            .filter("listing IS NOT NULL AND fiscal_year IS NOT NULL")
            .select(
                "fiscal_year", "listing.state", "total_hospitals", "penalized_count"
            )
        )
        self._rates.apply_batch(
            batch_id, PENALTY_RATES_SCHEMA, lambda df: self._updated(df, deltas_df)
        )

    def result(self) -> DataFrame:
        """Return one row per fiscal year and state. Corrections can reverse earlier penalties."""
        return self._rates.read_or_empty(PENALTY_RATES_SCHEMA)

    @staticmethod
    def _updated(rates_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        return (
            rates_df.select(*deltas_df.columns)
            .union(deltas_df)
            .groupBy("fiscal_year", "state")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("total_hospitals", "penalized_count")
                ]
            )
            .withColumn(
                "penalty_rate_pct", percent("penalized_count", "total_hospitals")
            )
        )


class ChronicAlertsJob(FeedJob):
    """Logs when a hospital-year starts or stops having excess readmissions in all conditions."""

    schema = READMISSION_RELEASES

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_conditions: int = CHRONIC_MIN_CONDITIONS,
    ):
        super().__init__(spark, path)
        self.min_conditions = min_conditions

    def plan(self, feed_df: DataFrame) -> DataFrame:
        num_buckets = self.state_buckets()
        return track_latest_record_changes(
            _select_results(feed_df), HOSPITAL_YEAR_KEY, ["measure_name"], num_buckets
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        before, after = col("before"), col("after")
        was_chronic = self._is_chronic(before)
        is_chronic = self._is_chronic(after)
        event_rules = [
            (is_chronic & ~was_chronic, "opened"),
            (was_chronic & ~is_chronic, "withdrawn"),
            (is_chronic & (before != after), "revised"),
        ]
        events_df = (
            batch_df.groupBy(*HOSPITAL_YEAR_KEY)
            .agg(_build_ratio_aggregates("before"), _build_ratio_aggregates("after"))
            .select(
                *HOSPITAL_YEAR_KEY,
                first_matching_label(event_rules).alias("event"),
                "after.*"
            )
        )
        self.batch_log("events").write(
            filter_not_null(events_df, "event").drop("best_err"), batch_id
        )

    def events(self) -> DataFrame:
        """Return all ``opened``, ``revised`` and ``withdrawn`` events with their batch IDs."""
        return self.batch_log("events").read(ALERT_EVENTS_SCHEMA)

    def result(self) -> DataFrame:
        """Return the currently open alerts."""
        latest_df = keep_last(self.events(), HOSPITAL_YEAR_KEY, "batch_id")
        return latest_df.filter(col("event") != "withdrawn").drop("event", "batch_id")

    def _is_chronic(self, metrics: Column) -> Column:
        has_min_conditions = metrics["conditions_reported"] >= self.min_conditions
        return has_min_conditions & flag_above(metrics["best_err"])


def _select_results(feed_df: DataFrame) -> DataFrame:
    valid_df = filter_not_null(parse_readmissions(feed_df), *RESULT_KEY)
    return valid_df.select(*RESULT_KEY, "record_id", RATIO)


def _any_match_delta(condition: Column) -> Column:
    """Return the change (1, 0 or -1) in whether any of a group's current records match."""
    had_match, has_match = (
        group_any(condition & col(flag_col)).cast("long")
        for flag_col in ("before", "after")
    )
    return has_match - had_match


def _build_ratio_aggregates(flag_col: str) -> Column:
    ratio = when(col(flag_col), col(RATIO))
    return struct(
        count(ratio).alias("conditions_reported"),
        exact_mean(ratio).alias("avg_err"),
        F.max(ratio).alias("worst_err"),
        F.min(ratio).alias("best_err"),
    ).alias(flag_col)
