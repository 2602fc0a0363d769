"""Maintain each hospital's current and previous rating from the release feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    struct,
    unix_date,
    when,
)

from wardlens.operators.rows import filter_not_null, keep_last
from wardlens.plans.history.records import LISTING_KEY
from wardlens.plans.transform.cleaning import parse_hospitals
from wardlens.schemas import BIGINT, DATE, HOSPITAL_RELEASES, NUMBER, TEXT, columns
from wardlens.streaming.job import FeedJob
from wardlens.streaming.state import track_latest_record_changes

RELEASE_COLUMNS = ("record_id", "hospital_name", "state", "star_rating")

CURRENT_RATINGS_SCHEMA = columns(
    facility_id=TEXT,
    release_date=DATE,
    record_id=BIGINT,
    hospital_name=TEXT,
    state=TEXT,
    star_rating=NUMBER,
    previous_release_date=DATE,
    previous_star_rating=NUMBER,
)


class CurrentRatingsJob(FeedJob):
    """Tracks each hospital's two latest releases, the only state needed to handle late records.

    Each micro-batch writes rows only for the hospitals it changes.
    """

    schema = HOSPITAL_RELEASES

    def plan(self, feed: DataFrame) -> DataFrame:
        listings_df = filter_not_null(parse_hospitals(feed), *LISTING_KEY)
        records_df = listings_df.select(
            "facility_id", unix_date("release_date").alias("day"), *RELEASE_COLUMNS
        )
        return track_latest_record_changes(
            records_df, ["facility_id"], ["day"], self.state_buckets(), latest=2
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        hospitals_df = (
            batch.filter("after")
            .groupBy("facility_id")
            .agg(
                F.max(struct("day", *RELEASE_COLUMNS)).alias("latest"),
                when(count("*") > 1, F.min(struct("day", "star_rating"))).alias(
                    "previous"
                ),
            )
        )
        latest = col("latest")
        previous = col("previous")
        current_df = hospitals_df.select(
            "facility_id",
            date_from_unix_date(latest["day"]).alias("release_date"),
            *[latest[name].alias(name) for name in RELEASE_COLUMNS],
            date_from_unix_date(previous["day"]).alias("previous_release_date"),
            previous["star_rating"].alias("previous_star_rating"),
        )
        self.batch_log("current").write(current_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per hospital, with null ``previous_*`` columns if it has one release."""
        updates_df = self.batch_log("current").read(CURRENT_RATINGS_SCHEMA)
        return keep_last(updates_df, ["facility_id"], "batch_id").drop("batch_id")
