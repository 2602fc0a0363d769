"""Link ids of the same hospital by fuzzy name matching or shared phone numbers and addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    struct,
    when,
)

from wardlens.functions.text import ZIP_CODE_WIDTH, normalize_match_key, pad_key
from wardlens.operators.components import connected_components, link_by_shared_keys
from wardlens.operators.joins import salted_join
from wardlens.operators.rows import filter_not_null
from wardlens.operators.similarity import find_similar_rows

PHONE_DIGITS = 10


def find_similar_pairs(hospitals: DataFrame, max_distance: int = 2) -> DataFrame:
    """Find hospital pairs in the same state and ZIP code with names within ``max_distance`` edits."""
    candidates = filter_not_null(hospitals, "state", "zip_code").select(
        "facility_id", "hospital_name", "state", "zip_code"
    )
    blocking_key = struct(
        "state", pad_key("zip_code", ZIP_CODE_WIDTH).alias("zip_code")
    )
    pairs = find_similar_rows(
        candidates,
        blocking_key,
        normalize_match_key("hospital_name"),
        "facility_id",
        max_distance,
    )
    return pairs.select(
        col("a.facility_id").alias("facility_id_a"),
        col("b.facility_id").alias("facility_id_b"),
        col("a.hospital_name").alias("name_a"),
        col("b.hospital_name").alias("name_b"),
        col("distance").cast("long").alias("edit_distance"),
    )


def cluster_linked_facilities(hospitals: DataFrame) -> DataFrame:
    """Group ids into connected components by shared phone or address, keyed by the smallest id."""
    digits = regexp_replace("phone_number", r"\D+", "")
    phone = when(
        (length(digits) == PHONE_DIGITS) & (digits != "0" * PHONE_DIGITS), digits
    )
    # Match keys and phone numbers contain no spaces, so a space delimiter prevents key collisions.
    address = concat(
        normalize_match_key("address"), lit(" "), pad_key("zip_code", ZIP_CODE_WIDTH)
    )

    valid_hospitals = filter_not_null(hospitals, "facility_id")
    contacts = valid_hospitals.select(
        "facility_id", explode(array(phone, address)).alias("contact")
    )
    edges = link_by_shared_keys(
        filter_not_null(contacts, "contact"), "facility_id", "contact"
    )
    members = connected_components(edges).toDF("facility_id", "group_id")

    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    roots = group_sizes.select(
        col("group_id").alias("facility_id"), "group_id", "group_size"
    )
    assignments = salted_join(members, group_sizes, on=["group_id"]).unionByName(roots)
    return (
        valid_hospitals.select("facility_id")
        .distinct()
        .join(assignments, "facility_id", "left")
        .withColumn("group_id", coalesce("group_id", "facility_id"))
        .fillna({"group_size": 1})
    )
