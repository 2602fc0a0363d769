"""An exact edit-distance self-join that avoids an all-pairs comparison.

Based on the segment filter from Li et al., "Pass-Join" (2011). If the shorter of two strings is
split into ``k + 1`` segments, ``k`` edits leave at least one segment intact, at a nearby position
in the other string. Only strings that share a segment bucket are compared.

A common segment, such as the word HOSPITAL, would produce a huge bucket. Removing the shared
segment from both strings keeps them within ``k`` edits, so oversized buckets are split again on
segments of the remaining text until one side is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from wardlens.operators.columns import union_all
from wardlens.operators.joins import join_group_aggregates, salted_join
from wardlens.runtime.workspace import materialize

# Up to this many comparisons per string are cheaper than splitting its bucket again.
SMALL_SIDE_THRESHOLD = 128
ROWS_PER_TILE = 500


def find_similar_rows(
    df: DataFrame,
    blocking_key: Column,
    text: Column,
    id_col: str,
    max_distance: int,
    small_side: int = SMALL_SIDE_THRESHOLD,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return all row pairs with the same blocking key and text within ``max_distance`` edits.

    Each pair has row structs ``a`` and ``b`` and their ``distance``, where ``a`` has the lower
    value of the unique column ``id_col``. Rows with identical text are matched once and then
    expanded tile by tile, so that their pairs are also distributed across tasks.
    """
    keyed = df.select(
        blocking_key.alias("block"), text.alias("text"), struct("*").alias("row")
    )
    valid_rows = materialize(keyed.dropna())
    text_counts = valid_rows.groupBy("block", "text").agg(count("*").alias("row_count"))
    num_tiles = ceil(col("row_count") / rows_per_tile).cast("int").alias("tiles")
    tile_counts = text_counts.select("block", "text", num_tiles)

    entry = struct(length("text").alias("length"), "text", num_tiles)
    entries = text_counts.select("block", entry.alias("entry"), "row_count")
    exact_matches = entries.filter(col("row_count") > 1).select(
        "block", "entry", "entry", lit(0)
    )
    matches = _find_similar_texts(
        entries.drop("row_count"), max_distance, small_side
    ).union(exact_matches)

    tiled_rows = salted_join(valid_rows, tile_counts, on=["block", "text"]).select(
        "block",
        "text",
        pmod(xxhash64(col("row")[id_col]), "tiles").alias("tile"),
        "row",
    )
    return _expand_to_row_pairs(matches, tiled_rows, id_col)


def _expand_to_row_pairs(
    matches: DataFrame, tiled_rows: DataFrame, id_col: str
) -> DataFrame:
    """Expand each pair of matching strings into row pairs, tile by tile."""
    for side in ("short", "long"):
        tile_ids = explode(sequence(lit(0), col(side)["tiles"] - 1))
        matches = matches.withColumn(f"{side}_tile", tile_ids)
    for side in ("short", "long"):
        side_rows = tiled_rows.toDF("block", "text", f"{side}_tile", f"{side}_row")
        keyed_matches = matches.withColumn("text", col(side)["text"])
        matches = keyed_matches.join(side_rows, ["block", "text", f"{side}_tile"])

    short_row = col("short_row")
    long_row = col("long_row")
    in_order = short_row[id_col] < long_row[id_col]
    return matches.filter(in_order | (col("distance") > 0)).select(
        when(in_order, short_row).otherwise(long_row).alias("a"),
        when(in_order, long_row).otherwise(short_row).alias("b"),
        "distance",
    )


def _find_similar_texts(entries: DataFrame, k: int, small_side: int) -> DataFrame:
    """Return pairs of different strings within ``k`` edits as ``block, short, long, distance``."""
    # Emit each string once as the short side, and once as the long side per length difference.
    length_diff = explode(array(lit(None), *map(lit, range(k + 1)))).alias("surplus")
    short_length = col("entry.length") - coalesce("surplus", lit(0))
    pending = entries.select("*", col("entry.text").alias("rest"), length_diff).filter(
        short_length >= 0
    )
    pending = pending.withColumn("bucket", xxhash64("block", short_length))

    matches = []
    while True:
        bucketed = materialize(_bucket_by_segment(pending, k))
        buckets = _find_candidate_buckets(bucketed, k, small_side)
        candidates = materialize(
            join_group_aggregates(bucketed, buckets, ["bucket"], "inner")
        )
        matches.append(_compare(candidates.filter(~col("is_crowded")), k))
        oversized = candidates.filter("is_crowded").drop("is_crowded")
        if oversized.isEmpty():
            return union_all(matches).distinct()
        pending = oversized.distinct()


def _bucket_by_segment(pending: DataFrame, k: int) -> DataFrame:
    """Assign each string to one bucket per segment, removing that segment from ``rest``."""
    remainder = col("rest")
    segment = col("segment")
    shift = col("shift")
    length_diff = col("surplus")
    short_length = length(remainder) - coalesce(length_diff, lit(0))
    # Bound the shifts: in any match, some intact segment has no more edits than segments on
    # either side of it.
    segments_after = k - segment
    shifts = sequence(
        greatest(-segment, length_diff - segments_after),
        least(segment, length_diff + segments_after),
    )
    start = (segment * short_length / (k + 1)).cast("int") + shift
    end = ((segment + 1) * short_length / (k + 1)).cast("int") + shift
    return (
        pending.withColumn("segment", explode(sequence(lit(0), lit(k))))
        .withColumn(
            "shift", explode(when(length_diff.isNull(), lit([0])).otherwise(shifts))
        )
        .filter((start >= 0) & (end <= length(remainder)))
        .select(
            xxhash64(
                "bucket", segment, substr(remainder, start + 1, end - start)
            ).alias("bucket"),
            concat(F.left(remainder, start), substr(remainder, end + 1)).alias("rest"),
            "surplus",
            "block",
            "entry",
        )
    )


def _find_candidate_buckets(bucketed: DataFrame, k: int, small_side: int) -> DataFrame:
    """Return buckets shared by different strings, flagging those that need another split.

    Remainders of ``k`` characters or fewer cannot be split, but the number of them is bounded.
    """
    short_count = count_if(isnull("surplus"))
    long_count = count("surplus")
    # A string always shares a bucket with itself, appearing once on each side.
    is_shared = (short_count > 0) & (long_count > 1)
    needs_split = (short_count > small_side) & (F.min(length("rest")) > k)
    buckets = bucketed.groupBy("bucket").agg(
        is_shared.alias("shared"), needs_split.alias("is_crowded")
    )
    return buckets.filter("shared").drop("shared")


def _compare(candidates: DataFrame, k: int) -> DataFrame:
    """Match each bucket's longer strings to its few shorter ones within ``k`` edits."""
    short_texts = candidates.filter(isnull("surplus"))
    long_texts = candidates.filter(isnotnull("surplus"))
    left = long_texts.select("bucket", "block", col("entry").alias("long"))
    right = short_texts.select(
        "bucket", col("block").alias("other"), col("entry").alias("short")
    )
    distance = levenshtein("short.text", "long.text", k)
    return (
        salted_join(left, right, on=["bucket"], how="inner")
        .filter((col("block") == col("other")) & (col("short") < col("long")))
        .select("block", "short", "long", distance.alias("distance"))
        .filter(col("distance") >= 0)
    )
