"""Group near-duplicate documents using an exact Jaccard self-join on word shingles.

The filters are from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008). With every set sorted by ascending frequency, two similar sets share a shingle in
their prefixes. Candidate pairs must also pass the length, positional and suffix filters.

Pairs within a connected component cannot change the result and are never generated. The texts in
each prefix shingle's posting list are first compared with a single pivot, which connects a cluster
of near duplicates in linear time. The remaining cross-component pairs are then filtered in tiles of
bounded size. The groups match those of an all-pairs comparison, and no pair is verified twice.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from wardlens.llm.rows import digest, document_key, look_up, resample_rows
from wardlens.llm.shingles import build_ranked_shingle_sets
from wardlens.operators.components import connected_components
from wardlens.operators.joins import HotKeys, salted_join
from wardlens.runtime.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

TILE_ROWS = 1_000
SUFFIX_PROBES = 8
PARITY_WORDS = 4

# Pivot rounds continue while more than this many pairs per posting are unresolved and each round
# after the first eliminates over a third of them.
_PAIRS_PER_POSTING = 32


def find_near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the row's component.

    Text is tokenized on ASCII whitespace, and only A-Z are lowercased. Its shingle set holds its
    distinct n-grams of ``width`` words; a shorter text forms a single shingle. Two texts are
    connected if their Jaccard similarity is at least ``percent`` percent. Shingles are compared by
    56-bit hash.

    Null or blank texts have no shingles and match nothing, not even exact duplicates. Matching is
    by text, so an id with two texts can appear in two groups. Rows with null ids match normally,
    and ``component_id`` is null only if every id in the group is null.
    """
    doc_digests, roots = _group_texts(docs, width, percent)
    component_ids = roots.groupBy("root").agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    components = look_up(roots.select("digest", "size", "root"), component_ids, "root")
    return look_up(doc_digests, components, "digest").select(
        "key.doc_id",
        coalesce("size", lit(0)).alias("n_shingles"),
        coalesce("component_id", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one row with the minimum id from each group in :func:`find_near_duplicate_groups`.

    Rows with null or blank text belong to no group and are always retained.
    """
    doc_digests, roots = _group_texts(docs, width, percent)
    canonical_keys = roots.groupBy("root").agg(F.min("first")["key"].alias("winner"))
    canonical_by_digest = look_up(
        roots.select("digest", "root"), canonical_keys, "root"
    )
    is_canonical = (col("key") == col("winner")).cast("int").alias("wanted")
    grouped = look_up(doc_digests, canonical_by_digest, "digest", how="inner").groupBy(
        "key", is_canonical
    )
    return resample_rows(docs, document_key(), grouped.agg(count("*").alias("rows")))


def _group_texts(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``digest`` per row, and ``size`` and ``root`` per non-blank text digest."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and percent is from 1 to 100"
        )
    hashed_docs = docs.select(
        document_key().alias("key"), digest("text").alias("digest"), "text"
    )
    doc_digests = materialize(
        hashed_docs.select("key", "digest", octet_length("text").alias("bytes"))
    )
    total_bytes = doc_digests.agg(F.sum("bytes")).first()[0] or 0
    texts = hashed_docs.filter(col("text").isNotNull())
    sets = materialize(
        build_ranked_shingle_sets(texts, total_bytes, width, percent).filter("size > 0")
    )
    roots = _find_component_roots(sets.filter(col("shared").isNotNull()), percent)

    nulls_last_key = struct(col("key.doc_id").isNull(), "key")
    min_keys = doc_digests.groupBy("digest").agg(F.min(nulls_last_key).alias("first"))
    return doc_digests, materialize(
        _with_roots(sets.drop("shared").join(min_keys, "digest"), roots)
    )


def _find_component_roots(sets: DataFrame, percent: int) -> DataFrame:
    """Return the component ``root`` of every non-root ``node``."""
    postings = materialize(_build_prefix_postings(sets, percent))
    posting_lists = _unresolved_posting_lists(postings, col("entry.position"))
    roots = postings.select("node", "root").limit(0)
    verified = roots.toDF("one", "other")
    n_unresolved, _ = _count_remaining_work(posting_lists)
    use_pivots, n_rounds = True, 0
    while n_unresolved:
        active_postings = materialize(
            _join_unresolved_lists(postings, posting_lists, percent)
        )
        candidates = (
            _pivot_pairs(active_postings, percent)
            if use_pivots
            else _cross_component_pairs(active_postings, percent)
        )
        pairs = materialize(
            candidates.distinct().join(verified, ["one", "other"], "left_anti")
        )
        edges = materialize(_verify(pairs, sets, percent))
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges))
        if not use_pivots:
            break
        verified = verified.union(pairs)
        n_rounds = n_rounds + 1
        non_pivots = active_postings.filter("node != pivot.node").select(
            "shingle", "node", "entry"
        )
        postings = materialize(_with_roots(non_pivots, roots))
        posting_lists = _unresolved_posting_lists(
            postings, xxhash64("node", lit(n_rounds))
        )
        prev_unresolved = n_unresolved
        n_unresolved, n_postings = _count_remaining_work(posting_lists)
        is_converging = n_rounds == 1 or n_unresolved < prev_unresolved * 2 / 3
        use_pivots = is_converging and n_unresolved > _PAIRS_PER_POSTING * n_postings
    return roots


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build one posting per shared prefix shingle, with the set metadata the filters need.

    A set's ``unshared`` shingles are its rarest. They occupy the first prefix positions but can
    never match another set.
    """
    n_unshared = col("size") - F.size("shared")
    prefix_length = (
        F.size("shared") - expr(f"(size * {percent} + 99) div 100").cast("int") + 1
    )
    prefixes = sets.select(
        "node",
        "size",
        n_unshared.alias("unshared"),
        arrow_udf(_parity_bitmaps, "array<long>")("shared").alias("parity"),
        F.slice("shared", 1, prefix_length).alias("prefix"),
    )
    exploded = prefixes.select(
        "*", posexplode_outer("prefix").alias("index", "shingle")
    )
    position = (col("unshared") + col("index")).alias("position")
    entry = struct(position, "size", "unshared", "node", "parity")
    return exploded.select(
        "shingle", "node", entry.alias("entry"), col("node").alias("root")
    )


def _unresolved_posting_lists(postings: DataFrame, pivot_order: Column) -> DataFrame:
    """Return one summary row per prefix shingle whose posting list spans multiple components.

    The pivot is the entry with the lowest ``pivot_order`` in the list's smallest component. The
    first round picks the text with the fewest rarer shingles, the most likely original of the
    duplicates. Later rounds pick pseudorandomly, which favors large clusters not yet connected.
    """
    component_stats = postings.groupBy("shingle", "root").agg(
        count("*").alias("entries"),
        F.min("entry.size").alias("smallest"),
        F.min(struct(pivot_order.alias("preference"), "entry")).alias("best"),
    )
    n_postings = col("entries")
    posting_lists = component_stats.groupBy("shingle").agg(
        F.sum(n_postings).alias("entries"),
        (F.sum(n_postings) - F.max(n_postings)).alias("outsiders"),
        ((F.pow(F.sum(n_postings), 2) - F.sum(F.pow(n_postings, 2))) / 2).alias(
            "apart"
        ),
        F.min("smallest").alias("smallest"),
        max_by("root", n_postings).alias("main_root"),
        F.min(struct(n_postings, "best", "root")).alias("chosen"),
    )
    pivot_cols = {"pivot": col("chosen.best.entry"), "pivot_root": col("chosen.root")}
    return materialize(
        posting_lists.filter("outsiders > 0").withColumns(pivot_cols).drop("chosen")
    )


def _count_remaining_work(posting_lists: DataFrame) -> tuple[float, int]:
    """Count the cross-component pairs and the postings in the unresolved posting lists."""
    n_unresolved, n_postings = posting_lists.agg(
        F.sum(greatest("apart", "outsiders")), F.sum("entries")
    ).first()
    return n_unresolved or 0, n_postings or 0


def _join_unresolved_lists(
    postings: DataFrame, posting_lists: DataFrame, percent: int
) -> DataFrame:
    """Join postings to their lists and apply the positional filter against each list's smallest set."""
    joined = salted_join(postings, posting_lists, on=["shingle"], how="inner")
    size = col("entry.size")
    position = col("entry.position")
    return joined.filter(
        _meets_threshold(size - position, size + col("smallest"), percent)
    )


def _pivot_pairs(active_postings: DataFrame, percent: int) -> DataFrame:
    return _filter_candidate_pairs(
        active_postings.filter("root != pivot_root"), "entry", "pivot", percent
    )


def _cross_component_pairs(active_postings: DataFrame, percent: int) -> DataFrame:
    """Pair each text outside a list's largest component with all texts in its other components."""
    n_tile_rows = ceil(col("outsiders") / TILE_ROWS)
    n_tile_cols = ceil(col("entries") / TILE_ROWS)

    def hash_bucket(n_buckets: Column) -> Column:
        return pmod(xxhash64("node"), n_buckets)

    def explode_buckets(n_buckets: Column) -> Column:
        return explode(sequence(lit(0).cast("long"), n_buckets - 1))

    left_df = active_postings.filter("root != main_root").select(
        "shingle",
        "entry",
        "root",
        hash_bucket(n_tile_rows).alias("row"),
        explode_buckets(n_tile_cols).alias("column"),
    )
    right_df = active_postings.select(
        "shingle",
        col("entry").alias("partner"),
        col("root").alias("partner_root"),
        (col("root") == col("main_root")).alias("is_inside"),
        explode_buckets(n_tile_rows).alias("row"),
        hash_bucket(n_tile_cols).alias("column"),
    )
    tiled_pairs = left_df.join(right_df, ["shingle", "row", "column"])
    unique_pairs = tiled_pairs.filter("is_inside OR root < partner_root")
    return _filter_candidate_pairs(unique_pairs, "entry", "partner", percent)


def _filter_candidate_pairs(
    pairs: DataFrame, left_col: str, right_col: str, percent: int
) -> DataFrame:
    """Return the node pairs that could match, assuming this is their first common shingle.

    This suffix filter hashes the shingles after the unshared ones into fixed buckets. Each bucket
    whose counts differ in parity must contain a shingle that is in only one of the two sets.
    """
    left, right = col(left_col), col(right_col)
    size_sum = left["size"] + right["size"]
    length_bound = least(left["size"], right["size"])
    positional_bound = least(
        left["size"] - left["position"], right["size"] - right["position"]
    )
    parity_diffs = [
        left["parity"][n].bitwiseXOR(right["parity"][n]) for n in range(PARITY_WORDS)
    ]
    min_hamming_distance = sum(
        map(bit_count, parity_diffs), left["unshared"] + right["unshared"]
    )
    suffix_bound = shiftright(size_sum - min_hamming_distance, 1)
    for max_overlap in (length_bound, positional_bound, suffix_bound):
        pairs = pairs.filter(_meets_threshold(max_overlap, size_sum, percent))
    nodes = left["node"], right["node"]
    return pairs.select(least(*nodes).alias("one"), greatest(*nodes).alias("other"))


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard similarity threshold."""
    joined = pairs
    for side in ("one", "other"):
        lookup = sets.select("node", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_set"
        )
        joined = HotKeys.of(pairs, [side]).join(joined, lookup, how="inner")
    verify_udf = arrow_udf(lambda *columns: _verify_pairs(*columns, percent), "boolean")
    size_sum = col("one_size") + col("other_size")
    return joined.filter(verify_udf("one_set", "other_set", size_sum)).select(
        "one", "other"
    )


def _verify_pairs(
    left_sets: pa.Array, right_sets: pa.Array, size_sums: pa.Array, percent: int
) -> pa.Array:
    """Check each pair's exact overlap, unless an upper bound from a few probes rules it out."""
    matches = []
    for left, right, size_sum in zip(
        _to_numpy(left_sets), _to_numpy(right_sets), size_sums.to_pylist()
    ):
        probes = np.arange(0, len(left), len(left) // SUFFIX_PROBES + 1)
        left_counts = np.diff(probes, append=len(left))
        right_counts = np.diff(np.searchsorted(right, left[probes]), append=len(right))
        matches.append(
            _meets_threshold(
                np.minimum(left_counts, right_counts).sum(), size_sum, percent
            )
            and _meets_threshold(
                len(np.intersect1d(left, right, assume_unique=True)), size_sum, percent
            )
        )
    return pa.array(matches, pa.bool_())


def _parity_bitmaps(sets: pa.Array) -> pa.Array:
    """Build a bitmap per set that marks the hash buckets with an odd shingle count."""
    n_buckets = 64 * PARITY_WORDS
    parities = [
        np.bincount(shingles % n_buckets, minlength=n_buckets) % 2
        for shingles in _to_numpy(sets)
    ]
    return pa.array(
        [np.packbits(bits).view("<i8") for bits in parities], pa.list_(pa.int64())
    )


def _to_numpy(sets: pa.Array) -> np.ndarray:
    return sets.to_numpy(zero_copy_only=False)


def _meets_threshold(overlap, size_sum, percent: int):
    """Test the Jaccard threshold given two sets' overlap and total size, as Columns or numbers."""
    return (100 + percent) * overlap >= percent * size_sum


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
