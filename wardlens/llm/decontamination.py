"""Detect benchmark contamination in training documents using winnowing.

Fingerprinting follows Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Each sliding window of ``span`` words selects its minimum k-gram hash, so
texts that share a window share a fingerprint at the same offset within it. Candidate matches are
then extended word by word, so the result is exact even with hash collisions.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from wardlens.llm.rows import document_key, resample_rows
from wardlens.operators.joins import choose_join_strategy, join_group_aggregates
from wardlens.runtime.workspace import materialize

# Java checks explicitly listed characters with a single lookup, but checks ranges sequentially.
WORD_PATTERN = rf"[{string.ascii_letters}{string.digits}\x{{80}}-\x{{10FFFF}}]++"

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with the items in ``benchmark_df`` (``item_id``, ``text``).

    Words are sequences of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII
    case. A word matches if it is part of ``window`` consecutive words that also appear in an item,
    or part of a complete occurrence of a shorter item.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of matched words (zero-based
    ``start``, exclusive ``end``), the sorted matching ``item_ids``, and ``contaminated``, which is
    true if at least one word and at least ``threshold_percent`` percent of the words match.

    Null and empty texts have no words and never match. Items with a null ID can match but are not
    listed. Duplicate items are listed once, and duplicate documents each get the same result.
    """
    n_words = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    word_counts_df = docs_df.select(
        document_key().alias("key"), n_words.alias("n_words")
    )
    overlaps_df = _aggregate_overlaps(docs_df, benchmark_df, window).drop("n_words")
    metrics_df = join_group_aggregates(word_counts_df, overlaps_df, ["key"]).select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )
    return metrics_df.withColumn("contaminated", _is_contaminated(threshold_percent))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs_df`` that :func:`find_contamination` would flag as contaminated."""
    contaminated_df = _aggregate_overlaps(docs_df, benchmark_df, window).filter(
        _is_contaminated(threshold_percent)
    )
    counts_df = contaminated_df.select(
        "key", lit(1).alias("rows"), lit(0).alias("wanted")
    )
    return resample_rows(docs_df, document_key(), counts_df)


def winnow(tokenized_df: DataFrame, window: int) -> DataFrame:
    """Compute fingerprints for rows with a ``key``, a ``span`` and at least ``span`` ``words``.

    Each output row has the ``fingerprint``, its ``position``, the text's ``n_words``, and the
    ``context`` words needed to extend a match. ``span`` must not exceed ``window``. Ties between
    equal hashes are broken by selecting the rightmost.
    """
    words = col("words")
    ngram_hashes = col("grams")
    start = col("start")
    last_index = start + col("span") - 1 - (size(words) - size(ngram_hashes))
    window_hashes = F.slice(ngram_hashes, start + 1, last_index - start + 1)
    windows_df = (
        _with_ngram_hashes(tokenized_df, window)
        .withColumn("start", explode(sequence(lit(0), size(words) - col("span"))))
        .withColumn("fingerprint", array_min(window_hashes))
    )
    minimum_entered = get(ngram_hashes, last_index) == col("fingerprint")
    minimum_exited = get(ngram_hashes, start - 1) < col("fingerprint")
    position_from_end = array_position(reverse(window_hashes), col("fingerprint")).cast(
        "int"
    )
    selected_df = windows_df.filter((start == 0) | minimum_entered | minimum_exited)
    position = col("position")
    context_radius = _max_required_match_length("span", window)
    n_before = least(position, context_radius)
    return selected_df.withColumn(
        "position", last_index + 1 - position_from_end
    ).select(
        "key",
        "span",
        "fingerprint",
        "position",
        size(words).cast("long").alias("n_words"),
        F.slice(words, position - n_before + 1, n_before + context_radius).alias(
            "context"
        ),
    )


def _with_ngram_hashes(tokenized_df: DataFrame, max_span: int) -> DataFrame:
    """Add n-gram hashes as ``grams``, hashing pairs to double n up to two thirds of the span.

    Words are fully lowercased before hashing, which is much cheaper than ASCII-only case folding.
    Match extension removes any resulting false positives.
    """
    ngram_hashes = col("grams")
    hashed_df = tokenized_df.withColumn(
        "grams", transform("words", lambda word: xxhash64(lower(word)))
    )
    ngram_size = 1
    while 3 * ngram_size <= max_span:
        halves = [
            F.slice(ngram_hashes, start, size(ngram_hashes) - ngram_size)
            for start in (1, ngram_size + 1)
        ]
        combined_hashes = zip_with(*halves, lambda left, right: xxhash64(left, right))
        fits_span = 3 * ngram_size <= col("span")
        hashed_df = hashed_df.withColumn(
            "grams", when(fits_span, combined_hashes).otherwise(ngram_hashes)
        )
        ngram_size *= 2
    return hashed_df


def _aggregate_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int
) -> DataFrame:
    """Merge overlapping or adjacent matches into spans, with one row per matched document key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end", "item_id")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = (
        _find_matches(docs_df, benchmark_df, window)
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("gaps", count_if("after_gap").over(window_spec))
        .groupBy("key", "n_words", "gaps")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return spans_df.groupBy("key", "n_words").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int
) -> DataFrame:
    """Extend shared fingerprints into matches covering at least a full window or an entire item.

    For items shorter than ``window``, the span is halved until it fits. Documents are winnowed once
    for each span used by the benchmark items.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    candidate_spans = [window >> shift for shift in range(window.bit_length())]
    longest_span = F.slice(_eligible_spans(candidate_spans), 1, 1)
    item_words_df = _words(benchmark_df, col("item_id")).withColumn(
        "span", explode(longest_span)
    )
    index_df = materialize(
        winnow(item_words_df, window)
        .distinct()
        .toDF(
            "item_id",
            "item_span",
            "fingerprint",
            "item_position",
            "item_words",
            "item_context",
        )
    )
    indexed_spans = index_df.agg(collect_set("item_span")).first()[0] or [window]
    doc_words_df = _words(docs_df, document_key()).withColumn(
        "span", explode(_eligible_spans(indexed_spans))
    )
    fingerprints_df = winnow(doc_words_df, window)
    candidates_df = materialize(
        choose_join_strategy(index_df)(
            fingerprints_df, index_df, on=["fingerprint"], how="inner"
        )
    )

    doc_left, doc_right = _split_context(
        "context", "position", _max_required_match_length("span", window)
    )
    item_left, item_right = _split_context(
        "item_context", "item_position", _max_required_match_length("item_span", window)
    )
    extended_df = candidates_df.withColumns(
        {
            "start": col("position") - _common_prefix_length(doc_left, item_left),
            "end": col("position") + _common_prefix_length(doc_right, item_right),
        }
    )
    min_match_length = least("item_words", lit(window))
    matches_df = extended_df.filter(col("end") - col("start") >= min_match_length)
    return matches_df.select("key", "n_words", "item_id", "start", "end").distinct()


def _is_contaminated(threshold_percent: int) -> Column:
    return (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_percent * col("n_words")
    )


def _words(df: DataFrame, key: Column) -> DataFrame:
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    return df.select(key.alias("key"), words.alias("words"))


def _eligible_spans(spans: list[int]) -> Column:
    return F.filter(lit(spans), lambda span: span <= size("words"))


def _max_required_match_length(span_col: str, window: int) -> Column:
    """Return an upper bound on the match length required for items winnowed with this span."""
    return least(2 * col(span_col), lit(window))


def _split_context(
    context_col: str, position_col: str, context_radius: Column
) -> tuple[Column, Column]:
    """Split the context into the words before a fingerprint (reversed) and those starting at it."""
    n_before = least(position_col, context_radius)
    return reverse(F.slice(context_col, 1, n_before)), F.slice(
        context_col, n_before + 1, context_radius
    )


def _common_prefix_length(left_words: Column, right_words: Column) -> Column:
    """Return the length of the common prefix of two word arrays, ignoring ASCII case."""

    def lowercase_ascii(word: Column) -> Column:
        return translate(word, string.ascii_uppercase, string.ascii_lowercase)

    def words_match(left: Column, right: Column) -> Column:
        return (
            (left == right) | (lowercase_ascii(left) == lowercase_ascii(right))
        ).eqNullSafe(True)

    match_flags = array_append(zip_with(left_words, right_words, words_match), False)
    return array_position(match_flags, False).cast("int") - 1
