"""Match email- and Markdown-style ``>`` quotes to the earlier messages they came from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    xxhash64,
)

from wardlens.operators.joins import join_group_aggregates

_QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[> \t]*+"
_QUOTED_LINE_PATTERN = r"(?md)^[ \t]*+>.*+\n?"
# A line such as "On Monday, Kim wrote:", in English, German, French or Spanish, before a quote.
_ATTRIBUTION_PATTERN = (
    r"(?mdi)^(?=.*:[ \t]*+\n\s*+>).*(?:wrote|writes|schrieb|écrit|escribió).*\n"
)
_SENTENCE_END_PATTERN = r"[.!?](?=\s)"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}\n\r]+"


def split_quotes(messages: DataFrame) -> DataFrame:
    """Move quoted lines from ``text`` to ``quotes``, one (``level``, ``text``) struct per level.

    Attribution lines that introduce a quote are dropped. A null text becomes an empty string.
    """

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(
            level.alias("level"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("text"),
        )

    def merge_lines_at_level(level: Column) -> Column:
        lines = F.filter("quotes", lambda line: line["level"] == level)
        return struct(level.alias("level"), array_join(lines["text"], "").alias("text"))

    normalized_text = regexp_replace(coalesce("text", lit("")), r"\r\n?", "\n")
    quoted_lines = regexp_extract_all("text", lit(_QUOTED_LINE_PATTERN), 0)
    return (
        messages.withColumn(
            "text", regexp_replace(normalized_text, _ATTRIBUTION_PATTERN, "")
        )
        .withColumn("quotes", transform(quoted_lines, parse_line))
        .withColumn(
            "quotes", transform(array_distinct("quotes.level"), merge_lines_at_level)
        )
        .withColumn(
            "text", btrim(regexp_replace("text", _QUOTED_LINE_PATTERN, ""), lit("\n"))
        )
    )


def hash_passages(messages: DataFrame) -> DataFrame:
    """Add the passage hashes of ``text`` as ``written``, and hash ``quotes`` into ``passages``.

    Passages are sentences and lines with case, whitespace and punctuation ignored, so a quote still
    matches after being shortened or rewrapped.
    """

    def hash_quote(quote: Column) -> Column:
        return struct(
            quote["level"].alias("level"),
            _extract_passage_hashes(quote["text"]).alias("passages"),
        )

    body_hashes = _extract_passage_hashes(col("text"))["passage"]
    return messages.withColumns(
        {"written": body_hashes, "quotes": transform("quotes", hash_quote)}
    )


def link_quotations(messages: DataFrame) -> DataFrame:
    """Find the earlier ``source`` message for each ``message`` and quote ``level``.

    ``messages`` needs the columns from :func:`hash_passages`, a ``scope`` to match within, and a
    unique ``message`` number that increases over time. Each passage is attributed to the first
    message that contains it unquoted. The source is the message with the most matching characters,
    with passages written in several messages down-weighted. Ties go to the latest message.
    Unmatched levels produce no row.
    """
    levels = messages.select("scope", "message", inline("quotes"))
    quotes = levels.select("scope", "message", "level", inline("passages"))
    quoted_passages = quotes.select("scope", "passage").distinct()
    body_passages = messages.select(
        "scope", "message", explode("written").alias("passage")
    )
    passage_sources = (
        join_group_aggregates(
            body_passages, quoted_passages, ["scope", "passage"], how="inner"
        )
        .groupBy("scope", "passage")
        .agg(F.min("message").alias("source"), count("*").alias("writers"))
    )
    source_scores = (
        join_group_aggregates(
            quotes, passage_sources, ["scope", "passage"], how="inner"
        )
        .filter("source < message")
        .groupBy("message", "level", "source")
        .agg(F.sum(expr("1000L * chars div writers")).alias("evidence"))
    )
    best_source = max_by("source", struct("evidence", "source"))
    return source_scores.groupBy("message", "level").agg(best_source.alias("source"))


def _extract_passage_hashes(text: Column) -> Column:
    """Return the hash and length of each distinct normalized sentence and line in ``text``.

    Carriage returns have already been removed, so one can serve as the sentence delimiter. The text
    is then normalized once and split separately into sentences and lines.
    """

    def split_passages(delimited_text: Column) -> Column:
        sentences = split(replace(delimited_text, lit("\n")), "\r")
        lines = split(replace(delimited_text, lit("\r")), "\n")
        return array_remove(array_union(sentences, lines), "")

    def hash_with_length(passage: Column) -> Column:
        return struct(
            xxhash64(passage).alias("passage"), length(passage).alias("chars")
        )

    with_delimiters = regexp_replace(lower(text), _SENTENCE_END_PATTERN, "\r")
    normalized_text = regexp_replace(
        replace(with_delimiters, lit(" ")), _WORD_SEPARATOR_PATTERN, ""
    )
    return transform(
        flatten(transform(array(normalized_text), split_passages)), hash_with_length
    )
