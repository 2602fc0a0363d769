"""Mix sources to target weights using weighted sampling without replacement.

Follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): sorting
documents by an exponential variate divided by their weight gives a weighted sampling order.
Neither a source's documents nor the list of sources ever has to fit in one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardlens.llm.prefix_sums import with_running_totals
from wardlens.llm.rows import document_key, resample_rows
from wardlens.operators.joins import join_group_aggregates
from wardlens.runtime.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[!-@\[-`{-~]"

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    The total word budget is ``budget`` times the corpus word count. Each source is capped at
    ``max_epochs`` epochs.
    """

    weighting: Weighting
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name. Sources without a positive weight are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = get(lit(list(weights)), (col("rank") % len(weights)).cast("int"))
        return with_running_totals(sources, ["source"]).select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def prose_weight(text_col: str = "text") -> Column:
    """Return a quality weight in [0, 1] that penalizes the fraction of ASCII digits and symbols."""
    return F.pow(
        1 - try_divide(regexp_count(text_col, lit(SYMBOL_PATTERN)), length(text_col)), 4
    )


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Compute how many times each row of ``docs`` is sampled. Requires a ``source`` column.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies``, and ``taken``, which is ``copies`` times ``size``.

    Each source is first repeated for as many full epochs as fit its target. The remainder is filled
    with whole documents in sampling order, stopping within half a document of the target. Documents
    with a higher ``quality`` (default: :func:`prose_weight`) are more likely to be sampled early.

    A null source is treated as a source of its own. Null or blank texts have size 0. Rows with a
    null, NaN or non-positive quality are sampled last. Duplicate rows count separately. Sampling is
    deterministic for the same rows and seed.
    """
    return _sample_documents(docs, config, quality).select(
        "key.doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        "copies",
        (col("copies") * col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Resample ``docs``, emitting each row as many times as :func:`plan_mix` specifies."""
    counts = (
        _sample_documents(docs, config, quality)
        .groupBy("key")
        .agg(count("*").alias("rows"), F.sum("copies").alias("wanted"))
    )
    return resample_rows(docs, document_key("source"), counts)


def allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count, given one row per ``source`` with its ``source_size``.

    Uses water-filling: redistributing the excess of capped sources converges to a single level of
    words per unit of weight. With sources sorted by the level at which they reach capacity, each
    row gives a candidate level by assuming that all earlier sources are capped and the others share
    the remaining budget. No candidate exceeds the true level and one equals it, so take the maximum.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    capacity = col("source_size") * float(config.max_epochs)
    weighted = config.weighting(sources).select(
        "source", "source_size", weight.alias("weight")
    )
    ranked_sources = with_running_totals(
        weighted.withColumn("full_at", try_divide(capacity, "weight")),
        ["full_at", "source"],
        size_before="source_size",
        weight_before="weight",
    )
    total_words, total_weight = ranked_sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    remaining_budget = lit(total_words) * float(config.budget) - col(
        "size_before"
    ) * float(config.max_epochs)
    candidate_level = remaining_budget / greatest(
        lit(total_weight) - col("weight_before"), "weight"
    )
    level = (
        ranked_sources.filter("weight > 0").agg(F.max(candidate_level)).first()[0]
        or 0.0
    )
    target = least(capacity, col("weight") * level)
    return ranked_sources.select("source", "source_size", target.alias("target"))


def _sample_documents(
    docs: DataFrame, config: MixConfig, quality: Column | None
) -> DataFrame:
    key = document_key("source")
    weight = (prose_weight() if quality is None else quality).cast("double")
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_stats = materialize(
        docs.select(key.alias("key"), size.alias("size"), weight.alias("weight"))
    )

    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), "key"), 12) + 0.5
    ) / 2.0**52
    sampling_key = when(nanvl("weight", lit(0.0)) > 0, -log(uniform) / col("weight"))
    ranked_docs = with_running_totals(
        doc_stats.select(
            "key",
            "size",
            _null_safe_source_key("key.source"),
            sampling_key.alias("turn"),
        ),
        ["pool", "turn", "key"],
        offset="size",
    )

    sources = doc_stats.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    targets = allocate_source_targets(sources, config).select(
        _null_safe_source_key("source"), "source_size", "target"
    )
    source_offsets = ranked_docs.groupBy("pool").agg(
        F.min("offset").alias("pool_start")
    )
    docs_with_targets = join_group_aggregates(
        ranked_docs, targets.join(source_offsets, "pool"), ["pool"]
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    midpoint = col("offset") - col("pool_start") + col("size") / 2
    return docs_with_targets.withColumn(
        "copies", full_epochs + (midpoint < remainder).cast("long")
    )


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source column in a struct for use as a null-safe join key."""
    return struct(col(source_col).alias("source")).alias("pool")
