"""Reconstruct reply threads from quotes and format them as training conversations.

Each message is parsed once, in its input partition. Quoted text is dropped at that stage, and
threading uses only hashes and numeric IDs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlens.llm.prefix_sums import with_running_totals
from wardlens.llm.quotations import hash_passages, link_quotations, split_quotes
from wardlens.llm.reply_trees import order_conversations
from wardlens.llm.rows import shuffle_cleanup
from wardlens.operators.joins import join_group_aggregates, salted_join
from wardlens.runtime.workspace import materialize

TURN_TEMPLATE = "<|%s|>\n%s<|end|>"
UNKNOWN_ROLE = "unknown"
MESSAGES_PER_PART = 200


def thread_messages(messages_df: DataFrame, follow_turns: bool = True) -> DataFrame:
    """Arrange messages (``conv_id``, ``turn``, ``role``, ``text``) into reply threads.

    A message's parent is the earlier message in the same conversation that is the source of its
    outermost resolvable quote. Without such a quote, the parent is the previous message, or the
    message starts a new thread if ``follow_turns`` is false.

    Returns those columns, with quotes stripped from ``text``, plus ``reply_to`` (the parent's
    turn), ``by_quote`` (whether a quote identified the parent), a ``thread`` ID unique within the
    result, and the message's ``depth`` and depth-first ``position`` in the thread.

    Rows with a null ``conv_id`` form one conversation. Null turns sort last, and ties are broken by
    role and text hash. Duplicate rows are separate messages. Null or quote-only text becomes an
    empty string and keeps its position in the thread. Other columns are ignored.
    """
    input_df = messages_df.select(
        "conv_id", "turn", "role", "text", xxhash64("text").alias("tie")
    )
    with shuffle_cleanup(messages_df.sparkSession):
        parsed_df = materialize(
            hash_passages(split_quotes(input_df)).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        ranked_df = with_running_totals(
            parsed_df.drop("text"), ["conv_id", "turn", "role", "tie"]
        )
        numbered_df = ranked_df.withColumns(
            {"message": col("rank"), "scope": struct("conv_id")}
        )
        replies_df = materialize(_resolve_reply_parents(numbered_df, follow_turns))
        order_df = order_conversations(replies_df)
    parent_turns_df = replies_df.select("message", "turn").toDF("parent", "reply_to")
    threaded_df = salted_join(
        replies_df.drop("turn"), parent_turns_df, on=["parent"]
    ).join(order_df, "message")
    return parsed_df.join(threaded_df, "row").select(
        "conv_id",
        "turn",
        "role",
        "text",
        "reply_to",
        "by_quote",
        col("root").alias("thread"),
        "depth",
        "position",
    )


def format_conversations(
    threaded_df: DataFrame,
    template: str = TURN_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Aggregate :func:`thread_messages` output into each thread's ``messages`` and ``text``.

    ``template`` formats a role and a message. Blank messages appear in ``messages`` but not in
    ``text``. Threads longer than ``messages_per_part`` are split across rows, numbered by ``part``,
    to avoid collecting a long thread into a single row.
    """

    def format_message(message: Column) -> Column:
        role = coalesce(message["role"], lit(UNKNOWN_ROLE))
        text = message["text"]
        return when(text.rlike(r"\S"), format_string(template, role, text))

    part = floor(col("position") / messages_per_part).alias("part")
    message = struct(
        "position", "turn", "reply_to", "by_quote", "depth", "role", "text"
    )
    parts_df = threaded_df.groupBy("conv_id", "thread", part).agg(
        count("*").alias("n_messages"),
        count_if("by_quote").alias("n_quote_links"),
        sort_array(collect_list(message)).alias("messages"),
    )
    return parts_df.withColumn(
        "text", array_join(transform("messages", format_message), "\n")
    )


def _resolve_reply_parents(numbered_df: DataFrame, follow_turns: bool) -> DataFrame:
    sources_by_message = link_quotations(numbered_df).groupBy("message")
    quote_parents_df = sources_by_message.agg(min_by("source", "level").alias("quoted"))
    messages_df = numbered_df.select("scope", "message", "turn", "row")
    conv_stats_df = messages_df.groupBy("scope").agg(
        F.min("message").alias("opener"), count("*").alias("messages")
    )
    joined_df = join_group_aggregates(messages_df, conv_stats_df, ["scope"]).join(
        quote_parents_df, "message", "left"
    )
    default_to_previous = lit(follow_turns) & (col("message") > col("opener"))
    return joined_df.select(
        *["message", "turn", "row", "opener", "messages"],
        coalesce("quoted", when(default_to_previous, col("message") - 1)).alias(
            "parent"
        ),
        col("quoted").isNotNull().alias("by_quote"),
    )
