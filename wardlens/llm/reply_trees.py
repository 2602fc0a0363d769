"""Depth-first ordering of an arbitrary forest, by list ranking its Euler tour.

An Euler tour enters every node of a tree and later exits it; see Tarjan and Vishkin, "An Efficient
Parallel Biconnectivity Algorithm" (1985). Each step has one predecessor, so the ranking joins have
unique keys regardless of how many replies a message has. Pointer jumping doubles the distance
covered with every join, so the number of joins is logarithmic in the size of the largest tree.

Most conversations are far too short to need this. Sorting their messages by the path from the root
gives the same order with a single shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from wardlens.llm.prefix_sums import with_running_totals
from wardlens.runtime.workspace import materialize

# Maximum number of message IDs collected into one row. Affects the query plan, not the result.
SHORT_CONVERSATION = 256


def order_conversations(replies: DataFrame) -> DataFrame:
    """Compute :func:`depth_first_order`, using an Euler tour only for long conversations.

    ``replies`` must also have each conversation's message count in ``messages``. Message IDs must
    be consecutive from the conversation's ``opener``, and parents must be in the same conversation.
    """
    is_short = col("messages") <= SHORT_CONVERSATION
    ordered = _order_by_paths(replies.filter(is_short))
    long_df = replies.filter(~is_short)
    return (
        ordered
        if long_df.isEmpty()
        else ordered.unionByName(depth_first_order(long_df))
    )


def depth_first_order(replies: DataFrame) -> DataFrame:
    """Return each ``message``'s ``root`` and its zero-based ``depth`` and preorder ``position``.

    ``replies`` has one row per ``message``, a non-negative ID, whose ``parent`` is a smaller ID or
    null. Siblings are visited in ID order.
    """
    steps = materialize(_build_euler_tour(replies))
    while not steps.filter("before >= 0").isEmpty():
        steps = materialize(_jump_pointers(steps))
    return steps.filter("step % 2 = 0").selectExpr(
        "step div 2 AS message",
        "-1 - before AS root",
        "entered - exited - 1 AS depth",
        "entered - 1 AS position",
    )


def _order_by_paths(replies: DataFrame) -> DataFrame:
    """Order messages by path from the root. Parents precede replies, so one pass builds all paths."""

    def append_path(paths: Column, reply: Column) -> Column:
        parent_path = get(paths, (reply["parent"] - col("opener")).cast("int"))
        path = coalesce(
            array_append(parent_path, reply["message"]), array(reply["message"])
        )
        return array_append(paths, path)

    sorted_replies = sort_array(collect_list(struct("message", "parent")))
    paths = aggregate("in_order", array().cast("array<array<long>>"), append_path)
    paths_df = (
        replies.groupBy("opener")
        .agg(sorted_replies.alias("in_order"))
        .select("opener", explode(paths).alias("path"))
        .withColumn("root", element_at("path", 1))
    )
    row_number = F.row_number().over(
        Window.partitionBy("opener", "root").orderBy("path")
    )
    return paths_df.select(
        element_at("path", -1).alias("message"),
        "root",
        (size("path") - 1).cast("long").alias("depth"),
        (row_number - 1).cast("long").alias("position"),
    )


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Return one row per tour step, with its predecessor in ``before``.

    A negative ``before`` marks the start of a tour and encodes its root as ``-1 - root``.
    """

    def enter_step(id_col: str) -> Column:
        return 2 * col(id_col)

    def exit_step(id_col: str) -> Column:
        return 2 * col(id_col) + 1

    ranked = with_running_totals(
        replies.select("message", "parent"), ["parent", "message"]
    )
    prev_sibling = ranked.selectExpr("parent", "rank + 1 AS rank", "message AS elder")
    last_child = (
        ranked.groupBy("parent").agg(F.max("message")).toDF("message", "youngest")
    )
    nodes = ranked.join(prev_sibling, ["parent", "rank"], "left").join(
        last_child, "message", "left"
    )

    before_enter = coalesce(
        exit_step("elder"), enter_step("parent"), -1 - col("message")
    )
    before_exit = coalesce(exit_step("youngest"), enter_step("message"))
    node_steps = array(
        struct(enter_step("message"), before_enter, lit(1), lit(0)),
        struct(exit_step("message"), before_exit, lit(0), lit(1)),
    )
    step_schema = "struct<step: long, before: long, entered: long, exited: long>"
    return nodes.select(inline(node_steps.cast(f"array<{step_schema}>")))


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Add each unfinished step's predecessor counts to its own and skip past that predecessor."""
    predecessors = steps.toDF("before", "further", "entered_earlier", "exited_earlier")
    joined = steps.filter("before >= 0").join(predecessors, "before")
    count_exprs = ["entered + entered_earlier", "exited + exited_earlier"]
    return steps.filter("before < 0").union(
        joined.selectExpr("step", "further", *count_exprs)
    )
