"""Helpers for reading per-operator row counts from Spark's SQL metrics."""

from collections.abc import Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Run:
    """The operators of an executed physical plan."""

    operators: list[JavaObject]

    def counts(self, operator: str, metric: str) -> list[int]:
        """Return the metric's value for each operator with the given name."""
        matching_nodes = [
            node for node in self.operators if node.nodeName() == operator
        ]
        return [node.metrics().apply(metric).value() for node in matching_nodes]


def execute_and_get_plan(df: DataFrame) -> Run:
    """Execute a DataFrame and return its final plan after adaptive query execution."""
    df.collect()
    return Run(list(_walk_operators(df._jdf.queryExecution().executedPlan())))


def _walk_operators(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from _walk_operators(child)
