"""Depth-first ordering of reply trees: in memory for threads of bounded length, distributed for any length.

Both implementations expect one row per ``message`` in a ``thread``. ``answers`` references the earlier message being
replied to; null means the immediately preceding one. Both return each message's ``parent`` and its zero-based
``position`` and ``depth``. Positions follow a preorder traversal that visits replies earliest first.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.rows import store
from furrow.operators.running import max_before

_TRAVERSAL_TYPE = pa.list_(
    pa.struct({"parent": pa.int32(), "position": pa.int64(), "depth": pa.int64()})
)


def walk_threads(messages: DataFrame) -> DataFrame:
    @F.arrow_udf("array<struct<parent int, position long, depth long>>")
    def traverse_udf(threads: pa.Array) -> pa.Array:
        return pa.array(
            [_traverse_reply_tree(thread.as_py()) for thread in threads],
            _TRAVERSAL_TYPE,
        )

    def build_output_row(member: Column, visit: Column) -> Column:
        parent = F.get("members", visit["parent"])["message"]
        return F.struct(
            member["message"].alias("message"),
            parent.alias("parent"),
            visit["position"],
            visit["depth"],
        )

    members = F.sort_array(F.collect_list(F.struct("message", "answers")))
    threads = messages.groupBy("thread").agg(members.alias("members"))
    traversed = threads.withColumn("visits", traverse_udf("members"))
    output_rows = F.inline(F.zip_with("members", "visits", build_output_row))
    return traversed.select(
        "thread", output_rows.alias("message", "parent", "position", "depth")
    )


def _traverse_reply_tree(members: list[dict]) -> list[tuple[int, int, int]]:
    index_by_message = {
        tuple(member["message"].values()): index for index, member in enumerate(members)
    }
    children = [[] for _ in members]
    for index, member in enumerate(members[1:], 1):
        children[
            (
                index_by_message[tuple(member["answers"].values())]
                if member["answers"]
                else index - 1
            )
        ].append(index)
    visits = [None] * len(members)
    stack = [(0, -1, 0)]
    for position in range(len(members)):
        index, parent, depth = stack.pop()
        visits[index] = (parent, position, depth)
        stack += [(child, index, depth + 1) for child in reversed(children[index])]
    return visits


def rank_threads(messages: DataFrame, longest: int) -> DataFrame:
    """Order messages by pointer jumping over each tree's Euler tour, which enters and exits every message once.

    ``longest`` must be an upper bound on the number of messages per thread. No two steps of the tour share
    a predecessor, so none of the joins has a hot key.
    """
    with_previous = max_before(
        messages, ["thread"], ["message"], F.col("message"), "previous"
    )
    tree = store(
        with_previous.select(
            "thread", "message", F.coalesce("answers", "previous").alias("parent")
        )
    )
    last_replies = tree.groupBy("thread", F.col("parent").alias("message")).agg(
        F.max("message").alias("last_reply")
    )
    with_prev_sibling = max_before(
        tree, ["thread", "parent"], ["message"], F.col("message"), "elder"
    )
    nodes = with_prev_sibling.join(last_replies, ["thread", "message"], "left")

    def build_step(message_col: str, is_entry: bool) -> Column:
        return F.when(
            F.isnotnull(message_col),
            F.struct(
                F.col(message_col).alias("message"), F.lit(is_entry).alias("enters")
            ),
        )

    def build_link(is_entry: bool, exited_col: str, entered_col: str) -> Column:
        predecessor = F.coalesce(
            build_step(exited_col, False), build_step(entered_col, True)
        )
        deltas = {"entries": int(is_entry), "descent": 1 if is_entry else -1}
        totals = (
            F.lit(delta).cast("long").alias(name) for name, delta in deltas.items()
        )
        return F.struct(
            build_step("message", is_entry).alias("step"),
            predecessor.alias("before"),
            *totals,
        )

    links = F.array(
        build_link(True, "elder", "parent"), build_link(False, "last_reply", "message")
    )
    tour = store(nodes.select("thread", "parent", F.inline(links)))
    prefix_sums = {
        name: F.col(name) + F.col("earlier")[name] for name in ("entries", "descent")
    }
    for _ in range((2 * longest - 1).bit_length()):
        predecessors = tour.select(
            "thread",
            F.col("step").alias("before"),
            F.struct("before", *prefix_sums).alias("earlier"),
        )
        updated = tour.join(predecessors, ["thread", "before"]).withColumns(
            {"before": F.col("earlier.before"), **prefix_sums}
        )
        tour = store(
            updated.drop("earlier").unionByName(tour.filter(F.isnull("before")))
        )
    entry_steps = tour.filter("step.enters")
    position = (F.col("entries") - 1).alias("position")
    depth = (F.col("descent") - 1).alias("depth")
    return entry_steps.select("thread", "step.message", "parent", position, depth)
